"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact integer inner products. The components of several candidates are
biased to be non-negative and laid side by side, each in a field of its own, in one
wide integer; a single product with an anchor's component serves all of them, and
the sums are read from the fields. The wide integers are held in doubles, which are
exact up to 2**53, so whole blocks are multiplied as matrices.

Anchors are taken a bounded block at a time. All rows are scored against a block
where they are, and only each task's best rows are exchanged.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellstar.llm.nearest_vectors import matrix

# Anchors that are broadcast at a time, about.
ANCHORS = 20_000
# Anchors and candidates that are multiplied at a time.
BLOCK = 2_000
SLICE = 256
# Rows with larger components are multiplied one by one.
ORDINARY = 1 << 20
SCALE = 256
LONG = np.iinfo(np.int64)


def whole(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """floor(256 * x) of each component, and which rows are ordinary; the others are 0 here."""
    ordinary = (np.abs(vectors) * (1 / ORDINARY) < 1 / SCALE).all(axis=1)
    return np.floor(np.where(ordinary[:, None], vectors, 0) * SCALE), ordinary


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all pairs of rows of two arrays of whole numbers, which are held as doubles."""
    size = anchors.shape[1]
    low_a, low_r = anchors.min(initial=0), rows.min(initial=0)
    a, r = anchors - low_a, rows - low_r
    bits = max(1, int(size * a.max(initial=0) * r.max(initial=0)).bit_length())
    fields = 53 // bits
    if not fields:
        # Halves of the components are small enough.
        high = np.floor(anchors / 2048)
        return products(high, rows) * 2048 + products(anchors - high * 2048, rows)
    padded = np.vstack([r, np.zeros((-len(r) % fields, size))])
    shifts = 2.0 ** (bits * np.arange(fields))
    wide = np.tensordot(shifts, padded.reshape(fields, -1, size), 1)
    sums = (a @ wide.T).astype(np.int64)
    mask = (1 << bits) - 1
    packed = np.hstack([(sums >> (bits * i)) & mask for i in range(fields)])[:, : len(r)]
    # Take the biases out again.
    bias_a, bias_r = int(low_a), int(low_r)
    return packed + (bias_a * r.sum(axis=1).astype(np.int64))[None] + (bias_r * anchors.sum(axis=1).astype(np.int64))[:, None]


def slow_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The same from original vectors with components of any size; sums beyond 64 bits give its ends."""
    exact = lambda vectors: [[math.floor(x * SCALE) if abs(x) < 2.0**900 else int(x) * SCALE for x in v] for v in vectors.tolist()]
    a, r = exact(anchors), exact(rows)
    return np.array([[min(max(sum(map(int.__mul__, x, y)), LONG.min), LONG.max) for y in r] for x in a], np.int64).reshape(len(a), len(r))


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        a, fine_a = whole(self.vectors)
        r, fine_r = whole(rows)
        out = products(a, r)
        if not fine_r.all():
            out[:, ~fine_r] = slow_products(self.vectors, rows[~fine_r])
        if not fine_a.all():
            out[~fine_a] = slow_products(self.vectors[~fine_a], rows)
        return out


class Best:
    """The k best rows of each of n groups: higher scores first, then smaller ids."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.least = np.full(n, LONG.min)
        self.rows = [np.zeros(0, np.int64)] * 3

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(group):
            return
        group, score, ids = (np.concatenate(c) for c in zip(self.rows, (group, score, ids), strict=True))
        order = np.lexsort((ids, ~score, group))
        group, score, ids = group[order], score[order], ids[order]
        new = np.ones(len(group), bool)
        new[1:] = (group[1:] != group[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        group, score, ids = group[new], score[new], ids[new]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        self.rows = [c[rank < self.k] for c in (group, score, ids)]
        full = rank == self.k - 1
        self.least[group[full]] = score[full]


def share(score: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """`percent` hundredths of whole numbers, rounded down and up, within 64 bits."""
    tens, left = np.divmod(score, 100)
    return percent * tens + percent * left // 100, percent * tens - -percent * left // 100


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id, label and embedding of rows with all of these, whose components are all there and finite."""
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    return rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(fine, F.lit(False)))


def _best_rows(rows: DataFrame, spark: SparkSession, anchors: Anchors, k: int, window: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """group, vec_id and score of the k best rows of each group, by rank.

    Without a window a group is an anchor, and rows of its label count. With one, a
    group is an anchor and one of its positives (anchor * positives + positive), and
    rows of other labels with scores in the group's window do.
    """
    shared = spark.sparkContext.broadcast((anchors, window))

    def scored(batches):
        anchors, window = shared.value
        slots = 1 if window is None else window[0].shape[1]
        blocks = [slice(i, i + BLOCK) for i in range(0, len(anchors.ids), BLOCK)]
        best = [Best(len(anchors.ids[b]) * slots, k) for b in blocks]
        for batch in (b.slice(i, SLICE) for b in batches for i in range(0, b.num_rows, SLICE)):
            ids, labels, vectors = batch["vec_id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["embedding"], np.float64)
            for block, found in zip(blocks, best, strict=True):
                part = Anchors(*(c[block] for c in anchors))
                score = part.scores(vectors)
                alike = part.labels[:, None] == labels
                if window is None:
                    at = np.nonzero(alike & (part.ids[:, None] != ids) & (score >= found.least[:, None]))
                    found.add(at[0], score[at], ids[at[1]])
                for slot in range(slots if window is not None else 0):
                    low = np.maximum(window[0][block, slot], found.least[slot::slots])
                    at = np.nonzero(~alike & (score >= low[:, None]) & (score <= window[1][block, slot][:, None]))
                    found.add(at[0] * slots + slot, score[at], ids[at[1]])
        for block, found in zip(blocks, best, strict=True):
            group, score, ids = found.rows
            yield pa.RecordBatch.from_arrays([pa.array(group + block.start * slots), pa.array(ids), pa.array(score)], ["group", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("score"), "vec_id"))
    found = rows.mapInArrow(scored, "group long, vec_id long, score long").distinct()
    best = found.withColumn("rank", rank).where(F.col("rank") <= k).checkpoint()
    shared.destroy()
    return best


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Both tables have vec_id, label (a whole number) and embedding. A score is the
    inner product of two vectors whose components x became floor(256 * x). For each
    anchor, its `positives` best other rows of its label are taken, and for each of
    these the `negatives` best rows of other labels that score between `low` and
    `high` percent of the positive. Ties go to the smaller vec_id; fewer rows are all
    returned.

    Rows take no part with a null in any of the three columns, a null or non-finite
    component, or another length than most. Repeated rows count once; of anchors with
    one id the smallest counts. Scores beyond 64 bits count as the nearest end of
    that range. Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows, asked = usable(vectors), usable(anchors)
    size = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], schema)
    if size is None:
        return result
    rows, asked = (t.where(F.size("embedding") == size["size"]) for t in (rows, asked))
    blocks = asked.count() // ANCHORS + 1
    for i in range(blocks):
        block = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i)
        block = block.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v")).select("vec_id", "v.*").toArrow()
        if not block.num_rows:
            continue
        own = Anchors(block["vec_id"].to_numpy(), block["label"].to_numpy(), matrix(block["embedding"], np.float64))
        near = _best_rows(rows, spark, own, positives, None).toArrow()
        at = near["group"].to_numpy(), near["rank"].to_numpy() - 1
        window = np.full((len(own.ids), positives), 1), np.full((len(own.ids), positives), 0)
        score = near["score"].to_numpy()
        window[0][at], window[1][at] = share(score, low)[1], share(score, high)[0]
        found = _best_rows(rows, spark, own, negatives, window)
        pairs = spark.createDataFrame(pa.table({
            "group": at[0] * positives + at[1], "anchor_id": own.ids[at[0]], "positive_id": near["vec_id"], "positive_score": near["score"],
        }))
        found = found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"}).join(pairs, "group")
        result = result.union(found.select(*result.columns))
    return result

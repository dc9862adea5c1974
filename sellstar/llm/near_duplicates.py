"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

Documents with equal shingle sets are one text. Texts whose MinHash values agree in
any of many bands are brought together, and within such a group every pair is
looked at, a few MinHash values at a time: once the posterior probability that the
pair reaches the threshold is below a tolerance, it is dropped. The similarity of
the rest is computed exactly. Links are summed up where they are found, so large
groups give a few rows for each text and never their pairs.
"""

from __future__ import annotations

from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sellstar.llm.components import components
from sellstar.llm.exchange import table
from sellstar.llm.text import ALPHANUMERIC, LOWER, flat, mix, ragged, room, runs, slices, word_keys, words

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4
TOLERANCE = 1e-6
# MinHash values compared at a time.
STEP = 16
# Texts that one task compares with each other; larger groups are dealt into blocks.
BLOCK = 2000

_RANDOM = np.random.default_rng(4)
FACTORS = _RANDOM.integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle keys of each text, and where each text's begin, with the end at last."""
    data, at = flat(texts)
    found = words(LOWER[data], at, ALPHANUMERIC)
    keys = word_keys(found)
    start = np.flatnonzero(room(found.first, WORDS))
    own, doc = runs(keys, WORDS)[start], np.searchsorted(found.first, start, "right") - 1
    # A text of fewer words is one shingle.
    n = np.diff(found.first)
    short = np.flatnonzero((n > 0) & (n < WORDS))
    whole = np.array([runs(keys[found.first[i] : found.first[i + 1]], n[i])[0] for i in short], np.uint64)
    own, doc = np.concatenate([own, whole]), np.concatenate([doc, short])
    order = np.lexsort((own, doc))
    own, doc = own[order], doc[order]
    new = np.ones(len(own), bool)
    new[1:] = (own[1:] != own[:-1]) | (doc[1:] != doc[:-1])
    return own[new], np.searchsorted(doc[new], np.arange(len(n) + 1))


def sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])[at])


def set_keys(own: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A key for each set of shingles that doesn't depend on their order."""
    return mix(sums(mix(own), at) + np.diff(at).astype(np.uint64)).view(np.int64)


def signatures(own: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash values of sets that aren't empty, a row for each."""
    out = np.empty((len(FACTORS), len(at) - 1), np.uint32)
    for i, factor in enumerate(FACTORS):
        out[i] = np.minimum.reduceat(((own * factor) >> np.uint64(32)).astype(np.uint32), at[:-1]) if len(at) > 1 else 0
    return out.T


@lru_cache
def fewest_matches(threshold: float, tolerance: float) -> tuple[int, ...]:
    """By number of values compared, the fewest matches at which a pair is still kept.

    With all similarities equally likely before, the posterior probability of reaching
    the threshold is that of at most so many successes in one trial more.
    """
    out = []
    for n in range(STEP, len(FACTORS) + 1, STEP):
        below, matches = 0.0, -1
        while below < tolerance:
            matches += 1
            below += comb(n + 1, matches) * threshold**matches * (1 - threshold) ** (n + 1 - matches)
        out.append(matches)
    return tuple(out)


def text_sets(docs: DataFrame) -> DataFrame:
    """doc_id, `text_key` (equal for equal sets of shingles, null without words) and MinHash `bands`."""

    def hashed(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            own, at = shingles(batch["text"])
            full = np.flatnonzero(np.diff(at) > 0)
            keys = set_keys(own, at)
            values = signatures(own, np.append(at[full], len(own))).astype(np.uint64).reshape(len(full), BANDS, ROWS)
            bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(full), 1))
            for i in range(ROWS):
                bands = mix(bands * np.uint64(31) + values[:, :, i])
            n = np.zeros(len(at), np.int32)
            n[full + 1] = BANDS
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, mask=np.diff(at) == 0), pa.ListArray.from_arrays(pa.array(np.cumsum(n, dtype=np.int32)), pa.array(bands.view(np.int64).ravel()))],
                ["doc_id", "text_key", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(hashed, "doc_id long, text_key long, bands array<long>")


def linked(sets: list[np.ndarray], sides: np.ndarray, copies: np.ndarray, threshold: float):
    """Numbers of links of each text, and links that hold the linked ones together.

    With two blocks in `sides`, only pairs across them count.
    """
    size = np.array([len(s) for s in sets])
    at = np.concatenate([[0], np.cumsum(size)])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    values = signatures(np.concatenate(sets), at)
    least = fewest_matches(threshold, TOLERANCE)
    across = sides.min() != sides.max()
    n_links, ties, root = np.zeros(len(sets), np.int64), [], np.arange(len(sets))
    mark = np.zeros(int(ids.max()) + 1, bool)
    for i in range(len(sets) - 1):
        near = np.arange(i + 1, len(sets))
        near = near[np.minimum(size[near], size[i]) >= threshold * np.maximum(size[near], size[i])]
        if across:
            near = near[sides[near] != sides[i]]
        matches = np.zeros(len(near), np.int64)
        for step, fewest in enumerate(least):
            part = slice(step * STEP, (step + 1) * STEP)
            matches = matches + (values[near, part] == values[i, part]).sum(axis=1)
            near, matches = near[matches >= fewest], matches[matches >= fewest]
        if not len(near):
            continue
        mark[ids[at[i] : at[i + 1]]] = True
        common = sums(mark[ids[ragged(at[near], size[near])]].astype(np.int64), np.concatenate([[0], np.cumsum(size[near])]))
        mark[ids[at[i] : at[i + 1]]] = False
        near = near[common >= threshold * (size[i] + size[near] - common) - 1e-9]
        n_links[i] += copies[near].sum()
        n_links[near] += copies[i]
        for j in near[root[near] != root[i]].tolist():
            if root[j] != root[i]:
                ties.append((i, j))
                root[root == root[j]] = root[i]
    return n_links, ties


def near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, text_key, class_id, keeper and n_links, one row per row of `docs`.

    Two documents are linked if the sets of their shingles, of five words each, have
    a Jaccard similarity of `threshold` or more. Words are compared without regard to
    case and punctuation; a text of fewer words is one shingle. `class_id` is the
    smallest doc_id that can be reached by links, `keeper` the text_key of that
    document, and `n_links` the number of documents linked directly, copies included.
    Null and empty texts are linked to none and have their own doc_id as class. Null
    ids are never the smallest unless there is no other.
    """
    sets = text_sets(docs).checkpoint()
    texts = sets.where("text_key IS NOT NULL").groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    bands = sets.select("text_key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("text_key").alias("b"), F.max("text_key").alias("most")).where("b < most")
    groups = components(bands.join(shared, "band").select(F.col("text_key").alias("a"), "b"))

    def sent(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            own, at = shingles(batch["text"])
            keys = set_keys(own, at)
            one = np.unique(keys[np.diff(at) > 0], return_index=True)[1]
            one = np.flatnonzero(np.diff(at) > 0)[one]
            yield pa.RecordBatch.from_arrays([pa.array(keys[one]), batch["text"].take(pa.array(one))], ["text_key", "text"])

    def compared(rows):
        sets = []
        for part in slices(rows):
            own, at = shingles(part["text"])
            sets += np.split(own, at[1:-1])
        keys = rows["text_key"].to_numpy()
        n, ties = linked(sets, rows["block"].to_numpy(), rows["copies"].to_numpy(), threshold)
        own = [[keys[i], keys[i], n[i]] for i in np.flatnonzero(n)] + [[keys[i], keys[j], 0] for i, j in ties]
        return table("a long, b long, n long", list(zip(*own, strict=True)) if own else [[], [], []])

    # Texts travel, not their shingles: those are cheap to find again and don't compress.
    # Groups of more than BLOCK texts are dealt into blocks, and each pair of blocks meets once.
    size = groups.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = groups.join(size, "group").select("group", "blocks", F.col("node").alias("text_key"), F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    member = dealt.join(texts.select("text_key", "copies"), "text_key")
    contents = docs.select("text").mapInArrow(sent, "text_key long, text string").join(member, "text_key").dropDuplicates(["text_key"])
    # A block also meets itself; if there are several, in a task of its own.
    meets = F.expr("transform(sequence(0, blocks - 1), other -> struct(least(block, other) AS low, greatest(block, other) AS high))")
    found = contents.withColumn("meet", F.explode(meets)).groupBy("group", "meet").applyInArrow(compared, "a long, b long, n long").checkpoint()

    n_links = found.where("a = b").groupBy(F.col("a").alias("text_key")).agg(F.sum("n").alias("n_links"))
    classes = components(found.where("a <> b").select("a", "b")).withColumnRenamed("node", "text_key")
    texts = texts.join(classes, "text_key", "left").join(n_links, "text_key", "left").withColumn("group", F.coalesce("group", "text_key"))
    # The smallest id, then text, decides; null ids come last.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    best = texts.groupBy("group").agg(first.alias("first")).select("group", F.col("first.doc_id").alias("class_id"), F.col("first.text_key").alias("keeper"))
    linked_texts = texts.join(best, "group").select("text_key", "class_id", "keeper", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"))
    return sets.select("doc_id", "text_key").join(linked_texts, "text_key", "left").select(
        "doc_id", "text_key", F.when(F.col("text_key").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "keeper", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without near duplicates: of each class the document with the smallest id stays.

    All columns are kept. Rows whose text is null or has no words all stay.
    """

    def keyed(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            own, at = shingles(batch["text"])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(set_keys(own, at), mask=np.diff(at) == 0)], [*batch.schema.names, "_text_key"])

    tagged = docs.mapInArrow(keyed, StructType([*docs.schema, StructField("_text_key", LongType())]))
    stay = near_duplicates(docs).where("text_key = keeper AND doc_id <=> class_id").select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    kept = tagged.join(stay, (F.col("_text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi").dropDuplicates(["doc_id", "_text_key"])
    return kept.union(tagged.where("_text_key IS NULL")).drop("_text_key")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The class of near-duplicate documents to which each one belongs, and the number of its links."""
    return near_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet")).select("doc_id", "class_id", "n_links")

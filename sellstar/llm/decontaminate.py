"""Benchmark passages in training documents, as a prefix-filtered containment join.

A benchmark item is a set of windows of ten words, and each window a set of
shingles of five. One scan keeps, of every document, only stretches made of
benchmark shingles. Shingles are then ordered by how often they occur in all
documents, and since a window must be there in full, its rarest shingle is the
only one that has to be looked up. Where it stands gives the place of the window;
places past either end of the stretch fall out, and the words left are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellstar.llm.exchange import small_batches
from sellstar.llm.text import ALPHANUMERIC, LOWER, covered, flat, room, runs, slices, word_keys, words

WINDOW = 10
SHINGLE = 5
# Benchmark text is looked up in blocks of about so many bytes, each small enough to send to every task.
BLOCK_BYTES = 4 << 20
# Copies of one text are dealt into so many parts by their ids, as a third of all documents may be copies.
PARTS = 64

STRETCHES = "array<struct<start: int, words: array<string>>>"
FOUND = "array<struct<start: int, end: int, item: string>>"


def lowered_words(texts: pa.Array):
    data, at = flat(texts)
    return words(LOWER[data], at, ALPHANUMERIC)


def strings(found, low: int, high: int) -> list[str]:
    return [found.data[a:b].tobytes().decode() for a, b in zip(found.start[low:high].tolist(), found.end[low:high].tolist(), strict=True)]


def item_windows(items: pa.Table) -> dict[tuple[str, ...], set[str]]:
    """Each window's words, and the ids of the items that hold it (none for a null id)."""
    out = defaultdict(set)
    found = lowered_words(items["text"])
    for item, low, high in zip(items["item_id"].to_pylist(), found.first.tolist(), found.first[1:].tolist(), strict=False):
        text = strings(found, low, high)
        for i in range(max(1, len(text) - WINDOW + 1)) if text else ():
            out[tuple(text[i : i + WINDOW])] |= set() if item is None else {item}
    return out


def shingles(text: list[str] | tuple[str, ...], size: int) -> list[str]:
    return [" ".join(text[i : i + size]) for i in range(len(text) - size + 1)]


def shingle_keys(windows) -> dict[int, np.ndarray]:
    """Keys of all shingles by their number of words; windows of fewer than five words are one shingle."""
    texts = defaultdict(set)
    for window in windows:
        size = min(SHINGLE, len(window))
        texts[size].update(shingles(window, size))
    return {size: np.unique(runs(word_keys(lowered_words(pa.array(sorted(own)))), size)[:: size]) for size, own in texts.items()}


def stretches(docs: DataFrame, wanted: Broadcast) -> DataFrame:
    """All columns but text, n_words and the stretches of each text that consist of wanted shingles, given as keys by size."""

    def searched(batches):
        marks = {}
        for size, keys in wanted.value.items():
            marks[size] = np.zeros(1 << 22, bool)
            marks[size][keys >> np.uint64(42)] = True
        for batch in (part for whole in batches for part in slices(whole)):
            found = lowered_words(batch["text"])
            keys = word_keys(found)
            start, end = [], []
            for size, own in wanted.value.items():
                rolled = runs(keys, size)
                at = np.flatnonzero(marks[size][rolled >> np.uint64(42)] & room(found.first, size))
                at = at[np.isin(rolled[at], own)]
                start.append(at)
                end.append(at + size)
            inside = covered(np.concatenate(start), np.concatenate(end), len(keys)) if start else np.zeros(len(keys), bool)
            parts = words(inside.view(np.uint8), found.first, np.arange(256) == 1)
            rows = [
                [{"start": a - low, "words": strings(found, a, b)} for a, b in zip(parts.start[i:j].tolist(), parts.end[i:j].tolist(), strict=True)]
                for low, i, j in zip(found.first.tolist(), parts.first.tolist(), parts.first[1:].tolist(), strict=False)
            ]
            new = pa.array(rows, pa.list_(pa.struct({"start": pa.int32(), "words": pa.list_(pa.string())})))
            yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(np.diff(found.first), pa.int64()), new], [*kept, "n_words", "stretches"])

    kept = [c for c in docs.columns if c != "text"]
    return docs.mapInArrow(searched, StructType([*docs.drop("text").schema, *StructType.fromDDL(f"n_words long, stretches {STRETCHES}")]))


def rarity(near: DataFrame) -> DataFrame:
    """How often each shingle occurs in all texts: columns shingle and n. Copies of a text count as often as they occur."""

    def counted(batches):
        for batch in batches:
            n = Counter()
            for row, copies in zip(batch["stretches"].to_pylist(), batch["copies"].to_pylist(), strict=True):
                for part in row:
                    for size in range(1, SHINGLE + 1):
                        for shingle in shingles(part["words"], size):
                            n[shingle] += copies
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["shingle", "n"])

    return near.select("stretches", "copies").mapInArrow(counted, "shingle string, n long").groupBy("shingle").agg(F.sum("n").alias("n"))


def rarest_shingles(windows: dict[tuple[str, ...], set[str]], often: dict[str, int]) -> dict[str, list]:
    """By shingle, the windows it is the rarest one of, with its place there; windows lacking a shingle in all texts are left out."""
    index = defaultdict(list)
    for window, owners in windows.items():
        parts = shingles(window, min(SHINGLE, len(window)))
        n = [often.get(s, 0) for s in parts]
        if min(n):
            rarest = n.index(min(n))
            index[parts[rarest]].append((rarest, list(window), sorted(owners) or [None]))
    return dict(index)


def verified(near: DataFrame, index: Broadcast) -> DataFrame:
    """Column key of `near`, and `found`: the windows that stand in its stretches."""

    def looked_up(batches):
        for batch in batches:
            rows = [[found for part in row for found in occurrences(part, index.value)] for row in batch["stretches"].to_pylist()]
            kind = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32(), "item": pa.string()}))
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(rows, kind)], ["key", "found"])

    return near.select("key", "stretches").mapInArrow(looked_up, f"key string, found {FOUND}")


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All columns of `docs` but text, and n_words and `found`: where windows of benchmark items stand.

    `docs` has doc_id and text, `items` item_id and text. Words are compared without regard to case. An
    item of fewer than ten words is one window. `found` has the first word, the
    end and the item of each occurrence. Texts and items that are null or have no
    words match nothing; repeated items count once. One row comes back per row of
    `docs`; columns of its own named n_words or found are replaced.

    Items are looked up block by block. A block's result is stored before the next
    one is read, so driver and executors hold one block at a time, however many there
    are. A block has about BLOCK_BYTES of text, and more only if one item is longer.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text IS NOT NULL").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = -(-size // BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))

    # What stands in a text depends on nothing else, so copies in one part share a row of results.
    part = F.pmod(F.xxhash64("own_doc_id"), F.lit(PARTS)).cast("string")
    rows = docs.drop("n_words", "found").withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c != "text"}).withColumn("key", F.concat(F.md5("text"), part))
    counted, hits = None, []
    for number in range(n_blocks):
        windows = item_windows(items.where(block == number).toArrow())
        wanted = spark.sparkContext.broadcast(shingle_keys(windows))
        near = stretches(rows if counted is None else rows.select("key", "text"), wanted).checkpoint()
        if counted is None:
            counted = near.drop("stretches")
        near = near.where("size(stretches) > 0").groupBy("key").agg(F.first("stretches").alias("stretches"), F.count("*").alias("copies")).checkpoint()
        # Only shingles of the block occur here, so this is no larger than the block.
        often = {r.shingle: r.n for r in rarity(near).toLocalIterator()}
        index = spark.sparkContext.broadcast(rarest_shingles(windows, often))
        hits.append(verified(near, index).where("size(found) > 0").checkpoint())
        wanted.destroy()
        index.destroy()

    # At most one row for each block and key.
    found = reduce(DataFrame.unionByName, hits).groupBy("key").agg(F.flatten(F.collect_list("found")).alias("found"))
    result = counted.join(found, "key", "left").withColumn("found", F.coalesce("found", F.array().cast(FOUND)))
    return result.select(*[F.col(f"own_{c}").alias(c) for c in docs.columns if c not in ("text", "n_words", "found")], "n_words", "found")


def occurrences(part: dict, index: dict) -> list[dict]:
    """Windows that stand in a stretch, found by their rarest shingle."""
    text, out = part["words"], []
    for size in range(1, SHINGLE + 1):
        for i, shingle in enumerate(shingles(text, size)):
            for offset, window, owners in index.get(shingle, ()):
                start, end = i - offset, i - offset + len(window)
                if start >= 0 and end <= len(text) and text[start:end] == window:
                    out += [{"start": part["start"] + start, "end": part["start"] + end, "item": item} for item in owners]
    return out


def contamination(found: DataFrame) -> DataFrame:
    """Per document: words inside any window (n_hit), items found, a digest of their ids, and `contaminated`."""
    hit = "size(array_distinct(flatten(transform(found, f -> sequence(f.start, f.end - 1)))))"
    items = found.withColumn("items", F.expr("array_sort(array_distinct(filter(transform(found, f -> f.item), i -> i IS NOT NULL)))"))
    return items.select(
        "doc_id", "n_words", F.expr(hit).cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), F.expr("size(found) > 0").alias("contaminated"), "items",
    )


def without_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no window of any item, with all columns."""
    marked = docs.select("doc_id", F.xxhash64("text").alias("_text"), "text")
    hit = find_items(marked, items).where("size(found) > 0").select(F.col("doc_id").alias("_id"), F.col("_text").alias("_hit"))
    return docs.join(hit, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hit")), "left_anti")


def document_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages in every document, to keep tests out of the training data."""
    small_batches(spark)
    return contamination(find_items(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{base_dir}/benchmark.parquet")))

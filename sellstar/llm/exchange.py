"""Buckets of whole documents that ask other tasks about what they share.

Questions about a corpus, such as "does this passage also stand elsewhere?",
are cheap to ask but touch every word. Documents are dealt into buckets of a few
MB. Each bucket sorts its own repeats out, packs what is left into one array for
each of many shards, and gets the answers back in the same way. So a passage
that stands in a third of all documents costs one entry per bucket, and no row
is made per word.

Rows of a bucket are sorted in a fixed order. A row is known by its bucket and
place, so null and repeated ids need no special care.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKET_BYTES = 2 << 20
# Entries that one shard gathers from all buckets, on average.
SHARD_ENTRIES = 1_000_000


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a few MB at a time; Spark's default of 10,000 rows holds tens of MB of them, several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


class Buckets(NamedTuple):
    """`docs` has doc_id, text and bucket; `size` is the sum of the texts' bytes."""

    docs: DataFrame
    size: int

    def shards(self, entries: float) -> int:
        return max(12, int(entries // SHARD_ENTRIES) + 1)


def bucketed(docs: DataFrame, *more: str, bucket_bytes: int = BUCKET_BYTES) -> Buckets:
    """Deal documents into buckets by id and text. Only columns doc_id and text, and those named, are kept."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // bucket_bytes + 1)).cast("int")
    return Buckets(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *more, bucket.alias("bucket")), size)


def in_order(rows: pa.Table) -> pa.Table:
    """A bucket's documents by id (null last), then text."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()


def pack(numbers: np.ndarray) -> bytes:
    """An integer array as bytes, all first bytes before all second ones, which compress well when numbers are small."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def unpack(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack_rising(numbers: np.ndarray) -> bytes:
    """Rising numbers below 2**32, as their steps."""
    return pack(np.diff(numbers, prepend=0).astype(np.uint32))


def unpack_rising(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack(packed, np.uint32), dtype=np.int64)


def deal(keys: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray]:
    """An order that groups entries by shard and keeps it otherwise, and where each shard starts, with the end at last."""
    shard = ((keys >> np.uint64(40)) % np.uint64(shards)).astype(np.uint16 if shards < 1 << 16 else np.uint32)
    order = np.argsort(shard, kind="stable")
    return order, np.searchsorted(shard[order], np.arange(shards + 1))


def firsts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct key, in order of place, and a mark on every later place."""
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys), bool)
    ranked = keys[order]
    again[order[1:][ranked[1:] == ranked[:-1]]] = True
    return np.flatnonzero(~again), again


def table(schema: str, columns: list) -> pa.Table:
    """Columns as a table of a schema given as text."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.table({name: pa.array(values, kinds[kind]) for (name, kind), values in zip(fields, columns, strict=True)})

"""Quality scores of documents by logistic regression on hashed word n-grams.

Tokens are runs of letters and digits, and runs of other signs; a word that
repeats the one before it is read as a ditto mark, so that stuttering text looks
alike whatever it repeats. Single tokens and pairs are hashed into a fixed number
of weights. The weights are learned one document after another with
follow-the-regularised-leader updates, and a score is the sparse dot product of
a document's features with them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from sellstar.llm.exchange import small_batches
from sellstar.llm.text import ALPHANUMERIC, SPACED, flat, mix, slices, word_keys, words

WEIGHTS = 1 << 18
# Byte classes: 0 white space, 1 letters and digits, 2 other signs.
CLASSES = np.where(ALPHANUMERIC, 1, np.where(SPACED, 2, 0))
DITTO = np.uint64(0x5851F42D4C957F2D)


def features(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, weight number and value of each feature; a row's values have length 1."""
    data, texts = flat(batch["text"])
    found = [words(data, texts, CLASSES == kind) for kind in (1, 2)]
    start = np.concatenate([w.start for w in found])
    order = np.argsort(start, kind="stable")
    keys = np.concatenate([word_keys(w) for w in found])[order]
    row = np.searchsorted(texts, start[order], "right") - 1
    same = np.r_[False, row[1:] == row[:-1]] if len(row) else np.zeros(0, bool)
    ditto = same & (keys == np.r_[keys[:1], keys[:-1]])
    keys[ditto] = DITTO
    pairs = mix(keys[:-1] * np.uint64(3) + keys[1:])[same[1:]]
    place = np.concatenate([row, row[1:][same[1:]]]) * WEIGHTS + (np.concatenate([keys, pairs]) % np.uint64(WEIGHTS)).astype(np.int64)
    place, n = np.unique(place, return_counts=True)
    row, value = place // WEIGHTS, np.log1p(n)
    length = np.sqrt(np.bincount(row, value * value, batch.num_rows))
    return row, place % WEIGHTS, value / length[row]


def fit(examples: list[tuple[np.ndarray, np.ndarray, int]], epochs: int, alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Follow the regularised leader over (weight numbers, values, label); the last weight is the bias."""
    z, n = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)

    def leader(at):
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for at, value, label in examples:
            at, value = np.append(at, WEIGHTS), np.append(value, 1.0)
            w = leader(at)
            g = (1 / (1 + np.exp(-np.clip(w @ value, -35, 35))) - label) * value
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return leader(np.arange(WEIGHTS + 1))


def learn(docs: DataFrame, labels: DataFrame, sample: int = 10_000, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.05, l2: float = 0.1) -> np.ndarray:
    """Weights learned from `labels` (doc_id, label 0 or 1) and the texts of `docs`.

    About `sample` labelled ids are taken by their hash when there are more; this
    bounds the single task that learns. Null ids or labels are left out, and an id
    with several labels counts with the least. Without labels all weights are 0.
    """
    labels = labels.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.min("label").alias("label"))
    share = min(1.0, sample / max(1, labels.count()))
    taken = labels.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 30)) < int(share * (1 << 30)))

    def sparse(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            row, at, value = features(batch)
            ends = np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (at.astype(np.int32), value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["label"].cast(pa.int32()), *lists], ["doc_id", "label", "at", "value"])

    def train(batches):
        rows = []
        for batch in batches:
            for i in range(batch.num_rows):
                rows.append((batch["doc_id"][i].as_py(), batch["at"][i].values.to_numpy(), batch["value"][i].values.to_numpy(), batch["label"][i].as_py()))
        # Ids in a mixed but fixed order, so that every run learns the same.
        rows.sort(key=lambda r: (r[0] * 0x9E3779B97F4A7C15 % 2**64, len(r[1]), r[1].tobytes()))
        weights = fit([r[1:] for r in rows], epochs, alpha, beta, l1, l2).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(taken), "doc_id")
    rows = texts.mapInArrow(sparse, "doc_id long, label int, at array<int>, value array<float>").repartition(1).mapInArrow(train, "weights binary").collect()
    return np.frombuffer(rows[0].weights, np.float32) if rows else np.zeros(WEIGHTS + 1, np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """All columns of `docs` and `score`, from 0 to 1; null and empty texts get the bias alone."""

    def scored(batches):
        for batch in (part for whole in batches for part in slices(whole)):
            row, at, value = features(batch)
            total = np.bincount(row, weights[at] * value, batch.num_rows) + weights[WEIGHTS]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-total)))], [*batch.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(scored, StructType([*docs.schema, StructField("score", DoubleType())]))


def held_out() -> Column:
    """One third of the documents, chosen by id, never takes part in learning."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def quality_weights(spark: SparkSession, base_dir: str) -> np.ndarray:
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~held_out()).select("doc_id", F.col("quality").alias("label"))
    return learn(spark.read.parquet(f"{base_dir}/documents.parquet"), labels)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: held_out, score (higher: more likely good) and predicted (1: good)."""
    small_batches(spark)
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    scored = score(docs, quality_weights(spark, base_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

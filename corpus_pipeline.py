"""Prepare a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept. The first four return
the columns of the documents table; the last adds the piece ids of each text. Extra
columns of any name are passed on. Null and empty texts are judged like texts without
words: the classifier gives them its bias, and the later stages leave them alone. Of
repeated rows one stays. Empty tables give empty results.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.llm import decontaminate, near_duplicates, pieces, quality, repeated_passages
from sellstar.llm.exchange import small_batches
from sellstar.session import shared_dir


# Columns that stages use or bring up to date; all others are only passed on.
KNOWN = ("doc_id", "text", "n_chars")


def set_apart(docs: DataFrame, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `work` while columns it doesn't know have names that no operator uses, then give their names back."""
    names = {c: f"passed_on_{i}" for i, c in enumerate(docs.columns) if c not in KNOWN}
    return work(docs.withColumnsRenamed(names)).withColumnsRenamed({hidden: c for c, hidden in names.items()})


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labelled ones, takes for good."""
    small_batches(spark)
    weights = quality.quality_weights(spark, base_dir)
    return set_apart(docs, lambda d: quality.score(d, weights).where("score >= 0.5").drop("score"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group whose word shingles are largely the same."""
    small_batches(spark)
    return set_apart(docs, near_duplicates.one_of_each)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without passages of 20 words or more that stood earlier in the corpus."""
    small_batches(spark)
    return set_apart(docs, repeated_passages.without_repeats)


def remove_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    small_batches(spark)
    items = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return set_apart(docs, lambda d: decontaminate.without_items(d, items))


def encode_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with the ids of their pieces and their number; `text` is decoded from the ids, so a null text becomes empty.

    The new columns are `ids` and `n_tokens`, with underscores added while the documents have such a column.
    """
    small_batches(spark)
    ids, n_tokens = "ids", "n_tokens"
    while {ids, n_tokens} & set(docs.columns):
        ids, n_tokens = f"{ids}_", f"{n_tokens}_"

    def coded(texts: DataFrame) -> DataFrame:
        spelled = pieces.decode(pieces.encode(texts, pieces.model_path()), pieces.model_path())
        return spelled.withColumn(n_tokens, F.size("ids").cast("long")).withColumnRenamed("ids", ids)

    return set_apart(docs, coded).select(*docs.columns, ids, n_tokens)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_texts),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored in the shared folder."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

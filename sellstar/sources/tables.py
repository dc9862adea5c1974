"""Stored tables: write once, read back, replace on re-run."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path``, replacing any earlier version.

    Returns the stored table read back, so later steps start from the written
    files instead of recomputing the lineage (and survive lost executors).
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)

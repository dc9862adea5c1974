"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Time texts carry no zone; they are parsed as UTC wall clock so that a
# parsed timestamp prints as the text it came from.
SESSION_TIME_ZONE = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (wall-clock texts have no zone)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != SESSION_TIME_ZONE:
        spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on a cluster
    with ``total_cores`` task slots.

    Shuffles start with enough partitions for about ``target_partition_bytes``
    each (at least two waves of tasks) and AQE coalesces small ones and splits
    skewed ones at run time; scans split files into pieces of the same size.
    Apply with ``spark.conf.set(k, v)`` before running the jobs.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.session.timeZone": SESSION_TIME_ZONE,
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables, stream checkpoints and exports go below it, so every
    executor can read what another wrote and a lost executor loses nothing.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach (for example an object-store prefix)"
        )
    return path.rstrip("/")


def output_dir(spark: SparkSession, source_dir: str, *parts: str) -> str:
    """A folder below the shared folder, specific to one source folder.

    Jobs over different inputs never overwrite each other's tables.
    """
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "sellstar", tag, *parts])

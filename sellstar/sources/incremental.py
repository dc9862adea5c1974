"""Incremental loading of new extract files with Structured Streaming.

The file source keeps a log of the files it has taken in the checkpoint, so
each run reads only files it has not seen; the file sink commits each batch
atomically in its own log, so a run stopped part-way resumes without losing
or repeating a file. ``availableNow`` processes what is there and stops,
which turns the stream into a restartable batch load.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sellstar.sources.csv_io import LOADED_AT_FORMAT

# The file source skips files a week older than the newest unless told otherwise.
ANY_AGE = "36500d"


def load_new_files(
    spark: SparkSession,
    source_dir: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Append every CSV file under ``source_dir`` not loaded before to the
    Parquet table at ``target_dir``; return the whole loaded table.

    Files count whatever their date, and a malformed row stops the load. Set
    ``multi_line`` for extracts whose texts have line breaks, such as reviews;
    each of their files is then read by one task, while others are split."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", LOADED_AT_FORMAT)
        .option("recursiveFileLookup", True)
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("maxFileAge", ANY_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (
        reader.csv(source_dir)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(target_dir)
    )
    query.awaitTermination()
    return spark.read.schema(schema).parquet(target_dir)


def _state_number(spark: SparkSession, table_path: str, log_path: str) -> int:
    """Number of the stream state that fits the table's files, which are added to the log.

    It rises when a file logged for the present state is gone or has changed.
    """
    file = ["file_path", "file_modification_time"]
    files = spark.read.parquet(table_path).select(*[f"_metadata.{c}" for c in file]).distinct()
    try:
        log = spark.read.parquet(log_path)
        state = log.agg(F.max("state")).first()[0]
        logged = log.where(F.col("state") == state)
        if logged.join(files, file, "left_anti").head(1):
            state += 1
        else:
            files = files.join(logged, file, "left_anti")
    except AnalysisException:
        state = 0
    if files.head(1):
        files.withColumn("state", F.lit(state)).write.mode("append").parquet(log_path)
    return state


def run_for_table(spark: SparkSession, table_path: str, root: str, run: Callable[[str], DataFrame]) -> DataFrame:
    """Run a stream over a Parquet table with its state and target in a folder below ``root``.

    The stream resumes while files are only added. When the table was replaced,
    it starts anew in a folder of its own, so that no row counts twice or is
    missed. ``run`` takes the folder and returns the result.
    """
    state = _state_number(spark, table_path, f"{root}/files")
    while True:
        result = run(f"{root}/{state}")
        after = _state_number(spark, table_path, f"{root}/files")
        if after == state:
            return result
        state = after

"""Keep a current-orders table from a stream of order versions.

Each micro-batch is staged like the orders view and reduced to the latest
landed version per order id; that reduced batch is written as one slice of
the target, named by the batch id. A replayed batch (after a failure or a
restart) overwrites its own slice, so nothing is merged twice. The current
table keeps, per order id, the row with the greatest ``_loaded_at`` across
all slices, so an older version arriving after a newer one never wins.

Writes are proportional to each batch, not to the table; the read side
reduces the slices with one aggregation on ``order_id`` (partial aggregation
absorbs an order with many versions). ``compact`` folds everything landed so
far into a snapshot tagged with the last batch it covers; reads then take the
newest snapshot plus only the later slices (pruned by the ``batch``
partition), so read cost stops growing with history. Nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from sellstar.sources.incremental import ANY_AGE
from sellstar.sources.raw import stream_path
from sellstar.operators.staging import parse_orders

CURRENT_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_purchase_date",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
    "_loaded_at",
]


CURRENT_SCHEMA = (
    "order_id string, customer_id string, order_status string, "
    "order_purchase_timestamp timestamp, order_purchase_date date, order_approved_at timestamp, "
    "order_delivered_carrier_date timestamp, order_delivered_customer_date timestamp, "
    "order_estimated_delivery_date timestamp, _loaded_at timestamp"
)


def latest_per_order(rows: DataFrame) -> DataFrame:
    """One row per order id: the version with the greatest ``_loaded_at``."""
    others = [c for c in CURRENT_COLUMNS if c != "order_id"]
    return (
        rows.groupBy("order_id")
        .agg(F.max_by(F.struct(*others), F.col("_loaded_at")).alias("v"))
        .select("order_id", *[F.col(f"v.{c}").alias(c) for c in others])
    )


def _slices(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/slices"


def upsert_stream(
    spark: SparkSession,
    source: DataFrame,
    target_dir: str,
    checkpoint_dir: str,
) -> None:
    """Run the stream ``source`` (raw order rows) to completion into the target."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        staged = parse_orders(batch, keep_loaded_at=True)
        latest_per_order(staged).write.mode("overwrite").parquet(
            f"{_slices(target_dir)}/batch={batch_id}"
        )

    query = (
        source.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _snapshots(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/snapshots"


def _snapshot_log(target_dir: str) -> str:
    return f"{target_dir.rstrip('/')}/snapshot_log"


def _latest_snapshot(spark: SparkSession, target_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot in the log; one whose write was cut short is not in it."""
    try:
        upto = spark.read.schema("upto long").parquet(_snapshot_log(target_dir)).agg(F.max("upto")).first()[0]
    except AnalysisException:
        upto = None
    if upto is None:
        return None, -1
    return spark.read.parquet(f"{_snapshots(target_dir)}/upto={upto}"), upto


def current_orders(spark: SparkSession, target_dir: str) -> DataFrame:
    """The current table: latest version per order id, from the newest
    snapshot and the slices landed after it."""
    snapshot, upto = _latest_snapshot(spark, target_dir)
    try:
        slices = spark.read.parquet(_slices(target_dir))
    except AnalysisException:
        # nothing has landed yet: an empty table with the current-orders columns
        return spark.createDataFrame([], CURRENT_SCHEMA)
    rows = slices.where(F.col("batch") > upto).drop("batch").select(*CURRENT_COLUMNS)
    if snapshot is not None:
        rows = snapshot.select(*CURRENT_COLUMNS).unionByName(rows)
    return latest_per_order(rows)


def compact(spark: SparkSession, target_dir: str) -> int:
    """Write a snapshot of the current table covering every slice landed so
    far; return the last batch id it covers. With no slice after the newest
    snapshot there is nothing to fold and nothing is written (the new
    snapshot's folder therefore never equals the one being read)."""
    upto = spark.read.parquet(_slices(target_dir)).agg(F.max("batch")).first()[0]
    _, covered = _latest_snapshot(spark, target_dir)
    if upto is None or upto <= covered:
        return covered
    current = current_orders(spark, target_dir)
    current.write.mode("overwrite").parquet(f"{_snapshots(target_dir)}/upto={upto}")
    spark.createDataFrame([(upto,)], "upto long").coalesce(1).write.mode("append").parquet(_snapshot_log(target_dir))
    return upto


def upsert_orders(
    spark: SparkSession, raw_orders_path: str, schema: StructType, target_dir: str,
    checkpoint_dir: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream raw order files (Parquet) at ``raw_orders_path`` into the target
    and return the current table."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    upsert_stream(spark, reader.parquet(stream_path(raw_orders_path)), target_dir, checkpoint_dir)
    return current_orders(spark, target_dir)

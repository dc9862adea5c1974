"""Streaming running totals of item revenue per shipping month.

No watermark: late item lines are counted in their own month, never dropped.
The aggregation state holds one row per shipping month, so it is bounded by
the calendar span, not by the stream's volume. The checkpoint keeps both the
source offsets and the state, so a restart neither loses nor double-counts.
Each trigger writes the complete (small) result table with overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from sellstar.sources.incremental import ANY_AGE
from sellstar.functions.money import MONEY_TOTAL
from sellstar.sources.raw import stream_path
from sellstar.operators.staging import parse_order_items

LATE_AFTER = "INTERVAL 7 DAYS"


def monthly_revenue(items: DataFrame) -> DataFrame:
    """Lines, revenue and late lines per shipping month (batch or stream)."""
    staged = parse_order_items(items, keep_loaded_at=True)
    late = F.col("_loaded_at") > F.col("shipping_limit_date") + F.expr(LATE_AFTER)
    return staged.groupBy(F.date_format("shipping_limit_date", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("item_lines"),
        F.sum("total_item_value").cast(MONEY_TOTAL).alias("revenue"),
        F.count_if(late).alias("late_lines"),
    )


def run_monthly_revenue(
    spark: SparkSession,
    items_path: str,
    schema: StructType,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Consume the item files at ``items_path`` and return the running totals."""
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = monthly_revenue(reader.parquet(stream_path(items_path)))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)

    query = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(target_dir).orderBy("month")
    except AnalysisException:
        # no item line has arrived yet
        return spark.createDataFrame(
            [], "month string, item_lines bigint, revenue decimal(28,2), late_lines bigint"
        )

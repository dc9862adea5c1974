"""Jobs that write: analysis exports and the streaming loads.

Outputs, stream checkpoints and stream targets live below the shared folder
(``spark.checkpoint.dir``) in a folder specific to the source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.operators import analytics
from sellstar.plans.models import Models
from sellstar.session import ensure_utc, output_dir
from sellstar.sources.csv_io import read_csv, write_csv
from sellstar.sources.incremental import run_for_table
from sellstar.sources.raw import RAW_SCHEMAS, table_path
from sellstar.streaming.monthly_revenue import run_monthly_revenue
from sellstar.streaming.order_upsert import compact, current_orders, upsert_orders


def export_outputs(models: Models, out_dir: str) -> DataFrame:
    """Write monthly sales, the top 15 categories by revenue and customer RFM
    scores as CSV folders below ``out_dir``; return rows written per file.

    The two small reports are written as single files; the customer file is
    written in parallel parts because it grows with the number of people.
    """
    spark = models.spark
    # Joined once and stored in the shared folder for all three files.
    facts = models.fact_orders.checkpoint()
    monthly = analytics.monthly_sales(facts, models.dim_date)
    top = (
        analytics.category_performance(facts, models.dim_products, top_n=None)
        .where(F.col("revenue_rank") <= 15)
        .orderBy("revenue_rank", "category_name")
    )
    rfm = analytics.rfm_segments(analytics.rfm_metrics(facts, models.dim_customers))
    exports = [("monthly_sales", monthly, True), ("top_categories", top, True), ("customer_rfm", rfm, False)]
    counts = []
    for name, df, single in exports:
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path, single_file=single)
        written = read_csv(spark, path)
        counts.append(
            written.agg(F.count("*").alias("rows")).select(F.lit(name).alias("file_name"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_analysis_outputs(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    return export_outputs(Models(spark, base_dir), output_dir(spark, base_dir, "exports"))


def stream_order_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw order versions into the current-orders table, and compact it."""
    ensure_utc(spark)
    path, schema = table_path(base_dir, "raw_orders"), RAW_SCHEMAS["raw_orders"]

    def run(folder: str) -> DataFrame:
        upsert_orders(spark, path, schema, f"{folder}/target", f"{folder}/checkpoint")
        compact(spark, f"{folder}/target")
        return current_orders(spark, f"{folder}/target")

    return run_for_table(spark, path, output_dir(spark, base_dir, "streams", "order_upsert"), run)


def stream_monthly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the raw item lines into running totals per shipping month."""
    ensure_utc(spark)
    path, schema = table_path(base_dir, "raw_order_items"), RAW_SCHEMAS["raw_order_items"]

    def run(folder: str) -> DataFrame:
        return run_monthly_revenue(spark, path, schema, f"{folder}/target", f"{folder}/checkpoint")

    return run_for_table(spark, path, output_dir(spark, base_dir, "streams", "monthly_revenue"), run)

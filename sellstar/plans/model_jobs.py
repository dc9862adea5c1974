"""Jobs that build the cleaned and dimensional models from a raw folder.

Each job takes ``(spark, base_dir)``, where ``base_dir`` holds one Parquet
table per raw extract, and returns a DataFrame. Staging jobs are lazy views;
mart jobs store their table below the shared folder (``spark.checkpoint.dir``)
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from sellstar.plans.models import MART_MODELS, STAGING_MODELS, Models
from sellstar.session import ensure_utc, output_dir
from sellstar.sources.tables import store_table


def models(spark: SparkSession, base_dir: str) -> Models:
    ensure_utc(spark)
    return Models(spark, base_dir)


def stg_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_customers


def stg_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_orders


def stg_order_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_order_items


def stg_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_payments


def stg_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_products


def stg_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_reviews


def stg_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return models(spark, base_dir).stg_sellers


def mart_path(spark: SparkSession, base_dir: str, name: str) -> str:
    return output_dir(spark, base_dir, "marts", name)


def _stored_mart(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    m = models(spark, base_dir)
    if name == "dim_date":
        m.check_calendar()
    return store_table(m.model(name), mart_path(spark, base_dir, name))


def dim_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_mart(spark, base_dir, "dim_customers")


def dim_products(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_mart(spark, base_dir, "dim_products")


def dim_sellers(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_mart(spark, base_dir, "dim_sellers")


def dim_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored calendar 2016-2018; fails before writing if orders fall outside it."""
    return _stored_mart(spark, base_dir, "dim_date")


def fact_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stored_mart(spark, base_dir, "fact_orders")


BUILD_REPORT_SCHEMA = StructType(
    [
        StructField("model", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("row_count", LongType(), True),
    ]
)


def build_star_schema_models(spark: SparkSession, base_dir: str) -> tuple[Models, dict[str, DataFrame]]:
    """Store the five marts (dimensions first, then the fact) and return them.

    Staging models stay lazy views. Each mart is written once with overwrite,
    so a re-run replaces it instead of appending.
    """
    m = models(spark, base_dir)
    m.check_calendar()
    stored: dict[str, DataFrame] = {}
    for name in MART_MODELS:
        stored[name] = store_table(m.model(name), mart_path(spark, base_dir, name))
    return m, stored


def build_star_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build every model and report its kind and row count; staging models become temporary views.

    Row counts of all twelve models come from one job: each model contributes
    a one-row count aggregate and the rows are unioned.
    """
    m, stored = build_star_schema_models(spark, base_dir)
    m.register_views()
    counts = []
    for name in STAGING_MODELS:
        counts.append(
            m.model(name).agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("model"), F.lit("view").alias("kind"), "row_count"
            )
        )
    for name in MART_MODELS:
        counts.append(
            stored[name].agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("model"), F.lit("table").alias("kind"), "row_count"
            )
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out

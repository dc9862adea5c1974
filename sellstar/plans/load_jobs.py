"""Jobs that follow the raw tables as they land, load by load."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.operators import load_profiles, quality, quarantine
from sellstar.plans.model_jobs import models
from sellstar.plans.models import CALENDAR_FIRST, CALENDAR_LAST, Models
from sellstar.session import ensure_utc, output_dir
from sellstar.sources import fact_store, published_fact
from sellstar.sources.raw import read_landed

SOURCES = {
    "stg_customers": "raw_customers",
    "stg_orders": "raw_orders",
    "stg_order_items": "raw_order_items",
    "stg_payments": "raw_order_payments",
    "stg_products": "raw_products",
    "stg_reviews": "raw_order_reviews",
    "stg_sellers": "raw_sellers",
}
# The sales fact is published as of this time first, then with all that landed since.
FIRST_PUBLISHED = "2018-01-01"
SCHEMA_DIFF = (
    "model string, source string, model_columns int, source_columns int, counts_equal boolean, "
    "dropped array<string>, added array<string>, retyped array<string>"
)


def incremental_fact_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the stored sales fact up to date and report how often each purchase month was refreshed."""
    raw, folder = models(spark, base_dir).raw, output_dir(spark, base_dir, "fact_store")
    fact_store.refresh(raw["raw_orders"], raw["raw_order_items"], folder)
    return fact_store.refreshes_by_month(fact_store.stored_fact(spark, folder))


def quarantine_rejected_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the raw rows that staging drops, with the reason, and count them per rule."""
    raw = models(spark, base_dir).raw
    return quarantine.quarantine_all({t: raw[t] for t in quarantine.FILLED}, output_dir(spark, base_dir, "quarantine"))


def staging_schema_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that each staging view adds, leaves out or retypes, against those its raw table really has."""
    ensure_utc(spark)
    landed = {t: read_landed(spark, base_dir, t) for t in SOURCES.values()}
    views = Models(spark, base_dir, raw_tables=landed)
    diffs = [{"model": m, "source": t} | quality.schema_diff(views.model(m), landed[t]) for m, t in SOURCES.items()]
    return spark.createDataFrame(diffs, SCHEMA_DIFF)


def item_profiles_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The profile of all item lines after each monthly load; only new loads are read in full."""
    items, folder = models(spark, base_dir).raw["raw_order_items"], output_dir(spark, base_dir, "item_profiles")
    load_profiles.profile_new_loads(items, ["order_id", "product_id", "seller_id", "price", "freight_value"], folder)
    return load_profiles.running_profiles(load_profiles.stored_profiles(spark, folder))


def publish_checked_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the sales fact twice, as of the start of 2018 and as of now, and report each month.

    Months that fail their checks keep what was published before. Each call publishes
    into a new folder, so the report never depends on earlier calls.
    """
    m, folder = models(spark, base_dir), output_dir(spark, base_dir, "published_fact", uuid.uuid4().hex)
    days = [day.strftime("%Y%m%d") for day in (CALENDAR_FIRST, CALENDAR_LAST)]
    dimensions = {"customer_key": m.dim_customers, "product_key": m.dim_products, "seller_key": m.dim_sellers}
    landed = F.col("_loaded_at") < F.lit(FIRST_PUBLISHED).cast("timestamp")
    before = Models(spark, None, raw_tables={t: m.raw[t].where(landed) for t in ("raw_orders", "raw_order_items")})
    for facts in (before.fact_orders, m.fact_orders):
        run = published_fact.publish(published_fact.with_failed_checks(facts, dimensions, *days), folder)
    return published_fact.published_months(run, published_fact.published(spark, folder))

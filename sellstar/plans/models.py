"""The model graph: staging views over raw tables, marts over staging.

``Models`` wires the operators together lazily. Each attribute is a
DataFrame whose plan reaches back to the raw Parquet scans, so Catalyst
prunes columns and pushes filters all the way to the files.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sellstar.operators import marts, staging
from sellstar.sources.raw import RawTables

# Calendar bounds of the date dimension: every day of 2016 to 2018.
CALENDAR_FIRST = dt.date(2016, 1, 1)
CALENDAR_LAST = dt.date(2018, 12, 31)

STAGING_MODELS = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_products",
    "stg_reviews",
    "stg_sellers",
)
MART_MODELS = ("dim_customers", "dim_products", "dim_sellers", "dim_date", "fact_orders")


class Models:
    """Staging and mart models of one raw landing folder."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None,
        calendar_first: dt.date = CALENDAR_FIRST,
        calendar_last: dt.date = CALENDAR_LAST,
        marts_dir: str | None = None,
        raw_tables: dict[str, DataFrame] | None = None,
    ):
        """``marts_dir``, when given, holds stored marts (one Parquet folder
        per mart, as written by the star-schema build); marts are then read
        from there instead of being recomputed from the raw tables.
        ``raw_tables`` supplies raw tables as DataFrames (e.g. from a
        catalog) in place of files in ``base_dir``."""
        self.spark = spark
        self.base_dir = base_dir
        self.marts_dir = marts_dir
        self.raw = RawTables(spark, base_dir, raw_tables)
        self.calendar_first = calendar_first
        self.calendar_last = calendar_last

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["raw_customers"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["raw_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["raw_order_items"])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["raw_order_payments"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["raw_products"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw["raw_order_reviews"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["raw_sellers"])

    @cached_property
    def dim_customers(self) -> DataFrame:
        if self.marts_dir:
            return self.spark.read.parquet(f"{self.marts_dir.rstrip('/')}/dim_customers")
        return marts.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        if self.marts_dir:
            return self.spark.read.parquet(f"{self.marts_dir.rstrip('/')}/dim_products")
        return marts.dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        if self.marts_dir:
            return self.spark.read.parquet(f"{self.marts_dir.rstrip('/')}/dim_sellers")
        return marts.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_date(self) -> DataFrame:
        if self.marts_dir:
            return self.spark.read.parquet(f"{self.marts_dir.rstrip('/')}/dim_date")
        return marts.dim_date(self.spark, self.calendar_first, self.calendar_last)

    @cached_property
    def fact_orders(self) -> DataFrame:
        if self.marts_dir:
            return self.spark.read.parquet(f"{self.marts_dir.rstrip('/')}/fact_orders")
        return marts.fact_orders(self.stg_order_items, self.stg_orders)

    def check_calendar(self) -> None:
        """Fail when a purchase date falls outside the date dimension."""
        marts.check_calendar_covers(
            self.raw["raw_orders"], self.calendar_first, self.calendar_last
        )

    def model(self, name: str) -> DataFrame:
        return getattr(self, name)

    def register_views(self) -> list[str]:
        """Expose the staging models as temporary views for SQL users; they
        stay lazy and are never stored."""
        for name in STAGING_MODELS:
            self.model(name).createOrReplaceTempView(name)
        return list(STAGING_MODELS)

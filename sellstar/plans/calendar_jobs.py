"""Calendar jobs whose spans come from the purchase dates of the raw orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.operators import calendars
from sellstar.plans.models import Models
from sellstar.session import ensure_utc
from sellstar.sources.raw import read_raw

# Fixed as-of dates that replace the wall clock, so results are repeatable.
RELATIVE_AS_OF = dt.date(2018, 10, 18)
# Zone of the marketplace's local purchase times.
SOURCE_TIME_ZONE = "America/Sao_Paulo"
# Fiscal calendar: the year closes in January; weeks run Sunday to Saturday.
FISCAL_YEAR_END_MONTH = 1
FISCAL_WEEK_START_DAY = 1
FISCAL_SHIFT_YEAR = 1


def _purchase_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    orders = read_raw(spark, base_dir, "raw_orders")
    return orders.select(
        F.to_date(F.col("order_purchase_timestamp").cast("timestamp")).alias("d")
    ).where(F.col("d").isNotNull())


def generate_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """1..n where n is the highest item number of the raw item lines."""
    items = read_raw(spark, base_dir, "raw_order_items")
    n = items.agg(F.max("order_item_id").alias("n")).first()["n"]
    return calendars.generate_series(spark, n)


def date_spine(spark: SparkSession, base_dir: str, datepart: str = "day") -> DataFrame:
    """Days from the first purchase date up to, not including, the last."""
    bounds = _purchase_dates(spark, base_dir).agg(F.min("d").alias("s"), F.max("d").alias("e"))
    return calendars.spine_from_bounds(bounds, "s", "e", datepart)


def base_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Midnights of the 30 days before the last purchase date, through it."""
    as_of = _purchase_dates(spark, base_dir).agg(F.max("d").alias("as_of"))
    return calendars.base_dates(as_of, "as_of", 30, "day")


def _year_days(spark: SparkSession, base_dir: str, years_before: int, years_after: int) -> DataFrame:
    years = _purchase_dates(spark, base_dir).agg(
        F.min(F.year("d")).alias("lo"), F.max(F.year("d")).alias("hi")
    )
    bounds = years.select(
        F.make_date(F.col("lo") - years_before, F.lit(1), F.lit(1)).alias("s"),
        F.make_date(F.col("hi") + years_after + 1, F.lit(1), F.lit(1)).alias("e"),
    )
    return calendars.spine_from_bounds(bounds, "s", "e", "day")


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 36-column date dimension over the purchase years."""
    return calendars.date_dimension(_year_days(spark, base_dir, 0, 0))


def fiscal_year_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fiscal years (closing in January) from a year before the first purchase
    to a year after the last."""
    days = _year_days(spark, base_dir, 1, 1)
    return calendars.fiscal_year_dates(
        days,
        year_end_month=FISCAL_YEAR_END_MONTH,
        week_start_day=FISCAL_WEEK_START_DAY,
        shift_year=FISCAL_SHIFT_YEAR,
    )


def fiscal_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendars.fiscal_periods(fiscal_year_dates(spark, base_dir))


def calendar_attributes(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    orders = Models(spark, base_dir).stg_orders.select("order_id", "order_purchase_date")
    return calendars.with_calendar_attributes(orders, "order_purchase_date")


def relative_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    orders = Models(spark, base_dir).stg_orders.select("order_id", "order_purchase_date")
    return calendars.with_relative_periods(orders, "order_purchase_date", RELATIVE_AS_OF)


def normalize_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_utc(spark)
    orders = Models(spark, base_dir).stg_orders.select(
        "order_id", F.col("order_purchase_timestamp").alias("purchase_local")
    )
    return calendars.normalize_event_time(orders, "purchase_local", SOURCE_TIME_ZONE)

"""Star schema: four dimensions and the item-level sales fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions.dates import date_key
from sellstar.functions.money import MONEY


def dim_customers(stg_customers: DataFrame) -> DataFrame:
    """Keyed by the per-order customer id; the zip is dropped, nothing is deduplicated."""
    return stg_customers.select(
        F.col("customer_id").alias("customer_key"),
        "customer_unique_id",
        "customer_city",
        "customer_state",
    )


def dim_products(stg_products: DataFrame) -> DataFrame:
    """Product key, untranslated category label and weight."""
    return stg_products.select(
        F.col("product_id").alias("product_key"),
        F.col("product_category_name").alias("category_name"),
        F.col("product_weight_g").alias("weight_g"),
    )


def dim_sellers(stg_sellers: DataFrame) -> DataFrame:
    return stg_sellers.select(
        F.col("seller_id").alias("seller_key"),
        "seller_city",
        "seller_state",
        "seller_zip_code_prefix",
    )


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def calendar_days(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last``, both included, as ``full_date``.

    The row count is fixed by the bounds (days in the span), never by data.
    """
    a, b = _as_date(first), _as_date(last)
    if b < a:
        raise ValueError(f"calendar end {b} is before its start {a}")
    n = (b - a).days + 1
    return spark.range(n, numPartitions=max(1, min(n // 4096, 64))).select(
        F.date_add(F.lit(a), F.col("id").cast("int")).alias("full_date")
    )


def dim_date(spark: SparkSession, first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Calendar dimension, both bounds included; Sunday is day 1."""
    d = F.col("full_date")
    return calendar_days(spark, first, last).select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("bigint").alias("year"),
        F.month(d).cast("bigint").alias("month"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.dayofweek(d).cast("bigint").alias("day_of_week"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def purchase_date_bounds(raw_orders: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest purchase date of the raw orders (one aggregate row)."""
    d = F.to_date(F.col("order_purchase_timestamp").cast("timestamp"))
    row = raw_orders.agg(F.min(d).alias("lo"), F.max(d).alias("hi")).first()
    return row["lo"], row["hi"]


def check_calendar_covers(raw_orders: DataFrame, first: str | dt.date, last: str | dt.date) -> None:
    """Fail when a purchase date lies outside the calendar's days."""
    lo, hi = purchase_date_bounds(raw_orders)
    a, b = _as_date(first), _as_date(last)
    if lo is not None and (lo < a or hi > b):
        raise ValueError(
            f"purchase dates {lo}..{hi} fall outside the calendar {a}..{b}"
        )


def fact_orders(stg_order_items: DataFrame, stg_orders: DataFrame, *more: str) -> DataFrame:
    """One row per (item, matching order version); orphan items drop out.

    Columns of either input that are named in ``more`` are added at the end.

    An inner equi-join on the exact order id: sort-merge on ``order_id`` at
    scale, with AQE free to switch to a broadcast when one side turns out
    small. No status filter.
    """
    items = stg_order_items.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        *[c for c in more if c in stg_order_items.columns],
    )
    orders = stg_orders.select(
        F.col("order_id").alias("o_order_id"), "customer_id", "order_purchase_date",
        *[c for c in more if c in stg_orders.columns],
    )
    total = (F.col("price") + F.col("freight_value")).cast(MONEY)
    return items.join(orders, items["order_id"] == orders["o_order_id"], "inner").select(
        F.concat(F.col("order_id"), F.lit("-"), F.col("order_item_id").cast("string")).alias(
            "order_item_sk"
        ),
        F.col("order_id").alias("order_key"),
        F.col("product_id").alias("product_key"),
        F.col("seller_id").alias("seller_key"),
        F.col("customer_id").alias("customer_key"),
        date_key("order_purchase_date").alias("date_key"),
        "price",
        "freight_value",
        total.alias("total_sale_amount"),
        F.round(F.try_divide(F.col("freight_value"), total), 6)
        .cast("decimal(38,6)")
        .alias("freight_percentage"),
        *more,
    )

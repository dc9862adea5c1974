"""Reconciliations between models, and lateness of landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL, count_ratio, money_sum


def revenue_reconciliation(
    fact_orders: DataFrame,
    monthly: DataFrame,
    category_totals: DataFrame,
    dim_products: DataFrame,
    segment_summary: DataFrame,
) -> DataFrame:
    """Fact revenue against the monthly, category and segment analyses.

    ``category_totals`` covers every category without a top-n cut; facts whose
    product is missing or has no category are added back, so that the
    category difference is zero by construction when nothing is lost.
    """
    fact_total = fact_orders.agg(money_sum("total_sale_amount").alias("fact_total"))
    named = dim_products.where(F.col("category_name").isNotNull()).select("product_key")
    per_product = fact_orders.groupBy("product_key").agg(F.sum("total_sale_amount").alias("total_sale_amount"))
    uncategorised = per_product.join(named, "product_key", "left_anti").agg(
        F.sum("total_sale_amount").alias("x")
    )
    monthly_total = monthly.agg(F.sum("revenue").alias("other_total")).select(
        F.lit("monthly").alias("measure"), "other_total"
    )
    category_total = (
        category_totals.agg(F.sum("revenue").alias("c"))
        .crossJoin(uncategorised)
        .select(
            F.lit("category").alias("measure"),
            (F.coalesce("c", F.lit(0)) + F.coalesce("x", F.lit(0))).alias("other_total"),
        )
    )
    segment_total = segment_summary.agg(F.sum("revenue").alias("other_total")).select(
        F.lit("segment").alias("measure"), "other_total"
    )
    others = monthly_total.unionByName(category_total).unionByName(segment_total)
    return others.crossJoin(fact_total).select(
        "measure",
        F.col("fact_total").cast(MONEY_TOTAL).alias("fact_total"),
        F.col("other_total").cast(MONEY_TOTAL).alias("other_total"),
        (F.col("fact_total") - F.col("other_total")).cast(MONEY_TOTAL).alias("difference"),
    )


def payment_item_reconciliation(
    stg_orders: DataFrame,
    stg_order_items: DataFrame,
    stg_payments: DataFrame,
    tolerance: float = 0.05,
) -> DataFrame:
    """Per order: paid amount against item prices plus freight, classified.

    All three inputs are reduced to one row per order id before joining, so
    the joins never fan out and share the same hash partitioning.
    """
    orders = stg_orders.select("order_id").distinct()
    items = stg_order_items.groupBy("order_id").agg(money_sum("total_item_value").alias("item_total"))
    paid = stg_payments.groupBy("order_id").agg(money_sum("payment_value").alias("payment_total"))
    diff = (F.col("payment_total") - F.col("item_total")).cast(MONEY_TOTAL)
    status = (
        F.when(F.col("item_total").isNull(), "no_items")
        .when(F.col("payment_total").isNull(), "no_payment")
        .when(F.abs(diff) <= F.lit(tolerance).cast("decimal(10,2)"), "match")
        .otherwise("mismatch")
    )
    return (
        orders.join(items, "order_id", "left")
        .join(paid, "order_id", "left")
        .select("order_id", "item_total", "payment_total", diff.alias("difference"), status.alias("status"))
    )


def late_row_report(raw_items: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Per shipping month: lines, late lines, late share and the longest delay.

    Delay is whole days (rounded down) from the shipping limit to the time
    the loader landed the row.
    """
    ship = F.col("shipping_limit_date").cast("timestamp")
    delay = F.floor((F.unix_seconds(F.col("_loaded_at")) - F.unix_seconds(ship)) / 86400).cast(
        "bigint"
    )
    lines = raw_items.select(F.date_format(ship, "yyyy-MM").alias("month"), delay.alias("delay"))
    return (
        lines.groupBy("month")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("delay") > late_after_days).alias("late_lines"),
            F.max("delay").alias("max_delay_days"),
        )
        .select(
            "month",
            "lines",
            "late_lines",
            count_ratio(F.col("late_lines"), F.col("lines"), 4).alias("late_share"),
            "max_delay_days",
        )
        .orderBy("month")
    )

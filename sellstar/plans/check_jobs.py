"""The project's data checks applied to its models, one job per check.

Each job takes ``(spark, base_dir)`` and returns the violating rows (or the
out-of-bound groups, or one row for a table-level failure). No rows means the
check passes. The arguments (sets, bounds, as-of times) are the project's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL
from sellstar.operators import quality as Q
from sellstar.plans.models import Models
from sellstar.session import ensure_utc
from sellstar.sources.raw import table_path

# Valid order statuses and payment types of the marketplace.
ORDER_STATUSES = [
    "delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved",
]
PAYMENT_TYPES = ["credit_card", "boleto", "voucher", "debit_card", "not_defined"]
# Allowed (payment type, instalments) pairs: cards pay in 1 to 24 instalments,
# every other type in one.
PAYMENT_PAIRS = [("credit_card", n) for n in range(1, 25)] + [
    ("boleto", 1), ("voucher", 1), ("debit_card", 1), ("not_defined", 1),
]
# Product columns as they should be spelled, in order.
PRODUCT_COLUMNS_SPELLED = [
    "product_id", "product_category_name", "product_name_length", "product_description_length",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm",
]
CHECK_AS_OF = dt.datetime(2018, 10, 18)
FRESHNESS_AS_OF = dt.datetime(2018, 10, 20)


def _m(spark: SparkSession, base_dir: str) -> Models:
    ensure_utc(spark)
    return Models(spark, base_dir)


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.not_null(_m(spark, base_dir).stg_reviews, "review_id")


def check_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.unique(_m(spark, base_dir).stg_orders, "order_id")


def check_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _m(spark, base_dir)
    return Q.relationships(m.fact_orders, "customer_key", m.dim_customers, "customer_key").select(
        "order_item_sk", "order_key", "customer_key"
    )


def check_expression_true(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.expression_is_true(
        _m(spark, base_dir).stg_orders,
        "order_delivered_customer_date >= order_purchase_timestamp",
    ).select("order_id", "order_purchase_timestamp", "order_delivered_customer_date")


def check_expression_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.aggregate_between(
        _m(spark, base_dir).stg_order_items, F.count("*"), 1, 10, group_by=["order_id"]
    )


def check_equal_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _m(spark, base_dir)
    out = Q.equal_expression(
        m.fact_orders, F.sum("price"), m.stg_order_items, F.sum("price"),
        group_by=["seller_key"], compare_group_by=["seller_id"],
    )
    return out.select(
        "seller_key",
        F.col("left_value").cast(MONEY_TOTAL).alias("left_value"),
        F.col("right_value").cast(MONEY_TOTAL).alias("right_value"),
    )


def check_values_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_between(_m(spark, base_dir).stg_order_items, "price", 0, None, strictly=True)


def check_column_stat_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.column_stat_between(
        _m(spark, base_dir).fact_orders, "price", "mean", 50, 200, group_by=["seller_key"]
    )


def check_median_quantile_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.quantile_between(
        _m(spark, base_dir).fact_orders, "freight_value", 0.9, 0, 60, group_by=["seller_key"]
    )


def check_distinct_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.distinct_count_between(
        _m(spark, base_dir).fact_orders, "product_key", 1, 500, group_by=["seller_key"]
    )


def check_unique_proportion(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.unique_proportion_between(
        _m(spark, base_dir).stg_customers, "customer_unique_id", 0.99, 1
    )


def check_distinct_count_other_table(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _m(spark, base_dir)
    return Q.distinct_count_other_table(m.stg_orders, "order_id", m.fact_orders, "order_key")


def check_distinct_values_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.distinct_values_set(_m(spark, base_dir).stg_payments, "payment_type", PAYMENT_TYPES)


def check_most_common_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.most_common_value(_m(spark, base_dir).stg_orders, "order_status", ["shipped"], top_n=1)


def check_pair_greater(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.pair_greater(
        _m(spark, base_dir).stg_orders,
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
    ).select("order_id", "order_delivered_customer_date", "order_delivered_carrier_date")


def check_pair_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    orders = _m(spark, base_dir).stg_orders.select(
        "order_id",
        F.col("order_purchase_date").alias("purchase_date"),
        F.to_date("order_approved_at").alias("approved_date"),
    )
    return Q.pair_equal(orders, "purchase_date", "approved_date")


def check_pair_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.pair_in_set(
        _m(spark, base_dir).stg_payments, "payment_type", "payment_installments", PAYMENT_PAIRS
    ).select("order_id", "payment_sequential", "payment_type", "payment_installments")


def check_compound_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.compound_unique(_m(spark, base_dir).stg_order_items, ["order_id", "order_item_id"])


def check_multicolumn_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    out = Q.multicolumn_sum(_m(spark, base_dir).fact_orders, ["price", "freight_value"], 0)
    return out.select(F.col("observed").cast(MONEY_TOTAL).alias("observed"))


def check_unique_within_record(spark: SparkSession, base_dir: str) -> DataFrame:
    cols = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"]
    return Q.unique_within_record(_m(spark, base_dir).stg_orders, cols).select("order_id", *cols)


def check_within_n_stdevs(spark: SparkSession, base_dir: str) -> DataFrame:
    out = Q.within_n_stdevs(_m(spark, base_dir).stg_order_items, "price", ["seller_id"], 3.0)
    return out.select("seller_id", F.col("total").cast(MONEY_TOTAL).alias("total"), "z")


def check_moving_stdevs(spark: SparkSession, base_dir: str) -> DataFrame:
    fact = _m(spark, base_dir).fact_orders.select(
        F.to_date("date_key", "yyyyMMdd").alias("purchase_date"), "total_sale_amount"
    )
    return Q.moving_stdevs(fact, "total_sale_amount", "purchase_date", CHECK_AS_OF.date())


def check_data_every_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.data_every_period(_m(spark, base_dir).stg_orders, "order_purchase_date", "day", 1)


def check_recent_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.recent_data(
        _m(spark, base_dir).stg_orders, "order_purchase_timestamp", FRESHNESS_AS_OF,
        dt.timedelta(days=1),
    )


def check_grouped_recent_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.grouped_recent_data(
        _m(spark, base_dir).stg_order_items, ["seller_id"], "shipping_limit_date", CHECK_AS_OF,
        dt.timedelta(days=90),
    )


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    out = Q.row_count_between(_m(spark, base_dir).stg_orders, 100, None, group_by=["order_status"])
    return out.select("order_status", F.col("observed").alias("row_count"))


def check_row_count_other_table(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _m(spark, base_dir)
    return Q.row_count_other_table(m.fact_orders, m.stg_order_items, 1.0)


def check_schema_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.schema_ordered_columns(spark.read.parquet(table_path(base_dir, "raw_products")), PRODUCT_COLUMNS_SPELLED)


def check_values_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_in_set(_m(spark, base_dir).stg_orders, "order_status", ORDER_STATUSES).select(
        "order_id", "order_status"
    )


def check_values_not_in_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_not_in_set(
        _m(spark, base_dir).stg_payments, "payment_type", ["not_defined"]
    ).select("order_id", "payment_sequential", "payment_type")


def check_values_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_null(
        _m(spark, base_dir).stg_reviews, "review_comment_title", row_condition="review_score = 5"
    ).select("review_id", "order_id", "review_comment_title")


def check_values_increasing(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_increasing(
        _m(spark, base_dir).stg_payments, "payment_sequential", "payment_sequential",
        strictly=True, group_by=["order_id"],
    ).select("order_id", "payment_sequential", "previous_value")


def check_values_decreasing(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.values_decreasing(
        _m(spark, base_dir).stg_payments, "payment_value", "payment_sequential",
        strictly=False, group_by=["order_id"],
    ).select("order_id", "payment_sequential", "payment_value", "previous_value")


def check_consistent_casing(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.consistent_casing(_m(spark, base_dir).stg_sellers, "seller_city").select(
        F.col("seller_city_lower").alias("city_lower"), "variants"
    )


def check_length_between(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.length_between(
        _m(spark, base_dir).stg_reviews, "review_comment_message", 1, 1000
    ).select(
        "review_id", "order_id",
        F.length("review_comment_message").cast("bigint").alias("message_length"),
    )


def check_length_equal(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.length_equal(_m(spark, base_dir).dim_customers, "customer_state", 2).select(
        "customer_key", "customer_state"
    )


def check_like_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.not_like_patterns(_m(spark, base_dir).stg_order_items, "order_id", ["% %"]).select(
        "order_id", "order_item_id"
    )


def check_regex_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return Q.regex_patterns(
        _m(spark, base_dir).stg_sellers, "seller_zip_code_prefix", [r"^[0-9]{5}\z"]
    ).select("seller_id", "seller_zip_code_prefix")

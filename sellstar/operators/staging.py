"""Staging: row-wise cleaning of one raw table each.

Every view is a narrow projection and filter (no shuffle). Filters test the
raw value, so a blank-only id passes the null test and is trimmed to ''.
No view deduplicates: repeated raw rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY, to_money
from sellstar.functions.text import strip_blank

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def stg_customers(raw_customers: DataFrame) -> DataFrame:
    """Trimmed ids, integer zip, lower-case city, upper-case state."""
    return raw_customers.where(
        F.col("customer_id").isNotNull() & F.col("customer_unique_id").isNotNull()
    ).select(
        strip_blank("customer_id").alias("customer_id"),
        strip_blank("customer_unique_id").alias("customer_unique_id"),
        F.col("customer_zip_code_prefix").cast("bigint").alias("customer_zip_code_prefix"),
        F.lower(strip_blank("customer_city")).alias("customer_city"),
        F.upper(strip_blank("customer_state")).alias("customer_state"),
    )


def parse_orders(raw_orders: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    """The staged order columns, optionally with the loader's ``_loaded_at``."""
    times = {c: F.col(c).cast("timestamp") for c in ORDER_TIME_COLUMNS}
    cols = [
        strip_blank("order_id").alias("order_id"),
        strip_blank("customer_id").alias("customer_id"),
        F.lower(strip_blank("order_status")).alias("order_status"),
        times["order_purchase_timestamp"].alias("order_purchase_timestamp"),
        F.to_date(times["order_purchase_timestamp"]).alias("order_purchase_date"),
        times["order_approved_at"].alias("order_approved_at"),
        times["order_delivered_carrier_date"].alias("order_delivered_carrier_date"),
        times["order_delivered_customer_date"].alias("order_delivered_customer_date"),
        times["order_estimated_delivery_date"].alias("order_estimated_delivery_date"),
    ]
    if keep_loaded_at:
        cols.append(F.col("_loaded_at"))
    return raw_orders.where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    ).select(*cols)


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """Trimmed ids, normalised status, parsed times and the purchase date."""
    return parse_orders(raw_orders)


def parse_order_items(raw_items: DataFrame, keep_loaded_at: bool = False) -> DataFrame:
    price, freight = to_money("price"), to_money("freight_value")
    cols = [
        F.col("order_id"),
        F.col("order_item_id").cast("bigint").alias("order_item_id"),
        F.col("product_id"),
        F.col("seller_id"),
        F.col("shipping_limit_date").cast("timestamp").alias("shipping_limit_date"),
        price.alias("price"),
        freight.alias("freight_value"),
        (price + freight).cast(MONEY).alias("total_item_value"),
    ]
    if keep_loaded_at:
        cols.append(F.col("_loaded_at"))
    return raw_items.where(
        F.col("order_id").isNotNull()
        & F.col("product_id").isNotNull()
        & F.col("seller_id").isNotNull()
    ).select(*cols)


def stg_order_items(raw_items: DataFrame) -> DataFrame:
    """Typed item lines with the line total; ids are deliberately not trimmed."""
    return parse_order_items(raw_items)


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """Payments with an order id and a non-negative value."""
    return raw_payments.where(
        F.col("order_id").isNotNull() & (F.col("payment_value") >= 0)
    ).select(
        strip_blank("order_id").alias("order_id"),
        F.col("payment_sequential").cast("bigint").alias("payment_sequential"),
        F.lower(strip_blank("payment_type")).alias("payment_type"),
        F.col("payment_installments").cast("bigint").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"),
    )


PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)


def stg_products(raw_products: DataFrame) -> DataFrame:
    """The nine product columns unchanged (source spellings kept)."""
    return raw_products.where(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS)


def stg_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Five review columns unchanged; the date columns are not carried."""
    return raw_reviews.where(F.col("order_id").isNotNull()).select(
        "order_id",
        "review_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    )


def stg_sellers(raw_sellers: DataFrame) -> DataFrame:
    """The four seller columns unchanged; the zip stays text."""
    return raw_sellers.where(F.col("seller_id").isNotNull()).select(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    )

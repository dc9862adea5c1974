"""Delivery, seller, review, region, cohort, basket and intake reports over a raw folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellstar.operators import baskets, landing, marts, periods, places, purchase_traits, repeat_buyers, review_words, service
from sellstar.operators.staging import parse_order_items, parse_orders
from sellstar.plans.model_jobs import models
from sellstar.sources.raw import table_path


def delivery_delay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    m = models(spark, base_dir)
    return service.delivery_delay_report(m.stg_orders, m.dim_customers)


def seller_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    m = models(spark, base_dir)
    more = ("shipping_limit_date", "order_delivered_carrier_date")
    return service.seller_performance(marts.fact_orders(m.stg_order_items, m.stg_orders, *more))


def review_score_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    m = models(spark, base_dir)
    return service.review_score_summary(m.stg_reviews, m.stg_orders, m.stg_order_items, m.dim_products)


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    m = models(spark, base_dir)
    return service.cohort_retention(m.fact_orders, m.dim_customers)


def sales_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    """One gapless sales series per hour, day, week, month, quarter and year."""
    m = models(spark, base_dir)
    return periods.sales_by_period(marts.fact_orders(m.stg_order_items, m.stg_orders, "order_purchase_timestamp"))


def hourly_order_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders per hour, with hours without any and jumps against the two days before."""
    return periods.hourly_monitor(models(spark, base_dir).stg_orders)


def products_bought_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products to offer with those in the basket."""
    return baskets.products_bought_together(models(spark, base_dir).stg_order_items)


def order_status_at_landing(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was known of an order when each of its item lines landed, to explain sales that appear late."""
    raw = models(spark, base_dir).raw
    return landing.order_status_at_landing(parse_orders(raw["raw_orders"], keep_loaded_at=True), parse_order_items(raw["raw_order_items"], keep_loaded_at=True))


def repeat_buyer_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely each person is to buy again, judged by the first purchase."""
    m = models(spark, base_dir)
    return repeat_buyers.repeat_buyer_scores(repeat_buyers.first_purchases(m.fact_orders, m.dim_customers, m.stg_payments, m.dim_products))


def repeat_purchase_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Traits of the first purchase that go with buying again."""
    m = models(spark, base_dir)
    traits = purchase_traits.order_traits(m.stg_orders, m.stg_order_items, m.stg_payments, m.stg_reviews, m.dim_products)
    return purchase_traits.repeat_purchase_drivers(m.fact_orders, m.dim_customers, traits)


def complaint_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that set bad reviews apart, to learn what keeps customers from buying again."""
    return review_words.complaint_words(models(spark, base_dir).stg_reviews)


def _positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return places.prefix_positions(spark.read.schema(places.LOCATED).parquet(table_path(base_dir, "raw_geolocation"))).checkpoint()


def delivery_delay_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days to delivery and delay per square of one degree, finer than the customer's state."""
    m = models(spark, base_dir)
    return places.delivery_delay_by_region(m.stg_orders, m.stg_customers, _positions(spark, base_dir))


def freight_by_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How freight and delivery time grow with the distance between seller and customer."""
    m = models(spark, base_dir)
    facts = marts.fact_orders(m.stg_order_items, m.stg_orders, "order_purchase_timestamp", "order_delivered_customer_date")
    return places.freight_by_distance(facts, m.stg_customers, m.stg_sellers, _positions(spark, base_dir))

"""Analysis jobs over a raw folder: sales, categories, RFM and reconciliations.

Each job takes ``(spark, base_dir)`` and returns a lazy DataFrame built from
the model graph, so every query reads the raw tables it depends on and its
cost grows with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sellstar.operators import analytics, profiling, reconcile
from sellstar.plans.models import Models
from sellstar.session import ensure_utc


def _models(spark: SparkSession, base_dir: str) -> Models:
    ensure_utc(spark)
    return Models(spark, base_dir)


def monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.monthly_sales(m.fact_orders, m.dim_date)


def sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.sales_summary(monthly_sales(spark, base_dir))


def category_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.category_performance(m.fact_orders, m.dim_products, top_n=15)


def translate_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.translate_categories(m.dim_products, m.raw["raw_category_translation"])


def rfm_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.rfm_metrics(m.fact_orders, m.dim_customers)


def rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rfm_segments(rfm_metrics(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.segment_summary(rfm_segments(spark, base_dir))


def rfm_score_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.rfm_score_grid(rfm_segments(spark, base_dir))


def repeat_purchase_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.repeat_purchase_stats(rfm_metrics(spark, base_dir))


def retention_targets(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.retention_targets(rfm_segments(spark, base_dir))


def payments_per_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.payments_per_order(_models(spark, base_dir).stg_payments)


def approx_rfm_cut_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_rfm_cut_points(rfm_metrics(spark, base_dir))


def approx_monthly_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return analytics.approx_monthly_buyers(m.fact_orders, m.dim_customers)


def top_categories_by_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return profiling.top_categories_by_orders(m.raw["raw_order_items"], m.raw["raw_products"])


def revenue_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    # Joined once and stored in the shared folder for all measures.
    facts = m.fact_orders.checkpoint()
    monthly = analytics.monthly_sales(facts, m.dim_date)
    categories = analytics.category_totals(facts, m.dim_products)
    segments = analytics.segment_summary(
        analytics.rfm_segments(analytics.rfm_metrics(facts, m.dim_customers))
    )
    return reconcile.revenue_reconciliation(
        facts, monthly, categories, m.dim_products, segments
    )


def payment_item_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    m = _models(spark, base_dir)
    return reconcile.payment_item_reconciliation(m.stg_orders, m.stg_order_items, m.stg_payments)


def late_row_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile.late_row_report(_models(spark, base_dir).raw["raw_order_items"])

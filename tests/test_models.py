"""Staging views and marts against their reference SQL."""

from __future__ import annotations

import pytest

from sellstar.plans import model_jobs, reference_sql
from tests.compare import assert_same_rows

MODELS = [
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_payments",
    "stg_products",
    "stg_reviews",
    "stg_sellers",
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_date",
    "fact_orders",
]


@pytest.mark.parametrize("name", MODELS)
def test_model_matches_sql(spark, sf001, duck001, name):
    df = getattr(model_jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, getattr(reference_sql, f"{name.upper()}_SQL"))


def test_build_star_schema_is_idempotent(spark, sf0001):
    first = {r["model"]: r["row_count"] for r in model_jobs.build_star_schema(spark, sf0001).collect()}
    second = {r["model"]: r["row_count"] for r in model_jobs.build_star_schema(spark, sf0001).collect()}
    assert first == second
    assert first["dim_date"] == 1096
    assert len(first) == 12


def test_analytics_over_stored_marts_match_lazy_models(spark, sf0001):
    from sellstar.operators import analytics
    from sellstar.plans.models import Models

    model_jobs.build_star_schema(spark, sf0001)
    marts_dir = model_jobs.mart_path(spark, sf0001, "x").rsplit("/", 1)[0]
    stored = Models(spark, sf0001, marts_dir=marts_dir)
    lazy = Models(spark, sf0001)
    a = analytics.monthly_sales(stored.fact_orders, stored.dim_date)
    b = analytics.monthly_sales(lazy.fact_orders, lazy.dim_date)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_models_from_supplied_dataframes(spark, sf0001):
    from sellstar.plans.models import Models
    from sellstar.sources.raw import RAW_TABLES, read_raw

    frames = {t: read_raw(spark, sf0001, t) for t in RAW_TABLES}
    supplied = Models(spark, None, raw_tables=frames)
    from_files = Models(spark, sf0001)
    a, b = supplied.fact_orders, from_files.fact_orders
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0

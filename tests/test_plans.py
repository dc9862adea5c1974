"""Plan shape: no Python UDFs, and nothing unaggregated funnels into one task.

Broadcast joins are switched off so the plans look as they would for large
tables.
"""

from __future__ import annotations

import pytest

from sellstar.plans import  model_jobs

# Single-partition steps are fine on top of a partial aggregate (a global
# total) or over rows bounded by the calendar, segments or categories.
FINE_BELOW_SINGLE = ("HashAggregate", "ObjectHashAggregate", "Project", "ReusedExchange")


@pytest.fixture()
def large_table_plans(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_scans_prune_columns_and_push_filters(spark, sf0001):
    df = model_jobs.models(spark, sf0001).fact_orders
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id), IsNotNull(product_id), IsNotNull(seller_id)]" in plan
    items_scan = [x for x in plan.split("\n") if "raw_order_items" in x and "ReadSchema" in x]
    for scan in items_scan:
        assert "_loaded_at" not in scan and "shipping_limit_date" not in scan

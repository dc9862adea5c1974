"""Analysis jobs against their reference SQL, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellstar.plans import analysis_jobs, analysis_sql
from tests.compare import assert_same_rows

WITH_SQL = [
    "monthly_sales",
    "sales_summary",
    "category_performance",
    "translate_categories",
    "rfm_metrics",
    "rfm_segments",
    "segment_summary",
    "rfm_score_grid",
    "repeat_purchase_stats",
    "retention_targets",
    "payments_per_order",
    "top_categories_by_orders",
    "payment_item_reconciliation",
    "late_row_report",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf001, duck001, name):
    df = getattr(analysis_jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, getattr(analysis_sql, f"{name.upper()}_SQL"), places=4)


def test_revenue_reconciles(spark, sf001):
    rows = {r["measure"]: r for r in analysis_jobs.revenue_reconciliation(spark, sf001).collect()}
    assert rows["monthly"]["difference"] == 0
    assert rows["category"]["difference"] == 0
    assert rows["segment"]["difference"] >= 0


def test_approx_cut_points_within_rank_band(spark, sf001):
    metrics = analysis_jobs.rfm_metrics(spark, sf001)
    cuts = analysis_jobs.approx_rfm_cut_points(spark, sf001).collect()
    n = metrics.count()
    assert len(cuts) == 12
    for r in cuts:
        col = F.col(r["metric"]).cast("double")
        below = metrics.where(col < r["cut_point"]).count()
        upto = metrics.where(col <= r["cut_point"]).count()
        target = -(-int(round(r["quantile"] * n * 1000)) // 1000)
        # some rank of the value (below+1 .. upto) lies within 1% of n of the target
        assert below + 1 - 0.01 * n <= target <= upto + 0.01 * n


def test_approx_monthly_buyers_close_to_exact(spark, sf001, duck001):
    from sellstar.plans.reference_sql import DIM_CUSTOMERS_SQL, FACT_ORDERS_SQL

    exact = dict(
        duck001.execute(
            f"""WITH f AS ({FACT_ORDERS_SQL}),
            p AS (SELECT DISTINCT customer_key, customer_unique_id FROM ({DIM_CUSTOMERS_SQL}) c)
            SELECT substr(date_key,1,4)||'-'||substr(date_key,5,2), COUNT(DISTINCT customer_unique_id)
            FROM f JOIN p USING (customer_key) GROUP BY 1"""
        ).fetchall()
    )
    got = {r["month"]: r["buyers"] for r in analysis_jobs.approx_monthly_buyers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert got[month] == n
        else:
            assert abs(got[month] - n) <= 0.05 * n


def test_segment_rules_are_tunable(spark, sf0001):
    from sellstar.operators import analytics

    metrics = analysis_jobs.rfm_metrics(spark, sf0001)
    seg = analytics.rfm_segments(metrics, rules=[("Top", "m_score = 5")], default_segment="Rest")
    names = {r.segment for r in seg.select("segment").distinct().collect()}
    assert names == {"Top", "Rest"}
    top = seg.where("segment = 'Top'").agg({"m_score": "min"}).first()[0]
    assert top == 5

"""Delivery, seller, review and cohort reports against reference SQL, and their totals."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellstar.plans import service_jobs, service_sql
from sellstar.plans.analysis_jobs import rfm_metrics
from tests.compare import assert_same_rows

REPORTS = [
    "delivery_delay_report", "seller_performance", "review_score_summary", "cohort_retention",
    "sales_by_period", "hourly_order_monitor", "products_bought_together", "order_status_at_landing",
    "repeat_purchase_drivers", "complaint_words", "delivery_delay_by_region", "freight_by_distance",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, duck001, name):
    df = getattr(service_jobs, name)(spark, sf001)
    assert df.head(1)
    assert_same_rows(df, duck001, getattr(service_sql, f"{name.upper()}_SQL"), places=4)


def test_cohort_revenue_is_all_that_people_spent(spark, sf0001):
    cohorts = service_jobs.cohort_retention(spark, sf0001)
    assert cohorts.where("months_since = 0 AND retention <> 1").count() == 0
    spent = rfm_metrics(spark, sf0001).agg(F.sum("monetary")).first()[0]
    assert cohorts.agg(F.sum("revenue")).first()[0] == spent

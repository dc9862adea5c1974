"""The declared check suite: shape, counts and agreement with single checks."""

from __future__ import annotations

from collections import Counter

from sellstar.plans import check_jobs, suite


def test_suite_has_the_declared_checks():
    tests = Counter(c.test for c in suite.PROJECT_SUITE)
    assert len(suite.PROJECT_SUITE) == 62
    assert tests["not_null"] == 23
    assert tests["unique"] == 8
    assert tests["relationships"] == 4
    keys = {(c.model, c.column, c.test) for c in suite.PROJECT_SUITE}
    assert len(keys) == 62
    assert [c.severity for c in suite.PROJECT_SUITE].count("warn") == 1


def test_suite_grades_and_agrees_with_single_checks(spark, sf001):
    rows = {(r.model, r.column, r.test): r for r in suite.run_quality_suite(spark, sf001).collect()}
    assert len(rows) == 62
    for r in rows.values():
        assert r.status == ("pass" if r.failures == 0 else r.severity)
    assert rows[("stg_orders", "order_id", "unique")].failures == check_jobs.check_unique(spark, sf001).count()
    assert (
        rows[("stg_order_items", "price", "expect_column_values_to_be_between")].failures
        == check_jobs.check_values_between(spark, sf001).count()
    )
    assert (
        rows[("fact_orders", "customer_key", "relationships")].failures
        == check_jobs.check_relationships(spark, sf001).count()
    )
    assert rows[("dim_date", "", "expect_table_row_count_to_equal")].failures == 0
    assert rows[("stg_orders", "order_id", "expect_column_values_to_be_of_type")].failures == 0
    assert suite.error_count(suite.run_quality_suite(spark, sf001)) >= 1


def test_suite_matches_sql(spark, sf001, duck001):
    from sellstar.plans import suite_sql
    from tests.compare import assert_same_rows

    assert len(suite_sql.SUITE_CHECKS) == 62
    assert_same_rows(suite.run_quality_suite(spark, sf001), duck001, suite_sql.RUN_QUALITY_SUITE_SQL)


def test_suite_logs_error_count(spark, sf0001, caplog):
    import logging

    with caplog.at_level(logging.INFO, logger="sellstar.quality"):
        results = suite.run_quality_suite(spark, sf0001)
    errors = results.where("status = 'error'").count()
    assert f"{errors} errors" in caplog.text

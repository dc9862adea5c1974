"""Publishing the sales fact month by month, on small rows made up for the test and over the raw tables."""

from __future__ import annotations

from decimal import Decimal

from sellstar.plans import load_jobs, load_sql
from sellstar.sources import published_fact
from sellstar.sources.fact_store import FACT
from tests.compare import assert_same_rows


def fact(spark, *rows):
    return spark.createDataFrame([(sk, "o", "p", "s", customer, day, Decimal(price), Decimal(1), Decimal(price) + 1, None) for sk, customer, day, price in rows], FACT)


def publish(spark, folder, *rows):
    known = spark.createDataFrame([("c",), ("c",)], "customer_key string")
    run = published_fact.publish(published_fact.with_failed_checks(fact(spark, *rows), {"customer_key": known}, "20180101", "20181231"), folder, 0.5)
    return {r.month: tuple(r)[1:] for r in published_fact.published_months(run, published_fact.published(spark, folder)).collect()}


def test_failed_months_keep_what_was_published(spark, tmp_path):
    folder = str(tmp_path / "published")
    first = publish(spark, folder, ("a", "c", "20180105", 9), ("b", "c", "20180205", 0), (None, "c", "20180206", 3))
    assert first == {"2018-01": (1, 0, True, 1, Decimal(10)), "2018-02": (2, 2, False, 0, Decimal(0))}
    # January now fails, as both rows have one key; half of February's rows fail, which is allowed.
    rows = [("a", "c", "20180105", 9), ("a", "c", "20180107", 9), ("b", "c", "20180205", 2), ("d", "x", "20180205", 0)]
    second = publish(spark, folder, *rows)
    assert second == {"2018-01": (2, 2, False, 1, Decimal(10)), "2018-02": (2, 1, True, 2, Decimal(4))}
    assert publish(spark, folder, *rows) == second
    failed = {tuple(r[published_fact.FAILED]) for r in published_fact.failed_rows(spark, folder).where("order_item_sk = 'd'").collect()}
    assert failed == {("customer_key is unknown", "price is not positive")}


def test_unfinished_runs_are_not_seen(spark, tmp_path):
    folder = str(tmp_path / "published")
    assert published_fact.published(spark, folder).count() == 0
    publish(spark, folder, ("a", "c", "20180105", 9))
    # A run that stopped before its months were named in the ledger.
    published_fact.stored(spark, folder).drop("run").write.partitionBy("month").parquet(f"{folder}/fact/run=stopped")
    assert published_fact.published(spark, folder).count() == 1
    assert publish(spark, folder) == {}


def test_published_sales_match_sql(spark, sf001, duck001):
    assert_same_rows(load_jobs.publish_checked_sales(spark, sf001), duck001, load_sql.PUBLISH_CHECKED_SALES_SQL)

"""The stored fact equals a full rebuild after every load, and survives stops, repeats and changed loads."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from sellstar.operators.marts import fact_orders
from sellstar.operators.staging import stg_order_items, stg_orders
from sellstar.plans import load_jobs, load_sql
from sellstar.sources import fact_store
from sellstar.sources.raw import RAW_SCHEMAS
from tests.compare import assert_same_rows, spark_rows

# Orders and item lines made up for the test: (id, purchase, landed) and (id, line, price, landed).
ORDERS = [("a", "2017-01-05", 2), ("b", "2017-01-30", 2), ("b", "2017-01-30", 3), ("c", "2017-02-03", 5), ("c", "2017-02-03", 5), ("none", None, 3)]
ITEMS = [("a", 1, 10.0, 2), ("a", 2, None, 4), ("b", 1, 5.0, 2), ("c", 1, 7.0, 3), ("x", 1, 1.0, 3), ("none", 1, 2.0, 3), ("a", 1, 10.0, 5)]


def landed(month):
    return dt.datetime(2017, month, 28, 23, 59, 59)


def tables(spark, upto, orders=ORDERS, items=ITEMS):
    order_rows = [(o, "k", "shipped", day and f"{day} 10:00:00", None, None, None, "2017-03-01 00:00:00", landed(m)) for o, day, m in orders if m <= upto]
    item_rows = [(o, n, "p", "s", "2017-02-01 00:00:00", price, 1.0, landed(m)) for o, n, price, m in items if m <= upto]
    return spark.createDataFrame(order_rows, RAW_SCHEMAS["raw_orders"]), spark.createDataFrame(item_rows, RAW_SCHEMAS["raw_order_items"])


def assert_rebuilt(spark, raw, folder):
    stored = fact_store.stored_fact(spark, folder)
    whole = fact_orders(stg_order_items(raw[1]), stg_orders(raw[0]))
    assert spark_rows(stored.select(whole.columns)) == spark_rows(whole)
    return stored


def test_each_load_brings_the_fact_up_to_date(spark, tmp_path):
    folder = str(tmp_path)
    for upto, loads in ((1, []), (2, ["2017-02"]), (4, ["2017-03", "2017-04"]), (4, []), (5, ["2017-05"])):
        before = set(glob.glob(f"{folder}/fact/month=2017-01/*"))
        raw = tables(spark, upto)
        assert fact_store.refresh(*raw, folder) == loads
        stored = assert_rebuilt(spark, raw, folder)
        # Earlier runs' folders stay as they are.
        assert before <= set(glob.glob(f"{folder}/fact/month=2017-01/*"))
    assert {(r.month, r.refreshes, r.last_refresh) for r in fact_store.refreshes_by_month(stored).collect()} == {
        ("2017-01", 4, "2017-05"), ("2017-02", 1, "2017-05"), (None, 1, "2017-03"),
    }


def test_resumes_after_a_stop(spark, tmp_path, monkeypatch):
    folder, raw = str(tmp_path), tables(spark, 5)
    plain = fact_store.LEDGER
    calls = []

    def stops(orders, items, load):
        calls.append(load)
        if len(calls) == 3:
            # The fact rows of this load are written, its ledger entry is not.
            monkeypatch.setattr(fact_store, "LEDGER", "broken")
        return new_facts(orders, items, load)

    new_facts = fact_store.new_facts
    monkeypatch.setattr(fact_store, "new_facts", stops)
    with pytest.raises(Exception):
        fact_store.refresh(*raw, folder)
    monkeypatch.setattr(fact_store, "LEDGER", plain)
    assert [e.load for e in fact_store.finished_loads(spark, folder)] == ["2017-02", "2017-03"]
    assert_rebuilt(spark, tables(spark, 3), folder)
    assert fact_store.refresh(*raw, folder) == ["2017-04", "2017-05"]
    assert_rebuilt(spark, raw, folder)


def test_changed_and_withdrawn_loads_are_run_again(spark, tmp_path):
    folder = str(tmp_path)
    fact_store.refresh(*tables(spark, 5), folder)
    raw = tables(spark, 5, items=[*ITEMS, ("b", 2, 3.0, 4)])
    assert fact_store.refresh(*raw, folder) == ["2017-04", "2017-05"]
    assert_rebuilt(spark, raw, folder)
    raw = tables(spark, 3)
    fact_store.refresh(*raw, folder)
    assert_rebuilt(spark, raw, folder)


def test_many_loads_take_one_join(spark, tmp_path, monkeypatch):
    joins = []
    monkeypatch.setattr(fact_store, "fact_orders", lambda *args: joins.append(args) or fact_orders(*args))
    raw = tables(spark, 5)
    assert len(fact_store.refresh(*raw, str(tmp_path))) == 4
    assert len(joins) == 1
    assert_rebuilt(spark, raw, str(tmp_path))


def test_refresh_report_matches_sql(spark, sf0001, duck0001):
    report = load_jobs.incremental_fact_refresh(spark, sf0001)
    assert_same_rows(report, duck0001, load_sql.INCREMENTAL_FACT_REFRESH_SQL)
    assert report.agg(F.sum("fact_rows")).first()[0] > 0

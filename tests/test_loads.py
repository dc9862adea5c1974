"""Rejected rows, schema differences and repeat buyers, over the raw tables and on small rows made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from sellstar.operators import quality, quarantine, repeat_buyers
from sellstar.plans import load_jobs, load_sql, service_jobs
from sellstar.plans.analysis_jobs import rfm_metrics
from sellstar.plans.model_jobs import models
from sellstar.session import output_dir
from sellstar.sources.raw import RAW_SCHEMAS
from tests.compare import assert_same_rows


def test_rejected_rows_are_kept(spark, tmp_path):
    rows = [("o", 1, "card", 1, 5.0), (None, 2, "card", 1, -1.0), (" ", 3, None, 1, 0.0), ("o", 4, None, 1, None), ("o", 4, None, 1, None)]
    payments = spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_payments"])
    found = quarantine.quarantine_rejected(payments, "raw_order_payments", str(tmp_path / "q"))
    assert [tuple(r) for r in found.collect()] == [("raw_order_payments", "order_id", 1, 3, 2), ("raw_order_payments", "payment_value", 3, 3, 2)]
    kept = sorted(map(tuple, spark.read.parquet(str(tmp_path / "q")).collect()), key=str)
    assert kept == sorted([(*rows[1], ["order_id", "payment_value"]), (*rows[3], ["payment_value"]), (*rows[4], ["payment_value"])], key=str)
    assert quarantine.quarantine_rejected(payments.limit(0), "raw_order_payments", str(tmp_path / "q")).first()[2:] == (0, 0, 0)


def test_quarantine_matches_sql_and_staging(spark, sf001, duck001):
    counts = load_jobs.quarantine_rejected_rows(spark, sf001)
    assert_same_rows(counts, duck001, load_sql.QUARANTINE_REJECTED_ROWS_SQL)
    m = models(spark, sf001)
    views = {t: v for v, t in load_jobs.SOURCES.items()}
    for table, rejected, staged in {(r.table_name, r.rejected_rows, r.staged_rows) for r in counts.collect()}:
        assert m.model(views[table]).count() == staged
        assert spark.read.parquet(f"{output_dir(spark, sf001, 'quarantine')}/{table}").count() == rejected


def test_schema_diff(spark, sf0001, tmp_path):
    for table in load_jobs.SOURCES.values():
        rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
        if table == "raw_sellers":
            rows = rows.withColumn("Rating", F.lit(1)).withColumn("seller_city", F.lit(2))
        rows.write.parquet(str(tmp_path / f"{table}.parquet"))
    found = {r.model: r for r in load_jobs.staging_schema_diff(spark, str(tmp_path)).collect()}
    assert tuple(found["stg_sellers"])[1:] == ("raw_sellers", 4, 5, False, ["rating"], [], [])
    assert tuple(found["stg_products"])[1:] == ("raw_products", 9, 9, True, [], [], [])
    orders = found["stg_orders"]
    assert (orders.dropped, orders.added) == (["_loaded_at"], ["order_purchase_date"]) and orders.counts_equal
    assert "order_approved_at" in orders.retyped and "order_id" not in orders.retyped


def test_column_count_other_table(spark):
    one, two = spark.range(1), spark.range(1).withColumn("b", F.lit(1))
    assert quality.column_count_other_table(one, one).count() == 0
    assert [tuple(r) for r in quality.column_count_other_table(one, two).collect()] == [(1, 2)]


def test_tolerance_as_a_share_of_the_left_value(spark):
    # Groups: equal, within, beyond, left missing, left zero, left negative, right missing.
    left = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), ("e", 0), ("f", -10), ("g", 5)], "k string, v int")
    right = spark.createDataFrame([("a", 10), ("b", 104), ("c", 120), ("d", 9), ("e", 9), ("f", 9)], "k string, v int")
    found = quality.equal_expression(left, F.sum("v"), right, F.sum("v"), ["k"], tolerance_percent=0.05)
    assert sorted(r.k for r in found.collect()) == ["c", "g"]


def test_repeat_buyer_scores(spark, sf001):
    scores = service_jobs.repeat_buyer_scores(spark, sf001).checkpoint()
    n, mean, repeated = scores.agg(F.count("*"), F.avg("probability"), F.count_if("repeated")).first()
    assert n == rfm_metrics(spark, sf001).count() == scores.select("customer_unique_id").distinct().count()
    assert scores.where("probability IS NULL OR NOT probability BETWEEN 0 AND 1").count() == 0
    assert abs(mean - repeated / n) < 0.01
    pairs = scores.where("repeated").alias("a").join(scores.where("NOT repeated").alias("b"))
    right = F.when(F.col("a.probability") > F.col("b.probability"), 1).when(F.col("a.probability") == F.col("b.probability"), 0.5).otherwise(0)
    share = pairs.agg(F.avg(right)).first()[0]
    print("ranking", repeated, share)
    assert share > 0.55


def test_repeat_buyers_without_examples(spark):
    schema = "customer_unique_id string, first_purchase_date date, repeated boolean, " + ", ".join(
        [f"{c} string" for c in repeat_buyers.LABELS] + [f"{c} double" for c in repeat_buyers.AMOUNTS]
    )
    assert repeat_buyers.repeat_buyer_scores(spark.createDataFrame([], schema)).count() == 0
    row = [None] * 9
    one_kind = spark.createDataFrame([("a", None, False, *row), ("b", None, False, *row)], schema).withColumn("first_purchase_date", F.lit("2018-01-01").cast("date"))
    assert [r.probability for r in repeat_buyers.repeat_buyer_scores(one_kind).collect()] == [0.0, 0.0]

"""Exports, streaming upsert and running totals: round trips and restarts."""

from __future__ import annotations

import pytest

import os
import tempfile

from pyspark.sql import functions as F

from sellstar.plans import analysis_jobs, io_jobs
from sellstar.plans.models import Models
from sellstar.sources.csv_io import read_csv, write_csv
from sellstar.sources.raw import RAW_SCHEMAS, read_raw
from sellstar.streaming.monthly_revenue import monthly_revenue, run_monthly_revenue
from sellstar.streaming.order_upsert import upsert_orders


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_exports_round_trip(spark, sf0001):
    out = _scratch()
    first = {r.file_name: r.rows for r in io_jobs.export_outputs(Models(spark, sf0001), out).collect()}
    again = {r.file_name: r.rows for r in io_jobs.export_outputs(Models(spark, sf0001), out).collect()}
    assert first == again
    assert first["monthly_sales"] == analysis_jobs.monthly_sales(spark, sf0001).count()
    assert first["customer_rfm"] == analysis_jobs.rfm_segments(spark, sf0001).count()
    back = spark.read.option("header", True).csv(os.path.join(out, "monthly_sales"))
    mine = analysis_jobs.monthly_sales(spark, sf0001).select(
        *[F.col(c).cast("string") for c in ["year", "month", "revenue", "order_count"]]
    )
    assert back.exceptAll(mine).count() == 0 and mine.exceptAll(back).count() == 0


def _split_by_month(spark, df, col, folder, months):
    for m in months:
        df.where(F.date_format(col, "yyyy-MM") == m).write.mode("overwrite").parquet(f"{folder}/m={m}")


def test_upsert_keeps_latest_version_across_restarts(spark, sf001):
    raw = read_raw(spark, sf001, "raw_orders")
    root = _scratch()
    src, target, ckpt = f"{root}/src", f"{root}/target", f"{root}/ckpt"
    months = sorted(r[0] for r in raw.select(F.date_format("_loaded_at", "yyyy-MM")).distinct().collect())
    half = len(months) // 2
    # newer half lands first, older versions arrive later and must not win
    _split_by_month(spark, raw, "_loaded_at", src, months[half:])
    upsert_orders(spark, f"{src}/*", RAW_SCHEMAS["raw_orders"], target, ckpt, 1)
    _split_by_month(spark, raw, "_loaded_at", src, months[:half])
    got = upsert_orders(spark, f"{src}/*", RAW_SCHEMAS["raw_orders"], target, ckpt, 1)
    again = upsert_orders(spark, f"{src}/*", RAW_SCHEMAS["raw_orders"], target, ckpt, 1)
    assert got.count() == again.count()
    staged = Models(spark, sf001).stg_orders
    expected_keys = staged.select("order_id").distinct().count()
    assert got.count() == expected_keys
    latest = (
        read_raw(spark, sf001, "raw_orders")
        .where("order_id IS NOT NULL AND customer_id IS NOT NULL")
        .groupBy(F.btrim("order_id", F.lit(" \t\n\r\f\u000b")).alias("order_id"))
        .agg(F.max("_loaded_at").alias("m"))
    )
    mismatch = got.join(latest, "order_id").where(F.col("_loaded_at") != F.col("m"))
    assert mismatch.count() == 0


def test_monthly_revenue_stream_equals_batch_after_restart(spark, sf001):
    raw = read_raw(spark, sf001, "raw_order_items")
    root = _scratch()
    src = f"{root}/src"
    months = sorted(r[0] for r in raw.select(F.date_format("_loaded_at", "yyyy-MM")).distinct().collect())
    half = len(months) // 2
    _split_by_month(spark, raw, "_loaded_at", src, months[:half])
    schema = RAW_SCHEMAS["raw_order_items"]
    run_monthly_revenue(spark, f"{src}/*", schema, f"{root}/t", f"{root}/c", 2)
    _split_by_month(spark, raw, "_loaded_at", src, months[half:])
    got = run_monthly_revenue(spark, f"{src}/*", schema, f"{root}/t", f"{root}/c", 2)
    batch = monthly_revenue(raw)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_jobs_run_on_the_raw_tables(spark, sf0001):
    orders = io_jobs.stream_order_upsert(spark, sf0001)
    assert orders.count() == orders.select("order_id").distinct().count()
    totals = io_jobs.stream_monthly_revenue(spark, sf0001)
    assert totals.agg(F.sum("item_lines")).first()[0] == Models(spark, sf0001).stg_order_items.count()


def test_compacted_snapshot_plus_later_slices_equals_full_history(spark, sf001):
    from sellstar.streaming.order_upsert import compact, current_orders

    raw = read_raw(spark, sf001, "raw_orders")
    root = _scratch()
    src, target, ckpt = f"{root}/src", f"{root}/target", f"{root}/ckpt"
    months = sorted(r[0] for r in raw.select(F.date_format("_loaded_at", "yyyy-MM")).distinct().collect())
    half = len(months) // 2
    _split_by_month(spark, raw, "_loaded_at", src, months[:half])
    upsert_orders(spark, f"{src}/*", RAW_SCHEMAS["raw_orders"], target, ckpt, 2)
    upto = compact(spark, target)
    assert compact(spark, target) == upto
    # A later snapshot whose write was cut short holds only some rows and isn't in the log.
    current_orders(spark, target).limit(3).write.parquet(f"{target}/snapshots/upto={upto + 1}")
    _split_by_month(spark, raw, "_loaded_at", src, months[half:])
    got = upsert_orders(spark, f"{src}/*", RAW_SCHEMAS["raw_orders"], target, ckpt, 2)
    full = spark.read.parquet(f"{target}/slices").drop("batch")
    from sellstar.streaming.order_upsert import latest_per_order

    want = latest_per_order(full)
    assert got.select("order_id", "_loaded_at").exceptAll(want.select("order_id", "_loaded_at")).count() == 0
    assert got.count() == want.count() == current_orders(spark, target).count()


def test_every_export_reads_back_as_its_rows(spark, sf0001):
    from sellstar.operators import analytics

    out = _scratch()
    m = Models(spark, sf0001)
    io_jobs.export_outputs(m, out)
    top = analytics.category_performance(m.fact_orders, m.dim_products, top_n=None).where("revenue_rank <= 15")
    rfm = analytics.rfm_segments(analytics.rfm_metrics(m.fact_orders, m.dim_customers))
    for name, df in (("top_categories", top), ("customer_rfm", rfm)):
        back = read_csv(spark, os.path.join(out, name))
        mine = df.select(*[F.col(c).cast("string") for c in df.columns])
        assert back.columns == df.columns
        assert back.exceptAll(mine).count() == 0 and mine.exceptAll(back).count() == 0, name


def test_current_orders_before_anything_landed(spark):
    from sellstar.streaming.order_upsert import current_orders

    empty = current_orders(spark, _scratch() + "/target")
    assert empty.count() == 0 and "_loaded_at" in empty.columns


def test_running_totals_with_no_files_yet(spark):
    import os as _os

    root = _scratch()
    _os.makedirs(f"{root}/src")
    got = run_monthly_revenue(spark, f"{root}/src", RAW_SCHEMAS["raw_order_items"], f"{root}/t", f"{root}/c")
    assert got.count() == 0 and got.columns == ["month", "item_lines", "revenue", "late_lines"]


def test_old_files_are_loaded_and_bad_rows_stop_the_load(spark, tmp_path):
    import os
    import time

    from pyspark.sql.types import StructType

    from sellstar.sources.incremental import load_new_files

    schema = StructType.fromDDL("order_id string, price double")
    source = tmp_path / "in"
    source.mkdir()
    # made-up extracts, one of them dated ten days before the other
    (source / "new.csv").write_text("order_id,price\na,1.5\n")
    (source / "old.csv").write_text("order_id,price\nb,2.5\n")
    old = time.time() - 10 * 86400
    os.utime(source / "old.csv", (old, old))
    load = lambda: load_new_files(spark, str(source), schema, str(tmp_path / "out"), str(tmp_path / "state"))
    assert {r.order_id for r in load().collect()} == {"a", "b"}
    (source / "bad.csv").write_text("order_id,price\nc,cheap\n")
    with pytest.raises(Exception, match="(?i)malformed|failed"):
        load()


def test_blank_and_null_texts_differ_after_an_export(spark):
    path = _scratch() + "/texts"
    rows = spark.createDataFrame([("a", ""), ("b", None), ("c", 'x "y", z')], "id string, value string")
    write_csv(rows, path)
    assert sorted(read_csv(spark, path).collect()) == sorted(rows.collect())


def test_streams_start_anew_when_their_table_is_replaced(spark, sf0001):
    base = _scratch()
    for table in ("raw_orders", "raw_order_items"):
        rows = read_raw(spark, sf0001, table)
        for mode in ("overwrite", "append", "overwrite"):
            rows.write.mode(mode).parquet(f"{base}/{table}.parquet")
            if table == "raw_orders":
                orders = io_jobs.stream_order_upsert(spark, base)
                assert orders.count() == Models(spark, base).stg_orders.select("order_id").distinct().count()
            else:
                got, want = io_jobs.stream_monthly_revenue(spark, base), monthly_revenue(read_raw(spark, base, table))
                assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)

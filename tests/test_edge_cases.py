"""Edge cases on small raw tables built here (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sellstar.operators import analytics, quality as Q
from sellstar.plans.models import Models
from sellstar.sources.csv_io import read_extract, write_csv
from sellstar.sources.raw import RAW_SCHEMAS, RAW_TABLES

T0 = dt.datetime(2018, 1, 1)


def _rows():
    a, b, c = "a" * 32, "b" * 32, "c" * 32
    return {
        "raw_orders": [
            # padded id on the order side; item side below is unpadded
            (f" {a}\t", "cust1", " Delivered ", "2017-05-01 10:00:00", None, None, None, "2017-05-20 00:00:00", T0),
            (b, "cust2", "canceled", "2017-06-01 09:00:00", None, None, None, "2017-06-20 00:00:00", T0),
            (c, "cust3", "delivered", "2017-07-01 08:00:00", None, None, None, "2017-07-20 00:00:00", T0),
            (None, "cust4", "delivered", "2017-07-02 08:00:00", None, None, None, "2017-07-20 00:00:00", T0),
        ],
        "raw_customers": [
            ("cust1", "person1", "01037", " São Paulo ", " sp"),
            ("cust2", "person1", "01037", "sao paulo", "SP"),
            ("cust3", "   ", "20000", "rio", "rj "),
            ("cust9", None, "30000", "x", "MG"),
        ],
        "raw_order_items": [
            (a, 1, "p1", "s1", "2017-05-05 00:00:00", 10.0, 2.0, T0),
            (b, 1, "p1", "s1", "2017-06-05 00:00:00", 0.0, 0.0, T0),
            (b, 2, "p2", "s1", "2017-06-05 00:00:00", 5.0, 1.0, T0),
            (c, None, "p2", "s2", "2017-07-05 00:00:00", 7.5, 0.5, T0),
            ("d" * 32, 1, "p1", "s1", "2017-07-05 00:00:00", 3.0, 1.0, T0),  # no such order
        ],
        "raw_order_payments": [
            (a, 1, " Credit_Card", 2, 12.0),
            (a, 2, "voucher", 1, -1.0),
            (b, 1, "boleto", 1, 0.0),
            (b, 2, "boleto", 1, None),
        ],
        "raw_order_reviews": [
            ("r1", a, 5, None, 'ok, "fine"\nthanks', "2017-05-21 00:00:00", "2017-05-22 00:00:00"),
        ],
        "raw_products": [
            ("p1", "beleza_saude", 10, 100, 1, 500.0, 10.0, 10.0, 10.0),
            ("p2", None, None, None, None, 0.0, 1.0, 1.0, 1.0),
        ],
        "raw_sellers": [("s1", "1037", "Campinas", "sp"), ("s2", "13000", "campinas", "SP")],
        "raw_category_translation": [("beleza_saude", "health_beauty")],
    }


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, rows in _rows().items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return Models(spark, folder)


def test_staging_rules(tiny):
    cust = {r.customer_id: r for r in tiny.stg_customers.collect()}
    assert cust["cust1"].customer_zip_code_prefix == 1037
    assert cust["cust1"].customer_city == "são paulo" and cust["cust1"].customer_state == "SP"
    assert cust["cust3"].customer_unique_id == ""  # blank-only id is kept, trimmed
    assert "cust9" not in cust  # null person id dropped
    orders = tiny.stg_orders.collect()
    assert len(orders) == 3 and {o.order_status for o in orders} == {"delivered", "canceled"}
    pays = tiny.stg_payments.collect()
    assert [p.payment_value for p in pays if p.order_id == "b" * 32] == [Decimal("0.00")]
    assert {p.payment_type for p in pays} == {"credit_card", "boleto"}


def test_fact_rules(tiny):
    fact = {(r.order_key, r.order_item_sk): r for r in tiny.fact_orders.collect()}
    keys = {k for k, _ in fact}
    # padded order id was trimmed on the order side only, so it still matches the item
    assert "a" * 32 in keys
    assert "d" * 32 not in keys  # orphan item dropped
    assert "b" * 32 in keys  # cancelled order kept
    zero = fact[("b" * 32, "b" * 32 + "-1")]
    assert zero.total_sale_amount == 0 and zero.freight_percentage is None
    null_item = [r for (k, _), r in fact.items() if k == "c" * 32][0]
    assert null_item.order_item_sk is None
    assert Q.values_between(tiny.fact_orders, "price", 0, None, strictly=True).count() == 1


def test_one_person_two_customer_ids(tiny):
    metrics = {r.customer_unique_id: r for r in analytics.rfm_metrics(tiny.fact_orders, tiny.dim_customers).collect()}
    assert metrics["person1"].frequency == 2
    assert metrics["person1"].monetary == Decimal("18.00")
    assert metrics[""].frequency == 1  # the blank person is a person


def test_quoted_text_survives_csv(spark, tiny):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(tiny.raw["raw_order_reviews"], f"{folder}/reviews", single_file=True)
    back = read_extract(spark, f"{folder}/reviews", "raw_order_reviews").collect()
    assert len(back) == 1 and back[0].review_comment_message == 'ok, "fine"\nthanks'


def test_null_semantics_of_checks(spark):
    df = spark.createDataFrame([("x",), (None,)], "v string")
    assert Q.values_between(df.select(F.length("v").alias("n")), "n", 5, 9).count() == 1
    assert Q.regex_patterns(df, "v", ["^x\\z"]).count() == 0
    assert Q.values_in_set(df, "v", ["x"]).count() == 1
    assert Q.distinct_values_set(df, "v", ["x"], mode="in_set").count() == 1
    assert Q.distinct_values_set(df, "v", ["x"]).count() == 1


def test_empty_input(spark):
    empty = spark.createDataFrame([], "g string, t timestamp, x double")
    as_of = dt.datetime(2018, 10, 20)
    assert Q.recent_data(empty, "t", as_of, dt.timedelta(days=1)).count() == 1
    assert Q.grouped_recent_data(empty, ["g"], "t", as_of, dt.timedelta(days=1)).count() == 0
    assert Q.column_stat_between(empty, "x", "mean", 50, 200).count() == 0
    assert Q.row_count_between(empty, 1, None).count() == 1
    for check in (Q.not_null(empty, "x"), Q.unique(empty, "x"), Q.values_between(empty, "x", 0, 1),
                  Q.compound_unique(empty, ["g", "x"]), Q.within_n_stdevs(empty, "x", ["g"]),
                  Q.values_increasing(empty, "x", "t", group_by=["g"]),
                  Q.data_every_period(empty, "t")):
        assert check.count() == 0


def test_raw_tables_cover_every_extract():
    assert set(_rows()) == set(RAW_TABLES)


def test_scale_settings():
    from sellstar.session import scale_settings

    big = scale_settings(100 * 1024**4, total_cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = scale_settings(10 * 1024**2, total_cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 16


def test_inferred_extract_schema_keeps_ids_and_times_as_text(spark, tiny):
    from sellstar.sources.csv_io import infer_extract_schema

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_csv(tiny.raw["raw_customers"], f"{folder}/customers", single_file=True)
    write_csv(tiny.raw["raw_order_items"], f"{folder}/items", single_file=True)
    cust = {f.name: f.dataType.simpleString() for f in infer_extract_schema(spark, f"{folder}/customers", 1.0)}
    items = {f.name: f.dataType.simpleString() for f in infer_extract_schema(spark, f"{folder}/items", 1.0)}
    assert cust["customer_zip_code_prefix"] == "string" and cust["customer_id"] == "string"
    assert items["shipping_limit_date"] == "string" and items["price"] == "double"
    # every *_id column is treated as an identifier and kept as text
    assert items["order_item_id"] == "string"

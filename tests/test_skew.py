"""Hot keys: one order, one person and one seller hold a third of the rows.

All rows are made up for the test. Results with forced skew-join splitting
(and no broadcasts) must equal the results of a plain run.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sellstar.operators import analytics, quality as Q
from sellstar.plans.models import Models
from sellstar.sources.raw import RAW_SCHEMAS

N = 3000
T0 = dt.datetime(2018, 1, 1)


@pytest.fixture(scope="module")
def skewed(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")

    def write(name, df):
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))

    ids = spark.range(N)
    hot = F.col("id") % 3 == 0
    order_id = F.when(hot, F.lit("hot")).otherwise(F.concat(F.lit("o"), F.col("id").cast("string")))
    day = F.date_format(F.date_add(F.lit(dt.date(2017, 1, 1)), (F.col("id") % 300).cast("int")), "yyyy-MM-dd 10:00:00")
    write("raw_orders", ids.where(~hot | (F.col("id") == 0)).select(
        order_id.alias("order_id"), F.concat(F.lit("c"), order_id).alias("customer_id"),
        F.lit("delivered").alias("order_status"), day.alias("order_purchase_timestamp"),
        F.lit(None).cast("string").alias("order_approved_at"), F.lit(None).cast("string").alias("order_delivered_carrier_date"),
        F.lit(None).cast("string").alias("order_delivered_customer_date"), day.alias("order_estimated_delivery_date"),
        F.lit(T0).alias("_loaded_at"),
    ))
    write("raw_customers", ids.where(~hot | (F.col("id") == 0)).select(
        F.concat(F.lit("c"), order_id).alias("customer_id"),
        F.when(F.col("id") % 2 == 0, F.lit("hot_person")).otherwise(F.concat(F.lit("p"), F.col("id").cast("string"))).alias("customer_unique_id"),
        F.lit("01000").alias("customer_zip_code_prefix"), F.lit("x").alias("customer_city"), F.lit("SP").alias("customer_state"),
    ))
    write("raw_order_items", ids.select(
        order_id.alias("order_id"), (F.col("id") + 1).alias("order_item_id"),
        F.concat(F.lit("p"), (F.col("id") % 50).cast("string")).alias("product_id"),
        F.when(hot, F.lit("hot_seller")).otherwise(F.concat(F.lit("s"), (F.col("id") % 20).cast("string"))).alias("seller_id"),
        day.alias("shipping_limit_date"), (F.col("id") % 97 + 1).cast("double").alias("price"),
        (F.col("id") % 7).cast("double").alias("freight_value"), F.lit(T0).alias("_loaded_at"),
    ))
    write("raw_order_payments", ids.select(
        order_id.alias("order_id"), (F.col("id") % 5 + 1).alias("payment_sequential"), F.lit("boleto").alias("payment_type"),
        F.lit(1).cast("long").alias("payment_installments"), (F.col("id") % 11).cast("double").alias("payment_value"),
    ))
    write("raw_products", spark.range(50).select(
        F.concat(F.lit("p"), F.col("id").cast("string")).alias("product_id"), F.lit("cat").alias("product_category_name"),
        F.lit(1).cast("long").alias("product_name_lenght"), F.lit(1).cast("long").alias("product_description_lenght"),
        F.lit(1).cast("long").alias("product_photos_qty"), F.lit(1.0).alias("product_weight_g"),
        F.lit(1.0).alias("product_length_cm"), F.lit(1.0).alias("product_height_cm"), F.lit(1.0).alias("product_width_cm"),
    ))
    for name in ("raw_order_reviews", "raw_sellers", "raw_category_translation"):
        write(name, spark.createDataFrame([], RAW_SCHEMAS[name]))
    return folder


def _results(spark, folder):
    m = Models(spark, folder)
    rfm = analytics.rfm_metrics(m.fact_orders, m.dim_customers)
    return {
        "fact": sorted(tuple(r) for r in m.fact_orders.select("order_item_sk", "customer_key", "total_sale_amount").collect()),
        "rfm": sorted(tuple(r) for r in rfm.collect()),
        "orphans": Q.relationships(m.fact_orders, "customer_key", m.dim_customers, "customer_key").count(),
        "order_up": sorted(tuple(r) for r in Q.values_increasing(
            m.stg_payments, "payment_sequential", group_by=["order_id"], strictly=False).collect()),
        "sellers": sorted(tuple(r) for r in Q.group_quantile(m.fact_orders, "price", 0.5, ["seller_key"]).collect()),
    }


def test_hot_keys_give_the_same_results_with_skew_splitting(spark, skewed):
    plain = _results(spark, skewed)
    keys = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        split = _results(spark, skewed)
        fact = Models(spark, skewed).fact_orders
        fact.collect()
        assert "SortMergeJoin(skew=true)" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert split == plain
    assert len(plain["fact"]) == N
    hot = [r for r in plain["rfm"] if r[0] == "hot_person"][0]
    assert hot[3] >= 1  # the hot person has a frequency


def test_ordering_check_splits_a_hot_group(spark, skewed):
    m = Models(spark, skewed)
    whole = Q.previous_in_order(m.stg_payments, "payment_value", "payment_sequential", ["order_id"])
    split = Q.previous_in_order(
        m.stg_payments, "payment_value", "payment_sequential", ["order_id"], rows_per_bucket=100
    )
    # the hot order has many rows per sequence number; compare per-row multisets of
    # (order, sequence) to ensure nothing is lost or duplicated when split
    cols = ["order_id", "payment_sequential"]
    assert whole.select(*cols).exceptAll(split.select(*cols)).count() == 0
    assert split.count() == whole.count() == m.stg_payments.count()

"""Which traits of a first purchase go with buying again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAITS = ("category", "seller", "payment_type", "review_score", "late")


def order_traits(
    stg_orders: DataFrame, stg_order_items: DataFrame, stg_payments: DataFrame, stg_reviews: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """order_key, trait and value, for every value that an order has; orders in time have no value of ``late``."""
    labels = dim_products.select(F.col("product_key").alias("product_id"), "category_name")
    late = F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")
    values = {
        "category": (stg_order_items.join(labels, "product_id"), F.col("category_name")),
        "seller": (stg_order_items, F.col("seller_id")),
        "payment_type": (stg_payments, F.col("payment_type")),
        "review_score": (stg_reviews.where("review_score BETWEEN 1 AND 5"), F.col("review_score").cast("string")),
        "late": (stg_orders.where(late), F.lit("yes")),
    }
    parts = [rows.select(F.col("order_id").alias("order_key"), F.lit(trait).alias("trait"), value.alias("value")) for trait, (rows, value) in values.items()]
    return reduce(DataFrame.unionByName, parts).where("value IS NOT NULL")


def repeat_purchase_drivers(fact_orders: DataFrame, dim_customers: DataFrame, traits: DataFrame) -> DataFrame:
    """Per trait and value of the first purchase: persons, how many bought again, their share and its lift.

    A first purchase is all orders of a person's first day. Persons with several values
    count in each; those without one count under NULL, and as 'no' for ``late``. The lift
    compares a share with that of all persons. ``traits`` are rows of `order_traits`.
    """
    people = dim_customers.select("customer_key", F.col("customer_unique_id").alias("person")).distinct()
    bought = fact_orders.select("order_key", "customer_key", F.to_date("date_key", "yyyyMMdd").alias("date")).distinct()
    orders = bought.join(people, "customer_key").select("person", "order_key", "date").distinct().checkpoint()
    persons = orders.groupBy("person").agg(F.min("date").alias("date"), (F.max("date") > F.min("date")).alias("repeated"))
    counts = [F.count("*").alias("persons"), F.count_if("repeated").alias("repeat_persons")]

    found = orders.join(persons, ["person", "date"]).join(traits, "order_key").select("trait", "value", "person", "repeated").distinct().checkpoint()
    everyone = persons.agg(F.count("*").alias("all_persons"), F.count_if("repeated").alias("all_repeated"))
    described = found.select("trait", "person", "repeated").distinct().groupBy("trait").agg(*counts)
    without = (
        everyone.select("*", F.explode(F.array(*map(F.lit, TRAITS))).alias("trait")).join(described, "trait", "left")
        .select(
            "trait", F.when(F.col("trait") == "late", "no").alias("value"),
            (F.col("all_persons") - F.coalesce("persons", F.lit(0))).alias("persons"),
            (F.col("all_repeated") - F.coalesce("repeat_persons", F.lit(0))).alias("repeat_persons"),
        )
        .where("persons > 0")
    )
    rate = F.col("repeat_persons") / F.col("persons")
    # One row, so the product has a row for each trait and value.
    return found.groupBy("trait", "value").agg(*counts).unionByName(without).crossJoin(F.broadcast(everyone)).select(
        "trait", "value", "persons", "repeat_persons", rate.alias("repeat_rate"),
        F.try_divide(rate, F.col("all_repeated") / F.col("all_persons")).alias("lift"),
    )

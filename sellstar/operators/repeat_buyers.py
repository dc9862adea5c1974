"""How likely a first-time buyer is to buy again.

A person's first purchase day is described by what was known then: spend, freight,
products, the category of the dearest one, payment and state. Buying again takes
time, so how long ago that day lies belongs to the description as well. A logistic
regression is fitted to all persons where their rows are; its intercept is free, so
the mean estimate is the real share of repeat buyers.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LABELS = ["category", "payment_type", "state"]
AMOUNTS = ["spend", "freight", "lines", "products", "orders", "instalments"]
# Days after which the chance to have come back grows more slowly.
BENDS = (30, 90, 180, 365)
# Columns of the hashed description; there are about a hundred labels.
WIDTH = 1 << 10


def first_purchases(fact_orders: DataFrame, dim_customers: DataFrame, stg_payments: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per person: first purchase date, ``repeated`` and what is known of that day.

    A day's category is that of its dearest line, its payment type that of its largest
    payment. ``repeated`` says whether the person bought on a later date.
    """
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("double")
    orders = fact_orders.groupBy("customer_key", "order_key", F.to_date("date_key", "yyyyMMdd").alias("date")).agg(
        money("total_sale_amount").alias("spend"), money("freight_value").alias("freight"), F.count("*").alias("lines"),
        F.approx_count_distinct("product_key").alias("products"), F.max(F.struct("price", "product_key")).alias("dearest"),
    )
    payments = stg_payments.groupBy(F.col("order_id").alias("order_key")).agg(
        F.max(F.struct("payment_value", "payment_type")).alias("paid"), F.max("payment_installments").alias("instalments")
    )
    people = dim_customers.groupBy("customer_key", "customer_unique_id").agg(F.min("customer_state").alias("state"))
    days = (
        orders.join(payments, "order_key", "left").join(people, "customer_key").groupBy("customer_unique_id", "date")
        .agg(
            *[F.sum(c).alias(c) for c in ("spend", "freight", "lines", "products")], F.count_distinct("order_key").alias("orders"),
            F.max("instalments").alias("instalments"), F.max("dearest").alias("dearest"), F.max("paid").alias("paid"), F.min("state").alias("state"),
        )
    )
    day = F.struct(*AMOUNTS, F.col("dearest.product_key").alias("product_key"), F.col("paid.payment_type").alias("payment_type"), "state")
    persons = days.groupBy("customer_unique_id").agg(
        F.min("date").alias("first_purchase_date"), (F.max("date") > F.min("date")).alias("repeated"), F.min_by(day, "date").alias("day")
    )
    categories = dim_products.groupBy("product_key").agg(F.min("category_name").alias("category"))
    return persons.select("customer_unique_id", "first_purchase_date", "repeated", "day.*").join(categories, "product_key", "left").drop("product_key")


def repeat_buyer_scores(purchases: DataFrame) -> DataFrame:
    """Estimated chance of each person to buy again on a later date, from rows of `first_purchases`.

    Persons alike in everything used get the same estimate. Missing amounts count as 0.
    """
    persons = purchases.checkpoint()
    newest = persons.agg(F.max("first_purchase_date")).first()[0]
    result = ["customer_unique_id", "first_purchase_date", "repeated"]
    if newest is None:
        return persons.select(*result, F.lit(None).cast("double").alias("probability"))
    since = F.datediff(F.lit(newest), "first_purchase_date").cast("double")
    described = persons.select(
        *result, F.col("repeated").cast("double").alias("label"), *[F.coalesce(c, F.lit("")).alias(c) for c in LABELS],
        *[F.log1p(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c) for c in AMOUNTS],
        since.alias("days"), *[F.least(since, F.lit(float(b))).alias(f"days_{b}") for b in BENDS],
    )
    columns = [*LABELS, *AMOUNTS, "days", *[f"days_{b}" for b in BENDS]]
    hashed = FeatureHasher(inputCols=columns, outputCol="features", numFeatures=WIDTH).transform(described)
    model = LogisticRegression(maxIter=50, regParam=1e-3, standardization=True).fit(hashed.select("label", "features"))
    return model.transform(hashed).select(*result, vector_to_array("probability")[1].alias("probability"))

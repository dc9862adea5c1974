"""Reports on how the marketplace serves its customers: delivery, sellers, reviews and return visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL
from sellstar.operators.quantiles import with_rank


def delivered_orders(stg_orders: DataFrame) -> DataFrame:
    """One row per delivered order with the dates ``bought``, ``delivered`` and ``estimated``.

    Repeated order rows count as one order with the earliest purchase and the
    latest delivery and estimate.
    """
    return (
        stg_orders.groupBy("order_id", "customer_id")
        .agg(
            F.min(F.to_date("order_purchase_timestamp")).alias("bought"),
            F.max(F.to_date("order_delivered_customer_date")).alias("delivered"),
            F.max(F.to_date("order_estimated_delivery_date")).alias("estimated"),
        )
        .where("delivered IS NOT NULL")
    )


def delivery_delay_report(stg_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Days to delivery against the estimate, per purchase month and customer state; see `delivered_orders`."""
    states = dim_customers.select(F.col("customer_key").alias("customer_id"), "customer_state").distinct()
    late = F.count_if(F.col("delivered") > F.col("estimated"))
    return (
        delivered_orders(stg_orders).join(states, "customer_id", "left")
        .groupBy(F.date_format("bought", "yyyy-MM").alias("month"), "customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.avg(F.datediff("delivered", "bought")).alias("mean_days"),
            F.avg(F.datediff("estimated", "bought")).alias("mean_estimated_days"),
            F.avg(F.datediff("delivered", "estimated")).alias("mean_delay_days"),
            late.alias("late_orders"),
            (late / F.count("*")).alias("late_share"),
        )
    )


def seller_performance(facts: DataFrame) -> DataFrame:
    """Revenue, items, freight share and late shipping per seller, ranked by revenue.

    ``facts`` are fact rows with their ``shipping_limit_date`` and
    ``order_delivered_carrier_date``. They are summed per seller once.
    """
    handed = F.col("order_delivered_carrier_date")
    late = F.count_if(handed > F.col("shipping_limit_date"))
    per_seller = facts.groupBy("seller_key").agg(
        F.coalesce(F.sum("total_sale_amount"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
        F.count("*").alias("items"),
        F.avg(F.col("freight_percentage").cast("double")).alias("mean_freight_share"),
        F.try_divide(late, F.count(handed)).alias("late_shipping_share"),
    )
    return with_rank(per_seller.checkpoint(), "revenue", "revenue_rank").withColumn("revenue_rank", F.col("revenue_rank").cast("int"))


def review_score_summary(
    stg_reviews: DataFrame, stg_orders: DataFrame, stg_order_items: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Review scores by product category, by delivery delay, and by both.

    A review counts once in each category of its order, and once in its delay
    band. Orders without a delivery are 'undelivered'; reviews of orders without
    a labelled product have a NULL category.
    """
    reviews = stg_reviews.select("review_id", "order_id", "review_score").distinct().where("review_score BETWEEN 1 AND 5")
    days = F.datediff("delivered", "estimated")
    bands = (
        stg_orders.groupBy("order_id")
        .agg(
            F.max("order_delivered_customer_date").alias("delivered"),
            F.max("order_estimated_delivery_date").alias("estimated"),
        )
        .where("delivered IS NOT NULL")
        .select("order_id", F.when(days <= 0, "on_time").when(days <= 7, "late_1_7").otherwise("late_8_plus").alias("delay_band"))
    )
    labels = dim_products.where("category_name IS NOT NULL").select(F.col("product_key").alias("product_id"), "category_name")
    categories = stg_order_items.select("order_id", "product_id").distinct().join(labels, "product_id").select("order_id", "category_name").distinct()
    banded = reviews.join(bands, "order_id", "left").withColumn("delay_band", F.coalesce("delay_band", F.lit("undelivered")))
    counts = [F.count("*").alias("reviews"), F.sum("review_score").alias("total"), F.count_if(F.col("review_score") <= 2).alias("low")]
    both = banded.join(categories, "order_id", "left").groupBy("category_name", "delay_band").agg(*counts)
    sums = [F.sum(c).alias(c) for c in ("reviews", "total", "low")]
    none = F.lit(None).cast("string")
    levels = (
        both.withColumn("level", F.lit("both"))
        .unionByName(both.groupBy("category_name").agg(*sums).withColumns({"level": F.lit("category"), "delay_band": none}))
        .unionByName(banded.groupBy("delay_band").agg(*counts).withColumns({"level": F.lit("delay_band"), "category_name": none}))
    )
    return levels.select(
        "level", "category_name", "delay_band", "reviews",
        (F.col("total") / F.col("reviews")).alias("mean_score"), (F.col("low") / F.col("reviews")).alias("low_share"),
    )


def cohort_retention(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """How many people of each first-purchase month buy again in later months, and what they spend.

    Facts are summed per customer and month before they meet the customers, so a
    person has at most one row per month from there on.
    """
    month = F.trunc(F.to_date("date_key", "yyyyMMdd"), "month")
    spent = fact_orders.groupBy("customer_key", month.alias("month")).agg(F.sum("total_sale_amount").alias("spend"))
    people = dim_customers.select("customer_key", "customer_unique_id").distinct()
    active = spent.join(people, "customer_key").groupBy("customer_unique_id", "month").agg(F.sum("spend").alias("spend"))
    cohort = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cells = (
        active.withColumn("cohort", cohort)
        .groupBy("cohort", F.months_between("month", "cohort").cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_persons"), F.coalesce(F.sum("spend"), F.lit(0)).cast(MONEY_TOTAL).alias("revenue"))
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_persons"))).over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        F.date_format("cohort", "yyyy-MM").alias("cohort_month"), "months_since", "cohort_size", "active_persons",
        (F.col("active_persons") / F.col("cohort_size")).alias("retention"), "revenue",
    )

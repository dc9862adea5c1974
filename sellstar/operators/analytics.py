"""Retail analytics over the star schema: sales, categories and RFM retention.

Design notes for large inputs:

* Facts are aggregated *before* they meet a dimension that grows with the
  data (products, customers), so the join shuffles one row per key instead of
  one row per item line; partial aggregation absorbs hot sellers or products.
* Only tables with a size fixed by their definition are broadcast: the
  calendar (one row per day), one-row scalars and literal lookup lists.
* Windows without a partition run only over aggregated rows whose count is
  bounded by the calendar or by a handful of segments/categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL, count_ratio, money_mean, money_sum, ratio
from sellstar.operators.quantiles import approx_cut_points, lower_cut_points_many

RFM_PROBS = [0.2, 0.4, 0.6, 0.8]

# RFM segments in rule order; the first rule a person meets wins.
SEGMENT_RULES = [
    ("Champions", "r_score >= 4 AND f_score >= 4 AND m_score >= 4"),
    ("Loyal Customers", "r_score >= 3 AND f_score >= 4"),
    ("Potential Loyalists", "r_score >= 4 AND f_score >= 2"),
    ("Promising", "r_score >= 4"),
    ("At-Risk Customers", "r_score <= 2 AND (f_score >= 3 OR m_score >= 3)"),
]
DEFAULT_SEGMENT = "Need Attention"

# Retention audiences: segment, priority, action.
RETENTION_TARGETS = [
    ("At-Risk Customers", 1, "win_back"),
    ("Champions", 2, "protect"),
    ("Promising", 3, "convert"),
]


def monthly_sales(fact_orders: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Revenue (price + freight) and distinct orders per calendar month.

    The calendar is broadcast (its size is the number of days it spans);
    Spark plans the distinct count as an aggregation on (month, order) first,
    so no single order or month funnels into one task.
    """
    days = F.broadcast(dim_date.select("date_key", "year", "month"))
    return (
        fact_orders.select("date_key", "order_key", "total_sale_amount")
        .join(days, "date_key")
        .groupBy("year", "month")
        .agg(
            money_sum("total_sale_amount").alias("revenue"),
            F.count_distinct("order_key").alias("order_count"),
        )
        .orderBy("year", "month")
    )


def sales_summary(monthly: DataFrame) -> DataFrame:
    """Revenue share, peak flag and growth over the same month a year earlier.

    Input rows are months, so the global windows here stay small.
    """
    m = monthly.select("year", "month", "revenue")
    prior = m.select(
        (F.col("year") + 1).alias("year"), "month", F.col("revenue").alias("prior_year_revenue")
    )
    everything = Window.partitionBy()
    peak_order = Window.orderBy(F.desc("revenue"), "year", "month")
    return (
        m.join(prior, ["year", "month"], "left")
        .select(
            "year",
            "month",
            "revenue",
            ratio(F.col("revenue"), F.sum("revenue").over(everything), 4).alias("revenue_share"),
            (F.row_number().over(peak_order) == 1).alias("is_peak"),
            F.col("prior_year_revenue").cast(MONEY_TOTAL).alias("prior_year_revenue"),
            F.round(F.try_divide(F.col("revenue"), F.col("prior_year_revenue")) - 1, 4)
            .cast("double")
            .alias("yoy_growth"),
        )
        .orderBy("year", "month")
    )


def category_totals(fact_orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Per category label: revenue, items sold, price sum and price count.

    Facts are first reduced to one row per product (partial aggregation on
    the map side), then joined to the product dimension.
    """
    per_product = fact_orders.groupBy("product_key").agg(
        F.sum("total_sale_amount").alias("revenue"),
        F.count("*").alias("items_sold"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
    )
    products = dim_products.where(F.col("category_name").isNotNull()).select(
        "product_key", "category_name"
    )
    return (
        per_product.join(products, "product_key")
        .groupBy("category_name")
        .agg(
            F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"),
            F.sum("items_sold").alias("items_sold"),
            F.sum("price_sum").alias("price_sum"),
            F.sum("price_n").alias("price_n"),
        )
    )


def category_performance(
    fact_orders: DataFrame, dim_products: DataFrame, top_n: int | None = 15
) -> DataFrame:
    """Revenue, items and mean price per category, ranked both ways.

    Keeps categories in the top ``top_n`` of either ranking (all when None).
    Ties share a rank.
    """
    totals = category_totals(fact_orders, dim_products)
    ranked = totals.select(
        "category_name",
        "revenue",
        "items_sold",
        money_mean(F.col("price_sum"), F.col("price_n")).alias("mean_price"),
        F.rank().over(Window.orderBy(F.desc("revenue"))).cast("int").alias("revenue_rank"),
        F.rank().over(Window.orderBy(F.desc("items_sold"))).cast("int").alias("items_rank"),
    )
    if top_n is not None:
        ranked = ranked.where((F.col("revenue_rank") <= top_n) | (F.col("items_rank") <= top_n))
    return ranked.orderBy("revenue_rank", "category_name")


def translate_categories(dim_products: DataFrame, translation: DataFrame) -> DataFrame:
    """English label per category label in use, falling back to the label itself."""
    used = dim_products.where(F.col("category_name").isNotNull()).select("category_name").distinct()
    labels = translation.select(
        F.col("product_category_name").alias("category_name"),
        F.col("category_english").alias("english"),
    )
    return used.join(labels, "category_name", "left").select(
        "category_name",
        F.coalesce("english", "category_name").alias("category_english"),
        F.col("english").isNotNull().alias("translated"),
    )


def customer_facts(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Facts reduced to (customer_key, order) rows, matched to their persons.

    A customer key that maps to several persons (repeated, conflicting
    customer rows) attaches its facts to each of them.
    """
    per_order = fact_orders.groupBy("customer_key", "order_key").agg(
        F.max(F.to_date("date_key", "yyyyMMdd")).alias("last_date"),
        F.sum("total_sale_amount").alias("spend"),
    )
    people = dim_customers.select("customer_key", "customer_unique_id").distinct()
    return per_order.join(people, "customer_key")


def rfm_metrics(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Recency (days), frequency (distinct orders) and spend per person.

    ``as_of`` is the latest purchase date over all fact rows plus one day;
    it is a one-row aggregate, broadcast to every partition.
    """
    as_of = fact_orders.agg(
        F.date_add(F.max(F.to_date("date_key", "yyyyMMdd")), 1).alias("as_of")
    )
    per_person = (
        customer_facts(fact_orders, dim_customers)
        .groupBy("customer_unique_id")
        .agg(
            F.max("last_date").alias("last_purchase_date"),
            F.count_distinct("order_key").alias("frequency"),
            F.sum("spend").cast(MONEY_TOTAL).alias("monetary"),
        )
    )
    return per_person.crossJoin(F.broadcast(as_of)).select(
        "customer_unique_id",
        "last_purchase_date",
        F.datediff("as_of", "last_purchase_date").cast("bigint").alias("recency_days"),
        "frequency",
        "monetary",
    )


RFM_COLUMNS = (("recency_days", "r"), ("frequency", "f"), ("monetary", "m"))


def rfm_cut_points(metrics: DataFrame, exact: bool = True) -> DataFrame:
    """One row with the quintile cut points of recency, frequency and spend,
    named ``r_cut_1 .. m_cut_4``."""
    cols = [c for c, _ in RFM_COLUMNS]
    if exact:
        cuts = lower_cut_points_many(metrics, cols, RFM_PROBS)
    else:
        parts = [approx_cut_points(metrics, c, RFM_PROBS) for c in cols]
        cuts = parts[0].select(*[F.col(x).alias(f"{cols[0]}_{x}") for x in parts[0].columns])
        for c, part in zip(cols[1:], parts[1:]):
            cuts = cuts.crossJoin(part.select(*[F.col(x).alias(f"{c}_{x}") for x in part.columns]))
    return cuts.select(
        *[
            F.col(f"{c}_cut_{i + 1}").alias(f"{prefix}_cut_{i + 1}")
            for c, prefix in RFM_COLUMNS
            for i in range(len(RFM_PROBS))
        ]
    )


def _above(value: str, prefix: str) -> Column:
    """Number of cut points strictly below ``value`` (0 when value is NULL)."""
    terms = [
        F.when(F.col(f"{prefix}_cut_{i + 1}") < F.col(value), 1).otherwise(0)
        for i in range(len(RFM_PROBS))
    ]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def rfm_segments(
    metrics: DataFrame,
    cut_points: DataFrame | None = None,
    materialize: bool = True,
    rules: list[tuple[str, str]] | None = None,
    default_segment: str = DEFAULT_SEGMENT,
) -> DataFrame:
    """Scores 1-5 per metric from the cut points, then the first matching segment.

    The cut points are one row, broadcast next to every person; equal values
    always get equal scores. ``rules`` (segment name, SQL condition on
    ``r_score``, ``f_score``, ``m_score``) replace the default rules in
    order; ``default_segment`` names everyone else. With ``materialize`` the
    per-person metrics are checkpointed to the shared checkpoint folder
    first, so the fact-customer aggregation behind them runs once rather
    than once per use.
    """
    if materialize and cut_points is None:
        metrics = metrics.checkpoint(eager=True)
    cuts = cut_points if cut_points is not None else rfm_cut_points(metrics)
    scored = metrics.crossJoin(F.broadcast(cuts)).select(
        "customer_unique_id",
        "recency_days",
        "frequency",
        "monetary",
        (5 - _above("recency_days", "r")).cast("int").alias("r_score"),
        (1 + _above("frequency", "f")).cast("int").alias("f_score"),
        (1 + _above("monetary", "m")).cast("int").alias("m_score"),
    )
    segment = None
    for name, rule in rules or SEGMENT_RULES:
        cond = F.expr(rule)
        segment = F.when(cond, name) if segment is None else segment.when(cond, name)
    return scored.withColumn("segment", segment.otherwise(default_segment))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, revenue, shares, mean spend and mean recency per segment."""
    per = segments.groupBy("segment").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").cast(MONEY_TOTAL).alias("revenue"),
        money_mean(F.sum("monetary"), F.count("monetary")).alias("mean_spend"),
        F.round(F.avg("recency_days"), 1).cast("double").alias("mean_recency"),
    )
    everything = Window.partitionBy()
    return per.select(
        "segment",
        "customers",
        count_ratio(F.col("customers"), F.sum("customers").over(everything), 4).alias("customer_share"),
        "revenue",
        ratio(F.col("revenue"), F.sum("revenue").over(everything), 4).alias("revenue_share"),
        "mean_spend",
        "mean_recency",
    ).orderBy(F.desc("revenue"), "segment")


def rfm_score_grid(segments: DataFrame) -> DataFrame:
    """Recency score by frequency score: persons, revenue and mean spend per
    cell, with each cell's share of persons. The 25 cells are the table behind
    a recency-frequency heat map or bubble chart."""
    cells = segments.groupBy("r_score", "f_score").agg(
        F.count("*").alias("customers"),
        F.sum("monetary").cast(MONEY_TOTAL).alias("revenue"),
        money_mean(F.sum("monetary"), F.count("monetary")).alias("mean_spend"),
    )
    return cells.select(
        "r_score",
        "f_score",
        "customers",
        count_ratio(F.col("customers"), F.sum("customers").over(Window.partitionBy()), 4).alias(
            "customer_share"
        ),
        "revenue",
        "mean_spend",
    ).orderBy("r_score", "f_score")


def repeat_purchase_stats(metrics: DataFrame) -> DataFrame:
    """Mean orders per person and the share of one-time buyers."""
    n = F.count("*")
    return metrics.agg(
        n.alias("customers"),
        F.round(F.avg("frequency"), 4).cast("double").alias("mean_frequency"),
        count_ratio(F.count_if(F.col("frequency") == 1), n, 4).alias("one_time_share"),
        F.count_if(F.col("frequency") >= 2).alias("repeat_customers"),
    )


def retention_targets(segments: DataFrame) -> DataFrame:
    """Prioritised audiences: win back, protect, convert."""
    priority, action = None, None
    for seg, prio, act in RETENTION_TARGETS:
        cond = F.col("segment") == seg
        priority = F.when(cond, prio) if priority is None else priority.when(cond, prio)
        action = F.when(cond, act) if action is None else action.when(cond, act)
    return segments.where(F.col("segment").isin([s for s, _, _ in RETENTION_TARGETS])).select(
        "customer_unique_id",
        "segment",
        priority.cast("int").alias("priority"),
        action.alias("action"),
        "monetary",
        "recency_days",
    )


def payments_per_order(stg_payments: DataFrame) -> DataFrame:
    """One row per order: payment count, total, largest instalments, types.

    The type set per order is bounded by the few payment types, and it is
    deduplicated map-side, so a hot order cannot grow one buffer unboundedly.
    """
    return stg_payments.groupBy("order_id").agg(
        F.count("*").alias("payments"),
        money_sum("payment_value").alias("payment_total"),
        F.max("payment_installments").alias("max_installments"),
        F.sort_array(F.collect_set("payment_type")).alias("payment_types"),
    )


def approx_rfm_cut_points(metrics: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quintile cut points, one row per (metric, quantile), from one pass."""
    cuts = metrics.agg(
        *[F.percentile_approx(F.col(c).cast("double"), RFM_PROBS, accuracy).alias(c) for c, _ in RFM_COLUMNS]
    )
    rows = [
        F.struct(F.lit(c).alias("metric"), F.lit(p).alias("quantile"), F.col(c)[i].alias("cut_point"))
        for c, _ in RFM_COLUMNS
        for i, p in enumerate(RFM_PROBS)
    ]
    return cuts.select(F.inline(F.array(*rows))).where("cut_point IS NOT NULL")


def approx_monthly_buyers(fact_orders: DataFrame, dim_customers: DataFrame, log_size: int = 14) -> DataFrame:
    """Estimated distinct buying persons per purchase month, from one theta sketch each.

    A sketch keeps up to ``2 ** log_size`` hashed persons: months with fewer are
    exact, and the others have a standard error below one percent.
    """
    month = F.concat_ws("-", F.substring("date_key", 1, 4), F.substring("date_key", 5, 2)).alias("month")
    people = dim_customers.select("customer_key", "customer_unique_id").distinct()
    buys = fact_orders.select("customer_key", month).distinct().join(people, "customer_key")
    # Sketches pass over empty texts, but a blank id is a person too.
    person = F.concat(F.lit("#"), "customer_unique_id")
    sketches = buys.groupBy("month").agg(F.theta_sketch_agg(person, log_size).alias("sketch"))
    return sketches.select("month", F.theta_sketch_estimate("sketch").cast("double").alias("buyers")).orderBy("month")

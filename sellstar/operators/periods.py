"""Gapless series over calendar periods: sales per period, and order intake per hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellstar.functions.dates import week_start
from sellstar.functions.money import MONEY_TOTAL
from sellstar.operators.calendars import spine_from_bounds

GRAINS = ("hour", "day", "week", "month", "quarter", "year")


def start_of(time: Column, grain: str) -> Column:
    """The first instant of the hour, day, week (from Sunday), month, quarter or year that ``time`` is in."""
    if grain == "week":
        return week_start(time).cast("timestamp")
    return F.date_trunc(grain, time)


def spine(bounds: DataFrame, grain: str, name: str = "period_start") -> DataFrame:
    """Starts of all periods from that of column ``first`` through that of ``last``, of a one-row table."""
    first, last = start_of(F.col("first"), grain), start_of(F.col("last"), grain)
    # One period longer, as the spine leaves its end out.
    step = {"hour": "1 hour", "day": "1 day", "week": "7 days", "month": "1 month", "quarter": "3 months", "year": "1 year"}[grain]
    ends = bounds.select(first.alias("first"), (last + F.expr(f"INTERVAL {step}")).alias("after"))
    if grain != "hour":
        ends = ends.select(F.col("first").cast("date").alias("first"), F.col("after").cast("date").alias("after"))
    return spine_from_bounds(ends, "first", "after", grain, name).select(F.col(name).cast("timestamp").alias(name))


def sales_by_period(facts: DataFrame) -> DataFrame:
    """Revenue and distinct orders per hour, day, week, month, quarter and year, without gaps.

    ``facts`` are fact rows with their ``order_purchase_timestamp``; rows without one
    count nowhere. Facts are summed per order and hour once. An order counts in a
    period where its hour before lies in another one, so all six series are sums over
    one short hourly table.
    """
    hours = (
        facts.where(F.col("order_purchase_timestamp").isNotNull())
        .groupBy("order_key", F.date_trunc("hour", "order_purchase_timestamp").alias("hour"))
        .agg(F.sum("total_sale_amount").alias("revenue"))
    )
    before = F.lag("hour").over(Window.partitionBy("order_key").orderBy("hour"))
    new = [F.count_if(F.col("before").isNull() | (start_of(F.col("before"), g) != start_of(F.col("hour"), g))).alias(f"new_{g}") for g in GRAINS]
    hourly = hours.withColumn("before", before).groupBy("hour").agg(F.sum("revenue").alias("revenue"), *new).checkpoint()
    bounds = hourly.agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    periods = hourly.select("revenue", F.explode(F.array(*[
        F.struct(F.lit(g).alias("grain"), start_of(F.col("hour"), g).alias("period_start"), F.col(f"new_{g}").alias("orders")) for g in GRAINS
    ])).alias("p"))
    sums = periods.groupBy("p.grain", "p.period_start").agg(F.sum("revenue").alias("revenue"), F.sum("p.orders").alias("orders"))
    spines = [spine(bounds, g).withColumn("grain", F.lit(g)) for g in GRAINS]
    every = spines[0]
    for other in spines[1:]:
        every = every.unionByName(other)
    return every.join(sums, ["grain", "period_start"], "left").select(
        "grain", "period_start", F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("revenue"), F.coalesce("orders", F.lit(0)).alias("order_count"),
    )


def hourly_monitor(stg_orders: DataFrame, hours_before: int = 48, deviations: float = 6.0) -> DataFrame:
    """Distinct orders per clock hour, hours without any, and sudden jumps.

    ``z`` measures each hour's change against the changes of the hours before it, in
    their standard deviations; it is NULL while these don't vary. From the hourly
    counts on there is one row per hour of the calendar.
    """
    hour = F.date_trunc("hour", "order_purchase_timestamp")
    counts = stg_orders.where(hour.isNotNull()).groupBy(hour.alias("hour_start")).agg(F.count_distinct("order_id").alias("orders")).checkpoint()
    hours = spine(counts.agg(F.min("hour_start").alias("first"), F.max("hour_start").alias("last")), "hour", "hour_start")
    series = hours.join(counts, "hour_start", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    in_order = Window.orderBy("hour_start")
    past = in_order.rowsBetween(-hours_before, -1)
    changes = series.withColumn("change", F.col("orders") - F.lag("orders", 1, 0).over(in_order))
    n, total, squares = F.count("change").over(past), F.sum("change").over(past), F.sum(F.col("change") * F.col("change")).over(past)
    # Whole numbers, so that equal changes have a spread of exactly 0.
    sums = changes.withColumns({"n": n, "total": total, "spread": n * squares - total * total})
    deviation = F.sqrt(F.col("spread") / (F.col("n") * (F.col("n") - 1)))
    z = F.when((F.col("n") > 1) & (F.col("spread") > 0), (F.col("change") - F.col("total") / F.col("n")) / deviation)
    return sums.withColumn("z", z).select(
        "hour_start", "orders", (F.col("orders") == 0).alias("is_gap"), "change", "z", F.coalesce(F.abs("z") > deviations, F.lit(False)).alias("is_anomaly"),
    )

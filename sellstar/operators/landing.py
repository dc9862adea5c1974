"""What was known of an order when each of its item lines landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def order_status_at_landing(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The latest order version that had landed with or before each item line.

    ``orders`` and ``items`` are staged rows with their ``_loaded_at``. Of versions
    that landed at the same moment the first status in byte order counts, and NULL
    only where all are NULL.

    Histories are dealt out by order and landing day. Within a day, lines look back
    to the last version of the day; before that, to the last one of earlier days,
    which is found on one row for each order and day. So an order with very many
    lines or versions is spread over the days of its history.
    """
    day = F.to_date("at").alias("day")
    versions = orders.groupBy("order_id", F.col("_loaded_at").alias("at")).agg(F.min("order_status").alias("order_status")).select("*", day)
    version = F.struct("at", "order_status")
    lines = items.select("order_id", "order_item_id", F.col("_loaded_at").alias("at")).select("*", day)

    days = versions.groupBy("order_id", "day").agg(F.max_by(version, "at").alias("newest"), F.min("at").alias("oldest"))
    asked = days.unionByName(lines.select("order_id", "day").distinct(), allowMissingColumns=True).groupBy("order_id", "day").agg(
        F.max("newest").alias("newest"), F.min("oldest").alias("oldest")
    )
    by_order = Window.partitionBy("order_id")
    earlier = by_order.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    known = asked.select(
        "order_id", "day", F.last("newest", ignorenulls=True).over(earlier).alias("carried"), F.min("oldest").over(by_order).alias("order_known_at")
    )

    both = lines.withColumn("is_line", F.lit(1)).unionByName(
        versions.select("order_id", "day", "at", version.alias("version"), F.lit(0).alias("is_line")), allowMissingColumns=True
    )
    in_day = Window.partitionBy("order_id", "day").orderBy("at", "is_line").rowsBetween(Window.unboundedPreceding, 0)
    seen = both.withColumn("version", F.last("version", ignorenulls=True).over(in_day)).where("is_line = 1")
    latest = F.coalesce("version", "carried")
    return seen.join(known, ["order_id", "day"]).select(
        "order_id", "order_item_id", F.col("at").alias("item_loaded_at"),
        latest["order_status"].alias("order_status"), latest["at"].alias("version_loaded_at"), "order_known_at",
    )

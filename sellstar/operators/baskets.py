"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Different products of a basket that one task pairs with as many others.
CHUNK = 1_000


def products_bought_together(stg_order_items: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Pairs of products that share a basket, with confidence and lift; ``product_a`` comes first in byte order.

    A basket is the set of products of one order id, so units and repeated rows count
    once. The products of a large basket are dealt into chunks of about ``chunk``, and
    each two chunks are paired by a task of their own; every pair is still counted.
    """
    basket = stg_order_items.select("order_id", "product_id").distinct()
    sizes = basket.groupBy("order_id").agg(F.count("*").alias("size"))
    baskets = sizes.select(F.count("*").alias("baskets"))
    chunks = F.ceil(F.col("size") / chunk).cast("int")
    dealt = basket.join(sizes.where("size > 1"), "order_id").select(
        "order_id", "product_id", chunks.alias("chunks"), F.pmod(F.xxhash64("product_id"), chunks).cast("int").alias("own")
    )
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = dealt.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("order_id", F.col("product_id").alias("product_b"), others.alias("i"), F.col("own").alias("j"))
    pairs = (
        left.join(right, ["order_id", "i", "j"]).where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    )
    orders = basket.groupBy("product_id").agg(F.count("*").alias("n"))
    counted = (
        pairs.join(orders.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
        .join(orders.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
        .crossJoin(F.broadcast(baskets))
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return counted.select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b",
        (together / a).alias("confidence_ab"), (together / b).alias("confidence_ba"), (together * F.col("baskets") / (a * b)).alias("lift"),
    )

"""A stored sales fact that grows with what lands, load by load.

A load is what landed in one calendar month of ``_loaded_at``. A fact row lands with
the later of its item line and its order version. Item lines and orders are joined
once for all loads that are due, and the rows found are set aside by load, so that
many loads cost no more than one. Each load's rows then go into a folder of their own
below each purchase month they belong to; no other month is touched.

A ledger names the run that holds each finished load, and readers see only runs in
the ledger. A run that stops part-way is therefore never seen and is simply done
again, and a finished load is not run twice. When rows of a finished load have
changed, that load and the later ones are run again and replace the old runs.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL
from sellstar.operators.marts import fact_orders
from sellstar.operators.staging import parse_order_items, parse_orders

LEDGER = "number long, load string, run string, orders long, lines long, digest decimal(38,0)"
FACT = (
    "order_item_sk string, order_key string, product_key string, seller_key string, customer_key string, date_key string, "
    "price decimal(18,2), freight_value decimal(18,2), total_sale_amount decimal(18,2), freight_percentage decimal(38,6)"
)
# Text of a load and of a purchase month; months sort as text.
MONTH = "yyyy-MM"
# Purchase month of orders without a purchase date.
NO_MONTH = "none"


def load_of(landed: str | Column = "_loaded_at") -> Column:
    return F.date_format(landed, MONTH)


def finished_loads(spark: SparkSession, folder: str) -> list[Row]:
    """The ledger's valid entries by load, at most one for each.

    An entry is void once its load or an earlier one was run again.
    """
    try:
        entries = spark.read.schema(LEDGER).parquet(f"{folder}/ledger").collect()
    except AnalysisException:
        return []
    valid: list[Row] = []
    for entry in sorted(entries, key=lambda e: e.number):
        valid = [e for e in valid if e.load < entry.load] + [entry]
    return valid


def landed_loads(raw_orders: DataFrame, raw_order_items: DataFrame) -> list[Row]:
    """load, orders, lines and a digest of the rows of each load, oldest first; one row a month."""

    def counted(rows: DataFrame, is_order: int) -> DataFrame:
        used = [c for c in rows.columns if c != "_loaded_at"]
        digest = F.sum(F.xxhash64(F.lit(is_order), "_loaded_at", *used).cast("decimal(38,0)"))
        return rows.groupBy(load_of().alias("load")).agg(F.count("*").alias("n"), digest.alias("digest")).withColumn("is_order", F.lit(is_order))

    both = counted(raw_orders, 1).unionByName(counted(raw_order_items, 0))
    sums = [F.sum(F.when(F.col("is_order") == k, F.col("n")).otherwise(0)).alias(name) for k, name in ((1, "orders"), (0, "lines"))]
    return both.groupBy("load").agg(*sums, F.sum("digest").cast("decimal(38,0)").alias("digest")).orderBy("load").collect()


def facts_by_load(raw_orders: DataFrame, raw_order_items: DataFrame, first: str) -> DataFrame:
    """Fact rows that land with the load ``first`` or a later one, with their purchase ``month`` and ``load``."""
    orders = parse_orders(raw_orders, keep_loaded_at=True).withColumnRenamed("_loaded_at", "order_landed")
    items = parse_order_items(raw_order_items, keep_loaded_at=True).withColumnRenamed("_loaded_at", "item_landed")
    facts = fact_orders(items, orders, "item_landed", "order_landed")
    month = F.date_format(F.to_date("date_key", "yyyyMMdd"), MONTH)
    facts = facts.withColumns({"month": F.coalesce(month, F.lit(NO_MONTH)), "load": load_of(F.greatest("item_landed", "order_landed"))})
    return facts.drop("item_landed", "order_landed").where(F.col("load") >= first)


def new_facts(waiting: DataFrame, run: str, load: str) -> DataFrame:
    """Fact rows that land with this load, marked with its run: their item line or their order is new, the other one may be older."""
    return waiting.where(F.col("load") == load).drop("load").withColumn("run", F.lit(run))


def refresh(raw_orders: DataFrame, raw_order_items: DataFrame, folder: str) -> list[str]:
    """Bring the fact stored at ``folder`` up to date, one load after the other; return the loads that were run."""
    spark = raw_orders.sparkSession
    done, loads = finished_loads(spark, folder), landed_loads(raw_orders, raw_order_items)
    same = [tuple(a)[1:] == (b.load, a.run, b.orders, b.lines, b.digest) for a, b in zip(done, loads)]
    first = same.index(False) if False in same else len(same)
    if first == len(loads) < len(done):
        # The newest loads are gone; running the one before again voids them.
        first = max(0, first - 1)
    if first == len(loads):
        return []
    schema, aside = f"{FACT}, month string, load string", f"{folder}/waiting/{uuid.uuid4().hex}"
    # Months of one load differ much in size.
    facts = facts_by_load(raw_orders, raw_order_items, loads[first].load).hint("rebalance", "load", "month")
    facts.write.partitionBy("load").parquet(aside)
    waiting = spark.read.schema(schema).parquet(aside)
    number = max((e.number for e in done), default=0)
    for number, load in enumerate(loads[first:], number + 1):
        run = f"{load.load}-{uuid.uuid4().hex}"
        new_facts(waiting, run, load.load).write.mode("append").partitionBy("month", "run").parquet(f"{folder}/fact")
        entry = [(number, load.load, run, load.orders, load.lines, load.digest)]
        spark.createDataFrame(entry, LEDGER).coalesce(1).write.mode("append").parquet(f"{folder}/ledger")
    # All rows are in the fact now; this frees the space of those set aside.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(aside)
    return [load.load for load in loads[first:]]


def stored_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact rows with their purchase ``month`` and the ``load`` they landed with; folders of void runs are not read."""
    schema, runs = f"{FACT}, month string, run string", [e.run for e in finished_loads(spark, folder)]
    try:
        facts = spark.read.schema(schema).parquet(f"{folder}/fact").where(F.col("run").isin(runs))
    except AnalysisException:
        facts = spark.createDataFrame([], schema)
    return facts.withColumns({"month": F.nullif("month", F.lit(NO_MONTH)), "load": F.substring("run", 1, 7)}).drop("run")


def refreshes_by_month(facts: DataFrame) -> DataFrame:
    """Rows, revenue and refreshes of each purchase month of a stored fact."""
    revenue = F.coalesce(F.sum("total_sale_amount"), F.lit(0)).cast(MONEY_TOTAL)
    return facts.groupBy("month").agg(
        F.count("*").alias("fact_rows"), revenue.alias("revenue"), F.count_distinct("load").alias("refreshes"), F.max("load").alias("last_refresh"),
    )

"""A sales fact that is published month by month, and only where it passes its checks.

Each run writes all its rows below a folder of its own, by purchase month, where no
reader looks yet. Months in which few enough rows fail are then named in a ledger, and
readers take each month from the last run that the ledger names for it. So a month
that fails keeps what was published before, and a run that stops part-way shows nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions.money import MONEY_TOTAL
from sellstar.sources.fact_store import FACT, MONTH

LEDGER = "number long, run string, month string, fact_rows long, failed_rows long, passed boolean"
# Largest share of a month's rows that may fail.
MOST_FAILED = 0.1
FAILED = "_failed_checks"


def with_failed_checks(facts: DataFrame, dimensions: dict[str, DataFrame], first_day: str, last_day: str) -> DataFrame:
    """``facts`` with the names of the checks that each row fails.

    ``dimensions`` has a table by each key column that it holds. Days are date keys
    (yyyyMMdd). Missing amounts pass.
    """
    keys = facts.groupBy("order_item_sk").agg((F.count("*") > 1).alias("_repeated"))
    checked = facts.join(keys, "order_item_sk", "left")
    for key, table in dimensions.items():
        checked = checked.join(table.select(key, F.lit(True).alias(f"_has_{key}")).distinct(), key, "left")
    fails: dict[str, Column] = {
        "order_item_sk is null": F.col("order_item_sk").isNull(),
        "order_item_sk is repeated": F.col("_repeated"),
        **{f"{key} is unknown": F.col(f"_has_{key}").isNull() for key in dimensions},
        "date_key is outside the calendar": F.coalesce(~F.col("date_key").between(first_day, last_day), F.lit(True)),
        "price is not positive": F.col("price") <= 0,
        "total_sale_amount is not positive": F.col("total_sale_amount") <= 0,
        "freight_value is negative": F.col("freight_value") < 0,
    }
    names = F.filter(F.array(*[F.when(f, F.lit(name)) for name, f in fails.items()]), lambda name: name.isNotNull())
    return checked.select(*facts.columns, names.alias(FAILED))


def publish(checked: DataFrame, folder: str, most_failed: float = MOST_FAILED) -> DataFrame:
    """Store rows of `with_failed_checks` and publish the months that pass; return this run's part of the ledger.

    The rows that failed stay readable with their checks, see `failed_rows`.
    """
    spark, run = checked.sparkSession, uuid.uuid4().hex
    month = F.coalesce(F.date_format(F.to_date("date_key", "yyyyMMdd"), MONTH), F.lit("none"))
    # Months differ much in size.
    checked.withColumn("month", month).hint("rebalance", "month").write.partitionBy("month").parquet(f"{folder}/fact/run={run}")
    number = ledger(spark, folder).agg(F.max("number")).first()[0] or 0
    failed = F.count_if(F.size(FAILED) > 0)
    months = stored(spark, folder).where(F.col("run") == run).groupBy("month").agg(F.count("*").alias("fact_rows"), failed.alias("failed_rows"))
    entries = months.select(
        F.lit(number + 1).cast("long").alias("number"), F.lit(run).alias("run"), "month", "fact_rows", "failed_rows",
        (F.col("failed_rows") <= most_failed * F.col("fact_rows")).alias("passed"),
    )
    # One row for each month, in one file, so that all months of a run appear at the same time.
    entries.coalesce(1).write.mode("append").parquet(f"{folder}/ledger")
    return ledger(spark, folder).where(F.col("run") == run)


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(f"{folder}/ledger")
    except AnalysisException:
        return spark.createDataFrame([], LEDGER)


def stored(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of all runs, published or not."""
    schema = f"{FACT}, {FAILED} array<string>, run string, month string"
    try:
        return spark.read.schema(schema).parquet(f"{folder}/fact")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def published(spark: SparkSession, folder: str) -> DataFrame:
    """The published fact: each month from the last run in which it passed. Other folders are not read."""
    last = ledger(spark, folder).where("passed").groupBy("month").agg(F.max_by("run", "number").alias("run")).collect()
    return stored(spark, folder).where(F.concat("month", F.lit("/"), "run").isin([f"{e.month}/{e.run}" for e in last])).drop("run", FAILED)


def failed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of finished runs that failed a check, with the checks and the run."""
    return stored(spark, folder).where(F.size(FAILED) > 0).join(ledger(spark, folder).select("run").distinct(), "run", "left_semi")


def published_months(run: DataFrame, facts: DataFrame) -> DataFrame:
    """This run's checks of each month, beside what readers see of it now."""
    revenue = F.sum("total_sale_amount")
    seen = facts.groupBy("month").agg(F.count("*").alias("published_rows"), revenue.alias("published_revenue"))
    return run.join(seen, "month", "left").select(
        F.nullif("month", F.lit("none")).alias("month"), "fact_rows", "failed_rows", "passed", F.coalesce("published_rows", F.lit(0)).alias("published_rows"),
        F.coalesce("published_revenue", F.lit(0)).cast(MONEY_TOTAL).alias("published_revenue"),
    )

"""Raw rows that staging drops, kept with the reason.

Staging leaves out rows without their ids, and payments below zero. Here rows
that fail a rule are written unchanged to a quarantine of their table, with the
columns that failed. The rules are pushed down to the files, so parts without
missing ids are skipped, and counting reads only the columns with rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns that staging needs filled; blank text is filled.
FILLED = {
    "raw_customers": ("customer_id", "customer_unique_id"),
    "raw_orders": ("order_id", "customer_id"),
    "raw_order_items": ("order_id", "product_id", "seller_id"),
    "raw_order_payments": ("order_id", "payment_value"),
    "raw_products": ("product_id",),
    "raw_order_reviews": ("order_id",),
    "raw_sellers": ("seller_id",),
}
# Columns that may not be negative either.
NOT_NEGATIVE = {("raw_order_payments", "payment_value")}
FAILED = "_failed_columns"


def fails(table: str, column: str) -> Column:
    missing = F.col(column).isNull()
    return missing | (F.col(column) < 0) if (table, column) in NOT_NEGATIVE else missing


def quarantine_rejected(rows: DataFrame, table: str, target: str) -> DataFrame:
    """Write the rows of one raw table that staging drops to ``target``, replacing it.

    Returns table_name, column_name, failed_rows, rejected_rows and staged_rows, one
    row per rule. A row that fails two rules counts under both and is written once.
    """
    failed = {c: fails(table, c) for c in FILLED[table]}
    names = F.filter(F.array(*[F.when(f, F.lit(c)) for c, f in failed.items()]), lambda c: c.isNotNull())
    rejected = reduce(Column.__or__, failed.values())
    rows.where(rejected).withColumn(FAILED, names).write.mode("overwrite").parquet(target)
    counts = rows.agg(
        F.count("*").alias("all"), F.count_if(rejected).alias("rejected"), F.array(*[F.struct(F.lit(c).alias("name"), F.count_if(f).alias("n")) for c, f in failed.items()]).alias("rules")
    )
    return counts.select("all", "rejected", F.explode("rules").alias("rule")).select(
        F.lit(table).alias("table_name"), F.col("rule.name").alias("column_name"), F.col("rule.n").alias("failed_rows"),
        F.col("rejected").alias("rejected_rows"), (F.col("all") - F.col("rejected")).alias("staged_rows"),
    )


def quarantine_all(raw: dict[str, DataFrame], folder: str) -> DataFrame:
    """Quarantine each raw table below ``folder``; rejected and staged rows per rule."""
    return reduce(DataFrame.unionByName, [quarantine_rejected(rows, table, f"{folder}/{table}") for table, rows in raw.items()])

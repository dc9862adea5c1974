"""Column types of CSV extracts that come in many files.

A field's type is the narrowest that fits its whole text. Types merge: whole numbers
and other numbers make numbers, any other mix makes text. Each file's columns are
reduced to the types seen in them, one row per file, so files whose types disagree
are found in parallel and the order of files and rows doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHOLE = r"^-?(0|[1-9][0-9]*)$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"
# A bit for each type that a column's fields may have.
BITS = {"bigint": 1, "double": 2, "timestamp": 4, "string": 8}


def field_bit(text: Column) -> Column:
    """The bit of a field's type; NULL for an empty field."""
    return (
        F.when(F.coalesce(F.length(text), F.lit(0)) == 0, F.lit(None))
        .when(text.rlike(WHOLE) & text.try_cast("bigint").isNotNull(), BITS["bigint"])
        .when(text.rlike(NUMBER), BITS["double"])
        .when(text.rlike(TIME) & text.try_cast("timestamp_ntz").isNotNull(), BITS["timestamp"])
        .otherwise(BITS["string"])
    )


def merged_type(bits: Column) -> Column:
    """The type that fits fields of all these types; text where there are none."""
    return (
        F.when(bits == BITS["bigint"], "bigint")
        .when(bits.isin(BITS["double"], BITS["double"] | BITS["bigint"]), "double")
        .when(bits == BITS["timestamp"], "timestamp")
        .otherwise("string")
    )


def column_types(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """column_name, inferred_type, files and conflicting_files of the CSV files below ``path``, which share one header.

    ``files`` have a non-empty field in the column; ``conflicting_files`` are those
    whose own type is another than the inferred one. Every row is read. With
    ``multiline``, quoted fields may hold line breaks and a file is read by one task;
    without it, large files are split.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", multiline)
    rows = reader.option("recursiveFileLookup", True).option("mode", "FAILFAST").csv(path)
    columns = rows.columns
    # Numbered, as names may hold any character.
    named = [F.col(f"`{c.replace('`', '``')}`").alias(f"c{i}") for i, c in enumerate(columns)]
    file = rows.select(*named, F.col("_metadata.file_path").alias("file"))
    seen = file.groupBy("file").agg(*[F.bit_or(field_bit(F.col(f"c{i}"))).alias(f"c{i}") for i in range(len(columns))])
    each = seen.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("bits")) for i, c in enumerate(columns)])).alias("c"))
    # Files with the same types count together before the columns are merged.
    kinds = each.select("c.*").groupBy("column_name", "bits").agg(F.count("*").alias("n"))
    merged = kinds.groupBy("column_name").agg(merged_type(F.bit_or("bits")).alias("inferred_type"), F.collect_list(F.struct("bits", "n")).alias("kinds"))
    count = lambda wanted: F.aggregate(F.filter("kinds", wanted), F.lit(0).cast("bigint"), lambda total, k: total + k["n"])
    given = lambda k: k["bits"].isNotNull()
    return merged.select(
        "column_name", "inferred_type", count(given).alias("files"),
        count(lambda k: given(k) & (merged_type(k["bits"]) != F.col("inferred_type"))).alias("conflicting_files"),
    )


def extract_types(spark: SparkSession, extracts: dict[str, str]) -> DataFrame:
    """`column_types` of several extracts, given as table names with their paths."""
    types = [column_types(spark, path).select(F.lit(table).alias("table_name"), "*") for table, path in extracts.items()]
    every = types[0]
    for other in types[1:]:
        every = every.unionByName(other)
    return every


"""CSV extracts in, CSV exports out.

Extracts are read with their declared schemas (ids, zips and time texts stay
strings), RFC 4180 quoting (doubled quotes) and empty fields as NULL. Large files
are split among tasks. Spark's CSV source can't split files whose quoted texts hold
line breaks, such as the review extract; where one is large, ``read_broken_lines``
does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sellstar.sources.raw import RAW_SCHEMAS

# Extracts whose text fields may hold quoted line breaks.
MULTILINE_TABLES = frozenset({"raw_order_reviews"})
# Format of the loader's landing time in the extracts.
LOADED_AT_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"
# Bytes of a file that one task may read by itself: as much as Spark gives a task by default.
LARGE_FILE = 128 * 1024**2
# How fields of an extract are read.
FIELD_OPTIONS = {
    "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST", "timestampFormat": LOADED_AT_FORMAT,
}
# A record in which quotes stand only around whole fields or doubled within them.
FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\n]*+)'
WELL_QUOTED = rf"\A{FIELD}(?:,{FIELD})*+\z"


def csv_reader(spark: SparkSession, schema: StructType, multiline: bool = False):
    return spark.read.schema(schema).options(**FIELD_OPTIONS).option("header", True).option("multiLine", multiline)


def read_broken_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    """Rows of CSV files with a header, whose quoted texts may hold line breaks.

    ``lines`` are the files' lines, from ``spark.read.option("lineSep", "\\n").text(path)``,
    which splits large files among tasks. A line with an odd number of quotes opens a
    record that goes on below it, or closes one, by turns. So each part of a file only
    has to know how many such lines stand in the parts before it. That needs RFC 4180
    quoting: an odd number of quotes within an unquoted field is an error, and so are
    carriage returns alone as line breaks. ``csv_reader`` reads both, a file per task.
    """
    folders = [c for c in lines.columns if c != "value"]
    file = F.struct(F.col("_metadata.file_path").alias("path"), *[F.col(f"`{c}`") for c in folders])
    # Dealt out before anything else is computed, so that files are read once for both uses below.
    lines = lines.select("value", file.alias("file"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("n"))
    lines = lines.repartition("file", "part")
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"')))) % 2

    parts = lines.groupBy("file", "part").agg(F.sum(odd).alias("odd"), F.min_by(F.endswith("value", F.lit("\r")), "n").alias("crlf"))
    in_file = Window.partitionBy("file").orderBy("part")
    earlier = F.sum("odd").over(in_file.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file", "part", F.coalesce(earlier, F.lit(0)).alias("earlier"), F.first("crlf").over(in_file).alias("crlf"))

    in_part = Window.partitionBy("file", "part").orderBy("n")
    known = F.coalesce("earlier", F.raise_error(F.lit("A CSV file was split in two ways while it was read; read it again")).cast("bigint"))
    lines = (
        lines.select("*", odd.alias("odd"), F.row_number().over(in_part).alias("line"), F.sum(odd).over(in_part).alias("seen"))
        .join(parts, ["file", "part"], "left")
        .select("*", (known + F.col("seen")).alias("turns"), ((F.col("part") == 0) & (F.col("line") == 1)).alias("header"))
    )
    alone = (F.col("odd") == 0) & (F.col("turns") % 2 == 0)
    # Line breaks are those of the header: "\r\n" becomes "\n" only where the header ends so.
    text = lambda c: F.when(F.col("crlf"), F.regexp_replace(c, r"\r(?=\n|\z)", "")).otherwise(F.col(c))
    single = lines.where(alone).select("file", "header", text("value").alias("record"))
    joined = (
        lines.where(~alone)
        .groupBy("file", F.ceil(F.col("turns") / 2).alias("record"))
        .agg(F.array_sort(F.collect_list(F.struct("part", "n", "value"))).alias("lines"), F.max("header").alias("header"), F.first("crlf").alias("crlf"))
        .select("file", "header", "crlf", F.array_join("lines.value", "\n").alias("record"))
        .select("file", "header", text("record").alias("record"))
    )
    stray = F.raise_error(F.concat(F.lit("Stray quote in or before a CSV record with line breaks: "), F.left("record", F.lit(200))))
    joined = joined.withColumn("record", F.when(F.col("record").rlike(WELL_QUOTED), F.col("record")).otherwise(stray.cast("string")))

    # Without a line break after the header, nothing would be left to read.
    no_break = F.raise_error(F.lit("A CSV file has carriage returns alone as line breaks")).cast("boolean")
    wanted = F.when(~F.col("header"), F.col("record") != "").when(F.contains("record", F.lit("\r")), no_break).otherwise(False)
    records = single.unionByName(joined).where(wanted)
    row = F.from_csv("record", schema.toDDL(), FIELD_OPTIONS | {"multiLine": "true", "lineSep": "\n"})
    return records.select(row.alias("row"), "file").select("row.*", *[F.col(f"file.`{c}`") for c in folders])


def read_extract(
    spark: SparkSession,
    path: str,
    table: str,
    pattern: str | None = None,
    modified_after: str | None = None,
) -> DataFrame:
    """Read one raw extract (a CSV file or a folder of them) with its schema.

    ``pattern`` keeps only file names matching a glob (e.g. ``"*orders*.csv"``);
    ``modified_after`` (``YYYY-MM-DDTHH:mm:ss``) skips files not changed since.
    Files of any size are read by many tasks, also where texts hold line breaks.
    """
    chosen = {k: v for k, v in (("pathGlobFilter", pattern), ("modifiedAfter", modified_after)) if v}
    multiline = table in MULTILINE_TABLES
    if multiline:
        # Only the sizes are read, not the contents.
        largest = spark.read.format("binaryFile").options(**chosen).load(path).agg(F.max("length")).first()[0]
        if largest and largest > LARGE_FILE:
            return read_broken_lines(spark.read.options(**chosen).option("lineSep", "\n").text(path), RAW_SCHEMAS[table])
    return csv_reader(spark, RAW_SCHEMAS[table], multiline).options(**chosen).csv(path)


# Columns that stay text even when they look numeric or like times: ids and
# zip prefixes keep leading zeros, time texts keep their wall-clock form.
TEXT_COLUMN_SUFFIXES = ("_id", "_zip_code_prefix", "_timestamp", "_date", "_at")


def infer_extract_schema(spark: SparkSession, path: str, sample_ratio: float = 1.0, multiline: bool = True) -> StructType:
    """Infer column types from a CSV extract, or from a share of its rows, keeping ids, zip
    prefixes and time texts as strings. With ``multiline``, quoted fields may hold line
    breaks; without it, large files are split among tasks."""
    inferred = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("inferSchema", True)
        .option("samplingRatio", sample_ratio)
        .option("multiLine", multiline)
        .csv(path)
        .schema
    )
    fields = []
    for f in inferred.fields:
        if f.name.endswith(TEXT_COLUMN_SUFFIXES) and f.name != "_loaded_at":
            fields.append(StructField(f.name, StringType(), True))
        else:
            fields.append(StructField(f.name, f.dataType, True))
    return StructType(fields)


def ingest_extracts(
    spark: SparkSession, extracts: dict[str, str], target_dir: str
) -> DataFrame:
    """Load each extract into a raw Parquet table below ``target_dir``.

    ``extracts`` maps a raw table name to its CSV path. Each table is written
    with overwrite, so a re-run replaces it; nothing is deduplicated. Returns
    one row per table with the rows now stored.
    """
    counts = []
    for table, path in extracts.items():
        out = f"{target_dir.rstrip('/')}/{table}"
        read_extract(spark, path, table).write.mode("overwrite").parquet(out)
        counts.append(
            spark.read.parquet(out)
            .agg(F.count("*").alias("rows_loaded"))
            .select(F.lit(table).alias("table_name"), "rows_loaded")
        )
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing earlier output.

    ``single_file`` gathers the rows into one part file; use it only for
    results whose size is bounded (a few hundred rows), never per-customer
    outputs.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", LOADED_AT_FORMAT)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read back what ``write_csv`` wrote, as text: ``""`` is a blank text and an empty field NULL."""
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
    # No field holds this character; with the default, "", blank texts would be NULL too.
    return reader.option("nullValue", "\u0000").option("emptyValue", "").csv(path)

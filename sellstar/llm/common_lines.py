"""Lines that many documents share, such as menus, footers and legal notes.

Every line is keyed by its trimmed, lower-cased text and counted once for each
document that holds it. A line above the threshold goes from all documents but
the one with the largest id, and what is left is put together by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys that stand on more than one in HOT of all counted lines; there are at most HOT of them.
HOT = 5_000
# Parts that the lines of such a key are dealt into.
PARTS = 64

BLANKS = " \t\n\v\f\r"
KEY = ["h1", "h2"]
DOC = ["doc_id", "text_key"]

COMMON_LINES_SQL = r"""
WITH line AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM line),
common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
marked AS (
    SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.keeper AS dropped FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""


def split_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without white space around it, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(BLANKS)), upper, upper.lower())


def without_places(lines: Column, places: Column) -> Column:
    """The array without the elements at these rising places, counted from 0.

    Joins the stretches between them, so the work grows with the array's length.
    """
    edges = F.concat(F.array(F.lit(-1)), places, F.array(F.size(lines)))
    # The arrays are bound as lambda arguments, so they are computed once for each row.
    bound = F.transform(F.array(F.struct(lines.alias("lines"), edges.alias("edges"))), lambda row: F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(row["edges"]) - 1),
        lambda i: F.slice(row["lines"], F.get(row["edges"], i - 1) + 2, F.get(row["edges"], i) - F.get(row["edges"], i - 1) - 1),
    )))
    return bound[0]


def drop_common_lines(docs: DataFrame, least_documents: int = 3, least_length: int = 20) -> DataFrame:
    """doc_id, text, n_lines (before) and n_dropped of each document, without lines that many documents share.

    Lines end at \\n. A line goes when its key (see `line_key`) has `least_length`
    characters and stands in `least_documents` documents, except in the document
    with the largest id that holds it. Null and empty texts have one empty line and
    give an empty text. Rows with the same id and text count as one document and all
    come back; rows with one id and different texts count as several. Null ids are
    smaller than all others. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    key = line_key(F.col("line"))
    lines = (
        texts.select(*DOC, F.posexplode(split_lines(F.col("text"))).alias("place", "line"))
        .withColumn("line", key)
        .where(F.length("line") >= least_length)
        .select(*DOC, "place", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"))
    )
    held = lines.groupBy(*KEY, *DOC).agg(F.count("*").alias("n"))
    common = (
        held.groupBy(*KEY)
        .agg(F.count("*").alias("documents"), F.sum("n").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("documents") >= least_documents)
        .checkpoint()
    )
    # Few keys can be that frequent, so they are broadcast; their lines and answers are dealt into parts.
    is_hot = F.col("n") > F.lit((common.agg(F.sum("n")).first()[0] or 0) // HOT)
    hot = F.broadcast(common.where(is_hot).select(*KEY, F.lit(True).alias("hot")))
    part = F.when(F.col("hot"), F.pmod(F.xxhash64(*DOC), F.lit(PARTS)).cast("int")).otherwise(0)
    parts = F.when(is_hot, F.sequence(F.lit(0), F.lit(PARTS - 1))).otherwise(F.array(F.lit(0)))
    answers = common.select(*KEY, "keeper", F.explode(parts).alias("part"))
    dropped = (
        lines.join(hot, KEY, "left").withColumn("part", part)
        .join(answers, [*KEY, "part"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(*DOC).agg(F.sort_array(F.collect_set("place")).alias("places"))
        .withColumnRenamed("doc_id", "own_id").withColumnRenamed("text_key", "own_key")
    )
    places = F.coalesce("places", F.array().cast("array<int>"))
    split = split_lines(F.col("text"))
    kept = F.when(F.size(places) > 0, F.array_join(without_places(split, places), "\n")).otherwise(F.coalesce("text", F.lit("")))
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_key") == F.col("own_key"))
    return texts.join(dropped, same, "left").select(
        "doc_id", kept.alias("text"), F.size(split).cast("long").alias("n_lines"), F.size(places).cast("long").alias("n_dropped")
    )


def document_common_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many lines each document loses to lines that three documents share, and a digest of what it keeps."""
    cut = drop_common_lines(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

"""Data-quality checks. Each check returns its violations; no rows means pass.

Shared rules:

* ``row_condition`` filters rows first (a Column or SQL text).
* A row fails only when its predicate is false: a NULL predicate passes,
  except where a check says NULL fails.
* Bounds are inclusive unless ``strictly``, which applies to both bounds.
* Group checks evaluate an aggregate per ``group_by`` group and return the
  groups out of bounds with the ``observed`` value.

Scale notes: row checks are narrow filters; aggregate checks use map-side
partial aggregation; ordering checks and quantiles never place a whole group
in one task (see ``previous_in_order`` and ``group_quantile``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType
from pyspark.sql.types import DecimalType

from sellstar.operators.quantiles import bucket_bounds_many, count_below

Cond = Column | str | None


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _filter(df: DataFrame, row_condition: Cond) -> DataFrame:
    if row_condition is None:
        return df
    return df.where(F.expr(row_condition) if isinstance(row_condition, str) else row_condition)


def between(value: Column, min_value=None, max_value=None, strictly: bool = False) -> Column:
    """Bounds predicate; at least one bound is required."""
    if min_value is None and max_value is None:
        raise ValueError("give min_value, max_value or both")
    conds = []
    if min_value is not None:
        conds.append(value > F.lit(min_value) if strictly else value >= F.lit(min_value))
    if max_value is not None:
        conds.append(value < F.lit(max_value) if strictly else value <= F.lit(max_value))
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


# ---------------------------------------------------------------- row checks


def not_null(df: DataFrame, col: str, row_condition: Cond = None) -> DataFrame:
    """Rows where ``col`` is NULL (blank text is a value)."""
    return _filter(df, row_condition).where(F.col(col).isNull())


def values_null(df: DataFrame, col: str, row_condition: Cond = None) -> DataFrame:
    """Rows where ``col`` should be NULL but is not."""
    return _filter(df, row_condition).where(F.col(col).isNotNull())


def expression_is_true(
    df: DataFrame, expression: Column | str, row_condition: Cond = None,
    group_by: Sequence[str] | None = None,
) -> DataFrame:
    """Rows where the expression is false; NULL passes.

    With ``group_by`` the expression is an aggregate condition (for example
    ``"sum(price) > 0"``) evaluated per group, and the failing groups are
    returned.
    """
    e = F.expr(expression) if isinstance(expression, str) else expression
    rows = _filter(df, row_condition)
    if group_by:
        return rows.groupBy(*group_by).agg(e.alias("_ok")).where(~F.col("_ok")).drop("_ok")
    return rows.where(~e)


def values_between(
    df: DataFrame, col: str | Column, min_value=None, max_value=None, strictly: bool = False,
    row_condition: Cond = None,
) -> DataFrame:
    """Rows out of bounds; NULL passes."""
    return _filter(df, row_condition).where(~between(_col(col), min_value, max_value, strictly))


def values_in_set(df: DataFrame, col: str, value_set: Sequence, row_condition: Cond = None) -> DataFrame:
    """Rows whose value is NULL or outside the set (NULL fails)."""
    c = F.col(col)
    return _filter(df, row_condition).where(c.isNull() | ~c.isin(list(value_set)))


def values_not_in_set(df: DataFrame, col: str, value_set: Sequence, row_condition: Cond = None) -> DataFrame:
    """Rows whose value is in the forbidden set, once per row; NULL passes."""
    return _filter(df, row_condition).where(F.col(col).isin(list(value_set)))


def length_between(
    df: DataFrame, col: str, min_value=None, max_value=None, row_condition: Cond = None
) -> DataFrame:
    """Rows whose length in characters is out of bounds; NULL passes."""
    return values_between(df, F.length(col), min_value, max_value, False, row_condition)


def length_equal(df: DataFrame, col: str, value: int, row_condition: Cond = None) -> DataFrame:
    return _filter(df, row_condition).where(F.length(col) != value)


def _match_all_or_any(preds: list[Column], match_on: str) -> Column:
    if match_on not in ("any", "all"):
        raise ValueError("match_on is 'any' or 'all'")
    out = preds[0]
    for p in preds[1:]:
        out = (out | p) if match_on == "any" else (out & p)
    return out


def like_patterns(
    df: DataFrame, col: str, patterns: Sequence[str], match_on: str = "any",
    row_condition: Cond = None,
) -> DataFrame:
    """Rows matching none of the LIKE patterns (``any``) or missing one (``all``)."""
    c = F.col(col)
    ok = _match_all_or_any([c.like(p) for p in patterns], match_on)
    return _filter(df, row_condition).where(~ok)


def not_like_patterns(
    df: DataFrame, col: str, patterns: Sequence[str], match_on: str = "any",
    row_condition: Cond = None,
) -> DataFrame:
    """With ``any`` only rows matching every pattern fail; with ``all``, rows
    matching one or more. For a single pattern both mean 'rows that match'."""
    c = F.col(col)
    ok = _match_all_or_any([~c.like(p) for p in patterns], match_on)
    return _filter(df, row_condition).where(~ok)


def regex_patterns(
    df: DataFrame, col: str, patterns: Sequence[str], match_on: str = "any",
    row_condition: Cond = None,
) -> DataFrame:
    """Rows with no match anywhere in the value (Java regex; use ``\\z`` for the
    very end of the text)."""
    c = F.col(col)
    ok = _match_all_or_any([c.rlike(p) for p in patterns], match_on)
    return _filter(df, row_condition).where(~ok)


def not_regex_patterns(
    df: DataFrame, col: str, patterns: Sequence[str], match_on: str = "any",
    row_condition: Cond = None,
) -> DataFrame:
    c = F.col(col)
    ok = _match_all_or_any([~c.rlike(p) for p in patterns], match_on)
    return _filter(df, row_condition).where(~ok)


def pair_greater(
    df: DataFrame, a: str | Column, b: str | Column, or_equal: bool = False,
    row_condition: Cond = None,
) -> DataFrame:
    """Rows where A is not above B (or equal, when allowed); NULL passes."""
    ok = (_col(a) >= _col(b)) if or_equal else (_col(a) > _col(b))
    return _filter(df, row_condition).where(~ok)


def pair_equal(df: DataFrame, a: str | Column, b: str | Column, row_condition: Cond = None) -> DataFrame:
    """Rows where A differs from B; not NULL-safe, so a NULL side passes."""
    return _filter(df, row_condition).where(_col(a) != _col(b))


def pair_in_set(
    df: DataFrame, a: str, b: str, pairs: Sequence[tuple], row_condition: Cond = None
) -> DataFrame:
    """Rows matching no allowed (A, B) pair; a row with a NULL in either
    column has an unknown comparison and passes."""
    ok = None
    for x, y in pairs:
        term = (F.col(a) == F.lit(x)) & (F.col(b) == F.lit(y))
        ok = term if ok is None else (ok | term)
    known = F.col(a).isNotNull() & F.col(b).isNotNull()
    return _filter(df, row_condition).where(known & ~ok)


def _ignore_rows(df: DataFrame, cols: Sequence[str], ignore_row_if: str) -> DataFrame:
    if ignore_row_if == "all_values_are_missing":
        return df.dropna(how="all", subset=list(cols))
    if ignore_row_if == "any_value_is_missing":
        return df.dropna(how="any", subset=list(cols))
    raise ValueError("ignore_row_if is 'all_values_are_missing' or 'any_value_is_missing'")


def unique_within_record(
    df: DataFrame, cols: Sequence[str], ignore_row_if: str = "all_values_are_missing",
    row_condition: Cond = None,
) -> DataFrame:
    """Rows repeating a value across ``cols``; a NULL fails unless ignored.

    Array functions per row: no shuffle.
    """
    arr = F.array(*[F.col(c) for c in cols])
    distinct_non_null = F.size(F.array_distinct(F.array_compact(arr)))
    rows = _ignore_rows(_filter(df, row_condition), cols, ignore_row_if)
    return rows.where(distinct_non_null < len(cols))


# ------------------------------------------------------------- key checks


def unique(df: DataFrame, col: str, row_condition: Cond = None) -> DataFrame:
    """Non-NULL values occurring more than once, with ``n_rows``."""
    return (
        _filter(df, row_condition)
        .where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def compound_unique(
    df: DataFrame, cols: Sequence[str], ignore_row_if: str = "all_values_are_missing",
    row_condition: Cond = None,
) -> DataFrame:
    """Repeated combinations; NULLs group together."""
    rows = _ignore_rows(_filter(df, row_condition), cols, ignore_row_if)
    return rows.groupBy(*cols).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)


def relationships(
    child: DataFrame, col: str, parent: DataFrame, field: str, row_condition: Cond = None
) -> DataFrame:
    """Child rows whose non-NULL key has no parent row (anti-join on distinct
    parent keys)."""
    keys = parent.select(F.col(field).alias("_parent_key")).distinct()
    kids = _filter(child, row_condition).where(F.col(col).isNotNull())
    return kids.join(keys, kids[col] == keys["_parent_key"], "left_anti")


# ---------------------------------------------------------- group checks


def aggregate_between(
    df: DataFrame, aggregate: Column, min_value=None, max_value=None, strictly: bool = False,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Groups whose aggregate is out of bounds, with ``observed``; NULL passes.

    Without ``group_by`` the whole table is one group (one output row at most).
    """
    rows = _filter(df, row_condition)
    grouped = rows.groupBy(*group_by) if group_by else rows.groupBy()
    per = grouped.agg(aggregate.alias("observed"))
    return per.where(~between(F.col("observed"), min_value, max_value, strictly))


STATS = {
    "min": F.min,
    "max": F.max,
    "sum": F.sum,
    "mean": lambda c: F.avg(c.cast("double")),
    "stdev": lambda c: F.stddev_samp(c.cast("double")),
}


def column_stat(df: DataFrame, col: str, stat: str) -> Column:
    """The aggregate for ``stat``: min, max, sum, mean or stdev (sample).

    The mean of a decimal column divides its exact sum, so it is the double
    nearest the true mean whatever the summation order.
    """
    col_type = df.schema[col].dataType
    if stat == "mean" and isinstance(col_type, DecimalType):
        # a 24-digit sum over a 20-digit count keeps 16 fractional digits
        total = F.sum(col).cast(f"decimal(24,{col_type.scale})")
        return F.try_divide(total, F.count(col).cast("decimal(20,0)")).cast("double")
    return STATS[stat](F.col(col))


def column_stat_between(
    df: DataFrame, col: str, stat: str, min_value=None, max_value=None, strictly: bool = False,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Groups whose ``column_stat`` is out of bounds."""
    aggregate = column_stat(df, col, stat)
    return aggregate_between(df, aggregate, min_value, max_value, strictly, group_by, row_condition)


def distinct_count_between(
    df: DataFrame, col: str, min_value=None, max_value=None,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    return aggregate_between(
        df, F.count_distinct(col), min_value, max_value, False, group_by, row_condition
    )


def distinct_count_equal(
    df: DataFrame, col: str, value: int, group_by: Sequence[str] | None = None,
    row_condition: Cond = None,
) -> DataFrame:
    """Groups whose distinct count differs from ``value``."""
    return distinct_count_between(df, col, value, value, group_by, row_condition)


def distinct_count_greater_than(
    df: DataFrame, col: str, value: int, group_by: Sequence[str] | None = None,
    row_condition: Cond = None,
) -> DataFrame:
    """Groups whose distinct count is at or below ``value``."""
    return distinct_count_between(df, col, value + 1, None, group_by, row_condition)


def distinct_count_less_than(
    df: DataFrame, col: str, value: int, group_by: Sequence[str] | None = None,
    row_condition: Cond = None,
) -> DataFrame:
    """Groups whose distinct count is at or above ``value``."""
    return distinct_count_between(df, col, None, value - 1, group_by, row_condition)


def unique_proportion_between(
    df: DataFrame, col: str, min_value=None, max_value=None,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Distinct non-NULL values over non-NULL values (NULL when there are none)."""
    prop = F.try_divide(F.count_distinct(col), F.count(col)).cast("double")
    return aggregate_between(df, prop, min_value, max_value, False, group_by, row_condition)


def row_count_between(
    df: DataFrame, min_value=None, max_value=None, group_by: Sequence[str] | None = None,
    row_condition: Cond = None,
) -> DataFrame:
    return aggregate_between(df, F.count("*"), min_value, max_value, False, group_by, row_condition)


def row_count_equal(
    df: DataFrame, value: int, group_by: Sequence[str] | None = None, row_condition: Cond = None
) -> DataFrame:
    return row_count_between(df, value, value, group_by, row_condition)


def group_quantile(
    df: DataFrame, col: str, quantile: float, group_by: Sequence[str] | None = None
) -> DataFrame:
    """Exact interpolated quantile per group: position q*(n-1) among the n
    sorted non-NULL values, interpolated linearly between neighbours.

    Works on a per-group histogram of distinct values (map-side combined),
    so a hot group contributes its distinct values, not its rows, to any
    single window partition. Without groups, ranges of values are counted apart.
    """
    keys = list(group_by or [])
    v = F.col(col)
    hist = df.where(v.isNotNull()).groupBy(*keys, col).agg(F.count("*").alias("_n"))
    parts, below, total = keys, F.lit(0), F.sum("_n").over(Window.partitionBy(*keys))
    if not keys:
        hist = hist.checkpoint()
        bounds = [F.lit(b) for b in bucket_bounds_many(hist, [col])[col]]
        hist = hist.withColumn("_range", count_below(v, bounds, 0))
        lower = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = hist.groupBy("_range").agg(F.sum("_n").alias("_own"))
        # One row for each range.
        ranges = ranges.select("_range", F.coalesce(F.sum("_own").over(lower), F.lit(0)).alias("_below"), F.sum("_own").over(Window.partitionBy()).alias("_total"))
        hist = hist.join(F.broadcast(ranges), "_range")
        parts, below, total = ["_range"], F.col("_below"), F.col("_total")
    run = below + F.sum("_n").over(Window.partitionBy(*parts).orderBy(col).rowsBetween(Window.unboundedPreceding, 0))
    cum = hist.select(*keys, col, (run - F.col("_n")).alias("_before"), run.alias("_through"), total.alias("_total"))
    pos = F.lit(quantile) * (F.col("_total") - 1)
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    # value at 0-based rank r: the value whose [before, through) covers r

    def at(r: Column) -> Column:
        return (F.col("_before") <= r) & (r < F.col("_through"))

    per = cum.groupBy(*keys).agg(
        F.first("_total").alias("_total"),
        F.max(F.when(at(lo_rank), v)).alias("_lo"),
        F.max(F.when(at(hi_rank), v)).alias("_hi"),
    )
    frac = F.lit(quantile) * (F.col("_total") - 1) - F.floor(F.lit(quantile) * (F.col("_total") - 1))
    lo, hi = F.col("_lo").cast("double"), F.col("_hi").cast("double")
    return per.select(*keys, (lo + (hi - lo) * frac).alias("observed"))


def quantile_between(
    df: DataFrame, col: str, quantile: float, min_value=None, max_value=None,
    strictly: bool = False, group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Groups whose exact interpolated quantile is out of bounds (0.5 = median)."""
    q = group_quantile(_filter(df, row_condition), col, quantile, group_by)
    return q.where(~between(F.col("observed"), min_value, max_value, strictly))


def multicolumn_sum(
    df: DataFrame, cols: Sequence[str], sum_total, group_by: Sequence[str] | None = None,
    row_condition: Cond = None,
) -> DataFrame:
    """Groups whose column totals (sum of each column, NULLs ignored) do not add
    up to ``sum_total``."""
    total = None
    for c in cols:
        s = F.coalesce(F.sum(c), F.lit(0))
        total = s if total is None else total + s
    return aggregate_between(df, total, sum_total, sum_total, False, group_by, row_condition)


def consistent_casing(df: DataFrame, col: str, display_inconsistent_columns: bool = True) -> DataFrame:
    """Lower-cased forms that have more than one distinct spelling.

    With ``display_inconsistent_columns=False`` the result is one summary row
    (distinct values against distinct lower-cased values) when they differ;
    in that mode a NULL value also fails.
    """
    if not display_inconsistent_columns:
        summary = df.agg(
            F.count_distinct(col).alias("distinct_values"),
            F.count_distinct(F.lower(col)).alias("distinct_lower"),
            F.count_if(F.col(col).isNull()).alias("nulls"),
        )
        return summary.where(
            (F.col("distinct_values") != F.col("distinct_lower")) | (F.col("nulls") > 0)
        )
    values = df.where(F.col(col).isNotNull()).select(col).distinct()
    return (
        values.groupBy(F.lower(col).alias(f"{col}_lower"))
        .agg(F.count("*").alias("variants"))
        .where(F.col("variants") > 1)
    )


def most_common_value(
    df: DataFrame, col: str, value_set: Sequence, top_n: int = 1, row_condition: Cond = None
) -> DataFrame:
    """The value ranked exactly ``top_n`` by row count (ties by value) when it
    is outside the set; one row with ``value`` and ``row_count`` or none."""
    counts = (
        _filter(df, row_condition)
        .where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count("*").alias("row_count"))
    )
    ranked = counts.orderBy(F.desc("row_count"), F.asc(col)).offset(top_n - 1).limit(1)
    return ranked.where(~F.col(col).isin(list(value_set))).select(
        F.col(col).alias("value"), "row_count"
    )


def distinct_values_set(
    df: DataFrame, col: str, value_set: Sequence, mode: str = "equal", row_condition: Cond = None
) -> DataFrame:
    """Set comparison of a column's distinct values with ``value_set``.

    Returns (value, side): 'unexpected' for values outside the set (NULL
    included), 'missing' for set members absent from the column. ``mode`` is
    'equal' (both sides), 'in_set' (unexpected only) or 'contain' (missing only).
    """
    spark = df.sparkSession
    values = _filter(df, row_condition).select(F.col(col).alias("value")).distinct()
    expected = spark.createDataFrame([(v,) for v in value_set], values.schema)
    parts = []
    if mode in ("equal", "in_set"):
        unexpected = values.join(F.broadcast(expected), values["value"].eqNullSafe(expected["value"]), "left_anti")
        parts.append(unexpected.select("value", F.lit("unexpected").alias("side")))
    if mode in ("equal", "contain"):
        missing = expected.join(values, "value", "left_anti")
        parts.append(missing.select("value", F.lit("missing").alias("side")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def equal_expression(
    left: DataFrame, left_expr: Column, right: DataFrame, right_expr: Column,
    group_by: Sequence[str] | None = None, compare_group_by: Sequence[str] | None = None,
    tolerance: float = 0.0, tolerance_percent: float | None = None,
    row_condition: Cond = None, compare_row_condition: Cond = None,
) -> DataFrame:
    """Groups where two aggregates differ by more than the tolerance.

    Each side is aggregated first (one row per key), then the sides are full
    outer joined on the keys; a missing side counts as 0 and NULL keys never
    match. With ``tolerance_percent``, a fraction, the difference as a share of the
    signed left value counts instead: it passes where that share is NULL, as for a
    left value of 0, or negative.
    """
    keys = list(group_by or [])
    ckeys = list(compare_group_by or keys)
    lrows, rrows = _filter(left, row_condition), _filter(right, compare_row_condition)
    if keys:
        la = lrows.groupBy(*keys).agg(left_expr.alias("left_value"))
        ra = rrows.groupBy(*[F.col(c).alias(k) for c, k in zip(ckeys, keys)]).agg(
            right_expr.alias("right_value")
        )
        cond = [la[k] == ra[k] for k in keys]
        joined = la.join(ra, cond, "full").select(
            *[F.coalesce(la[k], ra[k]).alias(k) for k in keys],
            F.coalesce(la["left_value"], F.lit(0)).alias("left_value"),
            F.coalesce(ra["right_value"], F.lit(0)).alias("right_value"),
        )
    else:
        joined = lrows.agg(F.coalesce(left_expr, F.lit(0)).alias("left_value")).crossJoin(
            rrows.agg(F.coalesce(right_expr, F.lit(0)).alias("right_value"))
        )
    diff = F.abs(F.col("left_value") - F.col("right_value"))
    if tolerance_percent:
        return joined.where(F.try_divide(diff, F.col("left_value")) > tolerance_percent)
    return joined.where(diff > tolerance)


def row_count_other_table(
    df: DataFrame, other: DataFrame, factor: float = 1.0, row_condition: Cond = None,
    compare_row_condition: Cond = None,
) -> DataFrame:
    """One row (row_count, compare_count, factor) when count != other * factor."""
    a = _filter(df, row_condition).agg(F.count("*").alias("row_count"))
    b = _filter(other, compare_row_condition).agg(F.count("*").alias("compare_count"))
    return (
        a.crossJoin(b)
        .select("row_count", "compare_count", F.lit(float(factor)).alias("factor"))
        .where(F.col("row_count") != F.col("compare_count") * F.col("factor"))
    )


def distinct_count_other_table(
    df: DataFrame, col: str, other: DataFrame, other_col: str,
    row_condition: Cond = None, compare_row_condition: Cond = None,
) -> DataFrame:
    a = _filter(df, row_condition).agg(F.count_distinct(col).alias("left_count"))
    b = _filter(other, compare_row_condition).agg(F.count_distinct(other_col).alias("right_count"))
    return a.crossJoin(b).where(F.col("left_count") != F.col("right_count"))


# ---------------------------------------------------- ordering within groups


def previous_in_order(
    df: DataFrame, value_col: str, sort_col: str, group_by: Sequence[str] | None = None,
    rows_per_bucket: int = 2_000_000,
) -> DataFrame:
    """Attach ``previous_value``: the value of the preceding row by ``sort_col``
    within each group (NULL for a group's first row).

    Rows are split by group and by ranges of the sort key (bounds from an
    approximate quantile sketch, fetched as a short literal list), so neither
    a huge group nor an ungrouped table ever sorts in one task. The first row
    of each range takes its predecessor from the last row of the group's
    preceding non-empty range.
    """
    keys = list(group_by or [])
    typ, rank = df.schema[sort_col].dataType, F.col(sort_col)
    if isinstance(typ, StringType):
        # The first six bytes as a number, which rises with the text.
        typ = DoubleType()
        rank = F.conv(F.rpad(F.substring(F.hex(rank), 1, 12), 12, "0"), 16, 10).cast(typ)
    df = df.withColumn("_rank", rank)
    bounds = bucket_bounds_many(df.where("_rank IS NOT NULL"), ["_rank"], rows_per_bucket)["_rank"]
    lit_bounds = [F.lit(b).cast(typ) for b in bounds]
    rows = df.withColumn(
        "_bucket",
        F.when(F.col("_rank").isNull(), F.lit(-1)).otherwise(count_below(F.col("_rank"), lit_bounds, 0)),
    ).drop("_rank")
    part = keys + ["_bucket"]
    # NULL sort keys sort first, as in an ascending sort.
    w = Window.partitionBy(*part).orderBy(F.asc_nulls_first(sort_col))
    within = rows.withColumn("_prev", F.lag(value_col).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    last = rows.groupBy(*part).agg(
        F.max_by(F.col(value_col), F.struct(F.col(sort_col).isNotNull(), F.col(sort_col))).alias("_last")
    )
    edge = last.select(
        *[F.col(c).alias(f"_edge_{c}") for c in part],
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_bucket")).alias("_edge"),
    )
    return (
        within.join(edge, [F.col(c).eqNullSafe(F.col(f"_edge_{c}")) for c in part], "left")
        .withColumn(
            "previous_value", F.when(F.col("_first"), F.col("_edge")).otherwise(F.col("_prev"))
        )
        .drop("_bucket", "_prev", "_first", "_edge", *[f"_edge_{c}" for c in part])
    )


def values_increasing(
    df: DataFrame, col: str, sort_col: str | None = None, strictly: bool = True,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Rows not above (or not at least, unless strict) their predecessor.

    First rows and pairs with a NULL pass.
    """
    rows = previous_in_order(_filter(df, row_condition), col, sort_col or col, group_by)
    ok = F.col(col) > F.col("previous_value") if strictly else F.col(col) >= F.col("previous_value")
    return rows.where(~ok)


def values_decreasing(
    df: DataFrame, col: str, sort_col: str | None = None, strictly: bool = True,
    group_by: Sequence[str] | None = None, row_condition: Cond = None,
) -> DataFrame:
    """Rows not below (or above, unless strict) their predecessor; the sort is
    still ascending by ``sort_col``."""
    rows = previous_in_order(_filter(df, row_condition), col, sort_col or col, group_by)
    ok = F.col(col) < F.col("previous_value") if strictly else F.col(col) <= F.col("previous_value")
    return rows.where(~ok)


# ------------------------------------------------ distribution and freshness


def within_n_stdevs(
    df: DataFrame, col: str, group_by: Sequence[str], sigma_threshold: float = 3.0
) -> DataFrame:
    """Groups whose summed value has |z| above the threshold across groups.

    The group sums are aggregated rows; their mean and sample deviation are
    one row, broadcast back (no window over raw rows).
    """
    sums = df.groupBy(*group_by).agg(F.sum(col).alias("total"))
    stats = sums.agg(
        F.avg(F.col("total").cast("double")).alias("_mean"),
        F.stddev_samp(F.col("total").cast("double")).alias("_sd"),
    )
    z = (F.col("total").cast("double") - F.col("_mean")) / F.col("_sd")
    return (
        sums.crossJoin(F.broadcast(stats))
        .where(F.col("_sd").isNotNull() & (F.col("_sd") != 0))
        .select(*group_by, "total", z.alias("z"))
        .where(F.abs("z") > sigma_threshold)
    )


def moving_stdevs(
    df: DataFrame, value_col: str, date_col: str, as_of: dt.date,
    group_by: Sequence[str] | None = None, lookback_periods: int = 1, trend_periods: int = 7,
    test_periods: int = 14, sigma_threshold: float = 3.0,
    sigma_threshold_upper: float | None = None, sigma_threshold_lower: float | None = None,
    take_diffs: bool = True, take_logs: bool = True, period: str = "day",
) -> DataFrame:
    """Anomaly test of a metric summed by ``period`` against its recent moving spread.

    Per period x = sum(value); v = ln(x) (0 for 0 or NULL) or x; d = v minus v of
    the row ``lookback_periods`` rows earlier (0 when absent); z against the
    mean and sample deviation of the previous ``trend_periods`` rows. Rows of
    the last ``test_periods`` complete periods before ``as_of`` with z outside
    the thresholds are returned; the lower one is signed, -3 for instance.
    ``date_day`` is the start of the period, a timestamp for hours. Windows run
    over the sums, one row per period and group.
    """
    from sellstar.operators.calendars import add_periods, period_start

    keys = list(group_by or [])
    per = df.groupBy(*keys, period_start(F.col(date_col), period).alias("date_day")).agg(
        F.sum(value_col).cast("double").alias("_x")
    )
    if take_logs:
        v = F.coalesce(F.log(F.when(F.col("_x") != 0, F.col("_x"))), F.lit(0.0))
    else:
        v = F.coalesce(F.col("_x"), F.lit(0.0))
    w = Window.partitionBy(*keys).orderBy("date_day")
    per = per.withColumn("_v", v)
    if take_diffs:
        per = per.withColumn(
            "metric", F.col("_v") - F.coalesce(F.lag("_v", lookback_periods).over(w), F.lit(0.0))
        )
    else:
        per = per.withColumn("metric", F.col("_v"))
    trend = w.rowsBetween(-trend_periods, -1)
    mean, sd = F.avg("metric").over(trend), F.stddev_samp("metric").over(trend)
    scored = per.withColumn("z", (F.col("metric") - mean) / F.when(sd != 0, sd))
    upper = sigma_threshold if sigma_threshold_upper is None else sigma_threshold_upper
    lower = -sigma_threshold if sigma_threshold_lower is None else sigma_threshold_lower
    end = period_start(F.lit(as_of), period)
    return scored.where(
        (F.col("date_day") >= add_periods(end, F.lit(-test_periods), period))
        & (F.col("date_day") < end)
        & ((F.col("z") > upper) | (F.col("z") < lower))
    ).select(*keys, "date_day", "metric", "z")


def data_every_period(
    df: DataFrame, date_col: str, date_part: str = "day", interval: int = 1,
    row_condition: Cond = None, test_start_date: dt.date | None = None,
    test_end_date: dt.date | None = None, exclusion_condition: Cond = None,
) -> DataFrame:
    """Spine periods (hours to years) without rows, as ``missing_date``.

    Bounds default to the data's first and last date, end excluded; the spine
    starts at the truncated start so it aligns with truncated data.
    ``exclusion_condition`` (on ``missing_date``) keeps the gaps it is true for.
    """
    from sellstar.operators.calendars import add_periods, period_start, periods_between

    rows = _filter(df, row_condition)
    d = F.to_timestamp(date_col) if date_part == "hour" else F.to_date(date_col)
    bounds = rows.agg(F.min(d).alias("s"), F.max(d).alias("e"))
    if test_start_date is not None:
        bounds = bounds.withColumn("s", F.lit(test_start_date))
    if test_end_date is not None:
        bounds = bounds.withColumn("e", F.lit(test_end_date))
    bounds = bounds.select(period_start(F.col("s"), date_part).alias("s"), F.col("e"))
    n = periods_between(F.col("s"), F.col("e"), date_part)
    steps = F.when(n > 0, F.sequence(F.lit(0), n - 1, F.lit(interval))).otherwise(
        F.array().cast("array<int>")
    )
    spine = bounds.select("s", F.explode(steps).alias("_k")).select(
        "_k", add_periods(F.col("s"), F.col("_k"), date_part).alias("missing_date")
    )
    # A date belongs to the spine period, of `interval` units, that it falls in.
    k = periods_between(F.col("s"), F.col("_d"), date_part)
    present = (
        rows.select(period_start(d, date_part).alias("_d")).where("_d IS NOT NULL").distinct().crossJoin(F.broadcast(bounds))
        .select((k - F.pmod(k, F.lit(interval))).alias("_k")).distinct()
    )
    gaps = spine.join(present, "_k", "left_anti").select("missing_date")
    if exclusion_condition is not None:
        gaps = _filter(gaps, exclusion_condition)
    return gaps


def recent_data(
    df: DataFrame, col: str, as_of: dt.datetime, interval: dt.timedelta,
    row_condition: Cond = None,
) -> DataFrame:
    """One row (``latest``) when the newest non-future time is older than
    ``as_of - interval``; an empty input fails (latest is 1970-01-01)."""
    rows = _filter(df, row_condition).where(F.col(col) <= F.lit(as_of))
    latest = rows.agg(
        F.coalesce(F.max(col), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp")).alias("latest")
    )
    return latest.where(F.col("latest") < F.lit(as_of - interval))


def grouped_recent_data(
    df: DataFrame, group_by: Sequence[str], col: str, as_of: dt.datetime,
    interval: dt.timedelta, row_condition: Cond = None,
) -> DataFrame:
    """Non-NULL groups whose newest non-future time is older than
    ``as_of - interval`` or absent; an empty input passes."""
    rows = _filter(df, row_condition)
    keep = None
    for g in group_by:
        cond = F.col(g).isNotNull()
        keep = cond if keep is None else keep & cond
    ok_time = F.when(F.col(col) <= F.lit(as_of), F.col(col))
    per = rows.where(keep).groupBy(*group_by).agg(F.max(ok_time).alias("latest"))
    return per.where(F.col("latest").isNull() | (F.col("latest") < F.lit(as_of - interval)))


# ------------------------------------------------------------ schema rules


def schema_ordered_columns(df: DataFrame, expected: Sequence[str], transform: str = "upper") -> DataFrame:
    """Positions where expected and actual column names differ (upper-cased)."""
    fold = str.upper if transform == "upper" else (str.lower if transform == "lower" else (lambda s: s))
    actual = list(df.columns)
    rows = []
    for i in range(max(len(actual), len(expected))):
        e = expected[i] if i < len(expected) else None
        a = actual[i] if i < len(actual) else None
        if (fold(e) if e else None) != (fold(a) if a else None):
            rows.append((i + 1, e, a))
    return df.sparkSession.createDataFrame(rows, "position int, expected string, actual string")


def schema_diff(model: DataFrame, source: DataFrame) -> dict[str, object]:
    """How the columns of two tables differ; names are compared in lower case and listed in byte order.

    ``dropped`` are only in the source, ``added`` only in the model, ``retyped`` in
    both with different types.
    """
    ours, theirs = ({f.name.lower(): f.dataType for f in df.schema} for df in (model, source))
    return {
        "model_columns": len(model.columns), "source_columns": len(source.columns), "counts_equal": len(model.columns) == len(source.columns),
        "dropped": sorted(theirs.keys() - ours.keys()), "added": sorted(ours.keys() - theirs.keys()),
        "retyped": sorted(c for c in ours.keys() & theirs.keys() if ours[c] != theirs[c]),
    }


def column_count_other_table(df: DataFrame, other: DataFrame) -> DataFrame:
    """One row (column_count, compare_count) when two tables have different numbers of columns."""
    counts = (len(df.columns), len(other.columns))
    return df.sparkSession.createDataFrame([counts] if counts[0] != counts[1] else [], "column_count int, compare_count int")


def schema_rules(df: DataFrame, rules: Sequence[tuple[str, object]]) -> DataFrame:
    """Metadata rules on a table's schema, one violation row per broken rule.

    Rules: ('exists', (column, position or None)), ('type', (column, type)),
    ('type_in', (column, [types])), ('column_count_between', (lo, hi)),
    ('column_count_equal', n), ('columns_contain', [names]),
    ('columns_not_contain', [names]), ('columns_match_set', [names]).
    Names are compared upper-cased; a missing column passes 'type_in'.
    """
    cols = [c.upper() for c in df.columns]
    types = {f.name.upper(): f.dataType.simpleString() for f in df.schema.fields}
    out = []
    for rule, arg in rules:
        if rule == "exists":
            name, pos = arg
            if name.upper() not in cols or (pos is not None and cols.index(name.upper()) + 1 != pos):
                out.append((rule, name))
        elif rule == "type":
            name, typ = arg
            if types.get(name.upper()) != typ:
                out.append((rule, f"{name}: {types.get(name.upper())}"))
        elif rule == "type_in":
            name, allowed = arg
            if name.upper() in types and types[name.upper()] not in allowed:
                out.append((rule, f"{name}: {types[name.upper()]}"))
        elif rule == "column_count_between":
            lo, hi = arg
            if (lo and len(cols) < lo) or (hi and len(cols) > hi):
                out.append((rule, str(len(cols))))
        elif rule == "column_count_equal":
            if len(cols) != arg:
                out.append((rule, str(len(cols))))
        elif rule == "columns_contain":
            out += [(rule, n) for n in arg if n.upper() not in cols]
        elif rule == "columns_not_contain":
            out += [(rule, n) for n in arg if n.upper() in cols]
        elif rule == "columns_match_set":
            want = {n.upper() for n in arg}
            out += [(rule, n) for n in sorted(want.symmetric_difference(cols))]
        else:
            raise ValueError(f"unknown schema rule {rule!r}")
    return df.sparkSession.createDataFrame(out, "rule string, detail string")

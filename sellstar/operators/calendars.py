"""Calendar tables: number series, date spines, date dimension, fiscal years.

Calendar tables have one row per period of a span, so their size is fixed by
their bounds and never by data volume. Bounds can come from the data as a
one-row aggregate; the spine is then generated lazily from that row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellstar.functions import dates as D

PERIODS = ("hour", "day", "week", "month", "quarter", "year")


def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..n as ``generated_number``; n must be a positive integer."""
    if upper_bound is None or upper_bound <= 0:
        raise ValueError(f"series bound must be positive, got {upper_bound}")
    parts = max(1, min(upper_bound // 1_000_000, 1000))
    return spark.range(1, upper_bound + 1, numPartitions=parts).select(
        F.col("id").alias("generated_number")
    )


def periods_between(start: Column, end: Column, datepart: str) -> Column:
    """Number of ``datepart`` boundaries crossed from ``start`` to ``end``."""
    if datepart == "day":
        return F.datediff(end, start)
    if datepart == "week":
        return D.weeks_between(end, start)
    if datepart == "month":
        return D.months_between_starts(end, start)
    if datepart == "quarter":
        return (F.year(end) - F.year(start)) * 4 + F.quarter(end) - F.quarter(start)
    if datepart == "year":
        return F.year(end) - F.year(start)
    if datepart == "hour":
        a, b = (F.unix_seconds(F.date_trunc("hour", c)) for c in (start, end))
        return ((b - a) / 3600).cast("int")
    raise ValueError(f"unsupported datepart {datepart!r}; use one of {PERIODS}")


def add_periods(start: Column, k: Column, datepart: str) -> Column:
    if datepart == "day":
        return F.date_add(start, k)
    if datepart == "week":
        return F.date_add(start, k * 7)
    if datepart == "month":
        return F.add_months(start, k)
    if datepart == "quarter":
        return F.add_months(start, k * 3)
    if datepart == "year":
        return F.add_months(start, k * 12)
    if datepart == "hour":
        return start.cast("timestamp") + F.make_dt_interval(hours=k)
    raise ValueError(f"unsupported datepart {datepart!r}; use one of {PERIODS}")


def period_start(time: Column, datepart: str) -> Column:
    """Start of the period that ``time`` is in: a timestamp for hours, else a date."""
    if datepart == "hour":
        return F.date_trunc("hour", time)
    return F.to_date(time) if datepart == "day" else F.date_trunc(datepart, time).cast("date")


def spine_from_bounds(
    bounds: DataFrame, start: str, end: str, datepart: str = "day", name: str = "date_day"
) -> DataFrame:
    """Dates (for hours, timestamps) ``start + k periods`` for k = 0 .. n-1, n = boundaries crossed.

    ``bounds`` is a one-row DataFrame holding the two dates; the end is
    excluded, and a start on or after the end gives no rows.
    """
    n = periods_between(F.col(start), F.col(end), datepart).cast("int")
    ks = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    return bounds.select(F.col(start).alias("_start"), F.explode(ks).alias("_k")).select(
        add_periods(F.col("_start"), F.col("_k"), datepart).alias(name)
    )


def date_spine(
    spark: SparkSession, start: str | dt.date, end: str | dt.date, datepart: str = "day"
) -> DataFrame:
    """Spine between explicit bounds, end excluded."""
    a = start if isinstance(start, dt.date) else dt.date.fromisoformat(start)
    b = end if isinstance(end, dt.date) else dt.date.fromisoformat(end)
    bounds = spark.range(1).select(F.lit(a).alias("s"), F.lit(b).alias("e"))
    return spine_from_bounds(bounds, "s", "e", datepart)


def base_dates(as_of: DataFrame, col: str, n_dateparts: int, datepart: str = "day") -> DataFrame:
    """Midnight timestamps from ``n`` periods before ``as_of`` through ``as_of``.

    ``as_of`` is a one-row DataFrame whose ``col`` replaces the wall clock's
    today; the day after it is the excluded end.
    """
    bounds = as_of.select(
        add_periods(F.col(col), F.lit(-n_dateparts), datepart).alias("s"),
        F.date_add(F.col(col), 1).alias("e"),
    )
    return spine_from_bounds(bounds, "s", "e", datepart).select(
        F.col("date_day").cast("timestamp").alias("date_day")
    )


def date_dimension(days: DataFrame, col: str = "date_day") -> DataFrame:
    """The 36-column date dimension over a table of days.

    Prior-year month columns step back one calendar year; prior-year week
    columns step back 364 days so that weekdays line up.
    """
    d = F.col(col)
    prior_year = F.add_months(d, -12)
    yoy = F.date_sub(d, 364)
    return days.select(
        d.alias("date_day"),
        F.date_sub(d, 1).alias("prior_date_day"),
        F.date_add(d, 1).alias("next_date_day"),
        prior_year.alias("prior_year_date_day"),
        yoy.alias("prior_year_over_year_date_day"),
        D.day_of_week(d, iso=False).alias("day_of_week"),
        D.day_of_week(d, iso=True).alias("day_of_week_iso"),
        D.day_name(d, short=False).alias("day_of_week_name"),
        D.day_name(d, short=True).alias("day_of_week_name_short"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        D.week_start(d).alias("week_start_date"),
        D.week_end(d).alias("week_end_date"),
        D.week_start(yoy).alias("prior_year_week_start_date"),
        D.week_end(yoy).alias("prior_year_week_end_date"),
        D.week_of_year(d).alias("week_of_year"),
        D.iso_week_start(d).alias("iso_week_start_date"),
        D.iso_week_end(d).alias("iso_week_end_date"),
        D.iso_week_start(yoy).alias("prior_year_iso_week_start_date"),
        D.iso_week_end(yoy).alias("prior_year_iso_week_end_date"),
        D.iso_week_of_year(d).alias("iso_week_of_year"),
        D.week_of_year(yoy).alias("prior_year_week_of_year"),
        D.iso_week_of_year(yoy).alias("prior_year_iso_week_of_year"),
        F.month(d).alias("month_of_year"),
        D.month_name(d, short=False).alias("month_name"),
        D.month_name(d, short=True).alias("month_name_short"),
        D.month_start(d).alias("month_start_date"),
        F.last_day(d).alias("month_end_date"),
        D.month_start(prior_year).alias("prior_year_month_start_date"),
        F.last_day(prior_year).alias("prior_year_month_end_date"),
        F.quarter(d).alias("quarter_of_year"),
        F.trunc(d, "quarter").alias("quarter_start_date"),
        F.date_sub(F.add_months(F.trunc(d, "quarter"), 3), 1).alias("quarter_end_date"),
        F.year(d).alias("year_number"),
        F.trunc(d, "year").alias("year_start_date"),
        F.make_date(F.year(d), F.lit(12), F.lit(31)).alias("year_end_date"),
    )


def _week_start(d: Column, week_start_day: int) -> Column:
    """Start of the week containing ``d``; weeks start on ``week_start_day``
    (Sunday = 1 .. Saturday = 7)."""
    return F.date_sub(d, F.pmod(F.dayofweek(d) - week_start_day, F.lit(7)))


def fiscal_year_dates(
    days: DataFrame,
    col: str = "date_day",
    year_end_month: int = 12,
    week_start_day: int = 1,
    shift_year: int = 1,
) -> DataFrame:
    """Fiscal year of each day for a calendar closing on a week end.

    Among weeks that start in ``year_end_month``, the week whose last day is
    nearest the month's last day closes the fiscal year. The year is numbered
    by the calendar year of its end minus ``shift_year``. Days before the
    first year end (no start) and after the last one drop out.

    The year-end table has one row per calendar year, so it is broadcast; the
    days are joined to it on an exploded equi-key (year - 1, year, year + 1)
    instead of a range join.
    """
    d = F.col(col)
    starts = days.select(d.alias("ws")).where(
        (F.col("ws") == _week_start(F.col("ws"), week_start_day))
        & (F.month("ws") == year_end_month)
    )
    year_ends = (
        starts.select(
            F.year("ws").alias("end_key"),
            F.date_add("ws", 6).alias("year_end_date"),
            F.abs(F.datediff(F.date_add("ws", 6), F.last_day("ws"))).alias("dist"),
        )
        .groupBy("end_key")
        .agg(F.min_by("year_end_date", "dist").alias("year_end_date"))
    )
    prev = year_ends.select(
        (F.col("end_key") + 1).alias("end_key"), F.col("year_end_date").alias("prev_end")
    )
    years = F.broadcast(year_ends.join(prev, "end_key", "left"))
    candidates = days.select(
        d.alias("date_day"),
        F.explode(F.array(F.year(d) - 1, F.year(d), F.year(d) + 1)).alias("end_key"),
    )
    matched = (
        candidates.join(years, "end_key")
        .where(F.col("year_end_date") >= F.col("date_day"))
        .groupBy("date_day")
        .agg(F.min_by(F.struct("year_end_date", "prev_end"), "year_end_date").alias("y"))
        .where(F.col("y.prev_end").isNotNull())
    )
    ws = _week_start(F.col("date_day"), week_start_day)
    start = F.date_add(F.col("y.prev_end"), 1)
    return matched.select(
        "date_day",
        (F.year("y.year_end_date") - shift_year).cast("bigint").alias("fiscal_year_number"),
        start.alias("year_start_date"),
        F.col("y.year_end_date").alias("year_end_date"),
        ws.alias("week_start_date"),
        F.date_add(ws, 6).alias("week_end_date"),
        (F.floor(F.datediff(F.col("date_day"), start) / 7) + 1)
        .cast("bigint")
        .alias("fiscal_week_of_year"),
    )


def fiscal_periods(fiscal_dates: DataFrame) -> DataFrame:
    """4-5-4 retail periods from fiscal week numbers; week 53 joins period 12."""
    w = F.col("fiscal_week_of_year")
    quarter = F.least(F.lit(4), F.ceil(w / 13)).cast("bigint")
    week_of_quarter = w - 13 * (quarter - 1)
    period_of_quarter = (
        F.when(week_of_quarter <= 4, 1).when(week_of_quarter <= 9, 2).otherwise(3).cast("bigint")
    )
    first_week = F.when(period_of_quarter == 1, 1).when(period_of_quarter == 2, 5).otherwise(10)
    return fiscal_dates.select(
        "date_day",
        "fiscal_year_number",
        "fiscal_week_of_year",
        (week_of_quarter - first_week + 1).cast("bigint").alias("fiscal_week_of_period"),
        (3 * (quarter - 1) + period_of_quarter).cast("bigint").alias("fiscal_period_number"),
        quarter.alias("fiscal_quarter_number"),
        period_of_quarter.alias("fiscal_period_of_quarter"),
    )


def with_calendar_attributes(df: DataFrame, date_col: str) -> DataFrame:
    """Add names, day numbers and Sunday/ISO week bounds of ``date_col``."""
    d = F.col(date_col)
    return df.select(
        "*",
        D.day_name(d).alias("day_name"),
        D.month_name(d).alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        D.day_of_week(d, iso=True).alias("day_of_week_iso"),
        F.dayofyear(d).alias("day_of_year"),
        D.week_start(d).alias("week_start"),
        D.week_end(d).alias("week_end"),
        D.week_of_year(d).alias("week_of_year"),
        D.iso_week_start(d).alias("iso_week_start"),
        D.iso_week_end(d).alias("iso_week_end"),
        D.iso_week_of_year(d).alias("iso_week_of_year"),
    )


def with_relative_periods(df: DataFrame, date_col: str, as_of: str | dt.date) -> DataFrame:
    """Age against a fixed ``as_of`` date in days, Sunday weeks and months."""
    d = F.col(date_col)
    ref = F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))
    return df.select(
        "*",
        F.datediff(ref, d).cast("bigint").alias("days_since"),
        D.weeks_between(ref, d).alias("weeks_since"),
        D.months_between_starts(ref, d).alias("months_since"),
        (D.month_start(d) == D.month_start(F.add_months(ref, -1))).alias("in_last_month"),
    )


def relative_dates(spark: SparkSession, as_of: dt.datetime, n: int = 1) -> DataFrame:
    """One row of reference dates around ``as_of`` (which replaces the clock):
    today, yesterday, tomorrow, n days/weeks/months back and ahead (weeks at
    their Sunday start, months at their first day), last and next week and
    month with their names and numbers."""
    now = F.lit(as_of).cast("timestamp")
    today = F.to_date(now)
    last_month = F.trunc(F.add_months(today, -1), "month")
    next_month = F.trunc(F.add_months(today, 1), "month")
    return spark.range(1).select(
        now.alias("now"),
        today.alias("today"),
        F.date_sub(today, 1).alias("yesterday"),
        F.date_add(today, 1).alias("tomorrow"),
        F.date_sub(today, n).alias("n_days_ago"),
        F.date_add(today, n).alias("n_days_away"),
        D.week_start(F.date_sub(today, 7 * n)).alias("n_weeks_ago"),
        D.week_start(F.date_add(today, 7 * n)).alias("n_weeks_away"),
        F.trunc(F.add_months(today, -n), "month").alias("n_months_ago"),
        F.trunc(F.add_months(today, n), "month").alias("n_months_away"),
        F.date_sub(D.week_start(today), 7).alias("last_week"),
        F.date_add(D.week_start(today), 7).alias("next_week"),
        last_month.alias("last_month"),
        next_month.alias("next_month"),
        D.month_name(last_month).alias("last_month_name"),
        D.month_name(next_month).alias("next_month_name"),
        F.month(last_month).alias("last_month_number"),
        F.month(next_month).alias("next_month_number"),
    )


def epoch_to_local_time(df: DataFrame, col: str, target_tz: str, unit: str = "seconds", alias_prefix: str = "event") -> DataFrame:
    """Adds the wall-clock time and date in ``target_tz`` of an epoch number in seconds, milliseconds or microseconds.

    Every instant has one wall-clock time, also around clock changes; around those
    two instants may share one. NULL stays NULL.
    """
    local = D.convert_timezone(D.from_unixtimestamp(col, unit), target_tz)
    return df.select("*", local.alias(f"{alias_prefix}_local"), F.to_date(local).alias(f"{alias_prefix}_date"))


def normalize_event_time(df: DataFrame, col: str, source_tz: str, alias_prefix: str = "purchase") -> DataFrame:
    """Local wall-clock time to UTC, epoch seconds and the nearest midnight."""
    local = F.col(col)
    utc = D.local_to_utc(local, source_tz)
    return df.select(
        "*",
        utc.alias(f"{alias_prefix}_utc"),
        F.unix_seconds(utc).alias("epoch_seconds"),
        D.round_to_midnight(local).alias("rounded_date"),
    )

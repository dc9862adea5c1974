"""Calendar column expressions.

Each function maps a date (or timestamp) column to one calendar attribute.
Weeks are Sunday to Saturday unless named ISO (Monday to Sunday). All are
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_name(col: str | Column, short: bool = True) -> Column:
    """English day name: 'Sun' or 'Sunday'."""
    return F.date_format(_c(col), "EEE" if short else "EEEE")


def month_name(col: str | Column, short: bool = True) -> Column:
    """English month name: 'Nov' or 'November'."""
    return F.date_format(_c(col), "MMM" if short else "MMMM")


def day_of_week(col: str | Column, iso: bool = True) -> Column:
    """Monday = 1 .. Sunday = 7 when ``iso``, else Sunday = 1 .. Saturday = 7."""
    d = _c(col)
    return (F.weekday(d) + 1) if iso else F.dayofweek(d)


def week_start(col: str | Column) -> Column:
    """The Sunday on or before the date."""
    d = F.to_date(_c(col))
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_end(col: str | Column) -> Column:
    """The Saturday on or after the date."""
    return F.date_add(week_start(col), 6)


def week_of_year(col: str | Column) -> Column:
    """Sunday-based week number; days before the year's first Sunday are week 0."""
    d = _c(col)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def iso_week_start(col: str | Column) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(_c(col)), "week")


def iso_week_end(col: str | Column) -> Column:
    """The Sunday on or after the date."""
    return F.date_add(iso_week_start(col), 6)


def iso_week_of_year(col: str | Column) -> Column:
    return F.weekofyear(_c(col))


def month_start(col: str | Column) -> Column:
    return F.trunc(F.to_date(_c(col)), "month")


def weeks_between(later: str | Column, earlier: str | Column) -> Column:
    """Sunday-started week boundaries crossed from ``earlier`` to ``later``."""
    return (F.datediff(week_start(later), week_start(earlier)) / 7).cast("bigint")


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Calendar-month boundaries crossed from ``earlier`` to ``later``."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))).cast("bigint")


def round_to_midnight(col: str | Column) -> Column:
    """Date of the nearest midnight; noon rounds up."""
    return F.to_date(_c(col) + F.expr("INTERVAL 12 HOURS"))


def local_to_utc(col: str | Column, source_tz: str) -> Column:
    """Reinterpret a wall-clock time of ``source_tz`` as the UTC wall clock.

    Assumes the session time zone is UTC, so the stored instant of the input
    equals its wall-clock text.
    """
    return F.to_utc_timestamp(_c(col), source_tz)


def date_key(col: str | Column) -> Column:
    """The date as 8-digit text yyyyMMdd."""
    return F.date_format(_c(col), "yyyyMMdd")


def convert_timezone(col: str | Column, target_tz: str, source_tz: str = "UTC") -> Column:
    """Shift a wall-clock time from ``source_tz`` to ``target_tz``.

    Assumes a UTC session, where a timestamp's stored instant equals its
    wall-clock text.
    """
    return F.from_utc_timestamp(F.to_utc_timestamp(_c(col), source_tz), target_tz)


EPOCH_UNITS = {
    "seconds": F.timestamp_seconds,
    "milliseconds": F.timestamp_millis,
    "microseconds": F.timestamp_micros,
}


def from_unixtimestamp(col: str | Column, unit: str = "seconds") -> Column:
    """Epoch number in seconds, milliseconds or microseconds to a timestamp."""
    if unit not in EPOCH_UNITS:
        raise ValueError(f"unit must be one of {sorted(EPOCH_UNITS)}, got {unit!r}")
    return EPOCH_UNITS[unit](_c(col))


def to_unixtimestamp(col: str | Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 UTC."""
    return F.unix_seconds(_c(col).cast("timestamp"))


def periods_since(col: str | Column, as_of: str | Column, period: str = "day") -> Column:
    """Period boundaries crossed from the date in ``col`` to ``as_of``.

    Both sides are truncated first, so 31 January to 1 February is one month.
    """
    a = F.to_date(F.lit(as_of) if isinstance(as_of, str) else as_of)
    d = F.to_date(_c(col))
    if period == "day":
        return F.datediff(a, d).cast("bigint")
    if period == "week":
        return weeks_between(a, d)
    if period == "month":
        return months_between_starts(a, d)
    if period == "year":
        return (F.year(a) - F.year(d)).cast("bigint")
    raise ValueError("period is day, week, month or year")

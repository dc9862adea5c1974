"""Calendar jobs: reference SQL, golden dates and the 53-week fiscal year."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellstar.operators import calendars
from sellstar.plans import calendar_jobs, calendar_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

WITH_SQL = [
    "generate_series",
    "date_spine",
    "base_dates",
    "calendar_attributes",
    "relative_periods",
    "fiscal_year_dates",
    "fiscal_periods",
    "date_dimension",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_sql(spark, sf001, duck001, name):
    df = getattr(calendar_jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, getattr(calendar_sql, f"{name.upper()}_SQL"))


def test_normalize_event_time_matches_sql_outside_repeated_hours(spark, sf001, duck001):
    got = spark_rows(calendar_jobs.normalize_event_time(spark, sf001))
    want = duck_rows(duck001, calendar_sql.NORMALIZE_EVENT_TIME_SQL)
    only_spark, only_duck = got - want, want - got
    assert sum(only_spark.values()) == sum(only_duck.values())
    # a local time inside a repeated hour may take either offset: one hour apart
    for a in only_spark:
        b = next(x for x in only_duck if x[0] == a[0] and x[1] == a[1])
        assert abs(a[3] - b[3]) == 3600 and a[4] == b[4]


def test_golden_dates(spark):
    days = spark.createDataFrame(
        [(dt.date(2020, 11, 29),), (dt.date(2020, 12, 1),)], "d date"
    )
    rows = {r["d"]: r for r in calendars.with_calendar_attributes(days, "d").collect()}
    sun, tue = rows[dt.date(2020, 11, 29)], rows[dt.date(2020, 12, 1)]
    assert (sun.day_name, sun.day_of_week_iso, sun.day_of_year) == ("Sun", 7, 334)
    assert (sun.week_start, sun.week_end) == (dt.date(2020, 11, 29), dt.date(2020, 12, 5))
    assert (sun.iso_week_start, sun.iso_week_end) == (dt.date(2020, 11, 23), dt.date(2020, 11, 29))
    assert (sun.week_of_year, sun.iso_week_of_year) == (48, 48)
    assert (tue.day_name, tue.day_of_week_iso, tue.day_of_year) == ("Tue", 2, 336)
    assert (tue.week_of_year, tue.iso_week_of_year) == (48, 49)


def test_epoch_and_rounding(spark):
    # 1623076520 is 2021-06-07 14:35:20 UTC
    df = spark.createDataFrame([(dt.datetime(2021, 6, 7, 14, 35, 20),)], "t timestamp")
    out = calendars.normalize_event_time(df, "t", "UTC").first()
    assert out.epoch_seconds == 1623076520
    assert out.rounded_date == dt.date(2021, 6, 8)


def test_fiscal_year_ends(spark):
    days = calendars.date_spine(spark, "2015-01-01", "2023-01-01")
    fy = calendars.fiscal_year_dates(days, year_end_month=1, week_start_day=1, shift_year=1)
    ends = {
        r.fiscal_year_number: (r.year_end_date, r.weeks)
        for r in fy.groupBy("fiscal_year_number", "year_end_date")
        .agg(F.max("fiscal_week_of_year").alias("weeks"))
        .collect()
    }
    assert ends[2016] == (dt.date(2017, 1, 28), 52)
    assert ends[2017] == (dt.date(2018, 2, 3), 53)
    assert ends[2018][0] == dt.date(2019, 2, 2)
    periods = calendars.fiscal_periods(fy).where("fiscal_year_number = 2017")
    last = periods.orderBy(F.desc("date_day")).first()
    assert (last.fiscal_period_number, last.fiscal_quarter_number, last.fiscal_period_of_quarter) == (12, 4, 3)
    assert last.fiscal_week_of_period == 5
    counts = periods.groupBy("fiscal_period_number").agg(F.count("*").alias("n")).collect()
    # 4-5-4 weeks per quarter, and week 53 lengthens period 12 to five weeks
    assert sorted(r.n for r in counts) == [28] * 7 + [35] * 5


def test_series_rejects_non_positive(spark):
    with pytest.raises(ValueError):
        calendars.generate_series(spark, 0)


def test_date_dimension_has_36_columns(spark, sf0001):
    dd = calendar_jobs.date_dimension(spark, sf0001)
    assert len(dd.columns) == 36
    years = dd.agg(F.min("year_number"), F.max("year_number")).first()
    first, last = dt.date(years[0], 1, 1), dt.date(years[1], 12, 31)
    assert dd.count() == (last - first).days + 1


def test_relative_dates_and_conversions(spark):
    from sellstar.functions import dates as D

    row = calendars.relative_dates(spark, dt.datetime(2020, 12, 1, 10, 0), n=2).first()
    assert row.yesterday == dt.date(2020, 11, 30) and row.tomorrow == dt.date(2020, 12, 2)
    assert row.n_weeks_ago == dt.date(2020, 11, 15) and row.last_week == dt.date(2020, 11, 22)
    assert row.n_months_ago == dt.date(2020, 10, 1) and row.next_month_name == "Jan"
    assert row.last_month_number == 11
    df = spark.createDataFrame([(1623076520, dt.date(2021, 1, 31))], "e long, d date")
    out = df.select(
        D.from_unixtimestamp("e").alias("t"),
        D.from_unixtimestamp(F.col("e") * 1000, "milliseconds").alias("tm"),
        D.to_unixtimestamp(D.from_unixtimestamp("e")).alias("back"),
        D.convert_timezone(D.from_unixtimestamp("e"), "America/Los_Angeles").alias("la"),
        D.periods_since("d", "2021-02-01", "month").alias("months"),
    ).first()
    assert out.t == dt.datetime(2021, 6, 7, 14, 35, 20) == out.tm
    assert out.back == 1623076520
    assert out.la == dt.datetime(2021, 6, 7, 7, 35, 20)
    assert out.months == 1
    with pytest.raises(ValueError):
        D.from_unixtimestamp("e", "days")


def test_spines_of_other_periods(spark):
    spine = lambda end, part: [str(r.date_day) for r in calendars.date_spine(spark, "2020-01-01", end, part).collect()]
    assert spine("2020-10-02", "quarter") == ["2020-01-01", "2020-04-01", "2020-07-01"]
    assert spine("2022-03-01", "year") == ["2020-01-01", "2021-01-01"]
    hours = spine("2020-01-02", "hour")
    assert len(hours) == 24 and hours[-1] == "2020-01-01 23:00:00"

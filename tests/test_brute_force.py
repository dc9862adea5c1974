"""Jobs without reference SQL, checked against plain-Python brute force."""

from __future__ import annotations

import datetime as dt

from sellstar.operators import calendars
from sellstar.plans import calendar_jobs, check_jobs


def _week_start(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=(d.isoweekday() % 7))  # back to Sunday


def test_date_dimension_against_python(spark, sf0001):
    rows = calendar_jobs.date_dimension(spark, sf0001).collect()
    assert rows
    for r in rows:
        d = r.date_day
        assert r.day_of_week == d.isoweekday() % 7 + 1
        assert r.day_of_week_iso == d.isoweekday()
        assert r.day_of_week_name == d.strftime("%A") and r.month_name_short == d.strftime("%b")
        assert r.week_start_date == _week_start(d)
        assert r.week_of_year == int(d.strftime("%U"))
        assert r.iso_week_of_year == d.isocalendar()[1]
        assert r.prior_year_over_year_date_day == d - dt.timedelta(days=364)
        assert r.prior_year_week_start_date == _week_start(d - dt.timedelta(days=364))
        q = (d.month - 1) // 3
        assert r.quarter_start_date == dt.date(d.year, 3 * q + 1, 1)
        nxt = dt.date(d.year + (d.month == 12), d.month % 12 + 1, 1)
        assert r.month_end_date == nxt - dt.timedelta(days=1)


def _fiscal_brute(first: dt.date, last: dt.date) -> dict[dt.date, tuple]:
    """Year closes on the Saturday (end of a Sunday week starting in January)
    nearest 31 January; fiscal year = calendar year of its end - 1."""
    ends = {}
    for year in range(first.year, last.year + 1):
        best = None
        for day in range(1, 32):
            start = dt.date(year, 1, day)
            if start.isoweekday() % 7 != 0:
                continue
            end = start + dt.timedelta(days=6)
            dist = abs((end - dt.date(year, 1, 31)).days)
            if best is None or dist < best[0]:
                best = (dist, end)
        ends[year] = best[1]
    out = {}
    years = sorted(ends)
    for prev, year in zip(years, years[1:]):
        start, end = ends[prev] + dt.timedelta(days=1), ends[year]
        d = start
        while d <= end:
            week = (d - start).days // 7 + 1
            out[d] = (end.year - 1, start, end, week)
            d += dt.timedelta(days=1)
    return out


def test_fiscal_calendar_against_python(spark):
    days = calendars.date_spine(spark, "2015-01-01", "2023-01-01")
    got = {
        r.date_day: (r.fiscal_year_number, r.year_start_date, r.year_end_date, r.fiscal_week_of_year)
        for r in calendars.fiscal_year_dates(days, year_end_month=1).collect()
    }
    assert got == _fiscal_brute(dt.date(2015, 1, 1), dt.date(2022, 12, 31))


def test_values_decreasing_against_python(spark, sf001):
    from sellstar.plans.models import Models

    pays = Models(spark, sf001).stg_payments.select(
        "order_id", "payment_sequential", "payment_value"
    ).toPandas()
    # orders whose sequence numbers repeat have no fixed order: leave them out
    tied = set(pays[pays.duplicated(["order_id", "payment_sequential"], keep=False)].order_id)
    want = set()
    for oid, g in pays[~pays.order_id.isin(tied)].groupby("order_id"):
        g = g.sort_values("payment_sequential", na_position="first")
        prev = None
        for seq, val in zip(g.payment_sequential, g.payment_value):
            if prev is not None and val is not None and val == val and prev == prev and val > prev:
                want.add((oid, int(seq)))
            prev = val
    got = {
        (r.order_id, r.payment_sequential)
        for r in check_jobs.check_values_decreasing(spark, sf001).collect()
        if r.order_id not in tied
    }
    assert got == want


def test_schema_contract_rows(spark, sf001):
    rows = sorted(tuple(r) for r in check_jobs.check_schema_contract(spark, sf001).collect())
    assert rows == [
        (3, "product_name_length", "product_name_lenght"),
        (4, "product_description_length", "product_description_lenght"),
    ]

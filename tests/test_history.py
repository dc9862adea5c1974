"""Period series, baskets and the state of orders at landing, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from sellstar.operators import baskets, calendars, landing, periods

HOUR = dt.timedelta(hours=1)


def test_sales_series_have_no_gaps_and_equal_totals(spark):
    at = lambda text: dt.datetime.fromisoformat(text)
    rows = [
        ("a", at("2016-12-31 23:59:59"), Decimal("1.00")), ("a", at("2017-01-01 00:00:00"), Decimal("2.00")), ("a", at("2017-01-01 00:30:00"), None),
        ("b", at("2017-01-01 00:10:00"), Decimal("4.00")), ("c", at("2017-04-02 12:00:00"), None), ("d", None, Decimal("9.00")),
    ]
    found = periods.sales_by_period(spark.createDataFrame(rows, "order_key string, order_purchase_timestamp timestamp, total_sale_amount decimal(18,2)")).collect()
    series = {g: sorted((r.period_start, r.revenue, r.order_count) for r in found if r.grain == g) for g in periods.GRAINS}
    assert {sum(x[1] for x in s) for s in series.values()} == {Decimal("7.00")}
    assert series["year"] == [(at("2016-01-01"), Decimal("1.00"), 1), (at("2017-01-01"), Decimal("6.00"), 3)]
    assert [x[0] for x in series["quarter"]] == [at("2016-10-01"), at("2017-01-01"), at("2017-04-01")]
    # Weeks start on Sundays, and the last day of 2016 was a Saturday.
    assert series["week"][:2] == [(at("2016-12-25"), Decimal("1.00"), 1), (at("2017-01-01"), Decimal("6.00"), 2)]
    assert len(series["week"]) == 15 and len(series["day"]) == 93 and len(series["hour"]) == (at("2017-04-02 12:00:00") - at("2016-12-31 23:00:00")) / HOUR + 1


def test_hourly_monitor(spark):
    rng, start = random.Random(2), dt.datetime(2018, 3, 1, 5)
    counts = [0 if h in (7, 8, 60) else 40 if h == 80 else 3 if h < 5 else rng.randint(1, 4) for h in range(100)]
    counts[-1] = 2
    rows = [(f"{h}-{i}", start + h * HOUR + dt.timedelta(minutes=i)) for h, n in enumerate(counts) for i in range(n)]
    found = periods.hourly_monitor(spark.createDataFrame(rows + rows[:9] + [("x", None)], "order_id string, order_purchase_timestamp timestamp")).orderBy("hour_start").collect()
    assert [(r.hour_start, r.orders, r.is_gap) for r in found] == [(start + h * HOUR, n, n == 0) for h, n in enumerate(counts)]
    changes = [b - a for a, b in zip([0, *counts], counts)]
    for h, r in enumerate(found):
        past = changes[max(0, h - 48) : h]
        s = statistics.stdev(past) if len(past) > 1 else 0
        z = (changes[h] - statistics.mean(past)) / s if s else None
        assert r.change == changes[h] and (r.z is None) == (z is None) and (z is None or abs(r.z - z) < 1e-9)
        assert r.is_anomaly == (z is not None and abs(z) > 6)
    assert found[80].is_anomaly


def test_all_pairs_of_large_baskets_count(spark):
    rng = random.Random(1)
    lines = [(f"o{i}", f"p{rng.randint(1, 15)}") for i in range(40) for _ in range(rng.randint(1, 4))]
    lines += [("large", f"p{i}") for i in range(60)] + [("copy", f"p{i}") for i in range(30)] + lines[:20]
    sets = defaultdict(set)
    for order, product in lines:
        sets[order].add(product)
    single = Counter(p for s in sets.values() for p in s)
    pairs = Counter(pair for s in sets.values() for pair in itertools.combinations(sorted(s), 2))
    table = spark.createDataFrame(lines, "order_id string, product_id string")
    for chunk in (7, 1000):
        found = {(r.product_a, r.product_b): r for r in baskets.products_bought_together(table, chunk).collect()}
        assert {k: r.orders_together for k, r in found.items()} == pairs
        for (a, b), r in found.items():
            assert (r.orders_a, r.orders_b) == (single[a], single[b])
            assert abs(r.lift - r.orders_together * len(sets) / (single[a] * single[b])) < 1e-9
            assert abs(r.confidence_ab - r.orders_together / single[a]) < 1e-12


def test_status_at_landing(spark):
    rng, start = random.Random(6), dt.datetime(2018, 1, 1)
    # One order has most of the lines and versions.
    moment = lambda: start + rng.randint(0, 60) * 4 * HOUR
    pick = lambda: rng.choice(["hot", "hot", "hot", "a", "b", "c"])
    versions = [(pick(), rng.choice(["shipped", "delivered", "created", None]), moment()) for _ in range(60)]
    versions += versions[:10]
    lines = [(rng.choice([pick(), "unknown"]), rng.choice([1, 2, None]), moment()) for _ in range(200)]
    expected = Counter()
    for order, number, at in lines:
        own = [(t, s) for o, s, t in versions if o == order]
        landed = [t for t, _ in own if t <= at]
        newest = max(landed, default=None)
        status = min((s for t, s in own if t == newest and s is not None), default=None)
        expected[order, number, at, status, newest, min((t for t, _ in own), default=None)] += 1
    found = landing.order_status_at_landing(
        spark.createDataFrame(versions, "order_id string, order_status string, _loaded_at timestamp"),
        spark.createDataFrame(lines, "order_id string, order_item_id long, _loaded_at timestamp"),
    )
    assert Counter(tuple(r) for r in found.collect()) == expected
    assert found.where(F.col("version_loaded_at").isNull() != (F.col("order_known_at").isNull() | (F.col("order_known_at") > F.col("item_loaded_at")))).count() == 0


def test_epoch_to_local_time(spark):
    # Around both clock changes of Sao Paulo, and before 1970.
    moments = [dt.datetime(2017, 10, 15, 2, 59, 59, 999000), dt.datetime(2017, 10, 15, 3), dt.datetime(2018, 2, 18, 1, 30), dt.datetime(2018, 2, 18, 2, 30), dt.datetime(1969, 12, 31, 23)]
    ms = [round((m - dt.datetime(1970, 1, 1)) / dt.timedelta(milliseconds=1)) for m in moments] + [None]
    found = calendars.epoch_to_local_time(spark.createDataFrame([(x,) for x in ms], "ms long"), "ms", "America/Sao_Paulo", "milliseconds").collect()
    local = [m.replace(tzinfo=dt.timezone.utc).astimezone(ZoneInfo("America/Sao_Paulo")).replace(tzinfo=None) for m in moments] + [None]
    assert [tuple(r) for r in found] == [(x, t, t and t.date()) for x, t in zip(ms, local)]

"""Profiles by load and silent sellers, on rows made up for the tests and over the raw tables."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from sellstar.plans import load_jobs
from sellstar.sources.raw import RAW_SCHEMAS
from sellstar.streaming.silent_sellers import report_silent_sellers

START = dt.datetime(2017, 1, 1)
DAY = dt.timedelta(days=1)


def test_profiles_match_exact_values(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/raw_order_items.parquet").toPandas()
    found = {(r["load"], r.column_name): r for r in load_jobs.item_profiles_by_load(spark, sf0001).collect()}
    loads = rows["_loaded_at"].dt.strftime("%Y-%m")
    assert {load for load, _ in found} == set(loads)
    for (load, column), r in found.items():
        so_far = rows[loads <= load][column]
        values = sorted(so_far.dropna())
        assert (r.load_rows, r.total_rows, r.null_count) == ((loads == load).sum(), len(so_far), so_far.isna().sum())
        true = len(set(values))
        assert abs(r.approx_distinct - true) <= max(1, 0.05 * true)
        if column in ("price", "freight_value"):
            low, high = bisect_left(values, r.approx_median) + 1, bisect_right(values, r.approx_median)
            room = 0.02 * len(values) + 1
            assert low <= high and low - room <= len(values) / 2 <= high + room
        else:
            assert r.approx_median is None


def silent(lines, days=90):
    """Silences of a whole table at once."""
    by_seller, newest = defaultdict(list), max(at for _, at in lines)
    for seller, at in lines:
        by_seller[seller].append(at)
    return Counter(
        (seller, at, i + 1) for seller, own in by_seller.items() for own in [sorted(own)]
        for i, (at, after) in enumerate(zip(own, [*own[1:], newest])) if after - at > days * DAY
    )


def test_each_silence_is_reported_once(spark, tmp_path):
    rng = random.Random(8)
    lines = [("busy", START + i * DAY / 2) for i in range(900)]
    lines += [(f"s{rng.randint(1, 9)}", START + rng.randint(0, 450) * DAY + rng.randint(0, 3) * dt.timedelta(hours=6)) for _ in range(60)]
    # Exactly 90 days are no silence; a second more is one.
    lines += [("exact", START), ("exact", START + 90 * DAY), ("over", START), ("over", START + 90 * DAY + dt.timedelta(seconds=1))]
    lines += [("twice", START + 5 * DAY)] * 2
    newest = max(at for _, at in lines)
    lines += [("end", newest - 90 * DAY), ("ended", newest - 90 * DAY - dt.timedelta(seconds=1))]
    lines.sort(key=lambda line: line[1])
    source, target, checkpoint = (str(tmp_path / name) for name in ("items", "target", "checkpoint"))
    # Batches also end between lines that landed at the same moment.
    cuts = [0, 7, 300, 301, 640, len(lines)]
    for low, high in zip(cuts, cuts[1:]):
        rows = [("o", 1, "p", seller, "2017-01-01 00:00:00", 1.0, 1.0, at) for seller, at in lines[low:high]]
        rows.append((None, 1, "p", "s1", "2017-01-01 00:00:00", 1.0, 1.0, lines[high - 1][1]))
        spark.createDataFrame(rows, RAW_SCHEMAS["raw_order_items"]).coalesce(1).write.mode("append").parquet(source)
        found = report_silent_sellers(spark, source, RAW_SCHEMAS["raw_order_items"], target, checkpoint)
        assert Counter(tuple(r) for r in found.collect()) == silent(lines[:high])
    assert report_silent_sellers(spark, source, RAW_SCHEMAS["raw_order_items"], target, checkpoint).count() == len(silent(lines))

"""Check jobs against reference SQL, and check semantics on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellstar.operators import quality as Q
from sellstar.plans import check_jobs, check_sql
from tests.compare import assert_same_rows

WITH_SQL = sorted(n[: -len("_SQL")].lower() for n in dir(check_sql) if n.endswith("_SQL") and n.startswith("CHECK_"))


@pytest.mark.parametrize("name", WITH_SQL)
def test_check_matches_sql(spark, sf001, duck001, name):
    df = getattr(check_jobs, name)(spark, sf001)
    assert_same_rows(df, duck001, getattr(check_sql, f"{name.upper()}_SQL"), places=4)


def test_checks_find_violations_in_the_data(spark, sf001):
    # parameters chosen so that each of these reports something at this size
    for name in ["check_unique", "check_values_in_set", "check_pair_greater", "check_like_patterns",
                 "check_compound_unique", "check_schema_contract", "check_distinct_values_set"]:
        assert getattr(check_jobs, name)(spark, sf001).count() > 0, name


@pytest.fixture(scope="module")
def parcels(spark):
    # made up for these tests: parcels of one depot, two of them on one day
    return spark.createDataFrame(
        [(11, "2018-03-01", "b", None), (12, "2018-03-04", "bay", None), (13, "2018-03-09", "cab", None), (14, "2018-03-09", "abbey", None)],
        "parcel int, day string, shelf string, note string",
    )


def test_compound_unique_null_handling(parcels):
    cols = ["day", "note"]
    assert Q.compound_unique(parcels, cols, "all_values_are_missing").count() == 1
    assert Q.compound_unique(parcels, cols, "any_value_is_missing").count() == 0


def test_null_passes_between_but_fails_in_set(spark):
    df = spark.createDataFrame([(1,), (None,), (7,)], "v int")
    assert Q.values_between(df, "v", 0, 5).count() == 1
    assert Q.values_in_set(df, "v", [1, 7]).count() == 1
    out = {(r.value, r.side) for r in Q.distinct_values_set(df, "v", [1, 2]).collect()}
    assert out == {(None, "unexpected"), (7, "unexpected"), (2, "missing")}


def test_not_like_pattern_list_semantics(parcels):
    # 'any' rejects only rows matching every pattern; 'all' rejects a match of one
    pats = ["%a%", "%b%"]
    assert Q.not_like_patterns(parcels, "shelf", pats, "any").count() == 3
    assert Q.not_like_patterns(parcels, "shelf", pats, "all").count() == 4


def test_increasing_handles_ungrouped_ties_and_nulls(spark):
    rows = [(i, float(i)) for i in range(200)] + [(50, 50.0), (None, -1.0)]
    df = spark.createDataFrame(rows, "s int, v double")
    bad = Q.values_increasing(df, "v", "s", strictly=True).collect()
    # the repeated sort key 50 makes exactly one failure; the NULL key sorts first
    assert [(r.s, r.v, r.previous_value) for r in bad] == [(50, 50.0, 50.0)]


def test_group_quantile_interpolates(spark):
    df = spark.createDataFrame([("a", float(x)) for x in [1, 2, 3, 4]] + [("b", 5.0)], "g string, x double")
    got = {r.g: r.observed for r in Q.group_quantile(df, "x", 0.9, ["g"]).collect()}
    assert got["a"] == pytest.approx(3.7)
    assert got["b"] == 5.0


def test_recent_data_empty_fails_grouped_empty_passes(spark):
    empty = spark.createDataFrame([], "g string, t timestamp")
    as_of = dt.datetime(2018, 10, 20)
    assert Q.recent_data(empty, "t", as_of, dt.timedelta(days=1)).count() == 1
    assert Q.grouped_recent_data(empty, ["g"], "t", as_of, dt.timedelta(days=1)).count() == 0


def test_equal_expression_missing_side_is_zero(spark):
    left = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    right = spark.createDataFrame([("a", 1.0), ("c", 3.0)], "k string, v double")
    out = {r.k: (r.left_value, r.right_value) for r in
           Q.equal_expression(left, F.sum("v"), right, F.sum("v"), ["k"]).collect()}
    assert out == {"b": (2.0, 0), "c": (0, 3.0)}


def test_schema_rules(spark, parcels):
    out = Q.schema_rules(
        parcels,
        [("exists", ("parcel", 1)), ("type", ("parcel", "bigint")), ("type_in", ("missing", ["int"])),
         ("column_count_equal", 4), ("columns_contain", ["nope"])],
    ).collect()
    assert [(r.rule) for r in out] == ["type", "columns_contain"]


def test_ordering_is_the_same_when_split_into_many_ranges(spark):
    # made-up payments: 40 groups, shuffled sequence numbers, some repeats and NULL values
    df = spark.range(4000).select(
        (F.col("id") % 40).alias("g"),
        ((F.col("id") * 7919) % 997).alias("s"),
        F.when(F.col("id") % 13 == 0, None).otherwise((F.col("id") * 31) % 101).alias("v"),
    )
    whole = Q.previous_in_order(df, "v", "s", ["g"])
    split = Q.previous_in_order(df, "v", "s", ["g"], rows_per_bucket=100)
    key = ["g", "s", "v", "previous_value"]
    # rows with equal sort keys may pair differently; compare the unambiguous rows
    ties = df.groupBy("g", "s").count().where("count > 1").select("g", "s")
    a = whole.join(ties, ["g", "s"], "left_anti").select(*key)
    b = split.join(ties, ["g", "s"], "left_anti").select(*key)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_distinct_count_forms_and_casing_summary(spark):
    df = spark.createDataFrame([("a", "x"), ("a", "y"), ("b", "x"), ("b", "X")], "g string, v string")
    assert Q.distinct_count_equal(df, "v", 2, ["g"]).count() == 0
    assert Q.distinct_count_greater_than(df, "v", 2, ["g"]).count() == 2
    assert Q.distinct_count_less_than(df, "v", 2, ["g"]).count() == 2
    assert Q.consistent_casing(df, "v", display_inconsistent_columns=False).count() == 1
    assert [r.v_lower for r in Q.consistent_casing(df, "v").collect()] == ["x"]


def test_pattern_lists_and_row_count_equal(parcels):
    # LIKE list: 'any' fails rows matching no pattern; 'all' fails rows missing one
    assert Q.like_patterns(parcels, "shelf", ["%a%", "%d%"], "any").count() == 1
    assert Q.like_patterns(parcels, "shelf", ["%a%", "%b%"], "all").count() == 1
    # negative regex list with 'any' fails only rows matching every pattern
    assert Q.not_regex_patterns(parcels, "shelf", ["a", "c"], "any").count() == 1
    assert Q.not_regex_patterns(parcels, "shelf", ["a", "c"], "all").count() == 3
    assert Q.regex_patterns(parcels, "shelf", ["^a", "d$"], "any").count() == 3
    assert Q.row_count_equal(parcels, 4).count() == 0
    assert Q.row_count_equal(parcels, 2, group_by=["day"]).count() == 2


def test_grouped_expression(parcels):
    out = Q.expression_is_true(parcels, "sum(parcel) > 12", group_by=["day"])
    assert sorted(r.day for r in out.collect()) == ["2018-03-01", "2018-03-04"]
    assert Q.expression_is_true(parcels, "parcel > 10").count() == 0


def test_row_checks_find_planted_violations(spark):
    df = spark.createDataFrame([(1, "ab", 2.0), (2, None, 4.0), (3, "abc", 9.0)], "k int, code string, v double")
    assert [r.k for r in Q.not_null(df, "code").collect()] == [2]
    assert [r.k for r in Q.values_not_in_set(df, "code", ["abc"]).collect()] == [3]
    assert [r.k for r in Q.length_equal(df, "code", 2).collect()] == [3]


def test_order_is_checked_alike_in_ranges(spark):
    rows = [(g, f"k{i:03d}", float(i)) for g in ("a", None) for i in range(60)]
    df = spark.createDataFrame(rows, "g string, s string, v double")
    for rows_per_bucket in (1000, 10):
        out = Q.previous_in_order(df, "v", "s", ["g"], rows_per_bucket=rows_per_bucket)
        assert out.where("previous_value IS NULL").count() == 2
        assert out.where("previous_value = v - 1").count() == 118


def test_periods_of_several_days(spark):
    days = spark.createDataFrame([("2020-01-01",), ("2020-01-04",), ("2020-01-09",)], "d string")
    gaps = Q.data_every_period(days, "d", interval=2).collect()
    assert sorted(str(r.missing_date) for r in gaps) == ["2020-01-05", "2020-01-07"]


def test_signed_lower_bound(spark):
    rows = [(f"2020-01-{d:02d}", 100.0 + d % 2) for d in range(1, 20)] + [("2020-01-20", 1.0)]
    df = spark.createDataFrame(rows, "d string, v double")
    for lower in (None, -3.0):
        out = Q.moving_stdevs(df, "v", "d", dt.date(2020, 1, 21), take_diffs=False, take_logs=False, sigma_threshold_lower=lower)
        assert [str(r.date_day) for r in out.collect()] == ["2020-01-20"]


def test_hourly_gaps_and_deviations(spark):
    # made-up sensor readings: one an hour, without the sixth, and a jump in the last
    rows = [(f"2020-01-01 {h:02d}:15:00", 900.0 if h == 23 else 100.0 + h % 2) for h in range(24) if h != 5]
    df = spark.createDataFrame(rows, "t string, v double").withColumn("t", F.to_timestamp("t"))
    assert [str(r.missing_date) for r in Q.data_every_period(df, "t", "hour").collect()] == ["2020-01-01 05:00:00"]
    out = Q.moving_stdevs(df, "v", "t", dt.datetime(2020, 1, 2), take_diffs=False, take_logs=False, period="hour")
    assert [str(r.date_day) for r in out.collect()] == ["2020-01-01 23:00:00"]

"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), places)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


def spark_rows(df, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in r) for r in df.collect())


def duck_rows(con, sql: str, places: int = 6) -> Counter:
    return Counter(tuple(norm(v, places) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, places: int = 6) -> None:
    a, b = spark_rows(df, places), duck_rows(con, sql, places)
    only_spark = a - b
    only_duck = b - a
    assert not only_spark and not only_duck, (
        f"spark-only {sum(only_spark.values())} e.g. {list(only_spark)[:3]}; "
        f"duckdb-only {sum(only_duck.values())} e.g. {list(only_duck)[:3]}"
    )

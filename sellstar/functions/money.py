"""Exact money arithmetic.

Amounts are ``decimal(18,2)``; sums widen to ``decimal(28,2)`` so that a
total over billions of lines cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def to_money(col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def money_sum(col: str | Column) -> Column:
    """Exact sum of an amount column as ``decimal(28,2)``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_TOTAL)


def ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half up to ``places`` as a double; NULL on 0."""
    return F.round(F.try_divide(num, den), places).cast("double")


def count_ratio(num: Column, den: Column, places: int) -> Column:
    """Ratio of two counts rounded half up to ``places`` as a double; the
    division is exact decimal arithmetic, so the rounding is never done on a
    binary approximation. NULL when the denominator is 0."""
    return ratio(num.cast("decimal(20,0)"), den.cast("decimal(20,0)"), places)


def money_mean(sum_col: Column, count_col: Column) -> Column:
    """``sum / count`` rounded half up to cents, from an exact decimal sum.

    Dividing a ``decimal(30,2)`` keeps ten fractional digits before the final
    rounding, so the result is the correctly rounded mean (``avg`` of a
    decimal keeps only six and could round twice).
    """
    exact = F.try_divide(sum_col.cast("decimal(30,2)"), count_col.cast("decimal(20,0)"))
    return F.round(exact, 2).cast(MONEY)

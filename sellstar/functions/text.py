"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of ids and labels: space, tab, line feed,
# carriage return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\u000b"


def strip_blank(col: str | Column) -> Column:
    """Trim white space, tabs and line breaks from both ends.

    Spark's plain ``trim`` removes spaces only; ``btrim`` with an explicit
    character set stays a built-in, code-generated expression.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))

"""Positions, distances, complaint words and traits of first purchases on small rows made up for the tests."""

from __future__ import annotations

import math

import pytest

from sellstar.operators import review_words

REVIEW = "order_id string, review_id string, review_score long, review_comment_title string, review_comment_message string"


def test_complaint_words(spark):
    rows = [
        ("o", "a", 1, None, "Não veio! não, NÃO 2x"), ("o", "a", 1, None, "Não veio! não, NÃO 2x"),
        (None, None, 5, None, "veio-x"), ("o", None, 5, None, "̃ 12 \U0001f600"), ("o", "c", 2, None, ""), ("o", "d", 6, None, "fora"), ("o", "e", 1, None, None),
    ]
    # The row without an order id is dropped by staging, not here.
    found = {r.word: tuple(r)[1:] for r in review_words.complaint_words(spark.createDataFrame(rows, REVIEW)).collect()}
    assert found == {"não": (1, 1, 1.0, 2.0), "veio": (2, 1, 0.5, 1.0), "x": (2, 1, 0.5, 1.0)}
    good = review_words.complaint_words(spark.createDataFrame(rows[2:3], REVIEW)).collect()
    assert {(r.low_share, r.lift) for r in good} == {(0.0, None)}
    assert review_words.complaint_words(spark.createDataFrame([], REVIEW)).count() == 0

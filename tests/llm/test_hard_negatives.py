"""Hard negatives against brute force, on small rows that the tests make."""

from __future__ import annotations

import math

import numpy as np
import pytest

from sellstar.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, rank int"


def brute(rows, anchors, positives=5, negatives=10, low=30, high=90):
    fine = {(i, l, tuple(math.floor(256 * x) for x in e)) for i, l, e, *_ in rows
            if None not in (i, l, e) and all(x is not None and math.isfinite(x) for x in e) and len(e) == 3}
    out = set()
    for a, label, v in (r for r in fine if r[0] in anchors):
        scored = sorted({(-sum(x * y for x, y in zip(v, e, strict=True)), i, l == label) for i, l, e in fine if i != a})
        for minus, p, _ in [s for s in scored if s[2]][:positives]:
            near = [(i, -s) for s, i, alike in scored if not alike and -low * minus <= -100 * s <= -high * minus]
            out |= {(a, p, rank, i, -minus, s) for rank, (i, s) in enumerate(near[:negatives], 1)}
    return out


def made_up(n):
    rng = np.random.default_rng(4)
    rows = [(i, int(rng.integers(3)), (rng.integers(-4, 9, 3) / 8).tolist()) for i in range(n)]
    rows += [rows[5], rows[10], (None, 1, [1.0, 1.0, 1.0]), (n, None, [1.0, 1.0, 1.0]), (n + 1, 1, None), (n + 2, 1, []), (n + 3, 1, [1.0])]
    rows += [(n + 4, 1, [1.0, None, 1.0]), (n + 5, 1, [float("nan")] * 3), (n + 6, 0, [float("inf"), 0.0, 0.0]), (n + 7, 2, [0.0, 0.0, 0.0])]
    # Ordinary rows, rows beyond one field, and rows beyond doubles.
    rows += [(n + 8, 0, [900.25, -3.0, 0.5]), (n + 9, 1, [7e6, 1e6, -2e6]), (n + 10, 1, [7e6, 1e6, -3e6]), (n + 11, 2, [6e6, 2e6, 0.0])]
    return [(*r, "own", 1) for r in rows]


def test_negatives(spark, monkeypatch):
    rows = made_up(400)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = vectors.where("vec_id % 10 = 0 or vec_id > 407")
    ids = {r[0] for r in rows if r[0] is not None and (r[0] % 10 == 0 or r[0] > 407)}
    found = hard_negatives.hard_negatives(vectors, anchors).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute(rows, ids)
    # Several blocks of anchors, and other settings.
    monkeypatch.setattr(hard_negatives, "ANCHORS", 15)
    monkeypatch.setattr(hard_negatives, "BLOCK", 4)
    found = hard_negatives.hard_negatives(vectors, anchors, 2, 3, 50, 120).collect()
    assert {tuple(r) for r in found} == brute(rows, ids, 2, 3, 50, 120)


def test_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame(made_up(20), SCHEMA)
    for vectors, anchors in ((none, none), (some, none), (none, some)):
        assert hard_negatives.hard_negatives(vectors, anchors).count() == 0


@pytest.mark.parametrize("largest", [3, 400, 100_000, 1 << 20])
def test_products(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest, (7, 64)), rng.integers(-largest, largest, (11, 64))
    assert (hard_negatives.products(a.astype(float), b.astype(float)) == a @ b.T).all()


def test_scores_beyond_64_bits():
    big = np.array([[1e300, 0.0], [-1e300, 1.0], [1.5, 0.0]])
    assert hard_negatives.slow_products(big[:1], big).tolist() == [[2**63 - 1, -(2**63), 2**63 - 1]]
    assert hard_negatives.share(np.array([2**63 - 1]), 90)[0] == (2**63 - 1) * 90 // 100

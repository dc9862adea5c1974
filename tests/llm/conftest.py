"""Small made-up corpora with odd rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame

DOCS = "doc_id long, text string, bucket int, score string"


def corpus() -> list[tuple]:
    """Texts invented for the tests: copies, near copies, shared passages, nulls, empty and long texts, repeated rows and ids."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéß漢") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared, base = text(45), text(150)
    rows = [(i, text(rng.randint(1, 200))) for i in range(40)]
    rows += [(50 + i, f"{text(30)}\n{shared}\t{text(20)}") for i in range(5)]
    rows += [(60, base), (61, base), (62, base + " End"), (63, base.upper()), (64, " ".join(base.split()[:140] + ["x", "y"]))]
    rows += [(70, None), (71, ""), (72, " \n"), (73, "one two"), (74, "One, two!"), (75, text(9000)), (76, "z" * 3000), (77, ("ab " * 400) + shared)]
    rows += [(80, base), (80, base), (80, text(50)), (None, text(60)), (None, None), (None, shared)]
    return [(i, t, 1, "own") for i, t in rows]


@pytest.fixture(scope="session")
def docs(spark) -> DataFrame:
    # Columns that operators also use for themselves.
    return spark.createDataFrame(corpus(), DOCS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return spark.createDataFrame([], DOCS)

"""Lines shared by many documents, against SQL and a brute-force count."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import duckdb
from pyspark.sql import functions as F

from sellstar.llm import common_lines
from tests.compare import assert_same_rows

BLANKS = " \t\n\v\f\r"


def small(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def brute(rows, least=3, length=20):
    """Kept text, lines and dropped lines of each row."""
    holders = defaultdict(set)
    for doc in {(i, t) for i, t, *_ in rows}:
        for line in (doc[1] or "").split("\n"):
            holders[small(line.strip(BLANKS))].add(doc)
    keeper = {k: max((i for i, _ in d if i is not None), default=None) for k, d in holders.items() if len(d) >= least and len(k) >= length}
    out = Counter()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if keeper.get(small(x.strip(BLANKS)), i) == i]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


# Lines invented for the test.
FOOTER = "All rights are reserved by us"
ROWS = [
    (1, f"one\n {FOOTER}\t\ntwo\n{FOOTER.upper()}", 1),
    (2, f"{FOOTER}", 1),
    (3, f"{FOOTER}\n\n{FOOTER}\nthree\n", 1),
    (4, "short line\nshort line", 1), (5, "short line", 1), (6, "short line", 1),
    (7, None, 1), (8, "", 1), (9, "\n\n", 1),
    (10, "É is not an ASCII letter here", 1), (11, "é is not an ASCII letter here", 1), (12, "é is not an ASCII letter here", 1),
    (13, "nineteen characters", 1), (14, "nineteen characters", 1), (15, "nineteen characters", 1),
    (16, "a repeated row is one document", 1), (16, "a repeated row is one document", 1), (17, "a repeated row is one document", 1),
    (18, "one id with two different texts\nx", 1), (18, "one id with two different texts\ny", 1), (19, "one id with two different texts", 1),
    (None, f"no id\n{FOOTER}", 1), (None, "only rows without ids hold this 1\nx", 1),
    (20, "\n".join(f"line {i % 700} of a very long document" for i in range(30_000)), 1),
    (21, "\n".join(f"line {i} of a very long document" for i in range(0, 700, 2)), 1),
    (22, "\n".join(f"line {i} of a very long document" for i in range(0, 700, 2)), 1),
]


def test_drop_common_lines(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, n_lines int").repartition(3)
    for hot in (common_lines.HOT, 20):
        monkeypatch.setattr(common_lines, "HOT", hot)
        for least, length in ((3, 20), (2, 1)):
            found = common_lines.drop_common_lines(docs, least, length)
            assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
            assert Counter(tuple(r) for r in found.collect()) == brute(ROWS, least, length)


def test_corpus_with_odd_rows(docs, no_docs):
    rows = [tuple(r)[:2] for r in docs.collect()]
    assert Counter(tuple(r) for r in common_lines.drop_common_lines(docs, 2, 3).collect()) == brute(rows, 2, 3)
    assert common_lines.drop_common_lines(no_docs).count() == 0


def test_without_places(spark):
    row = spark.range(1).select(*[
        common_lines.without_places(F.array(*map(F.lit, "abcde")), F.array(*map(F.lit, places)).cast("array<int>")).alias(str(i))
        for i, places in enumerate([[], [0], [4], [1, 2], [0, 1, 2, 3, 4]])
    ]).first()
    assert ["".join(x) for x in row] == ["abcde", "bcde", "abcd", "ade", ""]


def test_against_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{os.path.join(sf001, 'documents.parquet')}')")
    assert_same_rows(common_lines.document_common_lines(spark, sf001), con, common_lines.COMMON_LINES_SQL)

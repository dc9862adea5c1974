"""Benchmark passages, license notices and nearest vectors."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from sellstar.llm import decontaminate, licenses, nearest_vectors
from tests.llm.conftest import corpus


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_passages(spark, docs, monkeypatch):
    own = corpus()
    # Invented items: passages of the documents, a short one, a repeated one, and some without words.
    items = [(1, " ".join(own[44][1].split()[25:60])), (2, "One TWO"), (2, "One TWO"), (3, None), (4, " . "), (5, "not there at all"), (6, own[3][1].upper()), (None, own[5][1])]
    table = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        w = words(text)
        for k in range(max(1, len(w) - 9)) if w else ():
            windows.setdefault(tuple(w[k : k + 10]), set()).add(item)

    expected = Counter()
    for i, text, *_ in own:
        w, hit, found = words(text), set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        expected[i, len(w), len(hit), ",".join(sorted(str(x) for x in found if x is not None)), bool(hit)] += 1
    for block in (decontaminate.BLOCK_BYTES, 200):
        monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block)
        rows = decontaminate.contamination(decontaminate.find_items(docs, table)).collect()
        assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"]), r.contaminated) for r in rows) == expected
    clean = decontaminate.without_items(docs, table)
    assert clean.columns == docs.columns
    assert Counter(r.doc_id for r in clean.collect()) == Counter(i for (i, *_, bad), n in expected.items() for _ in range(n) if not bad)
    assert decontaminate.find_items(docs, table.limit(0)).where("size(found) > 0").count() == 0
    assert decontaminate.find_items(docs.limit(0), table).count() == 0


def test_licenses(spark):
    # Invented notices, some misspelt.
    texts = [
        (1, "Under the GNU General Public\nLicense. CC-BY; cc by"), (2, "the GNU Genral Public Licence v3"), (3, "Released under the MIT License."),
        (4, "gnu general hospital, apache tribe"), (5, None), (6, ""), (7, "x " * 50_000 + "Apache License, Version 2.0"),
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (rows[1].n_base, rows[1].first_word, rows[1].last_word, rows[1].base_labels) == (3, 2, 8, "cc-by,gpl")
    assert (rows[2].n_base, rows[2].first_word, rows[2].base_labels, rows[2].labels) == (0, None, "", "gpl") and 0.8 < rows[2].score < 1
    assert [(n.first, n.end, n.errors) for n in rows[2].notices] == [(1, 5, 2)]
    assert rows[3].labels == "mit" and rows[3].score == 1
    assert [(rows[i].labels, rows[i].score) for i in (4, 5, 6)] == [("", 0)] * 3
    assert rows[7].first_word == 50_000 and rows[5].n_words == 0


def test_a_notice_beside_a_better_one_counts():
    # Invented texts with misspelt notices; each distance is counted letter by letter.
    def errors(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    scanner, wanted = licenses.Scanner({}, licenses.NOTICES[:1]), "gnu general public license"
    for text in ("gnu generel public license gnu general public license", "gnu general public license and gnu genral publik license gnu general public licence x",
                 "gnu general hospital public license", "a gnu general public licens", "general public license"):
        words = text.split()
        found = scanner.scan(text.encode())[-1]
        near = {i for i in range(len(words) - 3) if errors(" ".join(words[i : i + 4]), wanted) <= 3}
        assert {n["first"] for n in found} == near, text
        assert all(errors(" ".join(words[n["first"] : n["end"]]), wanted) == n["errors"] for n in found)


def test_nearest_vectors(spark, monkeypatch):
    rng = np.random.default_rng(5)
    points = rng.normal(size=(3000, 16)).astype(np.float32)
    points[100:400] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8), (5004, [1.0]), (None, [1.0] * 16), (7, points[7].tolist())]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    monkeypatch.setattr(nearest_vectors, "PART", 200)
    found = nearest_vectors.nearest(table, table.where("vec_id % 100 = 0")).collect()
    hits = 0
    for query in range(0, 3000, 100):
        far = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(axis=1))
        far[query] = np.inf
        best = np.lexsort((np.arange(3000), far))[:10]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        assert [r.score for r in own] == [far[r.vec_id] for r in own]
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert hits >= 0.9 * 300
    every = nearest_vectors.Settings(search_ratio=float("inf"), most_lists=10**6)
    exact = nearest_vectors.nearest(table, table.where("vec_id = 700"), settings=every).orderBy("rank").collect()
    far = np.sqrt(((points.astype(float) - points[700].astype(float)) ** 2).sum(axis=1))
    far[700] = np.inf
    assert [r.vec_id for r in exact] == np.lexsort((np.arange(3000), far))[:10].tolist()
    # Squares of these don't fit 32-bit floats.
    large = spark.createDataFrame([(i, [1e20 * (i + 1)] * 16) for i in range(6000, 6004)], table.schema)
    found = nearest_vectors.nearest(table.union(large), large.where("vec_id = 6000")).where("rank <= 3").orderBy("rank").collect()
    assert [r.vec_id for r in found] == [6001, 6002, 6003]
    assert nearest_vectors.nearest(table.limit(0), table).count() == 0
    few = table.where("vec_id < 4")
    assert nearest_vectors.nearest(few, few).count() == 12

"""Repeated strings, repeated passages and near duplicates against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from sellstar.llm import near_duplicates, repeated_passages, repeated_strings
from sellstar.llm.exchange import bucketed
from tests.llm.conftest import corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_strings(docs):
    n = Counter()
    for _, text, *_ in corpus():
        data = (text or "").encode()
        n.update(data[i : i + 200] for i in range(len(data) - 199))

    def left(text):
        data = (text or "").encode()
        cut = {j for i in range(len(data) - 199) if n[data[i : i + 200]] > 1 for j in range(i, i + 200)}
        return len(cut), bytes(b for i, b in enumerate(data) if i not in cut)

    found = repeated_strings.repeated(docs).collect()
    got = Counter()
    for row in found:
        data, at, kept = (row.text or "").encode(), 0, b""
        for span in row.cut:
            kept, at = kept + data[at : span.start], span.end
        got[row.doc_id, sum(s.end - s.start for s in row.cut), kept + data[at:]] += 1
    assert got == Counter((i, *left(text)) for i, text, *_ in corpus())


def test_a_common_header_is_not_indexed_in_one_place(spark, monkeypatch):
    rng = np.random.default_rng(5)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    header = letters(300)
    texts = [letters(220) + header + letters(220) for _ in range(700)]
    count = Counter(t[i : i + 200] for t in texts for i in range(len(t) - 199))
    index = repeated_strings.longest_matches

    def small_index(data, depth):
        assert len(data) < 100_000
        return index(data, depth)

    monkeypatch.setattr(repeated_strings, "longest_matches", small_index)
    # In one bucket, and in many.
    for size in (1 << 21, 20_000):
        monkeypatch.setattr(repeated_strings, "bucketed", lambda d, size=size: bucketed(d, bucket_bytes=size))
        for row in repeated_strings.repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect():
            twice = [i for i in range(len(row.text) - 199) if count[row.text[i : i + 200]] > 1]
            assert [tuple(c) for c in row.cut] == [(twice[0], twice[-1] + 200)]


def test_a_common_phrase_alone_is_not_indexed(spark, monkeypatch):
    rng = np.random.default_rng(6)
    letters = lambda n: "".join(rng.choice(list("abcdefgh "), n))
    phrases = [letters(60) for _ in range(5)]
    texts = [letters(150) + phrases[i % 5] + letters(150) for i in range(100)]
    # One string of 230 bytes stands in two texts, at unlike places.
    shared = letters(230)
    texts += [letters(40) + shared + letters(90), letters(170) + shared + letters(10)]
    index = repeated_strings.longest_matches

    def small_index(data, depth):
        assert len(data) < 3_000
        return index(data, depth)

    monkeypatch.setattr(repeated_strings, "longest_matches", small_index)
    found = repeated_strings.repeated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    cut = {r.doc_id: [r.text[c.start : c.end] for c in r.cut] for r in found if r.cut}
    assert cut.keys() == {100, 101} and all(len(c) == 1 and shared in c[0] for c in cut.values())


def test_longest_matches():
    data = np.frombuffer(b"banana\xffcabana\xffxyz\xff", np.uint8)
    text = data.tobytes()

    def longest(i):
        return max(n for n in range(8) if n == 0 or (b"\xff" not in text[i : i + n] and i + n <= len(text) and any(text.startswith(text[i : i + n], j) for j in range(len(text)) if j != i)))

    assert repeated_strings.longest_matches(data, 16).tolist() == [longest(i) for i in range(len(text))]


def test_repeated_passages(docs):
    # Rows with one id follow each other in any order, so only what all of them keep is compared.
    seen, expected = set(), Counter()
    rows = sorted(corpus(), key=lambda r: (r[0] is None, r[0] or 0))
    unique = {i for i, n in Counter(r[0] for r in rows).items() if n == 1}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        cut = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                cut.update(range(k, k + 20))
            seen.add(window)
        if i in unique:
            expected[i, len(words), len(cut)] += 1
    out = repeated_passages.repeated(docs)
    assert {"score", "cut", "n_words"} <= set(out.columns)
    rows = out.collect()
    assert len(rows) == len(corpus())
    assert Counter((r.doc_id, r.n_words, sum(s.end - s.start for s in r.cut)) for r in rows if r.doc_id in unique) == expected
    # The id 80 has a text twice that document 60 already holds.
    assert sorted(sum(s.end - s.start for s in r.cut) for r in rows if r.doc_id == 80) == [0, 150, 150]


def test_text_without_repeats(docs):
    kept = {r.doc_id: r for r in repeated_passages.without_repeats(docs).where("doc_id < 80").collect()}
    assert 61 not in kept and kept[60].text == next(t for i, t, *_ in corpus() if i == 60)
    assert kept[62].text == "End"
    assert {70, 71, 72} <= kept.keys()


def test_near_duplicates(docs):
    def shingles(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return frozenset(zip(*[words[i:] for i in range(5)], strict=False)) if len(words) >= 5 else frozenset([tuple(words)] if words else [])

    rows = [(i, shingles(t)) for i, t, *_ in corpus()]
    links = [[j for j, (_, b) in enumerate(rows) if j != i and a and b and len(a & b) >= 0.8 * len(a | b)] for i, (_, a) in enumerate(rows)]

    def reached(i):
        group, new = {i}, [i]
        while new:
            new = [j for k in new for j in links[k] if j not in group]
            group.update(new)
        return min((rows[j][0] for j in group if rows[j][0] is not None), default=None)

    found = near_duplicates.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in found) == Counter((i, reached(k), len(links[k])) for k, (i, _) in enumerate(rows))


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = Counter((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect())
    monkeypatch.setattr(near_duplicates, "BLOCK", 2)
    assert Counter((r.doc_id, r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()) == whole


def test_one_of_each(docs):
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[60] == 1 and not ids[61] and ids[73] == 1 and not ids[74]
    assert ids[80] == 1 and ids[70] == ids[71] == 1


@pytest.mark.parametrize("job", [repeated_strings.repeated, repeated_passages.repeated, near_duplicates.near_duplicates, near_duplicates.one_of_each])
def test_no_documents(no_docs, job):
    assert job(no_docs).count() == 0

"""Token counts, pieces, language model and quality scores."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellstar.llm import language_model, pieces, quality, token_counts
from sellstar.llm.exchange import bucketed
from tests.llm.conftest import corpus


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_token_counts_are_the_librarys(docs, model_file):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    found = token_counts.count_tokens(docs, model_file, limit=100).collect()
    expected = Counter((i, len((t or "").encode()), n := len(model.encode(t or "")), n > 100) for i, t, *_ in corpus())
    assert Counter(map(tuple, found)) == expected


def test_pieces_give_the_text_back(spark, docs, model_file):
    odd = spark.createDataFrame([(1, "  two  spaces "), (2, "▁ \x00 \t𝔘"), (3, "internationalization straightforward")], "doc_id long, text string")
    for table in (docs, odd):
        coded = pieces.encode(table, model_file).select("doc_id", "ids", F.col("text").alias("was"))
        back = pieces.decode(coded, model_file).collect()
        assert len(back) == table.count()
        assert all(r.text == (r.was or "") for r in back)


def test_piece_ids_are_the_librarys(spark, docs, model_file):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    texts = ["  two  spaces ", " ", "internationalization straightforward", "banana\tabababab\n\n    return x_y(1000000)", "𝔘ber ﬁne 漢字かな " + "mississippi" * 20]
    odd = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for table in (docs, odd):
        for row in pieces.encode(table, model_file).collect():
            assert row.ids == model.encode(row.text or "")


def test_scores(docs):
    learned = docs.withColumn("learned", F.when(F.col("doc_id") != 60, F.col("doc_id") % 3 != 0))
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]
    count = Counter(w for i, t, *_ in corpus() if i is not None and i != 60 and i % 3 for w in tokens(t))
    total, types = sum(count.values()), len(count)
    for order in (1, 2, 3):
        rows = language_model.score(learned, order).collect()
        assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens) for r in rows) == Counter((i, len(w), sum(count[x] > 0 for x in w), total) for i, t, *_ in corpus() for w in [tokens(t)])
        one = next(r for r in rows if r.doc_id == 1)
        assert one.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + types + 1)) for w in tokens(corpus()[1][1])))
    assert one.score > one.base_score


def test_probabilities_after_a_word(spark):
    docs = spark.createDataFrame([(1, "a b a c", True), (2, "a b", False), (3, "b d", False)], "doc_id long, text string, learned boolean")
    rows = {r.doc_id: r.score for r in language_model.score(docs, 2, strength=2.0).collect()}
    one = lambda n: (n + 1) / (5 + 4 + 1)
    # The history a is seen twice, b once; d never.
    assert rows[2] == pytest.approx(math.log10(one(2)) + math.log10((1 + 2 * one(1)) / 4) + math.log10(2 * one(1) / 3), abs=1e-3)
    assert rows[3] == pytest.approx(math.log10(one(1)) + math.log10(2 * one(0) / 3) + math.log10(one(1)), abs=1e-3)


def test_histories_of_two_words(docs, monkeypatch):
    learned = docs.withColumn("learned", F.col("doc_id") % 3 != 0)
    texts = [(i, t, [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None]) for i, t, *_ in corpus()]
    count = Counter(tuple(w[a : a + n]) for i, _, w in texts if i is not None and i % 3 for n in (1, 2, 3) for a in range(len(w) - n + 1))
    total, types = sum(c for g, c in count.items() if len(g) == 1), sum(len(g) == 1 for g in count)

    def p(gram):
        if len(gram) == 1:
            return (count[gram] + 1) / (total + types + 1)
        return (count[gram] + 100 * p(gram[1:])) / (count[gram[:-1]] + 100)

    expected = sorted(sum(math.log10(p(tuple(w[max(0, a - 2) : a + 1]))) for a in range(len(w))) / len(w) for _, _, w in texts)
    # In one bucket, and in many that share some of their words.
    for size in (1 << 22, 3000):
        monkeypatch.setattr(language_model, "bucketed", lambda d, *more, bucket_bytes, size=size: bucketed(d, *more, bucket_bytes=size))
        assert sorted(r.score / r.n_tokens for r in language_model.score(learned).collect()) == pytest.approx(expected, abs=0.5 / language_model.STEPS)


def test_frequent_histories_are_split(docs, monkeypatch):
    learned = docs.withColumn("learned", F.lit(True))
    whole = sorted(r.score for r in language_model.score(learned).collect())
    monkeypatch.setattr(language_model, "SPLIT", 3)
    assert sorted(r.score for r in language_model.score(learned).collect()) == pytest.approx(whole)


def test_elias_fano():
    values = np.array([0, 0, 3, 3, 70, 1000, 1000, 5_000_000])
    assert language_model.EliasFano(values)[np.arange(8)].tolist() == values.tolist()


def test_quality(spark, docs):
    # Invented: good texts, and shouted ones.
    texts = [(i, " ".join(f"w{i * j % 97}" for j in range(1, 60)) + ("" if i % 3 else " !!" * 20)) for i in range(300)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    labels = table.where("doc_id < 200").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("label"))
    weights = quality.learn(table, labels)
    rows = quality.score(table.where("doc_id >= 200"), weights).collect()
    assert sum((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in rows) >= 0.95 * len(rows)
    scored = quality.score(docs, weights).collect()
    assert len(scored) == len(corpus()) and all(0 <= r.score <= 1 for r in scored)
    assert not quality.learn(table, labels.limit(0)).any()


def test_no_documents(no_docs, model_file):
    assert token_counts.count_tokens(no_docs, model_file).count() == 0
    assert pieces.decode(pieces.encode(no_docs, model_file), model_file).count() == 0
    assert language_model.score(no_docs.withColumn("learned", F.lit(True))).count() == 0
    assert quality.score(no_docs, np.zeros(quality.WEIGHTS + 1, np.float32)).count() == 0

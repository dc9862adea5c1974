"""Each stage of the pipeline on invented documents, whose extra columns have the names that operators use."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import corpus

CLASHES = ["score", "_id", "_key", "_text_key", "n_words", "cut", "bucket", "_text", "_hit", "ids", "n_tokens", "found", "piece_ids"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, len(t or "")) for i, t, *_ in corpus()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    docs = docs.withColumns({c: F.concat(F.lit(f"{c}-"), F.coalesce(F.col("doc_id").cast("string"), F.lit("none"))) for c in CLASHES}).repartition(3)
    docs.write.parquet(f"{folder}/documents.parquet")
    # Short texts count as bad ones here.
    labels = [(i, int(len((t or "").split()) > 30), 0) for i, t in {i: t for i, t, *_ in corpus() if i is not None}.items()]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    item = " ".join(corpus()[44][1].split()[2:20])
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_pass_extra_columns_on(spark, tables, name, stage):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    out = stage(spark, docs, tables)
    more = ["ids_", "n_tokens_"] if name == "encoding" else []
    assert out.columns == docs.columns + more
    rows = out.collect()
    for row in rows:
        assert [row[c] for c in CLASHES] == [f"{c}-{'none' if row.doc_id is None else row.doc_id}" for c in CLASHES]
    ids = Counter(r.doc_id for r in rows)
    if name == "near duplicates":
        assert ids[60] == 1 and 61 not in ids and {0, 73, 75, 76} <= set(ids)
    if name == "repeated passages":
        assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
        shared = " ".join(corpus()[40][1].split()[30:75])
        assert [r.doc_id for r in rows if shared in (r.text or "")] == [50]
    if name == "benchmark passages":
        assert 54 not in ids and len(rows) == len(corpus()) - 1
    if name == "encoding":
        assert Counter((r.doc_id, r.text) for r in rows) == Counter((i, t or "") for i, t, *_ in corpus())
        assert all(r["n_tokens_"] == len(r["ids_"]) for r in rows)


def test_no_documents(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, tables).count() == 0


def test_whole_run(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert 0 < out.count() < len(corpus())

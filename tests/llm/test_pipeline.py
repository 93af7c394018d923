"""The corpus pipeline on small documents made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

TYPE = "doc_id long, text string, lang string, source string, n_chars int, id long, slot long, label string"
QUESTION = "Anna buys 12 apples and 7 pears at the market and gives 5 of them to her brother; how many are left?"


def prose(draw, words=60):
    return " ".join(draw.choice("the river runs past old mills and quiet gardens where children play until evening".split()) + draw.choice(["", "", "s", "ly"]) for _ in range(words))


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(7)
    rows = [(k, prose(draw), "en", draw.choice(["web", "books", None])) for k in range(40)]
    rows += [(100, rows[0][1], "en", "web"), (101, rows[0][1] + " again", "en", "web"), (102, None, None, "web"), (103, "12 345 !", "en", "web"), (104, "", "en", None)]
    rows += [(105, prose(draw, 20) + " " + QUESTION + " " + prose(draw, 20), "en", "web"), (5, prose(draw), "en", "books")]  # an id twice
    spark.createDataFrame([(i, t, lang, source, len(t or ""), 7, 7, "x") for i, t, lang, source in rows], TYPE).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_filters_drop_what_they_should_and_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = []
    for _, stage in pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        dropped.append({r.doc_id for r in docs.select("doc_id").exceptAll(kept.select("doc_id")).collect()})
        docs = pipeline.stored(kept, "test")
    assert dropped == [{102, 103, 104}, {100, 101}, {105}]


def test_whole_run_places_every_document_it_keeps(spark, folder):
    out = pipeline.run(spark, folder).collect()
    assert out and {r.id for r in out} <= {*range(40)} and all(r.n_tokens > 0 for r in out)


def test_empty_table_gives_an_empty_result(spark, folder, tmp_path):
    spark.read.parquet(f"{folder}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/none/benchmark.parquet")
    assert pipeline.run(spark, f"{tmp_path}/none").count() == 0

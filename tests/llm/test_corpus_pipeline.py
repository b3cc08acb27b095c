"""The stages one after the other, on a small table and on odd rows made up for the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
        assert {r.doc_id for r in docs.select("doc_id").collect()} <= ids
        if name != "encode":
            assert docs.columns == columns
    assert docs.filter("restored").count() == docs.count() > 0


def test_copies_and_odd_rows(spark, scratch):
    text = "\n".join(" ".join(f"w{j}x{i}" for j in range(12)) for i in range(5))
    rows = [(1, text, "en", "a", 5), (2, text, None, None, None), (3, None, None, "a", None), (4, "", "en", "b", 0),
            (5, "?!", "en", "b", 2), (6, text.replace("w1x", "v"), "en", "b", 1), (7, "a few other words", "en", "b", 1)]
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in got.collect()} <= {1, 7}


def test_empty_table(spark, scratch):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []


def test_languages_are_predicted_once(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    plan = corpus_pipeline.keep_known_languages(spark, docs, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython ") == 1


def test_mix_keeps_documents_without_an_id(spark):
    rows = [(None, "a few words without an id", "en", "a", 25), (1, "some other words", "en", "a", 16)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    assert {r.doc_id for r in corpus_pipeline.mix(spark, docs, "").collect()} == {None, 1}

"""Held-out accuracy, gradients against differences, and odd rows."""

from __future__ import annotations

import zlib

import numpy as np

from kestrel.llm.language_id import ByteNetwork, document_languages, identify_languages, train_network


def test_held_out_accuracy(spark, sf001):
    want = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_languages(spark, sf001).collect()
    assert sorted(r.doc_id for r in rows) == sorted(want)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    tested = [r.lang_pred == want[r.doc_id] for r in rows if r.held_out]
    assert len(tested) > 150 and np.mean(tested) > 0.97


def test_gradients():
    network = ByteNetwork(["a", "b", "c"], hidden=4)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words, language = np.array([[97, 98, 99], [98, 98, 200]], np.uint8), np.array([0, 2])
    _, grads = network.gradients(words, language)
    for name, at in [("out", (1, 2)), ("bias", (1,)), ("in_f", (98, 3)), ("in_b", (98, 9)), ("state_f", (2, 10)), ("state_b", (0, 1))]:
        losses = []
        for shift in (1e-3, -2e-3):
            network.weights[name][at] += shift
            losses.append(network.gradients(words, language)[0])
        network.weights[name][at] += 1e-3
        assert np.isclose((losses[0] - losses[1]) / 2e-3, grads[name][at], rtol=0.02, atol=1e-5)


def test_odd_texts(spark):
    schema = "doc_id bigint, text string, lang string, score int"
    known = [(i, t, lang, 0) for i in range(40) for t, lang in [("the thing with the other", "en"), ("être où élève", "fr")]]
    network = train_network(spark.createDataFrame(known, schema))
    odd = [(1, None, None, 1), (2, "", "en", 1), (3, "12 -- … 34", "en", 1), (4, "the " * 50_000, None, 1), (4, "ÉTRE", None, 1),
           (None, "x" * 100_000, None, 1), (5, "\n the", None, 1)]
    got = [(r.lang_pred, r.score > 0) for r in identify_languages(spark.createDataFrame(odd, schema).coalesce(1), network).collect()]
    assert got[:4] == [("und", False)] * 3 + [("en", True)] and got[4] == ("fr", True) and got[5][1] and got[6] == ("en", True)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert train_network(empty) is None
    assert identify_languages(empty, None).collect() == []
    one = spark.createDataFrame([(1, "abc", None)], "doc_id bigint, text string, lang string")
    assert [tuple(r) for r in identify_languages(one, None).collect()] == [(1, "und", 0.0)]

"""Source targets against repeated resharing, and draws against their targets."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from kestrel.llm.source_mix import document_mix, mix_sources


def expected_targets(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Give every open source its part by weight, stop those above their limit, and share the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), share * sum(sizes.values())
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        over = {s for s in open_sources if unit * weight[s] >= most * sizes[s]}
        if not over:
            return target | {s: unit * weight[s] for s in open_sources}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= over
    return target


def check(rows, docs):
    """``rows`` of a mix of ``docs``, a list of (id, text, source)."""
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in docs}
    source = {i: s for i, _, s in docs}
    sizes = defaultdict(int)
    for i, n in size.items():
        sizes[source[i]] += n
    targets = expected_targets(dict(sizes))
    taken, longest = defaultdict(int), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == sorted(size)
    for r in rows:
        assert (r.size, r.source_size) == (size[r.doc_id], sizes[source[r.doc_id]])
        assert r.target == pytest.approx(targets[source[r.doc_id]])
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 2
        taken[source[r.doc_id]] += r.taken
        longest[source[r.doc_id]] = max(longest[source[r.doc_id]], r.size)
    for s, words in taken.items():
        assert abs(words - targets[s]) <= longest[s] / 2 + 1
    return taken, targets


def test_targets_and_draws(spark, sf001):
    docs = [(r.doc_id, r.text, r.source) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    taken, targets = check(document_mix(spark, sf001).collect(), docs)
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())


def test_odd_rows(spark):
    docs = [(1, "a b c", None), (2, None, None), (3, "", "x"), (4, "w " * 50, "é"), (5, "one", "z"), (6, "b\x0bc", "z"),
            (7, " ", "x"), (8, "a " * 9, "z")]
    frame = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id bigint, text string, source string, size int, target int")
    check(mix_sources(frame).collect(), docs)


def test_same_draw_under_any_partitioning(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7)).collect())


def test_no_words_and_no_rows(spark):
    schema = "doc_id bigint, text string, source string"
    assert mix_sources(spark.createDataFrame([], schema)).collect() == []
    only = mix_sources(spark.createDataFrame([(1, None, "a")], schema)).collect()
    assert [(r.size, r.taken, r.target) for r in only] == [(0, 0, 0.0)]

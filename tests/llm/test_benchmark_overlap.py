"""Benchmark passages found in documents, against a search for every window at every place."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from kestrel.llm.benchmark_overlap import benchmark_spans, contaminated_documents, without_spans
from kestrel.llm.phrase_index import PhraseIndex, suffix_ranks

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def brute_force(text, benchmark, size=10):
    """``(n_words, hit words, items)`` of one text."""
    words = WORD.findall(lower(text))
    hit, items = set(), set()
    at = {}
    for i in range(len(words)):
        for n in range(1, size + 1):
            at.setdefault(tuple(words[i:i + n]), []).append(i)
    for item, passage in benchmark:
        w = WORD.findall(lower(passage))
        for k in range(max(len(w) - size + 1, min(len(w), 1))):
            window = tuple(w[k:k + size])
            for i in at.get(window, []):
                if i + len(window) <= len(words):
                    hit.update(range(i, i + len(window)))
                    items.add(item)
    return len(words), sorted(hit), sorted(str(i) for i in items if i is not None)


def made_up_tables():
    """Texts made up for the test from a few words, so that many windows recur."""
    rnd = random.Random(9)
    words = lambda n: [rnd.choice(["a", "B", "cé", "7", "dd", "Ñ", "e"]) for _ in range(n)]
    benchmark = [(i, rnd.choice([" ", ", ", "-"]).join(words(rnd.choice([0, 1, 4, 9, 10, 11, 30])))) for i in range(40) if i != 8]
    benchmark = [(i, t) for i, t in benchmark if len(WORD.findall(lower(t))) not in (1,)] + [(3, "zz"), (None, "yy yy"), (50, None)]
    benchmark += benchmark[:3]
    docs = [None, "", "...", "zz", "ZZ yy", "yy_YY!", "a"]
    for _ in range(120):
        text = " ".join(words(rnd.choice([3, 50, 200])))
        for _ in range(rnd.choice([0, 1, 2])):
            text += rnd.choice([" ", ". ", " x "]) + (rnd.choice(benchmark)[1] or "").upper() + rnd.choice(["", " x", "x"])
        docs.append(text)
    return [(i, t) for i, t in enumerate(docs)] + [(None, docs[20]), (3, docs[21])] + [(1000 + i, docs[30]) for i in range(50)], benchmark


@pytest.mark.parametrize("part_chars", [10 ** 6, 300])
def test_same_words_as_trying_all_places(spark, part_chars):
    docs, benchmark = made_up_tables()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, found int, items string").repartition(3)
    items = spark.createDataFrame(benchmark, "item_id bigint, text string")
    marked = benchmark_spans(frame, items, part_chars=part_chars)
    assert marked.columns == ["doc_id", "text", "items", "found"]
    rows = marked.withColumn("clean", without_spans(marked["text"], marked["found.spans"])).collect()
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in rows) == sorted((i is None, i or 0, t or "") for i, t in docs)
    for r in rows:
        n, hit, names = brute_force(r.text, benchmark)
        spans = [s.asDict() for s in r.found.spans]
        assert (r.found.n_words, [i for s in spans for i in range(s["word"], s["word"] + s["words"])], r.found["items"]) == (n, hit, names)
        assert all(a["word"] + a["words"] < b["word"] for a, b in zip(spans, spans[1:]))
        if r.text is None:
            assert r.clean is None
            continue
        found = [m.span() for m in WORD.finditer(lower(r.text))]
        clean, at = "", 0
        for s in spans:
            first, last = found[s["word"]][0], found[s["word"] + s["words"] - 1][1]
            assert (s["start"], s["chars"]) == (first, last - first)
            clean, at = clean + r.text[at:first], last
        assert r.clean == clean + r.text[at:]
    assert sum(bool(r.found.spans) for r in rows) > 30


def test_whole_tables(spark, sf0001):
    benchmark = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    want = []
    for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        n, hit, names = brute_force(r.text, benchmark)
        want.append((r.doc_id, n, len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(), bool(hit)))
    assert sorted(tuple(r) for r in contaminated_documents(spark, sf0001).collect()) == sorted(want)
    assert any(w[-1] for w in want)


def test_index():
    rnd = np.random.default_rng(4)
    for letters, size in [(1, 40), (2, 300), (50, 300), (3000, 2000)]:
        numbers = rnd.integers(0, letters + 1, size)
        numbers[-1] = 0
        index = PhraseIndex(numbers)
        assert sorted(index.locate(np.arange(size)).tolist()) == list(range(size))
        at = rnd.integers(0, size, 50)
        for n in (1, 2, 3):
            phrases = np.stack([np.append(numbers, [0] * n)[at + k] for k in range(n)], axis=1)
            phrases = np.unique(phrases[(phrases > 0).all(axis=1)], axis=0)
            got = sorted(zip(*map(np.ndarray.tolist, index.find(phrases, np.full(len(phrases), n)))))
            assert got == [(p, i) for p, phrase in enumerate(phrases.tolist()) for i in range(size - n + 1) if numbers[i:i + n].tolist() == phrase]
    words = np.append(rnd.integers(1, 3, 500), 0)
    assert np.argsort(suffix_ranks(words)).tolist() == sorted(range(501), key=lambda i: words[i:].tolist())


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id bigint, text string"), spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_spans(docs, items).collect() == []
    one = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    assert benchmark_spans(one, items).first().found.asDict() == {"n_words": 2, "spans": [], "items": []}
    assert benchmark_spans(docs, spark.createDataFrame([(1, "a b")], "item_id bigint, text string")).collect() == []

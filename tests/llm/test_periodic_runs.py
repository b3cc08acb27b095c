"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from kestrel.llm.periodic_runs import CommonExtensions, periodic_runs, run_report


def runs_of(words, min_words=24, periods=3):
    """All runs, found period by period from the smallest; a stretch keeps its smallest period."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        a = 0
        while a + q < len(words):
            b = a
            while b + q < len(words) and words[b] == words[b + q]:
                b += 1
            if b > a and b - a + q >= max(min_words, periods * q):
                found.setdefault((a, b - a + q), q)
            a = b + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(text, min_words=24, periods=3):
    words = words_of(text)
    runs = runs_of(words, min_words, periods)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
    return (len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            sha("".join(f"{a},{b},{c}\n" for a, b, c in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in gone)), len(words))


def made_up_texts():
    """Texts made up for the test: random words with repeated stretches, some nested or touching."""
    rnd = random.Random(5)
    texts = [None, "", " \n\t", "a", "a " * 23, "a " * 24, "\x0ba\r" * 40, "A a " * 12, "ab " * 5000, "é\xa0x é\xa0x " * 20]
    for _ in range(150):
        words = []
        while len(words) < rnd.choice([20, 100, 300]):
            part = [rnd.choice("abcdefg") * rnd.randint(1, 2) for _ in range(rnd.choice([1, 2, 3, 7, 13, 14, 30]))]
            part = part * rnd.choice([1, 1, 2, 3, 4, 9])
            if rnd.random() < 0.3:
                part = part * 3 + ["x"] + part
            words += part + part[:rnd.randint(0, 5)]
        texts.append(rnd.choice([" ", "  ", "\n"]).join(words))
    # A word of a Fibonacci sequence: many runs within runs.
    a, b = "a", "a b"
    for _ in range(12):
        a, b = b, f"{b} {a}"
    return texts + [b]


def test_same_runs_as_trying_all_places(spark):
    texts = made_up_texts()
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, texts[20], 0, "x"), (3, texts[21], 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs int, id string").repartition(3)
    got = sorted((tuple(r) for r in run_report(docs).collect()), key=repr)
    assert got == sorted(((i, *expected(t)) for i, t, *_ in rows), key=repr)
    assert sum(r[1] for r in got) > 150


@pytest.mark.parametrize("min_words, periods", [(2, 2), (5, 2), (10, 4)])
def test_other_bounds(spark, min_words, periods):
    texts = [t for t in made_up_texts() if len(t or "") < 2000]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = docs.select("text", periodic_runs("text", min_words, periods).runs.alias("runs")).collect()
    for row in got:
        assert [tuple(r) for r in row.runs] == runs_of(words_of(row.text), min_words, periods)


def test_common_extensions():
    rnd = np.random.default_rng(2)
    for size in (1, 12, 13, 14, 200, 700):
        words = np.append(np.tile(rnd.integers(0, 2, size // 3 + 1), 3), 2)
        a, b = rnd.integers(0, len(words), (2, 500))
        a, b = a[a != b], b[a != b]
        want = [next(k for k in range(len(words)) if i + k >= len(words) or j + k >= len(words) or words[i + k] != words[j + k])
                for i, j in zip(a, b)]
        assert CommonExtensions(words).lengths(a, b).tolist() == want


def test_no_rows(spark):
    assert run_report(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

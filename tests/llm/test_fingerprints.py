"""Likeness from fingerprints against comparing the paragraphs themselves."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from kestrel.llm import fingerprints
from kestrel.llm.fingerprints import compare_edits, document_fingerprints


def pieces(text):
    solid, found, piece = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff", set(), ""
    for word in re.findall(rf"[ \t\r\n]*(?:[{solid}]|[^ \t\r\n{solid}]{{1,96}})|[ \t\r\n]+", text):
        piece += word
        if zlib.crc32(word.encode()) % 16 == 0:
            found.update(re.findall(r"[^\n\r\u0085  ]{1,768}", piece))
            piece = ""
    return found | set(re.findall(r"[^\n\r\u0085  ]{1,768}", piece))


def like(a, b):
    a, b = pieces(a), pieces(b)
    return len(a & b) / len(a | b) if a | b else 1.0


def check(rows, docs):
    """``docs`` holds (id, text) in ascending order."""
    assert len(rows) == len(docs)
    printed = {}
    for r, (i, text), (_, following) in zip(sorted(rows, key=lambda r: r.doc_id), docs, docs[1:] + docs[:1]):
        text, following = text or "", following or ""
        k = len(text) // 4
        edited = text[:len(text) - k] + following[:k]
        assert (r.doc_id, r.n_chars, r.edited_sha256) == (i, len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(like(text, edited)) and r.near_next == pytest.approx(like(text, following))
        assert printed.setdefault(text, r.fingerprint) == r.fingerprint
        assert printed.setdefault(edited, r.edited_fingerprint) == r.edited_fingerprint


def test_whole_table(spark, sf0001):
    docs = sorted((r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect())
    rows = document_fingerprints(spark, sf0001).collect()
    check(rows, docs)
    long_ones = [r for r in rows if r.n_chars > 1000]
    assert sum(r.near_edited > r.near_next for r in long_ones) > 0.9 * len(long_ones)


def test_one_word_inserted_near_the_start(spark):
    # Texts made up for the test: a single line of random words, and one of characters without spaces.
    rnd = random.Random(3)
    spaced = " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(3000))
    solid = "".join(chr(rnd.randint(0x4e00, 0x9000)) for _ in range(5000))
    for text in (spaced, solid):
        docs = [(1, text), (2, text[:20] + " more " + text[20:])]
        rows = compare_edits(spark.createDataFrame(docs, "doc_id bigint, text string")).collect()
        assert all(r.near_next > 0.95 for r in rows)


def test_odd_rows(spark):
    docs = [(-300, "a\nb\n" * 50), (0, None), (1, ""), (2, "x" * 100_000), (255, "é😀" * 300), (256, "same"), (10_000, "same"), (10 ** 12, "end\n")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, row int")
    check(compare_edits(frame).collect(), docs)


def test_one_none_and_repeated(spark):
    schema = "doc_id bigint, text string"
    check(compare_edits(spark.createDataFrame([(4, "only one")], schema)).collect(), [(4, "only one")])
    assert compare_edits(spark.createDataFrame([], schema)).collect() == []
    assert len(compare_edits(spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], schema)).collect()) == 4


def exchanges(frame):
    """``(shuffles, reused ones)`` of all the rows' own columns in the plan that ran."""
    frame.collect()
    final = frame._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return len(re.findall(r"Exchange hashpartitioning\(.*REPARTITION", final)), final.count("ReusedExchange")


def test_texts_and_digests_are_shuffled_once(spark):
    docs = spark.range(2000).select("id", F.concat_ws(" ", F.lit("text"), "id").alias("text"))
    sets = spark.range(50).select("id", *[F.array(F.col("id"), F.lit(n).cast("bigint")).alias(c) for n, c in enumerate(("own", "near", "far"))])
    for frame in (fingerprints.with_next(docs), fingerprints._peel(sets, {"near": 0.5, "far": 1.0}, 0)):
        # The second mention is that of the reused one.
        assert exchanges(frame) == (2, 1)


def test_sets_that_need_a_larger_table(spark):
    # Far more digests differ than expected: the first tables are too small.
    sets = spark.createDataFrame([(1, list(range(3000)), list(range(1500, 4500)), list(range(3000))), (2, [], [], [7]), (3, [5], [5], [])],
                                 "id bigint not null, own array<bigint>, near array<bigint>, far array<bigint>")
    rows = fingerprints.likeness(sets, {"near": 0.01, "far": 1.0}).collect()
    assert sorted(map(tuple, rows)) == [(1, 1500 / 4500, 1.0), (2, 1.0, 0.0), (3, 1.0, 0.0)]

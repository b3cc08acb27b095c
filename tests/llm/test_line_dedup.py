"""Removed lines against a comparison of all pairs of lines."""

from __future__ import annotations

import random
import re

from kestrel.llm import line_dedup
from kestrel.llm.line_dedup import documents_without_repeated_lines, drop_repeated_lines, within_one_word


def edits(a, b):
    """Word edit distance by dynamic programming."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def brute_force(docs, min_words=8):
    words = lambda line: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    first = {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        for k, line in enumerate((text or "").split("\n")):
            first.setdefault(tuple(words(line)), (i, k))
    by_length = {}
    for w, at in first.items():
        by_length.setdefault(len(w), []).append((w, at))
    near = {w for w, at in first.items() if len(w) >= min_words and any(
        q < at and len(v) >= min_words and edits(w, v) <= 1 for n in (-1, 0, 1) for v, q in by_length.get(len(w) + n, []))}
    out = {}
    for i, text in docs:
        keep = [line for k, line in enumerate((text or "").split("\n"))
                if not words(line) or (first[tuple(words(line))] == (i, k) and tuple(words(line)) not in near)]
        out[i] = None if text is None else "\n".join(keep)
    return out


def made_up_docs():
    """Documents made up for the test, full of equal and slightly changed lines."""
    rnd = random.Random(3)
    word = lambda: rnd.choice("ab") * rnd.randint(1, 2)
    lines = [" ".join(word() for _ in range(rnd.choice([0, 1, 7, 8, 9, 10]))) for _ in range(60)]
    for line in lines[:40]:
        w = line.split()
        k = rnd.randrange(len(w) + 1)
        lines += [" ".join(w[:k] + ["x"] + w[k:]), " ".join(w[:k] + ["Y"] + w[k + 1:]), "  ".join(w[:k] + w[k + 1:]), line.upper()]
    rnd.shuffle(lines)
    return [(i * 3, "\n".join(lines[i * 7:i * 7 + 7])) for i in range(40)] + [(500, None), (501, ""), (502, "\n\n")]


def test_same_lines_as_all_pairs(spark):
    docs = made_up_docs()
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id bigint, text string, lines int, id string").repartition(3)
    got = drop_repeated_lines(frame)
    assert got.columns == ["doc_id", "text", "lines", "id", "lines_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == brute_force(docs)


def test_whole_table(spark, sf0001):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    got = {r.doc_id: r.text for r in documents_without_repeated_lines(spark, sf0001).collect()}
    want = brute_force(docs)
    assert got == want and any(want[i] != t for i, t in docs)


def test_edit_bound():
    assert within_one_word("a b c", "A c") and within_one_word("a b", "a b") and within_one_word("a b c", "a x c")
    assert not within_one_word("a b c d", "b c d a") and not within_one_word("a b", "a b c d")


def test_missing_ids_and_no_rows(spark):
    schema = "doc_id bigint, text string"
    rows = [(None, "a"), (None, "a"), (1, "a\na")]
    assert sorted(r.text for r in drop_repeated_lines(spark.createDataFrame(rows, schema)).collect()) == ["a", "a", "a"]
    assert drop_repeated_lines(spark.createDataFrame([], schema)).collect() == []


def test_lines_hold_each_half_once(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g\na b c d e f g h\na b c d e f g h i")], "id bigint, text string")
    assert [len(r.halves) for r in line_dedup.list_lines(docs, 8).orderBy("line").collect()] == [0, 2, 4]

"""Near-duplicate groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from kestrel.llm.near_dedup import document_near_duplicates, near_duplicates


def brute_force(rows):
    """Components by comparing the shingle sets of all pairs of ``(id, text)`` rows."""
    sets = []
    for _, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, x in enumerate(sets):
        for b in range(a):
            y = sets[b]
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                p, q = sorted((find(rows[a][0]), find(rows[b][0])))
                root[q] = p
    return sorted((i, len(s), find(i), find(i) == i) for (i, _), s in zip(rows, sets))


def made_up_rows(seed=5):
    """Random texts made up for the test: copies with ever more changed words, short, empty and null ones."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeé", k=5))
    rows = [None, "", " \n\t", "one", "One", "one two", "one two three four", "ONE two three  four", "É é", "é é"]
    for _ in range(12):
        base = [word() for _ in range(rnd.choice([6, 40, 200]))]
        rows.append(" ".join(base))
        for changes in (0, 1, 1, 2, 3, 4, 6, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rnd.randrange(len(copy))] = word()
            rows.append(rnd.choice([" ", "\n"]).join(copy))
    rnd.shuffle(rows)
    return list(enumerate(rows, start=3))


def test_same_groups_as_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, id string, bands int")
    got = sorted(map(tuple, near_duplicates(docs).collect()))
    assert got == brute_force(rows)


def test_large_family_in_blocks(spark):
    rows = made_up_rows(9)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted(map(tuple, near_duplicates(docs, block_docs=3).collect()))
    assert got == brute_force(rows)


def test_repeated_and_missing_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, "a b c d e f"), (2, text), (2, text), (2, "a b c d e f"), (None, text), (None, None), (9, "z")]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (1, 1, True), (2, 1, False), (2, 1, False), (2, 1, False), (9, 9, True)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_whole_table(spark, sf0001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()]
    assert sorted(map(tuple, document_near_duplicates(spark, sf0001).collect())) == brute_force(rows)

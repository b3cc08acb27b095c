"""The tree of shared openings against one built in memory."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from kestrel.llm import conversation_trie as trie


def in_memory(conversations):
    """Rows of the tree of ``{conv_id: [(role, text), ...]}``."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    below = {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        kids = [below[k] for k in children.get(node, [])]
        below[node] = (sum(k[0] for k in kids) or 1, own + sum(k[1] for k in kids))
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in convs if len(conversations[c]) == len(node)))
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children.get(node, [])),
                     *below[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=repr)


def rows_of(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_same_tree_as_in_memory(spark, monkeypatch):
    """Chat turns made up for the test: many shared openings, a long conversation, hot first turns and endings."""
    monkeypatch.setattr(trie, "PIECE", 7)
    rnd = random.Random(1)
    turn = lambda: (rnd.choice(["user", "assistant"]), rnd.choice(["", "hi", "hi  there", "a\tb c", "é"]))
    conversations = {c: [turn() for _ in range(rnd.randint(1, 5))] for c in range(0, 200, 2)}
    conversations |= {c: [("user", "hi"), ("assistant", "same to all")] for c in range(1001, 1100)}
    conversations[7] = [turn() for _ in range(150)]
    conversations[-3] = conversations[7][:90]
    rows = [(c, None if k == 0 else k * 3, None if role == "assistant" and not text else role, text, 1, "x")
            for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    conversations = {c: [("" if role == "assistant" and not text else role, text) for role, text in t] for c, t in conversations.items()}
    rows += [(None, 1, "user", "lost", 1, "x")]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int, a string").repartition(3)
    none = spark.createDataFrame([(5,), (0,), (None,)], "conv_id bigint")
    assert rows_of(trie.conversation_trie(turns, none)) == in_memory(conversations | {5: []})


def test_repeated_rows_and_ties(spark):
    rows = [(1, 1, "user", "a"), (1, 1, "user", "a"), (2, 1, "user", "b"), (2, 1, "user", "a"), (3, 1, "user", "a"), (3, 1, "user", "b")]
    got = rows_of(trie.conversation_trie(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")))
    # 2 and 3 hold the same turns under equal numbers, so they take the same way.
    assert {(r[0], r[3]) for r in got if r[1] == 2} == {(1, 1), (2, 2)}


def test_list_places(spark):
    order = random.Random(2).sample(range(10 ** 12), 300)
    links = spark.createDataFrame(list(zip(order, order[1:] + [None])), "step bigint, to bigint")
    for chosen in (1, 5, 10 ** 9):
        got = trie.list_places(links, chosen).orderBy(F.desc("left")).collect()
        assert [tuple(r) for r in got] == [(s, 299 - i) for i, s in enumerate(order)]


def test_no_conversations(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert trie.conversation_trie(empty).collect() == []
    only = spark.createDataFrame([(4,)], "conv_id bigint")
    assert rows_of(trie.conversation_trie(empty, only)) == in_memory({4: []})

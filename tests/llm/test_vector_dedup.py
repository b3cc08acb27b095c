"""Linked vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np

from kestrel.llm.vector_dedup import WHOLE, assign_shards, embedding_near_duplicates, near_duplicate_vectors
from kestrel.llm.vector_graph import prune_neighbours, search_range

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(rows, least=0.93):
    usable = [(i, np.array(v, np.float32).astype(float), lab) for i, v, lab in rows if lab is not None and v
              and None not in v and np.isfinite(v).all() and any(v)]
    links, root = {i: 0 for i, *_ in rows}, {i: i for i, *_ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, (i, x, lab) in enumerate(usable):
        for j, y, other in usable[:a]:
            if lab == other and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= least:
                links[i] += 1
                links[j] += 1
                p, q = sorted((find(i), find(j)))
                root[q] = p
    return sorted((i, links[i], find(i), find(i) == i) for i, *_ in rows)


def made_up_vectors(n, seed=0):
    """Random vectors made up for the test, some with ever farther copies."""
    rng = np.random.default_rng(seed)
    rows = []
    while len(rows) < n:
        base = rng.normal(size=16)
        for k in range(int(rng.choice([1, 1, 2, 30]))):
            rows.append((base + rng.normal(size=16) * 0.02 * k * rng.choice([0, 0.3, 1])).astype(np.float32).tolist())
    return [(i * 2, v, int(rng.integers(2))) for i, v in enumerate(rows[:n])]


def test_small_shards_and_blocks(spark):
    rows = made_up_vectors(500)
    got = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), shard_rows=40, block_rows=50, recall=1.0)
    want, got = brute_force(rows), sorted(map(tuple, got.collect()))
    assert sum(g[1] for g in got) >= 0.99 * sum(w[1] for w in want)
    assert all(g[1] <= w[1] for g, w in zip(got, want)) and np.mean([g == w for g, w in zip(got, want)]) > 0.97


def test_lone_pairs_beside_a_large_group(spark):
    # Vectors made up for the test: pairs just above the threshold, and one group with far more links than all of them.
    rng = np.random.default_rng(1)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    first, group = unit(rng.normal(size=(700, 64))), unit(rng.normal(size=64))
    aside = rng.normal(size=first.shape)
    second = 0.935 * first + np.sqrt(1 - 0.935 ** 2) * unit(aside - (aside * first).sum(axis=1, keepdims=True) * first)
    copies = np.repeat(unit(group + 0.01 * rng.normal(size=(10, 64))), 300, axis=0)
    vectors = np.concatenate([first, second, copies])
    frame = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], SCHEMA)
    links = {r.vec_id: r.n_links for r in near_duplicate_vectors(frame, overlap=1, shard_rows=20).collect()}
    assert np.mean([links[i] == 1 for i in range(1400)]) >= 0.99

def test_linked_groups_of_many_near_copies(spark):
    # Vectors made up for the test: two tight groups, all of one linked with all of the other.
    rng = np.random.default_rng(2)
    centres = np.zeros((2, 16))
    centres[:, 0], centres[1, 1] = 1, 0.3
    rows = [(i, (centres[i % 2] + 0.001 * rng.normal(size=16)).tolist(), 0) for i in range(240)]
    assert sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows)


def test_chain_over_a_greater_id(spark):
    angles = {1: 0.0, 5: 0.3, 2: 0.6, 7: 0.9, 3: 1.2}
    rows = [(i, [float(np.cos(a)), float(np.sin(a))], 0) for i, a in angles.items()]
    assert sorted(map(tuple, near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect())) == brute_force(rows)


def test_odd_vectors(spark):
    rows = [(1, None, 0), (2, [], 0), (3, [0.0, 0.0], 0), (4, [None, 1.0], 0), (5, [float("nan"), 1.0], 0), (6, [float("inf"), 1.0], 0),
            (7, [1.0, 1.0], None), (8, [1.0, 1.0], 0), (9, [2.0, 2.0], 0), (10, [1.0, 1.0], 0), (11, [1.0, 1.0, 0.0], 0),
            (12, [1e-30, 1e-30], 0), (13, [3e38, 3e38], 0), (14, [1.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", size int")
    assert sorted(map(tuple, near_duplicate_vectors(frame).collect())) == brute_force(rows)
    assert near_duplicate_vectors(frame.limit(0)).collect() == []


def test_whole_table(spark, sf0001):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    assert sorted(map(tuple, embedding_near_duplicates(spark, sf0001).collect())) == brute_force(rows)


def test_search_finds_large_groups():
    rng = np.random.default_rng(4)
    vectors = np.concatenate([rng.normal(size=(1500, 64)), rng.normal(size=64) + 0.1 * rng.normal(size=(600, 64))])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = prune_neighbours(vectors)
    lists = [set(e[e >= 0]) for e in edges]
    for a, e in enumerate(edges):
        for b in e[e >= 0]:
            lists[b].add(a)
    bounds, graph = np.cumsum([0, *map(len, lists)]), np.array([b for x in lists for b in x])
    found = sum(len(a) for a, _ in search_range(vectors, bounds, graph, np.arange(len(vectors)), 0.93))
    assert found >= 0.99 * ((vectors @ vectors.T >= 0.93).sum() - len(vectors))


def test_small_labels_are_searched_on_the_graph_too(spark):
    rows = [(i, str(i % 2), 2, [1.0, float(i)], 1) for i in range(40)]
    frame = spark.createDataFrame(rows, "id bigint, label string, size int, vector array<double>, copies bigint")
    assert {tuple(r.shards) for r in assign_shards(frame, 2, 250, 4000, 0).collect()} == {(0,)}
    assert {tuple(r.shards) for r in assign_shards(frame, 4, 250, 4000, 16).collect()} == {(WHOLE,)}

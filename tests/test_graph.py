"""Graph operators: goldens on a six-person graph, DuckDB checks, components vs union-find."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import assert_same_rows, duck
from pyspark.sql import functions as F

from kestrel.operators import graph as G
from kestrel.operators.influence import follow_suggestions, influence
from kestrel.plans import graph as PG

NAMES = ["follow_graph_vertices", "older_people", "follow_triplets", "strong_follow_triplets",
         "in_degrees", "out_degrees", "people_degrees", "balanced_people", "oldest_follower",
         "average_follower_age", "older_people_subgraph", "older_people_components",
         "follower_summary", "follow_suggestions"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_graph_queries_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, ["people", "follows"])
    assert_same_rows(getattr(PG, name)(spark, base), con, getattr(PG, name.upper() + "_SQL"))


@pytest.fixture(scope="module")
def social(spark):
    v = spark.createDataFrame(
        [(1, "Alice", 28), (2, "Bob", 27), (3, "Charlie", 65), (4, "David", 42), (5, "Ed", 55),
         (6, "Fran", 50)], "id bigint, name string, age int")
    e = spark.createDataFrame(
        [(2, 1, 7), (2, 4, 2), (3, 2, 4), (3, 6, 3), (4, 1, 1), (5, 2, 2), (5, 3, 8), (5, 6, 3)],
        "src bigint, dst bigint, likes int")
    return G.Graph(v, e)


def test_social_goldens(social):
    g = social
    assert sorted(r.id for r in G.filter_vertices(g, F.col("age") >= 30).collect()) == [3, 4, 5, 6]
    assert G.triplets(g).count() == 8
    strong = sorted((r.src, r.dst) for r in G.filter_triplets(g, F.col("likes") > 5).collect())
    assert strong == [(2, 1), (5, 3)]
    deg = {r.id: (r.in_degree, r.out_degree) for r in G.with_degrees(g).collect()}
    assert [deg[i] for i in range(1, 7)] == [(2, 0), (2, 2), (1, 2), (1, 1), (0, 3), (2, 0)]
    assert sorted(r.id for r in G.balanced_vertices(g).collect()) == [2, 4]
    oldest = {r.id: r.follower for r in G.oldest_follower(g).collect()}
    assert [oldest[i] for i in range(1, 7)] == ["David", "Charlie", "Ed", "Bob", None, "Charlie"]
    avg = {r.id: r.avg_age for r in G.average_follower_age(g).collect()}
    assert [avg[i] for i in range(1, 7)] == [34.5, 60.0, 55.0, 27.0, None, 60.0]
    sub = G.subgraph(g, F.col("age") >= 30)
    comps = {r.id: r.component for r in G.connected_components(sub).collect()}
    assert comps == {3: 3, 4: 4, 5: 3, 6: 3}


def test_messages_and_missing_endpoints(spark, social):
    extra = social.edges.unionByName(
        spark.createDataFrame([(9, 1, 1), (1, 1, 5)], "src bigint, dst bigint, likes int"))
    g = G.build_graph(social.vertices, extra)
    ids = {r.id: r.name for r in g.vertices.collect()}
    assert ids[9] is None and len(ids) == 7
    msgs = G.aggregate_messages(g, lambda t: t["src_age"], F.max("msg").alias("m"))
    assert {r.id: r.m for r in msgs.collect()}[1] == 42   # self-loop makes Alice (28) her own follower
    oldest = {r.id: (r.follower, r.follower_age) for r in G.oldest_follower(g).collect()}
    assert oldest[9] == (None, None)


def test_equal_age_followers_pick_smallest_id(spark):
    v = spark.createDataFrame([(1, "a", 20), (7, "b", 40), (3, "c", 40)], "id bigint, name string, age int")
    e = spark.createDataFrame([(7, 1, 1), (3, 1, 1)], "src bigint, dst bigint, likes int")
    (r,) = [r for r in G.oldest_follower(G.Graph(v, e)).collect() if r.id == 1]
    assert (r.follower, r.follower_age) == ("c", 40)


def _union_find(n_ids, edges):
    parent = {i: i for i in n_ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {i: find(i) for i in n_ids}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_components_equal_union_find(spark, seed):
    rnd = random.Random(seed)
    ids = rnd.sample(range(1, 5000), 300)
    edges = [(rnd.choice(ids), rnd.choice(ids)) for _ in range(250)]
    v = spark.createDataFrame([(i,) for i in ids], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: r.component for r in G.connected_components(G.Graph(v, e)).collect()}
    assert got == _union_find(ids, edges)


def test_components_long_chain(spark):
    ids = list(range(1, 401))
    order = ids[:]
    random.Random(7).shuffle(order)
    edges = list(zip(order, order[1:]))
    v = spark.createDataFrame([(i,) for i in ids], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.component for r in G.connected_components(G.Graph(v, e)).collect()}
    assert got == {1}


def test_no_edges(spark):
    v = spark.createDataFrame([(5,), (2,)], "id bigint")
    e = spark.createDataFrame([], "src bigint, dst bigint")
    assert {r.id: r.component for r in G.connected_components(G.Graph(v, e)).collect()} == {5: 5, 2: 2}


def test_oldest_follower_extreme_ids(spark):
    big = 2 ** 63 - 1
    v = spark.createDataFrame([(0, "t", 1), (-9, "neg", 70), (big, "max", 70), (5, "young", 20)],
                              "id bigint, name string, age int")
    e = spark.createDataFrame([(big, 0, 1), (-9, 0, 1), (5, 0, 1), (big, 5, 1)], "src bigint, dst bigint, likes int")
    got = {r.id: (r.follower, r.follower_age) for r in G.oldest_follower(G.Graph(v, e)).collect()}
    assert got[0] == ("neg", 70)          # tie on age 70: the smaller id wins
    assert got[5] == ("max", 70)
    assert got[-9] == (None, None)


def exact_influence(n, edges, d=0.85):
    """PageRank of vertices 0 to n - 1, from the linear equations."""
    hand_on = np.zeros((n, n))
    for a, b in edges:
        hand_on[b, a] += 1
    out = hand_on.sum(axis=0)
    hand_on = np.where(out > 0, hand_on / np.maximum(out, 1), 1 / n)
    return np.linalg.solve(np.eye(n) - d * hand_on, np.full(n, (1 - d) / n))


@pytest.mark.parametrize("shape", ["random", "chain", "star", "two rings", "no edges"])
def test_influence_equals_exact_solution(spark, shape):
    rnd, n = random.Random(7), 300
    edges = {"random": [(rnd.randrange(200), int(rnd.paretovariate(0.7)) % n) for _ in range(900)] + [(5, 5), (5, 6), (5, 6)],
             "chain": [(i, i + 1) for i in range(n - 1)],
             "star": [(i, 0) for i in range(1, n)] + [(0, 1)],
             "two rings": [(i, (i + 1) % 150) for i in range(150)] + [(i, 150 + (i + 1) % 150) for i in range(150, n)] + [(3, 200)],
             "no edges": []}[shape]
    g = G.Graph(spark.range(n), spark.createDataFrame(edges, "src bigint, dst bigint"))
    got = {r.id: r.influence for r in influence(g).collect()}
    want = exact_influence(n, edges)
    assert sum(got.values()) == pytest.approx(1) and min(got.values()) >= 0.15 / n * 0.999999
    assert all(abs(got[i] - want[i]) <= 0.01 * want[i] for i in range(n))


def test_influential_people(spark, sf001):
    people = spark.read.parquet(f"{sf001}/people.parquet")
    edges = [(r.src, r.dst) for r in spark.read.parquet(f"{sf001}/follows.parquet").collect()]
    ids = sorted({r.id for r in people.collect()} | {i for e in edges for i in e})
    at = {v: i for i, v in enumerate(ids)}
    want = exact_influence(len(ids), [(at[a], at[b]) for a, b in edges])
    got = {r.id: r.influence for r in PG.influential_people(spark, sf001).collect()}
    assert got.keys() == at.keys() and all(abs(got[v] - want[i]) <= 0.01 * want[i] for v, i in at.items())


def test_suggestions_through_someone_whom_everybody_follows(spark):
    """Person 0 is followed by all and follows fifty; the small bound deals their followers into many parts."""
    rnd = random.Random(3)
    edges = {(i, 0) for i in range(1, 200)} | {(0, i) for i in range(1, 51)} | {(rnd.randrange(200), rnd.randrange(230)) for _ in range(600)}
    follows = {}
    for a, b in edges:
        if a != b:
            follows.setdefault(a, set()).add(b)
    want = set()
    for a in range(200):
        common = {}
        for b in follows.get(a, ()):
            for c in follows.get(b, ()):
                if c != a and c not in follows[a] and c < 200:
                    common[c] = common.get(c, 0) + 1
        best = sorted(common.items(), key=lambda x: (-x[1], x[0]))[:4]
        want |= {(a, c, n, place) for place, (c, n) in enumerate(best, 1)}
    g = G.Graph(spark.range(200), spark.createDataFrame([*edges, (1, 0)], "src bigint, dst bigint"))
    assert {tuple(r) for r in follow_suggestions(g, 4, most_paths=100).collect()} == want

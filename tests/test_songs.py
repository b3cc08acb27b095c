"""Song readers and similarity joins: DuckDB checks, brute force, threshold edges, plan shape."""

from __future__ import annotations

import itertools
import random

import pytest
from conftest import assert_same_rows, duck

from kestrel.operators import similarity
from kestrel.operators.graph import Graph, connected_components
from kestrel.operators.similarity import jaccard_join, jaccard_links, minhash_join, tag_overlap
from kestrel.plans import songs as PS
from kestrel.sources.songs import read_songs, read_tag_names, read_tag_sets

TABLES = ["song_lines", "song_tag_lines", "tag_name_lines"]
NAMES = ["song_catalogue", "song_tag_ids", "tag_dictionary", "song_tags", "similar_song_pairs",
         "song_similarity_graph", "song_similarity_components"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_song_queries_match_sql(spark, request, name, which):
    base = request.getfixturevalue(which)
    con = duck(base, TABLES)
    assert_same_rows(getattr(PS, name)(spark, base), con, getattr(PS, name.upper() + "_SQL"))


def test_approx_pairs_recall_and_exactness(spark, sf001):
    exact = {(r.src, r.dst): r.similarity for r in PS.similar_song_pairs(spark, sf001).collect()}
    approx = [(r.src, r.dst, r.similarity) for r in PS.approx_similar_song_pairs(spark, sf001).collect()]
    keys = [(s, d) for s, d, _ in approx]
    assert len(keys) == len(set(keys))
    for s, d, sim in approx:
        assert (s, d) in exact and abs(exact[(s, d)] - sim) < 1e-12
    assert len(approx) >= 0.9 * len(exact)


def _items(spark, rows):
    return spark.createDataFrame(rows, "id bigint, title string, artist string, tags array<string>")


def test_threshold_edges(spark):
    ten = [f"t{i}" for i in range(10)]
    ninety = [f"u{i}" for i in range(90)]
    rows = [
        (1, "a", "x", ten[:7] + ["p1", "p2", "p3"]),   # 7 of 10 with id 2 ... see below
        (2, "b", "x", ten[:7] + ["q1", "q2", "q3"]),
        (3, "c", "x", ninety[:63] + [f"v{i}" for i in range(13)]),
        (4, "d", "x", ninety[:63] + [f"w{i}" for i in range(14)]),
        (5, "same", None, ["k1", "k2"]),
        (6, "same", None, ["k1", "k2"]),              # same title and artist (NULL = NULL)
        (7, "e", "x", []),
        (8, "f", "x", []),                            # two empty sets never pair
    ]
    got = {(r.src, r.dst) for r in jaccard_join(_items(spark, rows)).collect()}
    # 1-2: common 7, union 13 -> fails; 3-4: common 63, union 90 -> passes (double arithmetic).
    assert got == {(3, 4), (4, 3)}


def test_equals_brute_force(spark):
    rnd = random.Random(5)
    vocab = [f"g{i}" for i in range(30)]
    rows = []
    for i in range(120):
        base = rnd.sample(vocab, rnd.randint(1, 9))
        rows.append((i, f"s{i % 50}", f"a{i % 3}", sorted(set(base))))
    items = _items(spark, rows)
    want = set()
    for a, b in itertools.permutations(rows, 2):
        sa, sb = set(a[3]), set(b[3])
        c, u = len(sa & sb), len(sa | sb)
        if c > u * 0.7 and not (a[1] == b[1] and a[2] == b[2]):
            want.add((a[0], b[0]))
    got = {(r.src, r.dst) for r in jaccard_join(items).collect()}
    assert got == want
    approx = {(r.src, r.dst) for r in minhash_join(items).collect()}
    assert approx <= want


def test_no_cartesian_product(spark, sf001):
    plan = PS.similar_song_pairs(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_readers_edge_cases(spark):
    # Catalogue, tag and dictionary lines made up for the test.
    songs = read_songs(spark.createDataFrame(
        [("1\tT\tA",), ("2\tOnly title",), ("3\tT\tA\textra",), ("x\tT\tA",)], "line string"))
    assert sorted(tuple(r)[:3] for r in songs.collect()) == [(1, "T", "A"), (2, "Only title", None),
                                                            (3, "T", "A")]
    sets = read_tag_sets(spark.createDataFrame([(0, "5 3 5 x12"), (1, "#")], "line_no bigint, line string"))
    assert {r.id: r.tag_ids for r in sets.collect()} == {0: [3, 5], 1: []}
    lines = spark.createDataFrame([(0, "1, rock"), (1, "2, a, b"), (2, "1, ROCK  "), (3, "z, bad")],
                                  "pos int, line string")
    names = read_tag_names(lines, lines["pos"])
    assert {r.tag_id: r.name for r in names.collect()} == {1: "ROCK  ", 2: "a"}


def test_tag_overlap(spark):
    df = spark.createDataFrame([(["a", "b"], ["b", "c"]), ([], [])], "a array<string>, b array<string>")
    got = [(r.n_common, r.n_union, r.similarity) for r in tag_overlap(df, "a", "b").collect()]
    assert got == [(1, 3, 1 / 3), (0, 0, 0.0)]


def test_one_direction(spark):
    rows = [(1, "a", "x", ["p", "q", "r"]), (2, "b", "x", ["p", "q", "r"]), (3, "c", "x", ["z"])]
    one = {(r.src, r.dst) for r in jaccard_join(_items(spark, rows), both_directions=False).collect()}
    assert one == {(1, 2)}


def test_approximate_join_finds_all_copies_of_a_set(spark):
    tags = ["p", "q", "r"]
    rows = [(i, f"s{i}", None, tags if i % 2 else tags[::-1]) for i in range(30)]
    keyed = similarity._minhash_keys(similarity._distinct_sets(similarity._named(_items(spark, rows), ())), 20, 5, 17)
    assert keyed.count() == 20
    assert minhash_join(_items(spark, rows)).count() == 30 * 29


def test_keys_stay_rare_when_every_tag_is_common(spark):
    # Sets of four out of sixteen tags: each tag is in a quarter of them, while few sets are similar.
    rows = [(i, f"s{i}", "a", [f"g{j}" for j in some]) for i, some in enumerate(itertools.combinations(range(16), 4))]
    sets = similarity._distinct_sets(similarity._named(_items(spark, rows), ()))
    shared = similarity._prefix_keys(sets, 0.7).groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    # Only sets that share three tags meet: each has 4 * 12 such partners.
    assert shared == len(rows) * 4 * 12 / 2


@pytest.mark.parametrize("threshold", [0.0, 0.3, 0.5, 0.7, 0.9, 1.0])
def test_small_and_large_sets_equal_brute_force(spark, threshold):
    rnd = random.Random(11)
    rows = []
    for size in (1, 2, 3, 4, 8, 12, 20, 36, 41, 60, 98, 105, 140):
        base = rnd.sample(range(150), size)
        for lost in (0, 0, 1, size // 10, size // 5, size // 3):
            tags = [f"g{j}" for j in base[lost:]]
            rows.append((len(rows), f"s{len(rows) % 7}", None, tags))
    want = {(a[0], b[0]) for a, b in itertools.permutations(rows, 2) if a[1] != b[1]
            and len(set(a[3]) & set(b[3])) > len(set(a[3]) | set(b[3])) * threshold}
    got = [(r.src, r.dst) for r in jaccard_join(_items(spark, rows), threshold).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_links_connect_what_pairs_connect(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(150):
        size = rnd.randint(1, 5)
        rows.append((i, f"s{rnd.randint(0, 2)}", rnd.choice([None, "a"]), [f"g{j}" for j in rnd.sample(range(12), size)]))
    # Copies of one song are no family unless another song joins them.
    rows += [(200, "copy", None, ["x", "y"]), (201, "copy", None, ["x", "y"]),
             (210, "copy", None, ["k", "l", "m", "n"]), (211, "copy", None, ["k", "l", "m", "n"]),
             (212, "other", None, ["k", "l", "m"])]
    items = _items(spark, rows)
    by_pairs = connected_components(Graph(items.select("id"), jaccard_join(items, both_directions=False)))
    by_links = connected_components(Graph(items.select("id"), jaccard_links(items)))
    got = {r.id: r.component for r in by_links.collect()}
    assert got == {r.id: r.component for r in by_pairs.collect()}
    assert [got[i] for i in (200, 201, 210, 211, 212)] == [200, 201, 210, 210, 210]


def test_each_direction_carries_its_own_attributes(spark):
    rows = [(1, "a", "x", ["p", "q", "r", "s"]), (2, "b", None, ["s", "r", "q", "p"]), (3, "c", "y", ["p", "q", "r"])]
    joined = jaccard_join(_items(spark, rows), keep=("title", "artist"))
    named = {i: (i, title, artist) for i, title, artist, _ in rows}
    want = {(*named[a], *named[b], 1.0 if 3 not in (a, b) else 0.75) for a, b in itertools.permutations(named, 2)}
    got = [tuple(r) for r in joined.collect()]
    assert len(got) == 6 and set(got) == want
    # The second direction mirrors found pairs instead of searching for them again.
    assert joined._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 2


def test_decoded_tags_are_not_broadcast(spark, sf001):
    plan = PS.song_tags(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert any("SortMergeJoin" in line and "LeftOuter" in line for line in plan.splitlines())


def test_lines_are_dealt_out_before_parsing(spark, sf001):
    # A file of one row group is read by one task, which must not parse all lines.
    plan = PS.song_tags(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    for table, key in (("song_lines", "substring_index(line"), ("song_tag_lines", "line_no")):
        scan = next(i for i, line in enumerate(plan) if "FileScan" in line and f"/{table}.parquet" in line)
        dealt = max(i for i, line in enumerate(plan[:scan]) if "Exchange" in line)
        assert f"hashpartitioning({key}" in plan[dealt]
        assert not any(word in line for line in plan[dealt:scan] for word in ("split(", "regexp_extract_all("))


def test_only_whole_numbers_are_tag_ids(spark):
    # Tag lines made up for the test.
    lines = ["7 -7 +7 7.0 --7 7- 7x x7 ,7", " 3  03 -0 0 ", "2147483647 2147483648 -2147483649", "\t4 4\t 5", "8 9\r", "", None]
    sets = read_tag_sets(spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string"))
    assert {r.id: r.tag_ids for r in sets.collect()} == {
        0: [-7, 7], 1: [0, 3], 2: [2147483647], 3: [5], 4: [8, 9], 5: [], 6: None}

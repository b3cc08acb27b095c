"""Near-duplicate embeddings, found by range search on a proximity graph.

Vectors of a label are dealt to shards around centres, each to several, so that
near vectors share a shard.  Every shard builds a robust-pruned graph; a
vector's neighbour lists from its shards are united; then each shard searches
the united graph for its own vectors.  A pair that shares several shards
is counted in the first of them, so counts add up and no pairs are written.

The result is audited against a full comparison for a sample of vectors.  Labels
with missing links are repeated with more overlap, and compared in full as soon
as that is less work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.vector_graph import prune_neighbours, search_range
from kestrel.operators.graph import component_labels
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

#: Sums of products may differ in the last digits; what is this near the threshold is computed again, one pair at a time.
_CLOSE = 1e-9
#: The shard of vectors that are compared with their whole label.
WHOLE = -1


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaling by the greatest component first keeps squares within the range of doubles.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=1e-300)
    return matrix / np.sqrt(np.einsum("nd,nd->n", matrix, matrix))[:, None]


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """``(id, label, size, vector, copies)`` of the usable, distinct vectors of ``rows(id, label, vector)``."""
    usable = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & F.exists("vector", lambda x: x != 0)
                         & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    return (usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .select("id", "label", F.size("vector").alias("size"), "vector", "copies"))


def _link_all(vectors: np.ndarray, least: float, rows: int = 500) -> np.ndarray:
    """Which vectors are linked, as a matrix; found by comparing all."""
    linked = np.zeros((len(vectors), len(vectors)), bool)
    for a in range(0, len(vectors), rows):
        near = vectors[a:a + rows] @ vectors.T
        linked[a:a + rows] = near >= least
        x, y = np.nonzero(np.abs(near - least) < _CLOSE)
        for part in range(0, len(x), 20_000):
            i, j = x[part:part + 20_000], y[part:part + 20_000]
            linked[a + i, j] = np.einsum("nd,nd->n", vectors[a + i], vectors[j]) >= least
    np.fill_diagonal(linked, False)
    return linked


def _smallest_reachable(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each vector the smallest id that it reaches over links, its own included."""
    root = ids.copy()
    some = np.flatnonzero(linked.any(axis=0) | linked.any(axis=1))
    some = some[np.argsort(ids[some])]
    near = linked[np.ix_(some, some)]
    near |= near.T.copy()
    left = np.ones(len(some), bool)
    for first in range(len(some)):
        reached = np.array([first]) if left[first] else np.array([], int)
        while len(reached):
            left[reached] = False
            root[some[reached]] = ids[some[first]]
            reached = np.flatnonzero(near[reached].any(axis=0) & left)
    return root


def assign_shards(vectors: DataFrame, overlap: int, shard_rows: int, most_centres: int, least_centres: int) -> DataFrame:
    """``vectors`` with ``shards``, the numbers of the ``overlap`` nearest centres of their label and size.

    Labels of up to ``shard_rows`` vectors are one shard.  Labels with up to
    ``least_centres`` centres are to be compared in full: ``WHOLE`` is their
    only shard.

    Centres are vectors picked by a hash of their ids, one for every
    ``shard_rows``, but not more than about ``most_centres`` in all: that
    bounds what goes to the driver and back to the tasks.
    """
    groups = ["label", "size"]
    total = vectors.count()
    rows = max(shard_rows, total // most_centres)
    window = Window.partitionBy(groups)
    order = window.orderBy(F.xxhash64("id"), "id")
    counts = vectors.groupBy(groups).agg(F.count("*").alias("n")).filter(F.col("n") > rows)
    # The window orders about four times as many ids as there are centres, not whole labels.
    some = vectors.filter(F.pmod(F.xxhash64("id", F.lit(2)), F.lit(rows)) < 4)
    ranked = (some.select("id", *groups).join(counts, groups).withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= F.ceil(F.col("n") / rows)))
    picked = vectors.join(ranked.select("id", *groups), ["id", *groups], "left_semi").select("id", *groups, "vector").collect()
    centres: dict[tuple, list] = {}
    for r in sorted(picked, key=lambda r: r.id):
        centres.setdefault((r.label, r.size), []).append(r.vector)
    centres = {k: _unit(np.array(v, float)) for k, v in centres.items() if len(v) > least_centres}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            shards: list = [[WHOLE if least_centres else 0]] * len(keys)
            for key in set(keys) & centres.keys():
                mine = np.array([i for i, k in enumerate(keys) if k == key])
                near = _unit(_matrix(batch["vector"].take(pa.array(mine))).astype(float)) @ centres[key].T
                for i, best in zip(mine, np.sort(np.argsort(-near, axis=1, kind="stable")[:, :overlap], axis=1)):
                    shards[i] = best.tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shards, pa.list_(pa.int32()))], [*batch.schema.names, "shards"])

    return vectors.mapInArrow(assign, "id bigint, label string, size int, vector array<double>, copies bigint, shards array<int>")


def count_links(vectors: DataFrame, least: float, block_rows: int) -> DataFrame:
    """``(id, links, root)`` of ``assign_shards``' vectors, to be summed by id: links found, and the smallest id reached over links within the group.

    A shard of more than ``block_rows`` vectors is cut into blocks that meet in
    pairs, each a group of its own.
    """
    placed = vectors.select("*", F.explode("shards").alias("shard"))
    groups = ["label", "size", "shard"]
    blocks = placed.groupBy(groups).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("blocks"))
    own = F.pmod(F.hash("id"), F.col("blocks"))
    members = (placed.join(blocks, groups).withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))
    groups += ["low", "high"]

    def build(group: pa.Table) -> pa.Table:
        ids = group["id"].to_numpy()
        near = prune_neighbours(_unit(_matrix(group["vector"])))
        node, place = np.nonzero(near >= 0)
        other = near[node, place]
        # Edges lead both ways.
        return pa.table({"id": np.concatenate([ids[node], ids[other]]), "near": np.concatenate([ids[other], ids[node]])})

    edges = members.filter(F.col("shard") != WHOLE).select("id", "vector", *groups).groupBy(groups).applyInArrow(build, "id bigint, near bigint")
    lists = edges.groupBy("id").agg(F.collect_set("near").alias("near"))

    def search(group: pa.Table) -> pa.Table:
        ids, copies, own = group["id"].to_numpy(), group["copies"].to_numpy(), group["own"].to_numpy()
        vectors = _unit(_matrix(group["vector"]))
        across = group["low"][0] != group["high"][0]
        if group["shard"][0].as_py() == WHOLE:
            linked = _link_all(vectors, least)
            root = _smallest_reachable(linked, ids)
            if across:
                linked &= own[:, None] != own
            return pa.table({"id": ids, "links": linked @ copies, "root": root})
        order = np.argsort(ids)
        lists = group["near"].combine_chunks().fill_null([])
        node, near = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()
        at = order[np.minimum(np.searchsorted(ids[order], near), len(ids) - 1)]
        here = ids[at] == near
        node, at = node[here], at[here]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(node, minlength=len(ids)))])
        links, linked = np.zeros(len(ids), np.int64), np.zeros((len(ids), len(ids)), bool)
        shards, shard = group["shards"].to_pylist(), group["shard"][0].as_py()
        width = max(map(len, shards))
        shards = np.array([s + [-1] * (width - len(s)) for s in shards])
        earlier = (shards >= 0) & (shards < shard)
        for a, b in search_range(vectors, bounds, at, np.arange(len(ids)), least - _CLOSE):
            if across:
                a, b = a[own[a] != own[b]], b[own[a] != own[b]]
            shared = ((shards[a][:, :, None] == shards[b][:, None, :]) & earlier[a][:, :, None]).any(axis=(1, 2))
            a, b = a[~shared], b[~shared]
            exact = np.einsum("nd,nd->n", vectors[a], vectors[b]) >= least
            a, b = a[exact], b[exact]
            links += np.bincount(a, copies[b], len(ids)).astype(np.int64)
            linked[a, b] = True
        return pa.table({"id": ids, "links": links, "root": _smallest_reachable(linked, ids)})

    searched = members.select("id", "vector", "copies", "shards", "own", *groups).join(lists, "id", "left")
    return searched.groupBy(groups).applyInArrow(search, "id bigint, links bigint, root bigint")


def labels_short_of(recall: float, vectors: DataFrame, links: DataFrame, least: float, most_queries: int = 4000) -> set[tuple]:
    """The ``(label, size)`` whose vectors have too few of their links in ``links(id, links)``.

    About ``most_queries`` vectors, as many of each label, are compared with
    every row.  What counts is the mean, over vectors that have links, of the
    part found: a large group weighs no more than its vectors.  It must
    reach ``recall`` in every label and, over all labels, for every group size
    (by powers of two); if a group size fails, all labels are short.
    """
    groups = ["label", "size"]
    counts = vectors.groupBy(groups).agg(F.count("*").alias("n"))
    chance = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2 ** 30)) / 2 ** 30
    sample = vectors.join(counts, groups).filter(chance * F.col("n") < most_queries / max(counts.count(), 1))
    queries = sample.join(links, "id").select("id", *groups, "vector", "links").collect()
    by_group: dict[tuple, list] = {}
    for q in queries:
        by_group.setdefault((q.label, q.size), []).append(q)
    against = {k: (np.array([q.id for q in mine]), _unit(np.array([q.vector for q in mine], float))) for k, mine in by_group.items()}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        there = {k: np.zeros(len(ids), np.int64) for k, (ids, _) in against.items()}
        for batch in batches:
            keys = list(zip(batch["label"].to_pylist(), batch["size"].to_pylist()))
            for key in set(keys) & against.keys():
                mine = pa.array([i for i, k in enumerate(keys) if k == key])
                ids, sampled = against[key]
                linked = _unit(_matrix(batch["vector"].take(mine)).astype(float)) @ sampled.T >= least
                linked &= batch["id"].take(mine).to_numpy()[:, None] != ids
                there[key] += batch["copies"].take(mine).to_numpy() @ linked
        for key, n in there.items():
            yield pa.RecordBatch.from_arrays([pa.array(against[key][0][n > 0]), pa.array(n[n > 0])], ["id", "n"])

    there = {r.id: r.n for r in vectors.mapInArrow(compare, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()}
    parts: dict = {}
    for q in queries:
        if q.id in there:
            for stratum in ((q.label, q.size), there[q.id].bit_length()):
                parts.setdefault(stratum, []).append(min(q.links / there[q.id], 1.0))
    short = {stratum for stratum, found in parts.items() if np.mean(found) < recall}
    return short if all(isinstance(x, tuple) for x in short) else {(r.label, r.size) for r in counts.collect()}


def near_duplicate_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                           least: float = 0.93, recall: float = 0.99, overlap: int = 3, shard_rows: int = 250,
                           block_rows: int = 2000, most_centres: int = 4000) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors of equal label and length are linked if their cosine, in double
    precision, is at least ``least``.  ``n_links`` counts the linked others,
    ``component_id`` is the smallest id reachable over links, its own
    included, and ``kept`` marks the row that carries it.

    Vectors that are null, empty, zero, or hold null or non-finite numbers, and those
    without label, are linked with nothing.  Equal vectors are compared
    once.  A row without an id is kept and has no component.  Other columns are
    ignored.
    """
    rows = rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("string").alias("label"),
                       F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = cut_lineage(distinct_vectors(rows))
    settled, rest, least_centres = [], vectors, 0
    while True:
        dealt = cut_lineage(assign_shards(rest, overlap, shard_rows, most_centres, least_centres))
        found = cut_lineage(count_links(dealt, least, block_rows))
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        split = dealt.filter(~F.array_contains("shards", WHOLE))
        short = labels_short_of(recall, split, links, least)
        if not short:
            break
        again = rows.sparkSession.createDataFrame(sorted(short), "label string, size int")
        rest = rest.join(F.broadcast(again), ["label", "size"], "left_semi").select(vectors.columns)
        settled.append(found.join(rest, "id", "left_anti"))
        overlap *= 2
        # In so many shards, a vector meets as many others as its whole label has.
        least_centres = overlap ** 2
    for more in settled:
        found = found.union(more)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = component_labels(found.select("id", "root"), "id", "root").withColumnRenamed("id", "first")
    named = (vectors.select(F.col("id").alias("first"), "label", "vector", "copies")
             .join(links.withColumnRenamed("id", "first"), "first").join(groups, "first", "left")
             .select("label", "vector", (F.col("links") + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return rows.join(named, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``embeddings`` of a label."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))

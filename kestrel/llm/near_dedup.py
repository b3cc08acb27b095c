"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of at least 75%.  The work runs in these steps:

1. every text becomes a signature, from which 48 band keys of 5 positions are
   taken; two sets at the threshold share no band once in 500,000 cases;
2. documents with equal sets are collapsed to the one with the smallest id;
3. documents that share a band, directly or through others, form a family;
4. inside each family the full shingle sets are intersected, so links are
   exact; a family too large for one task is cut into blocks that meet in pairs;
5. the links' connected components are the groups of near-duplicates.

No pairs of documents are ever written out: band buckets become one edge per
member and verified blocks one edge per linked document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.superminhash import band_keys, shingle_sets, signatures
from kestrel.llm.word_hashing import chunks, mix
from kestrel.operators.graph import component_labels
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

_SIGNED = "id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>"


def sign_texts(docs: DataFrame, width: int = 5, bands: int = 48, rows: int = 5) -> DataFrame:
    """Shingle count, set digest and band keys of every row of ``docs(id, text)``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(batch.column(1)):
                sets, bounds = shingle_sets(batch.column(1).slice(first, last - first), width)
                keys = band_keys(signatures(sets, bounds), bands, rows)
                digests = []
                for salt in (7, 8):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets, salt), dtype=np.uint64)])
                    digests.append(pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)))
                ends = pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(np.diff(bounds)), *digests,
                     pa.ListArray.from_arrays(ends, pa.array(keys.reshape(-1).view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.mapInArrow(sign, _SIGNED)


def _families(sets: DataFrame) -> DataFrame:
    """``(id, component)`` of the sets that share a band with another one, directly or through others."""
    banded = sets.select("id", F.explode("bands").alias("band"))
    leaders = cut_lineage(banded.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last"))
                          .filter("leader < last").select("band", "leader"))
    return component_labels(banded.join(leaders, "band").filter("id > leader").select("id", "leader").distinct(),
                            "id", "leader")


def _overlaps(sets: np.ndarray, bounds: np.ndarray, wide: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, from products of 0/1 matrices over the shared shingles."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(sets, kind="stable")
    value = sets[order]
    first = np.ones(len(value), bool)
    first[1:] = value[1:] != value[:-1]
    group = np.cumsum(first) - 1
    shared = np.bincount(group)[group] > 1
    column = np.cumsum(first[shared]) - 1
    row = owner[order][shared]
    total = np.zeros((n, n))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, wide):
        a, b = np.searchsorted(column, [start, start + wide])
        cells = np.zeros((n, int(column[b - 1]) - start + 1), np.float32)
        cells[row[a:b], column[a:b] - start] = 1
        total += cells @ cells.T
    return total


def link_sets(ids: np.ndarray, side: np.ndarray, texts: pa.Array, width: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(id, root)`` of every text linked to one with a smaller id; only texts of different sides are compared.

    ``side`` holds 0 and 1; if all texts are on one side, they are all compared.
    """
    sets, bounds = shingle_sets(texts, width)
    size = np.diff(bounds)
    both = _overlaps(sets, bounds)
    linked = (100 + percent) * both >= percent * (size[:, None] + size[None, :])
    linked &= (size[:, None] > 0) & (size[None, :] > 0)
    if side.any() and not side.all():
        linked &= side[:, None] != side[None, :]
    np.fill_diagonal(linked, True)
    order = np.argsort(ids, kind="stable")
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.arange(len(ids))
    while True:
        least = np.where(linked, rank[None, :], len(ids)).min(axis=1, initial=len(ids))
        least = np.minimum(least, rank)
        if (least == rank).all():
            break
        rank = least
    root = ids[order][rank]
    moved = root != ids
    return ids[moved], root[moved]


def _links(members: DataFrame, docs: DataFrame, width: int, percent: int,
           block_docs: int, block_shingles: int) -> DataFrame:
    """Edges ``(id, root)`` that connect the members of each family as their exact links do."""
    sizes = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / block_docs, F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
    own = F.pmod(F.hash("id"), F.col("blocks"))
    placed = (members.join(sizes, "family")
              .select("id", "family", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
              .select("id", "family", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                      (F.col("own") > F.col("other")).cast("int").alias("side")))
    # A block's own members meet in (own, own), where all are on side 0.
    grouped = placed.join(docs, "id").groupBy("family", "low", "high")

    def link(group: pa.Table) -> pa.Table:
        ids, root = link_sets(group["id"].to_numpy(), group["side"].to_numpy(),
                              group["text"].combine_chunks(), width, percent)
        return pa.table({"id": ids, "root": root})

    return grouped.applyInArrow(link, "id bigint, root bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5,
                    percent: int = 75, block_docs: int = 1000, block_shingles: int = 2_000_000) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Words are runs of characters other than spaces and the control characters
    tab to carriage return, with A-Z lower-cased; a text of fewer than
    ``width`` words has its whole word sequence as its only shingle.
    ``component_id`` is the smallest id reachable over links, the document's
    own included, and ``kept`` marks the document that carries it.

    Null and empty texts have no shingles and are linked with nothing.  Rows
    that repeat an id count as one document.  A row without an id is kept and
    has no component.  Other columns of ``docs`` are ignored.  Equal texts are
    compared once, however often they occur.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = cut_lineage(sign_texts(docs, width))
    usable = signed.filter("n_shingles > 0 AND id IS NOT NULL")
    first = cut_lineage(usable.groupBy("set_a", "set_b").agg(F.min("id").alias("first")))
    sets = usable.join(first, ["set_a", "set_b"]).filter("id = first").dropDuplicates(["id", "set_a", "set_b"])
    sets = cut_lineage(sets.select("id", "n_shingles", "bands"))
    members = _families(sets).withColumnRenamed("component", "family").join(sets.select("id", "n_shingles"), "id")
    edges = _links(members, docs, width, percent, block_docs, block_shingles)
    # An id with several texts ties their sets together, like a link.
    same_id = usable.join(first, ["set_a", "set_b"]).filter("id <> first").select("id", F.col("first").alias("root"))
    repeated = usable.groupBy("id").count().filter("count > 1").select("id")
    groups = component_labels(edges.union(same_id.join(repeated, "id", "left_semi")), "id", "root")
    named = cut_lineage(first.join(groups.withColumnRenamed("id", "first"), "first", "left")
                        .select("set_a", "set_b", F.coalesce("component", "first").alias("component")))
    found = signed.join(named, ["set_a", "set_b"], "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce(component, F.col("id")))
    return found.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicates among all ``documents``, so that training sees each text once."""
    return near_duplicates(read_table(spark, folder, "documents"))

"""Property-graph operators on a pair of DataFrames.

A graph is ``vertices(id, ...attributes)`` and ``edges(src, dst, ...attributes)``.
Parallel edges and self-loops are kept.  Every operator is a join or an
aggregation keyed by vertex id, so work is spread by id; per-destination
aggregates combine on the map side first, which keeps very popular
vertices (a few ids can receive a large share of all edges) from landing in
one task, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import cut_lineage


@dataclass
class Graph:
    vertices: DataFrame
    edges: DataFrame


def endpoints(edges: DataFrame) -> DataFrame:
    """Distinct ids that occur as ``src`` or ``dst``."""
    return (edges.select(F.col("src").alias("id"))
                 .union(edges.select(F.col("dst").alias("id")))
                 .distinct())


def build_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """A graph whose vertex table also holds edge endpoints missing from ``vertices``.

    Missing endpoints get NULL attributes.  ``vertices`` ids must be unique.
    """
    missing = endpoints(edges).join(vertices.select("id"), "id", "left_anti")
    fill = [F.lit(None).cast(f.dataType).alias(f.name) for f in vertices.schema.fields if f.name != "id"]
    return Graph(vertices.unionByName(missing.select("id", *fill)), edges)


def filter_vertices(g: Graph, pred: Column) -> DataFrame:
    """Vertices matching ``pred``."""
    return g.vertices.filter(pred)


def triplets(g: Graph, attrs: list[str] | None = None) -> DataFrame:
    """Every edge with both endpoints' attributes (``src_<a>``, ``dst_<a>``).

    Left joins on the vertex table, so an endpoint without a vertex row
    keeps its edge and gets NULL attributes.
    """
    attrs = attrs if attrs is not None else [c for c in g.vertices.columns if c != "id"]
    src = g.vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = g.vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return g.edges.join(src, "src", "left").join(dst, "dst", "left")


def filter_triplets(g: Graph, pred: Column) -> DataFrame:
    """Triplets matching ``pred``; edge-only predicates are applied before the joins."""
    return triplets(Graph(g.vertices, g.edges.filter(pred)))


def degrees(edges: DataFrame, direction: str = "in") -> DataFrame:
    """In- or out-degree per vertex with at least one such edge."""
    key, name = ("dst", "in_degree") if direction == "in" else ("src", "out_degree")
    return edges.groupBy(F.col(key).alias("id")).agg(F.count(F.lit(1)).alias(name))


def map_vertices(g: Graph, **exprs: Column) -> Graph:
    """Rewrite vertex attributes, keeping the structure."""
    return Graph(g.vertices.withColumns(exprs), g.edges)


def join_vertices(vertices: DataFrame, other: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Left-join per-vertex values onto every vertex; missing values take ``defaults``."""
    joined = vertices.join(other, "id", "left")
    return joined.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def with_degrees(g: Graph) -> DataFrame:
    """Every vertex with its in- and out-degree, 0 when none."""
    v = join_vertices(g.vertices, degrees(g.edges, "in"), {"in_degree": 0})
    return join_vertices(v, degrees(g.edges, "out"), {"out_degree": 0})


def balanced_vertices(g: Graph) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (isolated ones included)."""
    return with_degrees(g).filter(F.col("in_degree") == F.col("out_degree"))


def aggregate_messages(g: Graph, send: Callable[[DataFrame], Column], agg: Column,
                       attrs: list[str] | None = None) -> DataFrame:
    """One message per triplet, merged per destination with ``agg``.

    ``send`` maps the triplet frame to the message column (NULL sends
    nothing).  Vertices that receive no message are absent.
    """
    t = triplets(g, attrs)
    msgs = t.select("dst", send(t).alias("msg")).filter(F.col("msg").isNotNull())
    return msgs.groupBy(F.col("dst").alias("id")).agg(agg)


_TWO_64 = 2 ** 64
_MAX_LONG = 2 ** 63 - 1


def _oldest_key(age: Column, src: Column) -> Column:
    """One sortable DECIMAL(38,0) for (age, smaller id first): age * 2^64 + (2^63 - 1 - src).

    A fixed-width key lets the per-destination maximum run as a hash
    aggregate with map-side combining (a struct maximum would need sorting).
    """
    return (age.cast("decimal(38,0)") * F.lit(str(_TWO_64)).cast("decimal(38,0)")
            + (F.lit(str(_MAX_LONG)).cast("decimal(38,0)") - src.cast("decimal(38,0)")))


def _follower_stats(g: Graph, name: str = "name", age: str = "age") -> DataFrame:
    """Per destination: in-degree, oldest follower (ties to the smaller id) and mean follower age.

    One hash aggregate over the edges; the oldest follower's name is looked
    up afterwards, one row per destination.
    """
    ages = g.vertices.select(F.col("id").alias("src"), F.col(age).alias("_a"))
    incoming = g.edges.select("src", "dst").join(ages, "src", "left")
    key = F.when(F.col("_a").isNotNull(), _oldest_key(F.col("_a"), F.col("src")))
    stats = incoming.groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("in_degree"),
        F.max(key).alias("_k"),
        F.avg(F.col("_a").cast("double")).alias("avg_age"))
    two64 = F.lit(str(_TWO_64)).cast("decimal(38,0)")
    oldest_age = F.floor(F.col("_k") / two64)
    oldest_src = F.lit(str(_MAX_LONG)).cast("decimal(38,0)") - (F.col("_k") - oldest_age * two64)
    decoded = stats.select("id", "in_degree", "avg_age",
                           oldest_age.cast("int").alias("follower_age"),
                           oldest_src.cast("bigint").alias("_fsrc"))
    names = g.vertices.select(F.col("id").alias("_fsrc"), F.col(name).alias("follower"))
    return decoded.join(names, "_fsrc", "left").drop("_fsrc")


def oldest_follower(g: Graph) -> DataFrame:
    """Every vertex with the name and age of its oldest follower (NULL when none has an age)."""
    stats = _follower_stats(g).select("id", "follower", "follower_age")
    return g.vertices.select("id", "name").join(stats, "id", "left")


def average_follower_age(g: Graph) -> DataFrame:
    """Every vertex with the mean age over its incoming edges (NULL when no aged follower)."""
    stats = _follower_stats(g).select("id", "avg_age")
    return g.vertices.select("id", "name").join(stats, "id", "left")


def follower_summary(g: Graph) -> DataFrame:
    """Degrees, oldest follower and mean follower age of every vertex, from two aggregates."""
    stats = _follower_stats(g)
    out = degrees(g.edges, "out")
    v = g.vertices.select("id", "name").join(stats, "id", "left").join(out, "id", "left")
    return v.select(
        "id", "name",
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        "follower", "follower_age", "avg_age")


def likes_by_age_band(g: Graph, years: int = 10) -> DataFrame:
    """Likes given and received per age band (``age_from``); vertices without an age form a band of their own.

    Likes are summed per vertex first, so a popular vertex meets its age in one row.
    """
    ends = F.inline(F.array(F.struct(F.col("src").alias("id"), F.col("likes").alias("given"), F.lit(0).alias("received")),
                            F.struct(F.col("dst").alias("id"), F.lit(0).alias("given"), F.col("likes").alias("received"))))
    per = g.edges.select(ends).groupBy("id").agg(F.sum("given").alias("given"), F.sum("received").alias("received"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return (g.vertices.select("id", (F.floor(F.col("age") / years) * years).cast("int").alias("age_from")).join(per, "id", "left")
             .groupBy("age_from").agg(total("given").alias("likes_given"), total("received").alias("likes_received")))


def subgraph(g: Graph, vertex_pred: Column) -> Graph:
    """Induced subgraph: matching vertices and the edges with both ends among them."""
    kept = g.vertices.filter(vertex_pred)
    ids = kept.select("id")
    edges = (g.edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
                    .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return Graph(kept, edges.select(*g.edges.columns))


def component_labels(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(id, component)`` for every vertex with an edge to another one; component = its smallest id.

    Edge direction is ignored.  In each round every vertex takes the smallest
    label among its neighbours, hands it on to the vertex that its old label
    names, and then replaces its label by its label's own label, so the
    number of rounds grows with the logarithm of a component's width.  The
    loop ends when a round changes nothing.

    Labels are merged with map-side combined minimums.  Both sides of every
    join are read from checkpoints, which lets adaptive execution split the
    partition of a vertex that a large share of all edges touches, and leaves
    a lost executor one step to recompute.
    """
    a, b = F.col(src), F.col(dst)
    both = F.inline(F.array(F.struct(a.alias("id"), b.alias("to")), F.struct(b.alias("id"), a.alias("to"))))
    links = cut_lineage(edges.filter(a != b).select(both).distinct())
    labels = cut_lineage(links.groupBy("id").agg(F.least("id", F.min("to")).alias("component")))
    while True:
        near = links.join(labels, "id").groupBy(F.col("to").alias("id")).agg(F.min("component").alias("near"))
        seen = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("near"))
        handed = F.inline(F.array(F.struct("id", "near"), F.struct(F.col("component").alias("id"), "near")))
        lower = cut_lineage(seen.select(handed).groupBy("id").agg(F.min("near").alias("component")))
        ends = lower.select(F.col("id").alias("component"), F.col("component").alias("end"))
        jumped = lower.join(ends, "component").select("id", F.col("end").alias("component"))
        now = cut_lineage(jumped)
        changed = now.join(labels.withColumnRenamed("component", "old"), "id").filter("component != old")
        labels = now
        if changed.isEmpty():
            return labels


def connected_components(g: Graph) -> DataFrame:
    """``(id, component)`` for every vertex: the smallest vertex id of its component, itself when alone."""
    return (g.vertices.select("id").join(component_labels(g.edges), "id", "left")
             .select("id", F.coalesce("component", "id").alias("component")))

"""Who matters in a follower graph, and whom to follow next.

Both work on ``operators.graph.Graph``: edges lead from a follower to the person followed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.graph import Graph, degrees
from kestrel.session import cut_lineage


def influence(g: Graph, damping: float = 0.85, error: float = 0.01, steps: int = 12) -> DataFrame:
    """``(id, influence)`` of every vertex: its PageRank, each within the share ``error`` of the exact value.

    Parallel edges count each, and so do self-loops.  Vertices without outgoing edges spread their influence evenly,
    so influence adds up to 1.  Every endpoint must be a vertex (see ``build_graph``).

    The scores solve ``score = 1 + damping * (what followers hand on)``; divided by their total they are the
    influences, since spreading evenly only adds the same to all.  When a round changes no score by more than
    ``e``, every score is within the share ``e`` of its solution, so the largest change tells when to stop.
    What is wrong after ``steps`` rounds is, for groups that follow only each other in rings of up to that many, ``damping ** steps``
    times what was wrong before; assuming so for all takes that part out, and the rounds go on from there.
    A vertex that nobody follows has score 1 and needs no row.
    """
    out = degrees(g.edges, "out").withColumnRenamed("id", "src")
    links = g.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n")).join(out, "src")
    links = cut_lineage(links.select("src", "dst", (F.lit(damping) * F.col("n") / F.col("out_degree")).alias("share")))
    count = g.vertices.count()

    def hand_on(scores: DataFrame) -> DataFrame:
        given = links.join(scores.withColumnRenamed("id", "src"), "src", "left")
        return given.groupBy(F.col("dst").alias("id")).agg((1 + F.sum(F.col("share") * F.coalesce("score", F.lit(1.0)))).alias("score"))

    scores = links.groupBy(F.col("dst").alias("id")).agg((1 + F.sum("share")).alias("score"))
    left = damping ** steps
    while True:
        scores = start = cut_lineage(scores)
        for n in range(1, steps):
            scores = hand_on(scores)
            if n % 4 == 0:
                scores = cut_lineage(scores)
        scores = cut_lineage(scores)
        both = cut_lineage(hand_on(scores).join(scores.withColumnRenamed("score", "before"), "id")
                           .join(start.withColumnRenamed("score", "start"), "id"))
        seen = both.agg(F.max(F.abs(F.col("score") - F.col("before"))).alias("most"), F.sum(F.col("score") - 1).alias("above")).first()
        # Two scores, a vertex's own and the total, take part in each influence.
        if seen.most is None or seen.most <= error / 3:
            break
        scores = both.select("id", ((F.col("score") - left * F.col("start")) / (1 - left)).alias("score"))
    total = count + (seen.above or 0.0)
    return (g.vertices.select("id").join(both.select("id", "score"), "id", "left")
            .select("id", (F.coalesce("score", F.lit(1.0)) / F.lit(float(total))).alias("influence")))


def follow_suggestions(g: Graph, k: int = 10, most_paths: int = 10_000_000) -> DataFrame:
    """``(id, suggestion, common, place)``: for every vertex the ``k`` others that most of those it follows follow.

    ``common`` counts the people in between, who need not be vertices; ties go to the smaller id.
    Nobody is suggested to themselves or to someone who follows them already; repeated edges count once.

    A person with many followers stands between very many pairs.  Their followers are dealt into parts of about
    ``most_paths`` pairs, each with its own copy of whom that person follows, so no task gets them all.
    """
    follows = cut_lineage(g.edges.filter("src != dst").select("src", "dst").distinct())
    ids = g.vertices.select("id")
    first = follows.select(F.col("src").alias("id"), F.col("dst").alias("via")).join(ids, "id", "left_semi")
    second = follows.join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi").select(F.col("src").alias("via"), F.col("dst").alias("suggestion"))
    pairs = first.groupBy("via").count().join(second.groupBy("via").agg(F.count(F.lit(1)).alias("n")), "via")
    parts = pairs.select("via", F.floor(1 + F.col("count") * F.col("n") / most_paths).cast("int").alias("parts"))
    dealt = first.join(parts, "via").select("id", "via", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int").alias("part"))
    copied = second.join(parts, "via").select("via", "suggestion", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    common = (dealt.join(copied, ["via", "part"]).filter("id != suggestion")
              .groupBy("id", "suggestion").agg(F.count(F.lit(1)).alias("common")))
    known = follows.select(F.col("src").alias("id"), F.col("dst").alias("suggestion"))
    best = Window.partitionBy("id").orderBy(F.col("common").desc(), "suggestion")
    return (common.join(known, ["id", "suggestion"], "left_anti")
            .withColumn("place", F.row_number().over(best)).filter(F.col("place") <= k))

"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words.  A document of a source whose
target is 1.3 times its size is due 1.3 copies: one for certain, and another
with probability 0.3.  The uncertain copies are drawn by order sampling: each
document gets the rank ``odds(random) / odds(probability)``, and the lowest
ranks are taken until the source's remaining words are filled, which fixes
the sample's size where independent draws would let it vary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import running_totals
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table


def count_words(text: Column) -> Column:
    """Number of runs of characters other than spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes(source, size)``.

    The sources, ascending by code point with null last, take the ``weights``
    in turn and share ``share`` times the sum of all sizes.  No target exceeds
    ``most`` times its source's size: sources fill up in the order of size per
    weight, and what a full one leaves goes to the others by weight.  The
    windows here run over one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))) + 1)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onwards = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy()
    budget = F.sum("source_size").over(whole) * F.lit(float(share))
    room = budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    full = room * F.col("weight") >= F.col("limit") * F.sum("weight").over(onwards)
    level = ((budget - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(whole), F.lit(0.0)))
             / F.sum(F.when(~F.col("full"), F.col("weight"))).over(whole))
    return (totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("full", full)
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * level).alias("target")))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2, seed: int = 0,
                passes: int = 2) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    ``size`` counts words, ``taken`` those that the mix takes, repeats counted:
    ``copies`` times the size, at most ``most`` times.  Words taken from a
    source differ from its target by at most half of its longest document,
    mostly by a few words: after the first draw, ``passes - 1`` more go on
    with the documents that still fit, and a best-fitting one closes the rest.  The draw depends only on ``seed``, the ids and the sizes, so
    reruns agree under any partitioning.

    A null source is a source of its own.  Null, empty and blank texts have
    size 0 and are never taken.  Rows that repeat an id are drawn apart but
    share their random number.  Other columns of ``docs`` are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"))
    sized = cut_lineage(docs)
    targets = cut_lineage(source_targets(sized, weights, share, most))
    due = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    same = sized["source"].eqNullSafe(targets["source"])
    all_due = (sized.join(targets, same).select(sized["*"], "source_size", "target", due.alias("due"))
               .withColumn("certain", F.floor("due")).withColumn("chance", F.col("due") - F.col("certain")))
    # 53 random bits, strictly between 0 and 1.
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / F.lit(2.0 ** 53)
    rank = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    columns = ["id", "source", "size", "source_size", "target", "certain"]
    rest = (all_due.filter("chance > 0 AND size > 0")
            .select(*columns, rank.alias("rank"), (F.col("target") - F.col("certain") * F.col("source_size")).alias("left")))
    drawn = []
    for _ in range(passes):
        ranked = running_totals(rest.filter("size <= left"), [F.col("rank"), F.col("id"), F.col("size")], ["size"],
                                partition_by=["source"])
        ranked = cut_lineage(ranked)
        drawn.append(ranked.filter("cum_size <= left").select(columns))
        filled = (ranked.filter("cum_size <= left").groupBy(F.col("source").alias("filled_source"))
                  .agg(F.max("cum_size").alias("filled")))
        open_docs = ranked.filter("cum_size > left").drop("cum_size").union(rest.filter("size > left"))
        rest = cut_lineage(open_docs.join(filled, F.col("source").eqNullSafe(F.col("filled_source")), "left")
                           .withColumn("left", F.col("left") - F.coalesce("filled", F.lit(0)))
                           .drop("filled_source", "filled"))
    # One more document closes what is left, if that brings the source nearer to its target.
    rest = cut_lineage(rest.withColumn("row", F.monotonically_increasing_id()))
    nearness = F.struct(F.abs(F.col("size") - F.col("left")), "rank", "id", "row")
    closing = rest.filter("size < 2 * left").groupBy("source").agg(F.min(nearness).alias("best")).select("best.row")
    drawn.append(rest.join(closing, "row", "left_semi").select(columns))
    extra = reduce(DataFrame.union, drawn).withColumn("extra", F.lit(1))
    others = (rest.join(closing, "row", "left_anti").select(columns)
              .union(all_due.filter("NOT (chance > 0 AND size > 0)").select(columns)).withColumn("extra", F.lit(0)))
    copies = F.when(F.col("size") > 0, F.col("certain") + F.col("extra")).otherwise(0).cast("int")
    return extra.union(others).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("size") * copies).cast("bigint").alias("taken"), copies.alias("copies"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each of ``documents`` goes into a mix whose sources have weights 5, 2 and 1 in turn."""
    return mix_sources(read_table(spark, folder, "documents"))

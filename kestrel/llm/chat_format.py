"""Dialogues rendered from every participant's perspective.

For each participant a dialogue becomes one training text in which that
speaker is the assistant and everybody else a named user.  Only what the
speaker says is to be learned; its character spans come with the text.  System
turns are instructions, not a participant: they stay as they are everywhere.

A turn is rendered as::

    <|im_start|>user name=ann
    Hello<|im_end|>

"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

SYSTEM = "system"


def _plain(text: Column) -> Column:
    """Text that cannot be taken for a marker: ``<|`` becomes ``<||``, which can be undone."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", speaker_col: str = "role",
                        text_col: str = "text", part_turns: int = 256) -> DataFrame:
    """One row per conversation, participant and part: its ``text``, ``n_turns``, and ``learn`` (spans to learn).

    ``learn`` lists ``start`` and ``end`` in characters, from the speaker's
    first word to the end marker after it.  Turns follow ``turn_col``, equal
    ones the speaker and then the text.

    A part holds the turns numbered from ``part * part_turns`` on, so that one
    endless conversation is spread over many rows and tasks; every participant
    gets every part.  Turns without a number make a part of their own, which
    has none either.  A null speaker takes part under the name ``unknown``, a
    null text counts as empty, and turns without a conversation belong to one
    whose id is null.  Repeated turns are all rendered.  A conversation with
    system turns only has no participant and no row.
    """
    name = F.coalesce(F.col(speaker_col), F.lit("unknown"))
    content = _plain(F.coalesce(F.col(text_col), F.lit("")))
    said = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), name.alias("who"), content.alias("content"),
                        F.floor(F.col(turn_col) / part_turns).cast("bigint").alias("part"))
    parts = said.groupBy("conv", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "who", "content"))).alias("said"))
    people = said.filter(F.col("who") != SYSTEM).select(F.col("conv").alias("of"), F.col("who").alias("speaker")).distinct()
    views = parts.join(people, F.col("conv").eqNullSafe(F.col("of")))

    def head(turn: Column) -> Column:
        user = F.concat(F.lit("user name="), _plain(F.regexp_replace(turn["who"], r"\s+", "_")))
        role = F.when(turn["who"] == SYSTEM, SYSTEM).when(turn["who"] == F.col("speaker"), "assistant").otherwise(user)
        return F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))

    end = "<|im_end|>"
    shown = F.transform("said", lambda t: F.struct(head(t).alias("head"), F.concat(t["content"], F.lit(end)).alias("body"),
                                                   (t["who"] == F.col("speaker")).alias("own")))
    views = views.withColumn("shown", shown)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        stop = begin + F.length(turn["body"])
        span = F.array(F.struct(begin.alias("start"), stop.alias("end")))
        return F.struct((stop + 1).alias("at"), F.when(turn["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    text = F.concat(F.array_join(F.transform("shown", lambda t: F.concat(t["head"], t["body"])), "\n"), F.lit("\n"))
    return views.select(F.col("conv").alias(conv_col), "speaker", "part", F.size("said").alias("n_turns"), text.alias("text"),
                        F.aggregate("shown", start, add, lambda s: s["spans"]).alias("learn"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """All ``conversations``, once from each participant's perspective."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))

"""Conversations that begin alike, as a tree of shared openings.

A node stands for the first turns that some conversations have in common; a
cache of model states that keeps one copy of every node saves the words of
all others.  How much lies below each node is found without walking the tree:

1. every turn gets a key of all turns up to it, by running sums over range
   partitions, so one endless conversation is spread over many tasks;
2. one sort puts every node before its children, and each row's successor
   then gives the steps of an Euler tour, which enters and leaves each node once;
3. the tour is a linked list: pointers are doubled until they reach one of
   some chosen steps, the chosen steps are ranked among themselves, and every
   step learns its place;
4. a node's subtree is what running sums along the tour add between entering
   and leaving it.

No step gathers the conversations or children of a node in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import dense_row_ids, running_totals
from kestrel.session import cut_lineage

#: One tour step in this many is ranked in the second phase.
CHOSEN = 64
#: Conversation ids that are joined to one text before hashing.
PIECE = 10_000
_KEY = ["depth", "a", "b"]


def opening_keys(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, a, b, before_a, before_b, words)`` of ``turns(conv_id, turn, role, text)``.

    ``a`` and ``b`` together are equal where all turns up to this one are: each is the sum of a 64-bit hash of every turn and its place.
    """
    hashed = turns.select(
        "conv_id", "turn", F.lit(1).alias("one"), F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"),
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    placed = running_totals(hashed, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], ["one"], partition_by=["conv_id"])
    terms = placed.select("conv_id", F.col("cum_one").alias("depth"), "words",
                          *[F.xxhash64("cum_one", c).cast("decimal(20,0)").alias(c) for c in "ab"])
    summed = running_totals(terms, [F.col("depth")], ["a", "b"], partition_by=["conv_id"])
    return summed.select("conv_id", "depth", "words", *[F.col(f"cum_{c}").alias(c) for c in "ab"],
                         *[(F.col(f"cum_{c}") - F.col(c)).cast("decimal(30,0)").alias(f"before_{c}") for c in "ab"])


def tour_steps(nodes: DataFrame) -> DataFrame:
    """``(step, to, leaf, parent, parent_conv_id)`` of an Euler tour of ``nodes(id, conv_id, depth, a, b, before_a, before_b)``.

    Step ``2 * id`` enters a node and ``2 * id + 1`` leaves it; the last step leads nowhere.  ``leaf`` counts
    1 where a node without children is entered; the parent is named where a node is left.  Children follow each other by ``conv_id``.
    """
    # Each node twice: at the head of its children, and among the children of its parent.
    node = F.struct("id", "conv_id").alias("node")
    heads = nodes.select(*_KEY, F.lit(False).alias("child"), node)
    children = nodes.filter("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("before_a").alias("a"), F.col("before_b").alias("b"), F.lit(True).alias("child"), node)
    order = [*_KEY, "child", "node.conv_id"]
    rows = heads.unionByName(children).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(rows.select("child", "node", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    # One row per partition: the first row of the next one, and the last head before it.
    parts, head = Window.orderBy("part"), F.when(~F.col("child"), F.col("node"))
    ends = rows.groupBy("part").agg(F.min_by(F.struct("child", "node.id"), "at").alias("first"),
                                    F.max_by("node", F.when(~F.col("child"), F.col("at"))).alias("head"))
    ends = ends.select("part", F.lead("first").over(parts).alias("after"),
                       F.last("head", ignorenulls=True).over(parts.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    here = Window.partitionBy("part").orderBy("at")
    linked = rows.join(ends, "part").select(
        "child", "node.id", F.coalesce(F.lead(F.struct("child", "node.id")).over(here), "after").alias("next"),
        F.coalesce(F.last(head, ignorenulls=True).over(here), "before").alias("parent"))
    enter_next = F.when(F.col("next.child"), F.col("next.id") * 2)
    none = F.lit(None).cast("bigint")
    leave = linked.filter("child").select((F.col("id") * 2 + 1).alias("step"), F.coalesce(enter_next, F.col("parent.id") * 2 + 1).alias("to"),
                                          F.lit(0).alias("leaf"), F.col("parent.id").alias("parent"), F.col("parent.conv_id").alias("parent_conv_id"))
    enter = linked.filter("not child").select((F.col("id") * 2).alias("step"), F.coalesce(enter_next, F.col("id") * 2 + 1).alias("to"),
                                              enter_next.isNull().cast("int").alias("leaf"), none.alias("parent"), none.alias("parent_conv_id"))
    end = nodes.filter("depth = 0").select((F.col("id") * 2 + 1).alias("step"), none.alias("to"), F.lit(0).alias("leaf"),
                                           none.alias("parent"), none.alias("parent_conv_id"))
    return leave.unionByName(enter).unionByName(end)


def _follow(hops: DataFrame, halt: Callable[[Column], Column]) -> DataFrame:
    """Lengthen hops ``(step, to, n)`` until each ends at a step where ``halt`` holds, or at the list's end.

    Every round doubles the hops, so the rounds grow with the logarithm of the longest way.  A hop and the
    one that goes on from its end meet by grouping: no two unfinished hops end at the same step, so groups hold two rows at most.
    """
    going = F.col("to").isNotNull() & ~halt(F.col("to"))
    # A finished hop takes a key of its own that meets nothing.
    asks = F.struct(F.when(going, F.col("to")).otherwise(-1 - F.col("step")).alias("at"), "step", "n",
                    F.when(~going, F.col("to")).alias("to"), F.lit(0).cast("bigint").alias("more"))
    goes_on = F.struct(F.col("step").alias("at"), F.lit(None).cast("bigint").alias("step"), F.lit(None).cast("bigint").alias("n"),
                       "to", F.col("n").alias("more"))
    hops = cut_lineage(hops)
    while not hops.filter(going).isEmpty():
        met = hops.select(F.inline(F.array(asks, goes_on))).groupBy("at").agg(*[F.max(c).alias(c) for c in ("step", "n", "to", "more")])
        hops = cut_lineage(met.filter("step is not null").select("step", "to", (F.col("n") + F.col("more")).alias("n")))
    return hops


def list_places(links: DataFrame, chosen: int = CHOSEN) -> DataFrame:
    """``(step, left)``: how many steps of the linked list ``links(step, to)`` come after each one.  Steps are numbers from 0."""
    halt = lambda step: F.pmod(F.xxhash64(step), F.lit(chosen)) == 0
    near = _follow(links.select("step", "to", F.when(F.col("to").isNull(), 0).otherwise(1).cast("bigint").alias("n")), halt)
    far = _follow(near.filter(halt(F.col("step"))), lambda step: F.lit(False))
    rest = far.select(F.col("step").alias("to"), F.col("n").alias("more"))
    return near.join(rest, "to", "left").select("step", (F.col("n") + F.coalesce("more", F.lit(0))).alias("left"))


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per key over its successive pieces, joined by commas; one batch of pieces is held at a time."""
    number = pa.decimal128(30, 0)
    schema = pa.schema([("depth", pa.int64()), ("a", number), ("b", number), ("ends_sha256", pa.string())])
    key = digest = None
    for batch in batches:
        done = []
        for *found, text in zip(*[batch.column(c).to_pylist() for c in [*_KEY, "piece"]]):
            if found == key:
                digest.update(b",")
            else:
                if key:
                    done.append([*key, digest.hexdigest()])
                key, digest = found, hashlib.sha256()
            digest.update(text.encode())
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if key:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, [*key, digest.hexdigest()]))], schema)


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids, ascending and joined by commas, of the conversations ``ends(conv_id, depth, a, b)`` that end at each node.

    Ids are joined in pieces of bounded size in parallel; only the hashing of a node's pieces is one task's work.
    """
    placed = running_totals(ends.withColumn("one", F.lit(1)), [F.col("conv_id")], ["one"], partition_by=_KEY)
    pieces = placed.groupBy(*_KEY, F.floor((F.col("cum_one") - 1) / PIECE).alias("n")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("piece"))
    return (pieces.repartition(*_KEY).sortWithinPartitions(*_KEY, "n")
            .mapInArrow(_hash_pieces, "depth bigint, a decimal(30,0), b decimal(30,0), ends_sha256 string"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns(conv_id, turn, role, text)``, the empty one included.

    ``conv_id`` (the smallest of the ``n_convs`` conversations that begin so) and ``depth`` (its turns)
    name a node, ``parent_conv_id`` and ``depth - 1`` the node above.  ``n_leaves`` counts the nodes without
    children in a node's subtree, itself included; ``saved_tokens`` sums over it the words of each node's last
    turn, times its conversations but one.  ``ends_sha256`` is the SHA-256 of the comma-joined ids of conversations that end here.

    Turns follow each other by ``turn``, nulls first; equal numbers keep a fixed order of their
    own.  A null role or text counts as empty; repeated rows are turns of their own; turns without a conversation are left out.
    ``conversations(conv_id)`` may name conversations without turns.  Without any conversation there is no node.
    Other columns are ignored.
    """
    turns = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    openings = cut_lineage(opening_keys(turns))
    zero = lambda *names: [F.lit(0).cast("decimal(30,0)").alias(n) for n in names]
    named = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(
        conversations.filter("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    every = named.distinct().select("conv_id", F.lit(0).cast("bigint").alias("depth"), F.lit(0).cast("bigint").alias("words"),
                                    *zero("a", "b", "before_a", "before_b"))
    members = cut_lineage(openings.unionByName(every))
    last = members.groupBy("conv_id").agg(F.max_by(F.struct(*_KEY), "depth").alias("end")).select("conv_id", "end.*")
    grouped = members.groupBy(*_KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                         *[F.max(c).alias(c) for c in ("words", "before_a", "before_b")])
    nodes = cut_lineage(dense_row_ids(grouped, "id"))

    steps = cut_lineage(tour_steps(nodes))
    weights = nodes.select((F.col("id") * 2).alias("step"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    tour = steps.join(list_places(steps), "step").join(weights, "step", "left").fillna(0, ["saved"])
    summed = running_totals(tour.drop("to"), [F.col("left").desc()], ["saved", "leaf"])
    # A node's own share is already in the sum when it is entered, so it is added again.
    per_step = summed.select(F.floor(F.col("step") / 2).alias("id"), F.lit(0).alias("child"), "parent_conv_id", "saved", "leaf", "cum_saved", "cum_leaf")
    per_child = steps.filter("parent is not null").select(F.col("parent").alias("id"), F.lit(1).alias("child"))
    below = lambda c: (F.max(f"cum_{c}") - F.min(f"cum_{c}") + F.sum(c)).cast("bigint")
    subtrees = per_step.unionByName(per_child, allowMissingColumns=True).groupBy("id").agg(
        F.max("parent_conv_id").alias("parent_conv_id"), F.sum("child").alias("n_children"),
        below("leaf").alias("n_leaves"), below("saved").alias("saved_tokens"))
    return nodes.join(subtrees, "id").join(end_digests(last), _KEY, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))

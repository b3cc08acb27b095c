"""Repeated and nearly repeated lines, found by joining deletion neighbourhoods.

Two lines are near when one word inserted, dropped or replaced turns one into
the other.  Such lines agree once the differing word is deleted, so every line
emits a hashed key for each of its one-word deletions and lines that share a
key are compared.  Of near lines the earliest in the corpus stays.

Most lines are near no other.  They are ruled out first: near lines share
either their first or their last half, so only lines that share a half with a
different line emit deletions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.word_hashing import chunks, mix, word_hashes
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

_BASE = 0xC2B2AE3D27D4EB4F
_INVERSE = np.uint64(pow(_BASE, -1, 2 ** 64))
_LOWER = {c: c + 32 for c in range(65, 91)}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, _BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def _sums(words: np.ndarray, up: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * up[:len(words)], dtype=np.uint64)])


def list_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with words of ``docs(id, text)``: place, 128-bit digest, and keys of its halves.

    Lines of fewer than ``min_words`` words have no half keys.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(batch.column(1)):
                texts = batch.column(1).slice(first, last - first)
                words, rows, starts, _, data = word_hashes(texts)
                # Line numbers restart with every text.
                breaks = np.concatenate([[0], np.cumsum(data == 10)])
                sizes = texts.cast(pa.large_binary()).fill_null(b"")
                begin = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:sizes.offset + len(texts) + 1]
                line = breaks[starts] - breaks[begin - begin[0]][rows]
                new = np.ones(len(words), bool)
                new[1:] = (line[1:] != line[:-1]) | (rows[1:] != rows[:-1])
                a = np.flatnonzero(new)
                b = np.append(a[1:], len(words)).astype(np.int64)
                n = b - a
                up, down = _powers(len(words) + 1)
                sums, other = _sums(words, up), _sums(mix(words, 5), up)
                part = lambda total, x, y: mix((total[y] - total[x]) * down[x])
                keys = []
                for half in (n // 2, (n + 1) // 2):
                    salt = half.astype(np.uint64) * np.uint64(2)
                    keys += [mix(part(sums, a, a + half) + salt), mix(part(sums, b - half, b) + salt + np.uint64(1))]
                keys = np.stack(keys, axis=1)
                # Lines of an even number of words have two halves, others four.
                use = (n >= min_words)[:, None] & ((n % 2 == 1)[:, None] | (np.arange(4) < 2))
                ends = np.concatenate([[0], np.cumsum(use.sum(axis=1))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first).take(pa.array(rows[a])), pa.array(line[a].astype(np.int32)),
                     pa.array(mix(part(sums, a, b) + n.astype(np.uint64)).view(np.int64)),
                     pa.array(part(other, a, b).view(np.int64)),
                     pa.ListArray.from_arrays(ends, pa.array(keys[use].view(np.int64)))],
                    ["id", "line", "digest_a", "digest_b", "halves"])

    return docs.mapInArrow(scan, "id bigint, line int, digest_a bigint, digest_b bigint, halves array<bigint>")


def deletion_keys(lines: DataFrame) -> DataFrame:
    """The deletion neighbourhood of ``lines(id, line, text)``: one row per deleted word, and one for the whole line.

    ``rest`` is the key of what is left and ``gap`` the deleted word's place (-1 for none).
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in chunks(batch.column(2), 200_000):
                words, rows, *_ = word_hashes(batch.column(2).slice(first, last - first))
                n = np.bincount(rows, minlength=last - first)
                a = np.concatenate([[0], np.cumsum(n)])[:-1]
                up, down = _powers(len(words) + 1)
                sums = _sums(words, up)
                at = np.arange(len(words))
                begin, end = a[rows], (a + n)[rows]
                rest = (sums[at] - sums[begin] + (sums[end] - sums[at + 1]) * _INVERSE) * down[begin]
                whole = (sums[a + n] - sums[a]) * down[np.minimum(a, len(words))]
                owner = np.concatenate([rows, np.arange(last - first)])
                source = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [source.column(0).take(pa.array(owner)), source.column(1).take(pa.array(owner)),
                     pa.array(mix(np.concatenate([rest, whole])).view(np.int64)),
                     pa.array(np.concatenate([at - begin, np.full(last - first, -1)]).astype(np.int32))],
                    ["id", "line", "rest", "gap"])

    return lines.select("id", "line", "text").mapInArrow(scan, "id bigint, line int, rest bigint, gap int")


def within_one_word(a: str, b: str) -> bool:
    """Whether at most one word inserted, dropped or replaced turns line ``a`` into ``b`` (case of A-Z aside)."""
    a, b = (re.findall(r"[^\x20\x09-\x0D]+", x.translate(_LOWER)) for x in (a, b))
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _near_earlier(lines: DataFrame) -> DataFrame:
    """``(id, line)`` of those ``lines(id, line, text)`` that are near an earlier one."""
    place = F.struct("id", "line")
    keys = deletion_keys(lines)
    # Nearly all keys belong to one line: keep those that several lines share.
    several = (keys.withColumn("name", F.xxhash64("id", "line")).groupBy("rest")
               .agg(F.min("name").alias("low"), F.max("name").alias("high")).filter("low < high").select("rest"))
    shared = cut_lineage(keys.join(several, "rest"))
    # The same rest with the gap at the same place: the deleted word was replaced.
    # A rest that is itself a whole line: the deleted word was inserted or dropped.
    first = shared.groupBy("rest", "gap").agg(F.min(place).alias("same_gap"))
    whole = first.groupBy("rest").agg(F.min(F.when(F.col("gap") < 0, F.col("same_gap"))).alias("whole"),
                                      F.min(F.when(F.col("gap") >= 0, F.col("same_gap"))).alias("cut"))
    first, whole = cut_lineage(first), cut_lineage(whole)
    best = F.least("same_gap", F.when(F.col("gap") < 0, F.col("cut")).otherwise(F.col("whole")))
    pairs = (shared.join(first, ["rest", "gap"]).join(whole, "rest").withColumn("near", best)
             .filter(F.col("near") < place).groupBy("id", "line").agg(F.min("near").alias("near")))
    texts = lines.select(F.col("id").alias("near_id"), F.col("line").alias("near_line"), F.col("text").alias("near_text"))
    both = (pairs.select("id", "line", F.col("near.id").alias("near_id"), F.col("near.line").alias("near_line"))
            .join(texts, ["near_id", "near_line"]).join(lines, ["id", "line"]))

    @F.arrow_udf("boolean")
    def verify(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(map(within_one_word, a.to_pylist(), b.to_pylist()), pa.bool_())

    return both.filter(verify("text", "near_text")).select("id", "line")


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """``(id, lines)``: for every document that repeats lines, the numbers (from 0) of those that should go.

    Lines end at a line feed and count as equal if their words are, A-Z
    lower-cased.  A line goes if an equal one stands before it, in its own
    document or one with a smaller id, or, from ``min_words`` words on, if it is
    near a line whose first occurrence is earlier than its own.  Blank lines
    stay.  Rows that repeat an id count as one place: a line that goes from one
    goes from all.  Rows without an id are left alone.
    """
    docs = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    lines = cut_lineage(list_lines(docs, min_words))
    distinct = cut_lineage(lines.groupBy("digest_a", "digest_b")
                           .agg(F.min(F.struct("id", "line", "halves")).alias("first"))
                           .select("digest_a", "digest_b", "first.*"))
    halves = distinct.select("id", "line", F.explode(F.array_distinct("halves")).alias("half"), "digest_a")
    crowded = halves.groupBy("half").agg(F.min("digest_a").alias("low"), F.max("digest_a").alias("high")).filter("low < high")
    open_lines = halves.join(crowded, "half", "left_semi").groupBy("id").agg(F.collect_set("line").alias("lines"))
    split = F.split("text", "\n", -1)
    texts = docs.join(open_lines, "id").select("id", F.explode("lines").alias("line"), split.alias("all"))
    texts = cut_lineage(texts.select("id", "line", F.get("all", F.col("line")).alias("text")))
    near = cut_lineage(_near_earlier(texts)).withColumn("near", F.lit(True))
    firsts = cut_lineage(distinct.join(near, ["id", "line"], "left")
                         .select("digest_a", "digest_b", F.col("id").alias("first_id"), F.col("line").alias("first_line"), "near"))
    gone = (lines.join(firsts, ["digest_a", "digest_b"])
            .filter(F.col("near").isNotNull() | (F.col("id") != F.col("first_id")) | (F.col("line") != F.col("first_line"))))
    return gone.groupBy("id").agg(F.array_sort(F.collect_list("line")).alias("lines")).withColumnRenamed("id", id_col)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 8) -> DataFrame:
    """``docs`` with the lines of ``repeated_lines`` taken out of their texts, and how many in ``lines_removed``.

    All rows and columns stay.  A text whose lines all go becomes empty; null stays null.
    """
    gone = cut_lineage(repeated_lines(docs, id_col, text_col, min_words)
                       .select(F.col(id_col).alias("gone_id"), F.col("lines").alias("gone_lines")))
    left = F.filter(F.split(F.col(text_col), "\n", -1), lambda _, i: ~F.array_contains("gone_lines", i))
    text = F.when(F.col("gone_lines").isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    joined = docs.join(gone, F.col(id_col) == F.col("gone_id"), "left")
    others = [F.col(c) if c != text_col else text.alias(text_col) for c in docs.columns if c != "lines_removed"]
    return joined.select(*others, F.coalesce(F.size("gone_lines"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` without the lines that an earlier document, or they themselves, already hold."""
    return drop_repeated_lines(read_table(spark, folder, "documents"))

"""Passages of benchmark texts inside training documents, found and cut out.

A document is contaminated where it holds a window of successive words of a
benchmark item.  Each task indexes its documents a few megabytes at a time
and looks all windows up in the index, so the cost of a search does not grow
with the benchmark times the corpus, and no document leaves its task.

The benchmark is read a bounded part at a time and goes to every task; a
benchmark of several parts takes one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.phrase_index import PhraseIndex
from kestrel.llm.word_hashing import chunks
from kestrel.llm.words import SIGNS, split_words
from kestrel.session import cut_lineage
from kestrel.sources.tables import read_table

#: Characters of benchmark text that go to the tasks at once (an item longer than this goes alone).
PART = 16_000_000
_FOUND = "n_words bigint, spans array<struct<word bigint, words bigint, start bigint, chars bigint>>, items array<string>"


@dataclass
class Phrases:
    """The distinct windows of some benchmark items, as numbers of ``words``."""

    words: pa.Array
    windows: np.ndarray     # one row each, filled up with -1
    sizes: np.ndarray
    items: list[str]        # in order
    owners: np.ndarray      # (window, item) pairs, by window


def list_windows(items: list[tuple[str | None, str | None]], size: int) -> Phrases:
    """All windows of ``size`` words of ``(id, text)`` items; an item of fewer words is one window.

    Items without an id have windows, but are not listed as owners.
    """
    words = split_words(pa.array([text for _, text in items], pa.string()), SIGNS, lower=True)
    names = sorted({name for name, _ in items if name is not None})
    number = {name: i for i, name in enumerate(names)}
    per_item = np.where(words.sizes > 0, np.maximum(words.sizes - size + 1, 1), 0)
    item = np.repeat(np.arange(len(items)), per_item)
    start = words.firsts[item] + np.arange(len(item)) - np.repeat(np.cumsum(per_item) - per_item, per_item)
    length = np.minimum(words.sizes[item], size)
    padded = np.append(words.numbers.astype(np.int64), np.full(size, -1))
    rows = np.where(np.arange(size) < length[:, None], padded[start[:, None] + np.arange(size)], -1)
    windows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
    owner = np.array([-1 if name is None else number[name] for name, _ in items], np.int64)[item]
    owners = np.unique(np.stack([which.reshape(-1), owner], axis=1)[owner >= 0], axis=0)
    return Phrases(words.distinct, windows, (windows >= 0).sum(axis=1), names, owners)


def search(texts: pa.Array, phrases: Phrases, earlier: pa.Array | None = None) -> pa.Array:
    """What ``benchmark_spans`` returns, for texts that fit in memory several times."""
    words = split_words(texts, SIGNS, lower=True)
    n, row = len(words.numbers), np.repeat(np.arange(len(texts)), words.sizes)
    numbers = np.zeros(n + len(texts), np.int64)
    numbers[np.arange(n) + row] = words.numbers + 1
    known = pc.index_in(phrases.words, words.distinct).fill_null(-2).to_numpy().astype(np.int64) + 1
    windows = np.where(phrases.windows >= 0, known[phrases.windows] if len(known) else -1, -1)
    able = np.flatnonzero((windows >= 0).sum(axis=1) == phrases.sizes)
    if len(able):
        window, place = PhraseIndex(numbers).find(windows[able], phrases.sizes[able])
        window, text = able[window], np.searchsorted(words.firsts + np.arange(len(texts) + 1), place, side="right") - 1
    else:
        window = place = text = np.zeros(0, np.int64)
    # Words covered by any occurrence; successive ones form a span.
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, place - text, 1)
    np.add.at(change, place - text + phrases.sizes[window], -1)
    pairs = np.unique(text * len(phrases.windows) + window)
    text, window = pairs // max(len(phrases.windows), 1), pairs % max(len(phrases.windows), 1)
    first, last = np.searchsorted(phrases.owners[:, 0], window), np.searchsorted(phrases.owners[:, 0], window, side="right")
    count = last - first
    owner = phrases.owners[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - first, count), 1]
    pairs = np.unique(np.repeat(text, count) * max(len(phrases.items), 1) + owner)
    listed: list[list[str]] = [[] for _ in range(len(texts))]
    for i, k in zip((pairs // max(len(phrases.items), 1)).tolist(), (pairs % max(len(phrases.items), 1)).tolist()):
        listed[i].append(phrases.items[k])
    if earlier is not None:
        for i, old in enumerate(earlier.to_pylist()):
            for span in old["spans"]:
                change[words.firsts[i] + span["word"]] += 1
                change[words.firsts[i] + span["word"] + span["words"]] -= 1
            if old["items"]:
                listed[i] = sorted({*listed[i], *old["items"]})
    return _spans(words, row, np.cumsum(change)[:-1] > 0, listed)


def _spans(words, row: np.ndarray, hit: np.ndarray, listed: list[list[str]]) -> pa.Array:
    new = np.append(True, row[1:] != row[:-1]) if len(row) else np.zeros(0, bool)
    begins = np.flatnonzero(hit & (new | ~np.append(False, hit[:-1])))
    ends = np.flatnonzero(hit & np.append(new[1:] | ~hit[1:], True)) + 1 if len(hit) else begins
    text = row[begins]
    if len(begins):
        # Characters before each byte: all bytes but the later ones of a character.
        chars = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
        base = chars[words.bounds[text]]
        start, stop = chars[words.starts[begins]] - base, chars[words.ends[ends - 1]] - base
    else:
        start = stop = begins
    columns = [begins - words.firsts[text], ends - begins, start, stop - start]
    spans = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "words", "start", "chars"])
    offsets = pa.array(np.searchsorted(text, np.arange(len(words.sizes) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(words.sizes, pa.int64()), pa.ListArray.from_arrays(offsets, spans), pa.array(listed, pa.list_(pa.string()))],
        ["n_words", "spans", "items"])


def _parts(benchmark: DataFrame, part_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    part, held = [], 0
    for row in benchmark.toLocalIterator():
        if part and held + len(row.text or "") > part_chars:
            yield part
            part, held = [], 0
        part.append((row.item, row.text))
        held += len(row.text or "")
    yield part


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_col: str = "text", item_col: str = "item_id",
                    item_text_col: str = "text", part_chars: int = PART, name: str = "found") -> DataFrame:
    """``docs`` with a column ``found``: ``n_words``, the ``spans`` that benchmark windows cover, and the ``items`` they are from.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as a-z.  A window is
    ``size`` successive words of an item; a shorter item is one window, an item without words has none.
    Spans are merged and in order: first ``word`` and number of ``words``, ``start`` (from 0) and length in characters.
    ``items`` are ids as text, in order, each once; items without an id cover words but are not listed.
    A null text has no words.  A column called ``found`` is replaced; all other columns and all rows stay.
    """
    marked = docs.drop(name)
    rows = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text"))
    for n, part in enumerate(_parts(rows, part_chars)):
        phrases = list_windows(part, size)
        if n:
            marked = cut_lineage(marked)
        marked = marked.withColumn(name, _search_column(phrases, F.col(text_col), *([F.col(name)] if n else [])))
    return marked


def _search_column(phrases: Phrases, *args: Column) -> Column:
    # Marked as not deterministic, the functions run once per row however many of their fields are used.
    def run(texts: pa.Array, earlier: pa.Array | None) -> Iterator[pa.Array]:
        if not len(texts):
            yield search(texts, phrases)
        for a, b in chunks(texts, 4_000_000):
            yield search(texts.slice(a, b - a), phrases, None if earlier is None else earlier.slice(a, b - a))

    if len(args) == 1:
        @F.arrow_udf(_FOUND)
        def first(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield from run(texts, None)

        return first.asNondeterministic()(*args)

    @F.arrow_udf(_FOUND)
    def later(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, earlier in batches:
            yield from run(texts, earlier)

    return later.asNondeterministic()(*args)


def without_spans(text: Column, spans: Column) -> Column:
    """The text less its spans; null for null."""
    start = F.struct(F.lit("").alias("kept"), F.lit(0).cast("bigint").alias("at"))
    piece = lambda done, stop: F.concat(done.kept, F.substring(text, done["at"].cast("int") + 1, (stop - done["at"]).cast("int")))
    return F.aggregate(spans, start,
                       lambda done, span: F.struct(piece(done, span.start).alias("kept"), (span.start + span.chars).alias("at")),
                       lambda done: piece(done, F.length(text)))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each of ``documents`` stands in ``benchmark``, and a checksum of the items it is from."""
    found = benchmark_spans(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda n, span: n + span.words)
    return found.select("doc_id", "found.n_words", hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

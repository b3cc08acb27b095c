"""Periodic runs: stretches of a text in which the same words come round again and again.

A run of period ``q`` is a stretch whose words equal those ``q`` places on,
that no neighbouring word extends, and that holds several periods.  In every
run some place of a regular grid, whose step grows with the period, has equal
words ``q`` apart.  So for each period only the grid's places are tried
(about ``n * log n`` over all periods), and from each hit the run is measured
by the longest common extension of the two places, forwards and backwards.

Extensions come from suffixes sorted at the places of a difference cover
only: from any two places, at most twelve words on, both are in the cover.
Those words are compared directly; the rest is the least common prefix
between two sorted suffixes, looked up in a sparse table.

Texts are worked on a few megabytes at a time, each text whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.word_hashing import chunks
from kestrel.llm.words import Words, split_words
from kestrel.operators.relational import evaluate_once

#: Any two numbers differ, modulo 13, by the difference of two of these.
COVER = np.array([0, 1, 3, 9])
SPAN = 13
#: Grid places tried at a time.
BLOCK = 1_000_000
_SLOT = np.full(SPAN, -1)
_SLOT[COVER] = range(len(COVER))
#: Words from two places (by their remainders) to the next pair of places in the cover.
_WAIT = np.array([[next(k for k in range(SPAN) if _SLOT[(a + k) % SPAN] >= 0 and _SLOT[(b + k) % SPAN] >= 0)
                   for b in range(SPAN)] for a in range(SPAN)])


class CommonExtensions:
    """How far the words from two places on agree.  The last word must occur nowhere else."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        places = np.flatnonzero(_SLOT[np.arange(len(words)) % SPAN] >= 0)
        ranks = [_rank(_packed_blocks(words, places))]
        # Ranks of prefixes of 13, 26, 52 ... words, until all differ.
        while ranks[-1].max() < len(places) - 1:
            shift = len(COVER) << (len(ranks) - 1)
            later = np.zeros(len(places), np.int64)
            later[:-shift] = ranks[-1][shift:] + 1
            ranks.append(_rank([ranks[-1] * (len(places) + 1) + later]))
        self.ranks = ranks[-1]
        order = np.argsort(self.ranks)
        self.least = [self._neighbours(places, ranks, order[:-1], order[1:])]
        while 2 << (len(self.least) - 1) <= len(self.least[0]):
            half, last = 1 << (len(self.least) - 1), self.least[-1]
            self.least.append(np.minimum(last[:-half], last[half:]))

    def _neighbours(self, places: np.ndarray, ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words of suffixes that follow each other in order."""
        length, a, b = np.zeros(len(a), np.int64), a.copy(), b.copy()
        for level in range(len(ranks) - 1, -1, -1):
            same = np.flatnonzero(ranks[level][a] == ranks[level][b])
            length[same] += SPAN << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        return length + self._compare(places[a], places[b], np.full(len(a), SPAN - 1))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each pair of places on, up to ``most``."""
        length, going = np.zeros(len(a), np.int64), np.arange(len(a))
        for k in range(SPAN - 1):
            going = going[most[going] > k]
            going = going[self.words[a[going] + k] == self.words[b[going] + k]]
            length[going] = k + 1
        return length

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Equal words from ``a`` and ``b`` on, for arrays of different places."""
        wait = _WAIT[a % SPAN, b % SPAN]
        length = self._compare(a, b, wait)
        met = np.flatnonzero(length == wait)
        sample = lambda p: self.ranks[p // SPAN * len(COVER) + _SLOT[p % SPAN]]
        one, other = sample(a[met] + wait[met]), sample(b[met] + wait[met])
        low, high = np.minimum(one, other), np.maximum(one, other)
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            length[met[at]] += np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return length


def _packed_blocks(words: np.ndarray, places: np.ndarray) -> list[np.ndarray]:
    """The 13 words from each place on, several to an integer; beyond the end, zeros."""
    padded = np.concatenate([words.astype(np.int64) + 1, np.zeros(SPAN, np.int64)])
    bits = int(padded.max()).bit_length()
    keys = []
    for first in range(0, SPAN, 63 // bits):
        key = np.zeros(len(places), np.int64)
        for k in range(first, min(first + 63 // bits, SPAN)):
            key = key << bits | padded[places + k]
        keys.append(key)
    return keys


def _rank(keys: list[np.ndarray]) -> np.ndarray:
    """Each row's place among the distinct rows in order."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), np.int64)
    for key in keys:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _grid(sizes: np.ndarray, min_words: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(text, place, period)`` of every grid place.

    A run of period q has equal words q apart at ``max(min_words, periods * q) - q`` successive places or more,
    which is the grid's step.
    """
    most = np.where(sizes >= min_words, sizes // periods, 0)
    text = np.repeat(np.arange(len(sizes)), most)
    period = np.arange(len(text)) - np.repeat(np.cumsum(most) - most, most) + 1
    step = np.maximum(min_words - period, (periods - 1) * period)
    tried = -(-(sizes[text] - period) // step)
    total = np.cumsum(tried)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(total, (total[first - 1] if first else 0) + BLOCK, side="right")))
        row = np.repeat(np.arange(first, last), tried[first:last])
        nth = np.arange(len(row)) - (total - tried)[row] + (total[first] - tried[first])
        yield text[row], nth * step[row], period[row]
        first = last


def find_runs(numbers: np.ndarray, sizes: np.ndarray, min_words: int, periods: int) -> tuple[np.ndarray, ...]:
    """``(text, start, length, period)`` of all runs, by text, start and period.

    ``numbers`` holds the words of successive texts, ``sizes`` the words of each.
    """
    # A word of its own before, between and after the texts keeps them apart.
    begins = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1
    words = np.arange(len(numbers) + len(sizes) + 1) + (int(numbers.max()) + 1 if len(numbers) else 0)
    words[np.arange(len(numbers)) + np.repeat(np.arange(len(sizes)), sizes) + 1] = numbers
    found = [np.zeros((3, 0), np.int64)]
    for text, place, period in _grid(sizes, min_words, periods):
        place = place + begins[text]
        hit = np.flatnonzero(words[place] == words[place + period])
        text, place, period = text[hit], place[hit], period[hit]
        near = np.minimum(8, np.maximum(min_words - period, (periods - 1) * period))
        agree = np.zeros(len(hit), np.int64)
        for way in (1, -1):
            going = np.arange(len(hit))
            for k in range(8):
                at = place[going] + (k if way == 1 else -1 - k)
                going = going[words[at] == words[at + period[going]]]
                agree[going] += 1
        found.append(np.stack([text, place, period])[:, agree >= near])
    text, place, period = np.concatenate(found, axis=1)
    if not len(text):
        return text, place, place, period
    # Only texts with a hit are sorted.
    used = np.zeros(len(sizes), bool)
    used[text] = True
    keep = np.concatenate([[True], np.repeat(used, sizes + 1)])
    moved = np.cumsum(keep) - 1
    _, words = np.unique(words[keep], return_inverse=True)
    place, begins = moved[place], moved[begins]
    after = CommonExtensions(words).lengths(place, place + period)
    before = CommonExtensions(words[::-1]).lengths(len(words) - place, len(words) - place - period)
    start, length = place - before, before + after + period
    run = np.flatnonzero(length >= np.maximum(min_words, periods * period))
    # A run is found at several places and for multiples of its period; the smallest counts.
    run = run[np.lexsort([period[run], length[run], start[run]])]
    new = np.ones(len(run), bool)
    new[1:] = (start[run[1:]] != start[run[:-1]]) | (length[run[1:]] != length[run[:-1]])
    run = run[new]
    run = run[np.lexsort([period[run], start[run]])]
    return text[run], start[run] - begins[text[run]], length[run], period[run]


def collapse(words: Words, dropped: np.ndarray) -> pa.Array:
    """Every text's words without the ``dropped`` ones, joined by one space."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.firsts, kept, side="right") - 1
    last = np.ones(len(kept), bool)
    last[:-1] = text[1:] != text[:-1]
    # Take the byte after each word as the space, except after a text's last.
    stops = words.ends[kept] + ~last
    change = np.zeros(len(words.data) + 2, np.int8)
    change[words.starts[kept]] += 1
    change[stops] -= 1
    taken = np.cumsum(change, dtype=np.int8)[:len(words.data)].astype(bool)
    data = words.data.copy()
    data[words.ends[kept[~last]]] = 0x20
    sizes = np.bincount(text, stops - words.starts[kept], len(words.sizes)).astype(np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[taken]))


def periodic_runs(text: Column, min_words: int = 24, periods: int = 3) -> Column:
    """``n_words``, the ``runs`` of a text column and the text without their repeats (``collapsed``).

    A run ``(start, length, period)``, in words from 0, holds ``min_words``
    words and ``periods`` of its smallest period at least (two periods or more).  Words end at white
    space and are compared as written.  ``collapsed`` joins by one space the words
    that no run holds beyond its first period.  Null and empty texts have no runs and collapse to an empty text.
    """
    if periods < 2 or min_words < 2:
        raise ValueError("a run needs two periods and two words at least")

    @F.arrow_udf("n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            if not len(batch):
                yield _result(split_words(batch), min_words, periods)
            for a, b in chunks(batch):
                yield _result(split_words(batch.slice(a, b - a)), min_words, periods)

    return search(text)


def _result(words: Words, min_words: int, periods: int) -> pa.Array:
    text, start, length, period = find_runs(words.numbers, words.sizes, min_words, periods)
    change = np.zeros(len(words.numbers) + 1, np.int64)
    np.add.at(change, words.firsts[text] + start + period, 1)
    np.add.at(change, words.firsts[text] + start + length, -1)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], ["start", "length", "period"])
    offsets = pa.array(np.searchsorted(text, np.arange(len(words.sizes) + 1)).astype(np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(words.sizes, pa.int64()), pa.ListArray.from_arrays(offsets, runs),
         collapse(words, np.cumsum(change)[:-1] > 0).cast(pa.string())], ["n_words", "runs", "collapsed"])


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: how many runs it has, the one that repeats most, and checksums of all runs and of the collapsed text.

    ``start, length, period, exponent_milli`` describe the run with most
    periods (ties: the first, then the smallest period) and are null without runs.  ``runs_sha256``
    covers a line ``start,length,period`` for every run.  Rows are taken as they come: repeated
    and null ids keep their rows.  Other columns are ignored.
    """
    found = evaluate_once(docs, F.col(id_col).alias("id"), periodic_runs(F.col(text_col)).alias("found")).select("id", "found.*")
    # Compare length / period exactly, by cross products; runs come in order of start and period.
    best = F.aggregate("runs", F.get("runs", F.lit(0)),
                       lambda top, run: F.when(run.length * top.period > top.length * run.period, run).otherwise(top))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    return found.withColumn("best", best).select(
        F.col("id").alias(id_col), F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("bigint").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"), "n_words")

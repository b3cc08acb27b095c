"""Words of many texts at once, found in Arrow's string buffers and numbered exactly."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def byte_class(*parts: int | range) -> np.ndarray:
    """Which of the 256 byte values are listed."""
    listed = np.zeros(256, bool)
    for part in parts:
        listed[part] = True
    return listed


#: Space and the control characters tab to carriage return.
WHITE_SPACE = byte_class(0x20, range(0x09, 0x0E))
#: All ASCII characters but digits and letters.
SIGNS = byte_class(range(0x00, 0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Words:
    """Words of a column of texts.  ``numbers`` are equal exactly where words are; ``distinct`` lists the words by number."""

    data: np.ndarray      # the texts' UTF-8 bytes
    bounds: np.ndarray    # where each text begins in them, and their end
    starts: np.ndarray    # where each word begins in them
    ends: np.ndarray
    firsts: np.ndarray    # the number of words before each text, then the number of all
    numbers: np.ndarray
    distinct: pa.Array

    @property
    def sizes(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.firsts)


def split_words(texts: pa.Array, breaks: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """The runs of bytes outside ``breaks`` in every text; with ``lower``, A-Z become a-z.  A null text has no words."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = ~breaks[data]
    # One more place at the end, for texts that begin there.
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    edges = bounds[1:-1]
    begins, stops = after.copy(), before.copy()
    begins &= ~before
    stops &= ~after
    begins[edges] = after[edges]
    stops[edges] = before[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    joined = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[inside]))])
    coded = joined.dictionary_encode()
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds), coded.indices.to_numpy(), coded.dictionary)

"""Word shingles and SuperMinHash signatures of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kestrel.llm.word_hashing import mix, word_hashes

#: Positions of a signature: a prime, so that ``slope * step + shift`` visits every position once; at most 251.
SIZE = 241
_RANK = np.uint64(24)


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """``(shingles, bounds)``: text i's distinct shingle hashes, ascending, are ``shingles[bounds[i]:bounds[i + 1]]``.

    A shingle is ``width`` successive words; a text of fewer words has its
    whole word sequence as its only one, and a text without words has none.
    """
    hashes, rows, *_ = word_hashes(texts)
    n = np.bincount(rows, minlength=len(texts))
    first = np.concatenate([[0], np.cumsum(n)])
    short = (n > 0) & (n < width)
    count = np.where(short, 1, np.maximum(n - width + 1, 0))
    bounds = np.concatenate([[0], np.cumsum(count)])
    # A text's shingles begin at its first words; a short one's is cut off after its last word.
    begin = np.repeat(first[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    padded = np.concatenate([hashes, np.zeros(width, np.uint64)])
    shingles = np.zeros(bounds[-1], np.uint64)
    length = np.repeat(np.minimum(n, width), count)
    for k in range(width):
        word = mix(padded[begin + k], k + 1)
        shingles += word if not short.any() else np.where(k < length, word, np.uint64(k + 1))
    shingles = mix(shingles)
    for i in np.flatnonzero(count > 1):
        shingles[bounds[i]:bounds[i + 1]].sort()
    if len(shingles):
        owner = np.repeat(np.arange(len(texts)), count)
        new = np.ones(len(shingles), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        shingles = shingles[new]
        bounds = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(texts)))])
    return shingles, bounds


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of ``SIZE`` values for each set.

    Every element visits all positions in an order of its own and offers
    ``step + random fraction`` to the position it visits at each step; a
    position keeps the least offer.  Two sets agree at a position with the
    probability of their Jaccard similarity, and since an element's steps
    differ between positions, agreements are spread more evenly than with
    independent hashes.  A set stops as soon as no later step can lower any
    of its positions.

    The order is ``(slope * step + shift) mod SIZE`` with slope and shift from
    the element's hash: over a prime that is a pairwise independent
    permutation, which gives the estimate the variance of a full shuffle.
    """
    n = len(bounds) - 1
    least = np.full((n, SIZE), np.iinfo(np.uint32).max, dtype=np.uint32)
    flat = least.reshape(-1)
    row = np.repeat(np.arange(n), np.diff(bounds))
    order = mix(shingles, 1)
    slope = (order % np.uint64(SIZE - 1)).astype(np.int64) + 1
    at = ((order >> np.uint64(32)) % np.uint64(SIZE)).astype(np.int64)
    for step in range(SIZE):
        if not len(row):
            break
        offer = (mix(shingles, step + 2) >> np.uint64(40)) | (np.uint64(step) << _RANK)
        np.minimum.at(flat, row * SIZE + at, offer.astype(np.uint32))
        open_rows = np.zeros(n, bool)
        active = np.unique(row) if step else np.flatnonzero(np.diff(bounds))
        open_rows[active] = least[active].max(axis=1) >= np.uint32((step + 1) << int(_RANK))
        go_on = open_rows[row]
        row, shingles, slope = row[go_on], shingles[go_on], slope[go_on]
        at = (at[go_on] + slope) % SIZE
    return least


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` successive positions; a band's number is part of its key."""
    keys = np.zeros((len(signature), bands), np.uint64)
    for k in range(rows):
        keys = mix(keys + signature[:, k:bands * rows:rows].astype(np.uint64), k)
    return mix(keys + np.arange(bands, dtype=np.uint64), 99)

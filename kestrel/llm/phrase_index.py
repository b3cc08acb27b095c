"""A compressed full-text index over the words of a shard (FM-index).

The index holds the word before every suffix, in the suffixes' order, as a
wavelet tree: one row of bits for each binary digit of the words' numbers.
Counting bits finds the suffixes that begin with a phrase, one word after
another from its end, in time that does not depend on the shard's size.
Every eighth suffix keeps its place; from any other, steps back through the
text lead to one that does.
"""

from __future__ import annotations

import numpy as np

#: Distance between suffixes that keep their places.
SAMPLED = 8


class Bits:
    """Bits that can be counted up to any place."""

    def __init__(self, flags: np.ndarray) -> None:
        packed = np.packbits(flags, bitorder="little")
        self.blocks = np.append(packed, np.zeros(8 + -len(packed) % 8, np.uint8)).view(np.uint64)
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.blocks), dtype=np.int64))

    def ones(self, places: np.ndarray) -> np.ndarray:
        """Set bits before each place."""
        block, bit = places >> 6, (places & 63).astype(np.uint64)
        return self.before[block] + np.bitwise_count(self.blocks[block] & ((np.uint64(1) << bit) - np.uint64(1)))

    def at(self, places: np.ndarray) -> np.ndarray:
        return (self.blocks[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class WaveletTree:
    """Numbers of up to ``digits`` binary digits, stored digit by digit, each row sorted by the digits above."""

    def __init__(self, numbers: np.ndarray, digits: int) -> None:
        self.rows = []
        for digit in range(digits - 1, -1, -1):
            ones = (numbers >> digit & 1).astype(bool)
            zeros = numbers[~ones]
            self.rows.append((digit, Bits(ones), len(zeros)))
            numbers = np.concatenate([zeros, numbers[ones]])

    def down(self, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """Where the first ``number`` at or after each place stands once all are sorted (place by place for equal ones)."""
        for digit, bits, zeros in self.rows:
            ones = bits.ones(places)
            places = np.where(numbers >> digit & 1, zeros + ones, places - ones)
        return places

    def follow(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number at each place, and where it stands once all are sorted."""
        numbers = np.zeros(len(places), np.int64)
        for digit, bits, zeros in self.rows:
            one, ones = bits.at(places), bits.ones(places)
            numbers |= one.astype(np.int64) << digit
            places = np.where(one, zeros + ones, places - ones)
        return numbers, places


def suffix_ranks(words: np.ndarray) -> np.ndarray:
    """The place of each suffix in order.  The last word must be one that occurs nowhere else."""
    digits = max(int(words.max()).bit_length(), 1)
    reach = max(1, min(63 // digits, len(words)))
    key, padded = np.zeros(len(words), np.int64), np.append(words, np.zeros(reach, np.int64))
    for k in range(reach):
        key = key << digits | padded[k:k + len(words)]
    ranks, open_ = np.zeros(len(words), np.int64), np.arange(len(words))
    while len(open_):
        order = np.argsort(key)
        open_, key = open_[order], key[order]
        old, at = ranks[open_], np.arange(len(open_))
        new = np.append(True, key[1:] != key[:-1])
        begun = np.append(True, old[1:] != old[:-1])
        # A suffix's rank is the place of the first one that is still equal to it.
        ranks[open_] = old + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * begun)
        open_ = open_[~(new & np.append(new[1:], True))]
        key = ranks[open_] * len(words) + ranks[np.minimum(open_ + reach, len(words) - 1)]
        reach *= 2
    return ranks


class PhraseIndex:
    """Finds phrases in texts given as successive numbers from 1, with a 0 after each text."""

    def __init__(self, numbers: np.ndarray) -> None:
        ends = numbers == 0
        # The ends get numbers of their own, so that order never depends on what follows a text.
        ranks = suffix_ranks(np.where(ends, np.cumsum(ends) - 1, numbers + ends.sum() - 1)) if len(numbers) else numbers
        places = np.empty(len(numbers), np.int64)
        places[ranks] = np.arange(len(numbers))
        before = numbers[places - 1]
        self.size, self.words = len(numbers), int(numbers.max(initial=0))
        self.tree = WaveletTree(before, max(self.words.bit_length(), 1))
        first = np.append(0, np.cumsum(np.bincount(numbers, minlength=self.words + 1)))[:-1]
        every = np.arange(self.words + 1)
        # From a word's place in the tree's last row to the suffixes that begin with it.
        self.shift = first - self.tree.down(np.zeros(len(every), np.int64), every)
        # Texts' first words keep their places too, so that no step leaves a text.
        kept = (places % SAMPLED == 0) | (before == 0)
        self.kept, self.places = Bits(kept), places[kept]

    def find(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, place)`` of every occurrence.  Phrases are rows, filled up at the end; a word of -1 occurs nowhere."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(phrases.shape[1]):
            going = np.flatnonzero((sizes > k) & (low < high))
            word = phrases[going, sizes[going] - 1 - k]
            high[going[word < 0]] = 0
            going, word = going[word >= 0], word[word >= 0]
            low[going] = self.tree.down(low[going], word) + self.shift[word]
            high[going] = self.tree.down(high[going], word) + self.shift[word]
        found = np.where(sizes > 0, np.maximum(high - low, 0), 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        suffix = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found - low, found)
        return phrase, self.locate(suffix)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """Where suffixes, given by their order, begin."""
        suffixes, steps = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        going = np.flatnonzero(~self.kept.at(suffixes))
        while len(going):
            word, place = self.tree.follow(suffixes[going])
            suffixes[going] = place + self.shift[word]
            steps[going] += 1
            going = going[~self.kept.at(suffixes[going])]
        return self.places[self.kept.ones(suffixes)] + steps

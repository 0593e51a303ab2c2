"""An FM-index over runs of word numbers: find and locate phrases in compressed text order.

The text is a sequence of symbols 1, 2, 3 ... with 0 for breaks that no phrase
crosses.  Its suffixes are sorted up to the next break; equal ones go by
position, as if every break were a symbol of its own.  The symbols that stand
before the sorted suffixes are kept in a wavelet matrix, whose ranks narrow
the range of suffixes that start with a phrase, last word first.  Positions
are kept for every SAMPLE-th place and for the start of each run; others are
reached by stepping back from place to place.
"""

from __future__ import annotations

import numpy as np

SAMPLE = 16


class Bits:
    """A bitmap with a count of ones before every 64-bit word."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
        some = np.packbits(bits, bitorder="little")
        packed[: len(some)] = some
        self.words = packed.view("<u8")
        ones = np.bitwise_count(self.words).astype(np.int64)
        self.before = np.cumsum(ones) - ones

    def rank(self, i: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        word, bit = i >> 6, (i & 63).astype(np.uint64)
        mask = (np.uint64(1) << bit) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & mask)

    def get(self, i: np.ndarray) -> np.ndarray:
        return (self.words[i >> 6] >> (i & 63).astype(np.uint64)) & np.uint64(1) > 0


class WaveletMatrix:
    """Counts any symbol before any position in one step per bit of the symbol."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for shift in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> shift) & 1 > 0
            self.levels.append((shift, Bits(ones), int(len(ones) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each symbol stands before the position beside it."""
        start = np.zeros_like(i)
        for shift, bits, zeros in self.levels:
            one = (symbol >> shift) & 1 > 0
            i_ones, start_ones = bits.rank(i), bits.rank(start)
            i = np.where(one, zeros + i_ones, i - i_ones)
            start = np.where(one, zeros + start_ones, start - start_ones)
        return i - start


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; the text must end with a break.

    Suffixes with equal starts of length 1, 2, 4 ... share a rank, the place of
    the first of them; only those that still share one are sorted again.
    """
    n = len(text)
    by_symbol = np.argsort(text, kind="stable")
    ordered = text[by_symbol]
    first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
    rank = np.empty(n, np.int64)
    rank[by_symbol] = np.repeat(first, np.diff(np.r_[first, n]))
    breaks = np.flatnonzero(text == 0)
    rank[breaks] = np.arange(len(breaks))
    shared, length = np.flatnonzero(text), 1
    while len(shared):
        key = (rank[shared] << 32) | rank[shared + length]
        order = np.argsort(key, kind="stable")
        key, shared = key[order], shared[order]
        group = key >> 32
        places = np.arange(len(key))
        group_start = np.maximum.accumulate(np.where(np.r_[True, group[1:] != group[:-1]], places, 0))
        new = np.r_[True, key[1:] != key[:-1]]
        part_start = np.maximum.accumulate(np.where(new, places, 0))
        rank[shared] = group + part_start - group_start
        alone = new & np.r_[new[1:], True]
        shared, length = shared[~alone], length * 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    return suffixes


class FmIndex:
    """Index of ``text``, whose symbols are 0 (break) to ``largest``.

    The text must start and end with a break.
    """

    def __init__(self, text: np.ndarray, largest: int):
        suffixes = sort_suffixes(text)
        self.last = text[suffixes - 1]
        self.ranks = WaveletMatrix(self.last, largest)
        counts = np.bincount(text, minlength=largest + 1)
        self.first = np.cumsum(counts) - counts
        kept = (suffixes % SAMPLE == 0) | (self.last == 0)
        self.sampled, self.positions = Bits(kept), suffixes[kept]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each row of ``phrases``, rows of equal length."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.last))
        for symbol in phrases.T[::-1]:
            low = self.first[symbol] + self.ranks.rank(symbol, low)
            high = self.first[symbol] + self.ranks.rank(symbol, high)
        return low, np.maximum(low, high)

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of suffixes given by their place in the order."""
        found, steps = np.empty(len(places), np.int64), 0
        waiting = np.arange(len(places))
        while len(waiting):
            known = self.sampled.get(places)
            found[waiting[known]] = self.positions[self.sampled.rank(places[known])] + steps
            waiting, places, steps = waiting[~known], places[~known], steps + 1
            symbol = self.last[places]
            places = self.first[symbol] + self.ranks.rank(symbol, places)
        return found

"""An FM-index over coded words: how often and where phrases stand in a text.

The suffixes of the text are sorted, and the word before each suffix is kept in a wavelet matrix of
packed bits. A phrase is searched from its last word to its first; each step narrows the range of
suffixes that begin with the words so far by two rank queries. Positions are kept for a sample of
the suffixes, and the others step back to the nearest sampled one. All steps work on whole arrays,
so thousands of phrases are searched together.
"""

from __future__ import annotations

import numpy as np

#: One position in this many is sampled.
SAMPLED = 8


def sorted_suffixes(codes: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``codes``, in order.

    A 0 ends the comparison: zeros are ordered by their places, before all words. The last code is 0.
    Suffixes are ordered by their first word, then by twice as many words each round as long as
    there are ties.
    """
    n = len(codes)
    breaks = codes == 0
    rank = np.where(breaks, np.cumsum(breaks) - 1, codes.astype(np.int64) + breaks.sum())
    order = np.argsort(rank, kind="stable")
    seen, tied, ahead = rank[order], np.arange(n), 0
    while True:
        new = np.append(True, seen[1:] != seen[:-1])[: len(seen)]
        rank[order[tied]] = tied[np.flatnonzero(new)[np.cumsum(new) - 1]]
        alone = new & np.append(new[1:], True)[: len(new)]
        tied = tied[~alone]
        if not len(tied):
            return order
        ahead = 2 * ahead or 1
        places = order[tied]
        seen = rank[places] * n + rank[places + ahead]
        by = np.argsort(seen, kind="stable")
        seen = seen[by]
        order[tied] = places[by]


class PackedBits:
    """Bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros((len(bits) // 64 + 1) * 8, np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self.words = packed.view("<u8")
        self.before = np.append(0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64))
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        word = place >> 6
        below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)

    def at(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Rank queries over numbers below ``size``: one row of bits for each binary digit, highest first."""

    def __init__(self, values: np.ndarray, size: int):
        self.levels = []
        for digit in reversed(range(max(1, int(size - 1).bit_length()))):
            bits = (values >> digit) & 1 == 1
            self.levels.append((digit, PackedBits(bits)))
            values = np.concatenate([values[~bits], values[bits]])
        self.first = self._down(np.arange(size), np.zeros(size, np.int64))

    def _down(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        for digit, bits in self.levels:
            ones = bits.ones(place)
            place = np.where((value >> digit) & 1 == 1, bits.zeros + ones, place - ones)
        return place

    def rank(self, value: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How often each value stands before its place."""
        return self._down(value, place) - self.first[value]

    def at(self, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at each place, and how often it stands before."""
        value = np.zeros(len(place), np.int64)
        for digit, bits in self.levels:
            one, ones = bits.at(place), bits.ones(place)
            value += one.astype(np.int64) << digit
            place = np.where(one, bits.zeros + ones, place - ones)
        return value, place - self.first[value]


class FmIndex:
    """The index of ``codes``, numbers from 1 to ``n_codes`` with a 0 wherever no phrase can go on, and at the end."""

    def __init__(self, codes: np.ndarray, n_codes: int):
        order = sorted_suffixes(codes)
        self.size = len(codes)
        self.before = WaveletMatrix(codes[order - 1].astype(np.int64), n_codes + 1)
        self.start = np.append(0, np.cumsum(np.bincount(codes, minlength=n_codes + 1)))
        # Stepping back never crosses a 0, so the places after them are sampled too.
        sampled = (order % SAMPLED == 0) | (codes[order - 1] == 0)
        self.sampled = PackedBits(sampled)
        self.positions = order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that begin with each phrase: a row of codes that ends in the last column."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        width = phrases.shape[1]
        for step in range(1, width + 1):
            live = np.flatnonzero((lengths >= step) & (low < high))
            word = phrases[live, width - step]
            low[live] = self.start[word] + self.before.rank(word, low[live])
            high[live] = self.start[word] + self.before.rank(word, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where in the text each suffix begins."""
        rows = rows.copy()
        steps = np.zeros(len(rows), np.int64)
        left = np.flatnonzero(~self.sampled.at(rows))
        while len(left):
            word, times = self.before.at(rows[left])
            rows[left] = self.start[word] + times
            steps[left] += 1
            left = left[~self.sampled.at(rows[left])]
        return self.positions[self.sampled.ones(rows)] + steps

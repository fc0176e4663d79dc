"""An FM-index over word sequences, searched for many patterns at once.

The index is the Burrows-Wheeler transform of a text, held in a wavelet matrix whose levels
are packed bit vectors with block counts. A pattern is searched backwards, from its last
symbol to its first; each step narrows the range of suffixes that start with what was read.
"""

from __future__ import annotations

import numpy as np


class _Bits:
    """A packed bit vector that counts the ones before any position."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[: len(packed)] = packed
        ones = np.bitwise_count(self.words).astype(np.int32)
        self.before = np.concatenate(([0], np.cumsum(ones)[:-1])).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class FmIndex:
    """Index of ``text`` for patterns of up to ``depth`` symbols.

    ``text`` holds symbols 1..n; 0 separates passages and is in no pattern. Suffixes need only be
    in order as deep as patterns are long.
    """

    def __init__(self, text: np.ndarray, depth: int):
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while True:  # order suffixes by their first 1, 2, 4, ... symbols
            follows = np.zeros(n, np.int64)
            follows[: max(0, n - reach)] = rank[reach:]
            key = rank * (max(int(rank.max(initial=0)), n) + 1) + follows
            self.suffixes = np.argsort(key)
            ordered = key[self.suffixes]
            rank = np.empty(n, np.int64)
            rank[self.suffixes] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))
            reach *= 2
            if reach >= depth:
                break
        last = text[self.suffixes - 1]  # the Burrows-Wheeler transform
        counts = np.bincount(text)
        self.first = np.concatenate(([0], np.cumsum(counts)))
        self.levels = []
        for shift in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            bits = (last >> shift) & 1
            self.levels.append((shift, _Bits(bits), int(n - bits.sum())))
            last = np.concatenate((last[bits == 0], last[bits == 1]))
        symbols = np.arange(len(counts))
        self.origin = self._descend(symbols, np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, bits, zeros in self.levels:
            ones = bits.ones(at)
            at = np.where((symbols >> shift) & 1, zeros + ones, at - ones)
        return at

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Range of suffixes that start with each row of ``patterns``; rows found once may stop early.

        A row whose range has shrunk to one suffix occurs nowhere else, however much of it is
        still unread, and gets an empty range.
        """
        low = np.zeros(len(patterns), np.int64)
        high = np.zeros(len(patterns), np.int64)
        lo, hi = self.first[patterns[:, -1]], self.first[patterns[:, -1] + 1]
        rows = np.flatnonzero(hi - lo > 1)
        lo, hi = lo[rows], hi[rows]
        for step in range(patterns.shape[1] - 2, -1, -1):
            symbols = patterns[rows, step]
            start = self.first[symbols] - self.origin[symbols]
            lo, hi = start + self._descend(symbols, lo), start + self._descend(symbols, hi)
            more = hi - lo > 1
            rows, lo, hi = rows[more], lo[more], hi[more]
        low[rows], high[rows] = lo, hi
        return low, high


def seen_earlier(words: np.ndarray, ends: np.ndarray, window: int) -> np.ndarray:
    """Mark each start of a ``window``-word sequence that also starts earlier.

    ``words`` holds the word codes of passages laid end to end, ``ends`` where each passage ends.
    Windows do not cross passages. Symbols of the index are runs of up to five words, so that a
    window takes few search steps; each passage is therefore laid out once for every offset.
    """
    group = next(size for size in (5, 4, 3, 2, 1) if window % size == 0)
    starts = np.concatenate(([0], ends[:-1]))
    lengths = ends - starts
    at = np.arange(len(words))
    passage = np.repeat(np.arange(len(ends)), lengths)
    inside = at - starts[passage]
    runs = np.zeros(len(words), np.uint64)
    for step in range(group):
        shifted = np.zeros(len(words), np.uint64)
        shifted[: len(words) - step] = words[step:]
        runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + shifted + np.uint64(1)
    whole = inside + group <= lengths[passage]
    codes = np.zeros(len(words), np.int64)
    codes[whole] = np.unique(runs[whole], return_inverse=True)[1] + 1

    lane = passage * group + inside % group  # passages by offset; a separator ends each lane
    order = np.argsort(lane, kind="stable")
    lanes = lane[order]
    place = np.arange(len(words)) + lanes
    text = np.zeros(len(words) + len(ends) * group, np.int64)
    source = np.full(len(text), len(words), np.int64)
    text[place], source[place] = codes[order], order

    queries = at[inside + window <= lengths[passage]]
    found = np.zeros(len(words), bool)
    if not len(queries):
        return found
    index = FmIndex(text, window // group)
    low, high = index.search(codes[queries[:, None] + np.arange(0, window, group)])
    repeated = high > low
    queries, low, high = queries[repeated], low[repeated], high[repeated]
    if len(queries):
        ranges, which = np.unique(low, return_inverse=True)  # equal windows share one range
        stops = np.zeros(len(ranges), np.int64)
        stops[which] = high
        edges = np.column_stack((ranges, stops)).ravel()
        earliest = np.minimum.reduceat(np.append(source[index.suffixes], len(words)), edges)[::2]
        found[queries] = earliest[which] < queries
    return found

"""Trees of set signatures, which find all pairs of sets that may overlap enough.

A signature is a bitmap with a bit for each (hashed) member.  A node holds the OR of its
children's bitmaps and the range of their sizes.  Two nodes are followed down together only
while the largest overlap that any pair below them could have is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 16
FAN = 8
PAIRS = 1 << 10


def bitmap(members: np.ndarray) -> np.ndarray:
    """The bitmap of 64-bit members, ``WORDS`` unsigned 64-bit integers."""
    bits = np.zeros(64 * WORDS, np.uint8)
    bits[(members * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(54)] = 1
    return np.packbits(bits).view(np.uint64)


def _ones(bits: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bits).sum(axis=1, dtype=np.int64)


class SignatureTree:
    """Sets given by size, number of members that other sets may share, and bitmap of those."""

    def __init__(self, sizes: np.ndarray, shared: np.ndarray, bits: np.ndarray, percent: int):
        self.percent = percent
        self.order = np.lexsort((bits[:, 0], sizes))
        self.shared = shared[self.order]
        bits, low = bits[self.order], sizes[self.order]
        self.levels = [(bits, low, low, self.shared - _ones(bits))]
        while len(self.levels[-1][0]) > 1:
            bits, low, high, extra = self.levels[-1]
            at = np.arange(0, len(bits), FAN)
            self.levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at),
                                np.maximum.reduceat(high, at), np.maximum.reduceat(extra, at)))

    def _possible(self, level: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        bits, low, high, extra = self.levels[level]
        near = ((high[i] * 100 >= self.percent * low[j]) & (high[j] * 100 >= self.percent * low[i]))
        i, j = i[near], j[near]
        if level:
            most = _ones(bits[i] & bits[j]) + np.minimum(extra[i], extra[j])
        else:
            both = bits[i] & bits[j]
            most = np.minimum(self.shared[i] - _ones(bits[i] ^ both), self.shared[j] - _ones(bits[j] ^ both))
        near[near] = most * (100 + self.percent) >= self.percent * (low[i] + low[j])
        return near

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of positions in the input whose Jaccard similarity may reach ``percent``."""
        one = np.zeros(int(len(self.levels) > 1), np.int64)
        todo = [(len(self.levels) - 1, one, one)] if len(one) else []
        step = np.arange(FAN)
        while todo:
            level, i, j = todo.pop()
            if not level:
                yield self.order[i], self.order[j]
                continue
            a = np.repeat(i[:, None] * FAN + step, FAN, axis=1).ravel()
            b = np.tile(j[:, None] * FAN + step, (1, FAN)).ravel()
            level -= 1
            n = len(self.levels[level][0])
            keep = (a < n) & (b < n) & ((a <= b) if level else (a < b))
            a, b = a[keep], b[keep]
            keep = self._possible(level, a, b)
            a, b = a[keep], b[keep]
            todo += [(level, a[k:k + PAIRS], b[k:k + PAIRS]) for k in range(0, len(a), PAIRS)]


def spanning(pairs: Iterator[tuple[np.ndarray, np.ndarray]], label: np.ndarray) \
        -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Of ``pairs`` of positions, enough to connect all that they connect.  Positions with equal
    labels, numbers below their count, are connected already."""
    n = len(label)
    for i, j in pairs:
        while len(i := i[apart := label[i] != label[j]]):
            j = j[apart]
            _, first = np.unique(np.maximum(label[i], label[j]), return_index=True)
            yield i[first], j[first]
            parent = np.arange(n)
            parent[np.maximum(label[i], label[j])[first]] = np.minimum(label[i], label[j])[first]
            while (parent != parent[parent]).any():
                parent = parent[parent]
            label = parent[label]

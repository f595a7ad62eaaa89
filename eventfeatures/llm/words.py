"""Vectorised word and shingle hashing over Arrow text columns.

Words are hashed straight from the column's byte buffer: one polynomial prefix
sum over all bytes gives every word's 64-bit hash by subtraction, without
making a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15 | 1
SLICE_BYTES = 1 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A 64-bit value per byte; capital letters A-Z share those of a-z.
LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
LETTERS[65:91] = LETTERS[97:123]

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n at least; kept between calls."""
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        up = np.full(size, BASE, dtype=np.uint64)
        down = np.full(size, pow(BASE, -1, 1 << 64), dtype=np.uint64)
        up[0] = down[0] = 1
        have = np.multiply.accumulate(up), np.multiply.accumulate(down)
        if size <= 4 * SLICE_BYTES:
            _powers[0] = have
    return have


def text_slices(batches, column: str = "text", max_bytes: int = SLICE_BYTES) \
        -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows in slices of about ``max_bytes`` of text (a longer text comes alone), as
    ``(rows, bytes, offsets)``; null texts count as empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        text = pc.fill_null(batch.column(column), "").cast(pa.large_string())
        off = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
        data = text.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        start = 0
        while start < len(text):
            end = int(np.searchsorted(off, off[start] + max_bytes, side="right")) - 1
            end = min(max(end, start + 1), len(text))
            yield (batch.slice(start, end - start), data[off[start]:off[end]],
                   off[start:end + 1] - off[start])
            start = end
        del text, data
        pa.default_memory_pool().release_unused()


def word_hashes(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and first byte of every word in order, and for each text the index of its first
    word (one more entry than texts).  Words are maximal runs of non-separator bytes."""
    n = len(data)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = np.empty(n + 1, bool)
    inside[:n] = ~separators[data]
    inside[n] = False
    first = inside[:n].copy()
    cuts = offsets[(offsets > 0) & (offsets < n)]
    first[1:] &= ~inside[:n - 1]
    first[cuts] = inside[cuts]
    last = inside[:n] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    up, down = powers(n)
    total = np.empty(n + 1, np.uint64)
    total[0] = 0
    np.cumsum(LETTERS[data] * up[:n], out=total[1:])
    return (mix((total[ends + 1] - total[starts]) * down[starts]), starts,
            np.searchsorted(starts, offsets))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` words; entry i starts at word i."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, width):
        h = h * np.uint64(BASE) + words[k:n + k]
    return mix(h)


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text; a text of fewer words than ``width`` has its
    whole sequence as its only one, a text without words none."""
    runs = shingle_hashes(words, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            s = np.sort(runs[a:b - width + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        elif b > a:
            out.append(shingle_hashes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(runs[:0])
    return out

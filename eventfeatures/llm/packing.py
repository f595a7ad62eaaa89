"""Packing documents into training sequences of several permitted lengths.

Best fit: longest piece first, each into the fullest open sequence that still has room.
Where none has, a sequence opens at the length that costs least a token for what it is likely to
hold, and in the end every sequence shrinks to the shortest length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.token_files import SLICE, word_tokenizer
from eventfeatures.llm.words import text_slices

CAPACITIES = (1_024, 2_048, 4_096)
TOGETHER = 200_000


def token_lengths(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, length`` for each row of ``docs(doc_id, text)``: tokens with an end mark; null
    texts count as empty."""
    def count(batches):
        tokens = word_tokenizer(tokenizer_path, 2)
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            found = tokens.encode(texts, data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([len(t) // 2 + 1 for t in found])], ["doc_id", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, length long")


def attention_cost(length: int) -> float:
    """Work for a training sequence: attention grows with the square of the length, the rest with
    the length.  At 8,192 tokens both weigh the same."""
    return length * (1 + length / 8_192)


def _likely_fill(room: int, at: int, descending: list[int], most: int = 32) -> int:
    """How much of ``room`` the pieces from place ``at`` on would take, the longest that fits first.
    ``descending`` holds the negated lengths from long to short."""
    held = 0
    for _ in range(most):
        at = bisect_left(descending, held - room, at)
        if at == len(descending) or held == room:
            break
        held -= descending[at]
        at += 1
    return held


def best_fit(lengths: np.ndarray, capacities: tuple[int, ...], cost: Callable[[int], float] = attention_cost) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces no longer than the largest capacity: bin, place within it, and by bin its
    final capacity.

    Longest piece first, each goes into the fullest bin with room, on ties the one opened or
    filled last.  A new bin opens at the capacity with the least ``cost`` per token of what it
    is likely to hold, on ties the smallest.
    """
    sizes = sorted(capacities)
    final = lambda used: sizes[bisect_left(sizes, used)]
    bins, places, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), []
    room: dict[int, list[int]] = {}
    rooms: list[int] = []
    order = np.argsort(-lengths, kind="stable")
    descending = (-lengths[order]).tolist()
    for at, i in enumerate(order.tolist()):
        n = -descending[at]
        k = bisect_left(rooms, n)
        if k < len(rooms):
            space = rooms[k]
            b = room[space].pop()
            if not room[space]:
                del room[space], rooms[k]
        else:
            fill = {c: n + _likely_fill(c - n, at + 1, descending) for c in sizes if c >= n}
            space = min(fill, key=lambda c: (cost(final(fill[c])) / fill[c], c))
            b = len(used)
            used.append(0)
        bins[i], places[i] = b, used[b]
        used[b] += n
        if space := space - n:
            if space not in room:
                room[space] = []
                insort(rooms, space)
            room[space].append(b)
    return bins, places, np.array([final(n) for n in used], np.int64)


def pack(lengths: DataFrame, capacities: tuple[int, ...] = CAPACITIES,
         cost: Callable[[int], float] = attention_cost) -> DataFrame:
    """Pack ``lengths(doc_id, length)``; a row for each piece of a document.

    A document longer than the largest capacity is cut into pieces of that capacity and a
    rest; nothing is dropped.  Lengths that are null or below 1 take no room and have no row.
    Rows are packed in sets of about 200,000, each within one task, so that only the last few
    sequences of a set stay less than full.  Repeated ids are packed separately.  ``cost`` gives
    the price of a sequence by its length, by which sequences of different lengths are chosen.
    Returns ``sequence, capacity, place, doc_id, start, length``: the tokens from ``start`` of
    the document stand at ``place`` of the sequence.
    """
    largest = max(capacities)

    def packed(ids: pa.Array, lengths: np.ndarray, number: int):
        pieces = -(-lengths // largest)
        doc = np.repeat(np.arange(len(lengths)), pieces)
        start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
        length = np.minimum(lengths[doc] - start, largest)
        bins, places, capacity = best_fit(length, capacities, cost)
        order = np.lexsort((places, bins))
        first = (TaskContext.get().partitionId() << 40) + (number << 24 if number else 0)
        columns = [bins + first, capacity[bins], places]
        for at in range(0, len(order), 100_000):
            o = order[at:at + 100_000]
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[o]) for c in columns), ids.take(pa.array(doc[o])), pa.array(start[o]), pa.array(length[o])],
                ["sequence", "capacity", "place", "doc_id", "start", "length"])

    def read(batches):
        held, rows, number = [], 0, 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= TOGETHER:
                yield from flush(held, number)
                held, rows, number = [], 0, number + 1
        if rows:
            yield from flush(held, number)

    def flush(held, number):
        table = pa.Table.from_batches(held).combine_chunks()
        return packed(table["doc_id"].combine_chunks(), table["length"].to_numpy(), number)

    kind = lengths.schema["doc_id"].dataType.simpleString()
    return lengths.where("length > 0").select("doc_id", F.col("length").cast("long")).mapInArrow(
        read, f"sequence long, capacity long, place long, doc_id {kind}, start long, length long")

"""Token sequences of one length, packed first-fit decreasing in random groups of documents.

Documents are dealt at random over the tasks and packed in groups that fit in memory.  What a
document has beyond whole sequences is placed, longest first, into the first open sequence
with room.  A tournament tree over the free room of all sequences finds that one in a few steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventfeatures.llm.token_files import SLICE, id_width, word_tokenizer
from eventfeatures.llm.words import text_slices

GROUP_TOKENS = 4_000_000


class Tournament:
    """Free room of numbered bins; each inner node holds the most room found below it."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, length: int) -> int:
        """Take ``length`` from the first bin with that much room and return its number."""
        room, at = self.room, 1
        while at < self.leaves:
            at *= 2
            if room[at] < length:
                at += 1
        found = at - self.leaves
        room[at] -= length
        while at > 1:
            at //= 2
            most = max(room[2 * at], room[2 * at + 1])
            if room[at] == most:
                break
            room[at] = most
        return found


def first_fit(lengths: list[int], capacity: int) -> list[int]:
    """The bin of each length, none above ``capacity``, given from long to short."""
    tree = Tournament(len(lengths), capacity)
    return [tree.place(n) for n in lengths]


def plan(lengths: np.ndarray, capacity: int, least_filled: float = 0.99) -> np.ndarray:
    """Pieces of documents with these lengths: ``document, start, length, sequence, place``.

    Whole sequences are cut off the front of long documents, and first fit places the rests.
    The few sequences that stay less than ``least_filled`` full are joined and cut anew into
    whole ones, and what is left into lengths that are powers of two, which need no padding.
    """
    whole = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), whole)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(whole) - whole, whole)) * capacity
    long = np.stack((doc, start, np.full(len(doc), capacity), np.arange(len(doc)), np.zeros_like(doc)))

    rest = lengths - whole * capacity
    order = np.argsort(-rest, kind="stable")[:np.count_nonzero(rest)]
    bins = np.array(first_fit(rest[order].tolist(), capacity), np.int64)
    used = np.bincount(bins, rest[order]).astype(np.int64)
    by_bin = np.lexsort((bins, used[bins] < least_filled * capacity))
    order, bins = order[by_bin], bins[by_bin]
    ends = np.cumsum(rest[order])
    firsts = ends - rest[order]

    kept = int(np.count_nonzero(used[bins] >= least_filled * capacity))
    _, at = np.unique(bins[:kept], return_index=True)
    base = int(ends[kept - 1]) if kept else 0
    left = int(ends[-1]) - base if len(ends) else 0
    sizes = [capacity] * (left // capacity) + [1 << k for k in range(capacity.bit_length())[::-1]
                                               if left % capacity >> k & 1]
    heads = np.concatenate((firsts[at], base + np.cumsum([0, *sizes])[:-1])).astype(np.int64)
    edges = np.unique(np.concatenate((firsts, heads))).astype(np.int64)
    piece = np.searchsorted(firsts, edges, side="right") - 1
    sequence = np.searchsorted(heads, edges, side="right") - 1
    length = np.diff(edges, append=base + left)
    short = np.stack((order[piece], whole[order[piece]] * capacity + edges - firsts[piece], length,
                      sequence + len(doc), edges - heads[sequence])) if len(edges) else long[:, :0]
    return np.concatenate((long, short), axis=1).T


def packed_tokens(docs: DataFrame, tokenizer_path: str, capacity: int = 2_048, end_id: int = 1,
                  group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise ``docs(doc_id, text)`` and pack the ids, each text followed by ``end_id``.

    Returns a row for each piece: ``doc_id, start, length, doc_tokens, sequence_id, offset`` and
    ``ids``, its token ids as little-endian unsigned 32-bit integers.  Every id lies in exactly
    one piece, and the pieces of a sequence follow one another without gaps from offset 0.
    Null texts count as empty; repeated rows are packed separately; other columns are ignored.
    A longer text than ``group_tokens`` makes a group of its own.
    """
    width = id_width(tokenizer_path)

    def pack(held, names, first):
        lengths = np.array([len(t) // width for t in held])
        pieces = plan(lengths, capacity)
        for at in range(0, len(pieces), 2_000):
            doc, start, length, sequence, place = pieces[at:at + 2_000].T
            ids = [np.frombuffer(held[d], f"<u{width}", n, s * width).astype("<u4").tobytes()
                   for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array(doc)), *map(pa.array, (start, length, lengths[doc], sequence + first, place)),
                 pa.array(ids, pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def read(batches):
        tokens = word_tokenizer(tokenizer_path, width)
        end = np.array([end_id], tokens.dtype).tobytes()
        held, names, size, first = [], [], 0, TaskContext.get().partitionId() << 40
        for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
            texts = [t or "" for t in rows.column("text").to_pylist()]
            held += [t + end for t in tokens.encode(texts, data, offsets)]
            names.append(rows.column("doc_id"))
            size += sum(map(len, held[-len(texts):])) // width
            if size >= group_tokens:
                yield from pack(held, pa.concat_arrays(names), first)
                held, names, size, first = [], [], 0, first + size
        if held:
            yield from pack(held, pa.concat_arrays(names), first)

    kind = docs.schema["doc_id"].dataType.simpleString()
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return docs.select("doc_id", "text").repartition(n).mapInArrow(
        read, f"doc_id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

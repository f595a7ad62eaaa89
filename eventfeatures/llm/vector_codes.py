"""Vectors compressed to one byte per part by codebooks learned from all of them.

Components become integers, a vector is cut into equal parts, and every part position learns
its own entries by repeated assignment and averaging.  To save distances between rounds, each
part keeps its closest entries with lower bounds of their distances, in order, and one outer
bound for all other entries.  Entries that moved loosen the bounds; only where these leave a
doubt are distances computed, in whole numbers, so results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import new_folder, stored

CHUNK = 32_768
BLOCK = 2_048
CLOSEST = 8
#: Components at or above this size are refused, as their squared distances may exceed 64 bits.
LARGEST = 1 << 27


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances between rows of two equally long lists of integer vectors."""
    return np.square(x.astype(np.int64) - y).sum(axis=-1)


def all_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``x`` to every entry."""
    top = int(max(np.abs(x).max(), np.abs(book).max()))
    if 4 * top * top * x.shape[1] >= 1 << 53:
        return np.stack([distances(x, entry) for entry in book], axis=1)
    x, book = x.astype(np.float64), book.astype(np.float64)
    return np.square(x).sum(axis=1)[:, None] - 2 * (x @ book.T) + np.square(book).sum(axis=1)


def _below(squares: np.ndarray) -> np.ndarray:
    """A 32-bit number surely not above the root of each square."""
    return (np.sqrt(squares) * (1 - 1e-6) - 1e-3).astype(np.float32)


@dataclass
class Bounds:
    """For each part: its closest entries, the assigned one first and the others by bound, lower
    bounds of their distances, and one lower bound for all entries that are not listed."""

    near: np.ndarray
    lower: np.ndarray
    outer: np.ndarray

    @classmethod
    def search(cls, x: np.ndarray, book: np.ndarray, closest: int) -> tuple[Bounds, np.ndarray]:
        """Bounds from all distances, and the squared distance to the nearest entry (the lowest
        index of equally near ones)."""
        closest = min(closest, len(book))
        near, lower, outer, best = [], [], [], []
        for at in range(0, len(x), BLOCK):
            d = all_distances(x[at:at + BLOCK], book)
            row = np.arange(len(d))
            first = d.argmin(axis=1)
            best.append(d[row, first].astype(np.int64))
            d[row, first] = -1
            order = np.argpartition(d, min(closest, len(book) - 1), axis=1)
            order = np.take_along_axis(order, np.take_along_axis(d, order[:, :closest], 1).argsort(axis=1), 1)
            found = np.take_along_axis(d, order, 1)
            found[:, 0] = best[-1]
            near.append(order.astype(np.uint8))
            lower.append(_below(found))
            rest = np.full(len(d), np.inf, np.float32)
            if closest < len(book):
                np.put_along_axis(d, order, np.iinfo(np.int64).max, 1)
                rest = _below(d.min(axis=1))
            outer.append(rest)
        return cls(*map(np.concatenate, (near, lower, outer))), np.concatenate(best)

    def moved(self, x: np.ndarray, book: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Adjust to entries that moved ``by`` these distances; returns the new squared distances."""
        row = np.arange(len(x))
        best = distances(x, book[self.near[:, 0]])
        reach = np.sqrt(best) * (1 + 1e-6) + 1e-3
        self.lower = self.lower * np.float32(1 - 1e-6) - by[self.near].astype(np.float32) - np.float32(1e-3)
        self.outer = self.outer * np.float32(1 - 1e-6) - np.float32(by.max()) - np.float32(1e-3)
        self.lower[:, 0] = _below(best)
        lost = self.outer <= reach
        doubt = (self.lower <= reach[:, None]) & ~lost[:, None]
        doubt[:, 0] = False
        i, j = np.nonzero(doubt)
        if len(i):
            entry = self.near[i, j]
            exact = distances(x[i], book[entry])
            self.lower[i, j] = _below(exact)
            order = np.lexsort((entry, exact, i))
            order = order[np.append(True, i[order][1:] != i[order][:-1])]
            i, j, entry, exact = i[order], j[order], entry[order], exact[order]
            closer = (exact < best[i]) | (exact == best[i]) & (entry < self.near[i, 0])
            i, j = i[closer], j[closer]
            for own in (self.near, self.lower):
                own[i, 0], own[i, j] = own[i, j], own[i, 0]
            best[i] = exact[closer]
        if lost.any():
            fresh, best[lost] = Bounds.search(x[lost], book, self.near.shape[1])
            self.near[lost], self.lower[lost], self.outer[lost] = fresh.near, fresh.lower, fresh.outer
        self._adapt(np.count_nonzero(doubt, axis=1), row)
        return best

    def _adapt(self, doubts: np.ndarray, row: np.ndarray) -> None:
        """Put the listed entries in order and drop those beyond what most parts looked at."""
        order = np.concatenate((np.zeros((len(row), 1), np.int64), self.lower[:, 1:].argsort(axis=1) + 1), axis=1)
        keep = min(order.shape[1], 2 + int(np.quantile(doubts, 0.98)))
        self.lower = np.take_along_axis(self.lower, order, 1)
        if keep < order.shape[1]:
            self.outer = np.minimum(self.outer, self.lower[:, keep])
        self.near = np.take_along_axis(self.near, order[:, :keep], 1)
        self.lower = self.lower[:, :keep]


def _usable(vector: str, scale: int) -> str:
    """SQL test for vectors without null, infinite, NaN or excessive components."""
    return (f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) "
            f"AND abs(x) < {LARGEST / scale}D)")


def _chunks(width: int, scale: int, keep: list[str]):
    """Rows of up to ``CHUNK`` vectors: their kept columns and their integer components."""
    def read(batches):
        held, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK):
                part = batch.slice(at, CHUNK)
                if size + part.num_rows > CHUNK:
                    yield chunk(held)
                    held, size = [], 0
                held.append(part)
                size += part.num_rows
        if size:
            yield chunk(held)

    def chunk(held):
        table = pa.Table.from_batches(held).combine_chunks()
        x = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        x = np.floor(x.astype(np.float64) * scale).astype(np.int64)
        x = x.astype(np.int16 if np.abs(x).max() < 1 << 15 else np.int32)
        kept = pa.StructArray.from_arrays([table[c].combine_chunks() for c in keep], keep)
        return pa.RecordBatch.from_arrays(
            [pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept), pa.array([x.tobytes()], pa.binary()),
             pa.array([x.itemsize], pa.int32())], ["kept", "vectors", "itemsize"])
    return read


def _assign(width: int, parts: int, books: np.ndarray, moves: np.ndarray | None):
    """Assigns each chunk's parts to their nearest entries and adds up what each entry got."""
    def read(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                value = lambda name: batch.column(name)[row]
                x = np.frombuffer(value("vectors").as_buffer(), f"i{value('itemsize').as_py()}").reshape(-1, parts, width)
                n, state, error, sums = len(x), [], np.zeros(len(x), np.int64), []
                for p, book in enumerate(books):
                    own = np.ascontiguousarray(x[:, p])
                    if moves is None:
                        bounds, best = Bounds.search(own, book, CLOSEST)
                    else:
                        near, lower, outer = (np.frombuffer(value("bounds")[p][k].as_buffer(), t) for k, t in
                                              (("near", np.uint8), ("lower", np.float32), ("outer", np.float32)))
                        bounds = Bounds(near.reshape(n, -1).copy(), lower.reshape(n, -1), outer)
                        best = bounds.moved(own, book, moves[p])
                    error += best
                    code = bounds.near[:, 0]
                    sums += [np.bincount(code, minlength=len(book)),
                             *(np.bincount(code, own[:, k], len(book)) for k in range(width))]
                    state.append({"near": bounds.near.tobytes(), "lower": bounds.lower.tobytes(),
                                  "outer": bounds.outer.tobytes()})
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, 1) for c in ("kept", "vectors", "itemsize")),
                     pa.array([state], BOUNDS), pa.array([error.tobytes()], pa.binary()),
                     pa.array([np.concatenate(sums).astype(np.int64)], pa.list_(pa.int64()))],
                    ["kept", "vectors", "itemsize", "bounds", "errors", "sums"])
    return read


BOUNDS = pa.list_(pa.struct([(c, pa.binary()) for c in ("near", "lower", "outer")]))


def _codes(batches):
    """A row for each vector of the chunks."""
    for batch in batches:
        for row in range(batch.num_rows):
            kept = batch.column("kept")[row].values
            near = [np.frombuffer(b["near"].as_buffer(), np.uint8).reshape(len(kept), -1)[:, 0]
                    for b in batch.column("bounds")[row]]
            text = np.stack(near, axis=1).tobytes().hex()
            step = 2 * len(near)
            yield pa.RecordBatch.from_arrays(
                [*kept.flatten(), pa.array([text[k:k + step] for k in range(0, len(text), step)], pa.string()),
                 pa.array(np.frombuffer(batch.column("errors")[row].as_buffer(), np.int64))],
                [*kept.type.names, "code", "error"])


def compress(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", keep: tuple[str, ...] = (),
             parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, list]:
    """Codes for all ``vectors``, and the codebooks: for each part, its entries' components.

    A component x becomes ``floor(scale * x)``.  Codebooks start as the parts of the ``entries``
    (256 at most) vectors with the smallest keys; equal keys go by their vectors and null keys
    come last.  In each of ``rounds`` rounds every part goes to the nearest entry of its
    position (the lowest of equally near ones), and entries become the floor of their parts'
    mean; entries without parts stay.  Parts are assigned once more at the end.

    Left out are vectors that are null, hold null, NaN or infinite components or some of
    131,072 or more (at ``scale`` 1024), or differ in length from the vector with the smallest
    key; that length must be a multiple of ``parts``.  Repeated rows each get their row.
    Returns ``key``, the columns named in ``keep``, ``code`` (two hexadecimal digits per part)
    and ``error`` (squared distances to the entries, summed over the parts).
    """
    if not 1 <= entries <= 256:
        raise ValueError(f"entries must be between 1 and 256, got {entries}")
    spark, names = vectors.sparkSession, list(dict.fromkeys([key, *keep]))
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in names}
    usable = vectors.where(_usable(f"`{vector}`", scale)).where(F.size(vector) > 0)
    first = usable.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()
    length = len(first[0][0]) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    width = length // parts
    usable = usable.where(F.size(vector) == length)
    if any(len(r[0]) != length for r in first):
        first = usable.orderBy(F.asc_nulls_last(key), vector).select(vector).limit(entries).collect()
    books = np.floor(np.array([r[0] for r in first], np.float64).reshape(-1, parts, width) * scale)
    books = np.ascontiguousarray(books.astype(np.int64).transpose(1, 0, 2))

    folder, moves = new_folder(spark, "vector-codes"), None
    kept = f"kept array<struct<{','.join(f'`{c}`:{k}' for c, k in kinds.items())}>>"
    table = usable.select(*names, F.col(vector).alias("vector")) if vector not in names else \
        usable.select(*names, F.col(vector)).withColumn("vector", F.col(vector))
    table = table.mapInArrow(_chunks(width, scale, names), f"{kept}, vectors binary, itemsize int")
    schema = (f"{kept}, vectors binary, itemsize int, bounds array<struct<near:binary,lower:binary,outer:binary>>, "
              "errors binary, sums array<long>")
    for step in range(rounds + 1):
        table = stored(table.mapInArrow(_assign(width, parts, books, moves), schema), f"{folder}/{step}")
        if step < rounds:
            found = np.zeros(parts * (width + 1) * books.shape[1], np.int64)
            for r in table.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("sum")).collect():
                found[r.pos] = r.sum
            found = found.reshape(parts, width + 1, -1)
            count = found[:, 0, :, None]
            means = np.where(count > 0, found[:, 1:].transpose(0, 2, 1) // np.maximum(count, 1), books)
            moves = np.sqrt(np.square((means - books).astype(np.float64)).sum(axis=2)) * (1 + 1e-9)
            books = means
    codes = table.select("kept", "bounds", "errors").mapInArrow(
        _codes, f"{', '.join(f'`{c}` {k}' for c, k in kinds.items())}, code string, error long")
    return codes, books.tolist()

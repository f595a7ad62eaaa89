"""Texts rearranged so that a model learns to fill in their middle.

A text is cut at two line ends into prefix, middle and suffix.  Each part gets a marker in
front, and the parts change places: prefix, suffix, middle (``psm``) or suffix, prefix, middle
(``spm``).  Both orders are one rotation of neighbouring blocks, done in place by three
reversals, and the opposite rotation gives the text back.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventfeatures.llm.words import text_slices

MARKERS = ("<P>", "<S>", "<M>")
LINE_FEED = 10


def rotate(text: bytearray, start: int, cut: int, end: int) -> None:
    """Exchange ``text[start:cut]`` and ``text[cut:end]`` in place."""
    whole = np.frombuffer(text, np.uint8)
    for a, b in ((start, cut), (cut, end), (start, end)):
        whole[a:b] = whole[a:b][::-1]


def line_ends(text: np.ndarray) -> np.ndarray:
    """Where each line of the UTF-8 bytes ends; what follows the last line feed is a line too."""
    ends = np.flatnonzero(text == LINE_FEED) + 1
    return ends if not len(text) or text[-1] == LINE_FEED else np.append(ends, len(text))


def rearranged(text: bytes, first: int, second: int, form: str, markers: tuple[bytes, ...]) -> bytearray:
    """``text`` with its middle, ``text[first:second]``, at the end."""
    p, s, m = markers
    out = bytearray(text)
    out[second:second] = s
    out[first:first] = m
    out[0:0] = p
    middle = len(p) + first
    rotate(out, 0 if form == "spm" else middle, middle + len(m) + second - first, len(out))
    return out


def original(text: bytes, form: str, markers: tuple[bytes, ...]) -> bytes:
    """The text that :func:`rearranged` was given."""
    if form == "plain":
        return text
    out, (p, s, m) = bytearray(text), markers
    middle = out.index(m)
    start = 0 if form == "spm" else out.index(s)
    moved = out.index(p) if form == "spm" else middle
    rotate(out, start, moved, len(out))
    suffix = len(out) - (moved - start)
    middle = out.index(m)
    for at, marker in ((suffix, s), (middle, m), (0, p)):
        del out[at:at + len(marker)]
    return bytes(out)


def choices(doc_id: int | None, seed: int) -> tuple[int, ...]:
    """Four 32-bit numbers that depend on the document and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return tuple(np.frombuffer(digest[:16], ">u4").tolist())


def _characters(text: np.ndarray) -> int:
    return int(np.count_nonzero((text & 0xC0) != 0x80))


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50,
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``doc_id, n_lines, form, prefix_chars, middle_chars, output``, a row for each of ``docs``.

    The cuts fall between any two lines, chosen by a hash of seed and document id, so repeated
    ids with equal texts get equal rows, and a null id counts as an empty one.  ``percent`` of
    the documents are rearranged, ``spm_percent`` of them with the suffix first.  The others,
    and texts that are null, empty or hold a marker, stay ``plain``: their output is the text
    and the lengths are null.  Texts are never shortened; other columns are ignored.
    """
    known = tuple(m.encode() for m in markers)
    overlap = any(a[:n] == b[-n:] for a in known for b in known for n in range(1, len(a)))
    if not all(known) or overlap or any(a in b for a in known for b in known if a is not b) or len(set(known)) < 3:
        raise ValueError(f"markers must not be empty or run into one another: {markers}")

    def cut(doc_id, text):
        h1, h2, h3, h4 = choices(doc_id, seed)
        ends = line_ends(text)
        raw = text.tobytes()
        if not raw or h3 % 100 >= percent or any(m in raw for m in known):
            return len(ends), "plain", None, None, raw
        first, second = (int(ends[k - 1]) if k else 0
                         for k in sorted((h1 % (len(ends) + 1), h2 % (len(ends) + 1))))
        form = "spm" if h4 % 100 < spm_percent else "psm"
        return (len(ends), form, _characters(text[:first]), _characters(text[first:second]),
                bytes(rearranged(raw, first, second, form, known)))

    def read(batches):
        for rows, data, offsets in text_slices(batches):
            ids = rows.column("doc_id")
            found = [cut(i, data[a:b]) for i, a, b in zip(ids.to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            n, form, prefix, middle, output = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).view(pa.string())],
                ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        read, f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored(rows: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """``rows`` of :func:`fill_in_middle` with the original text added as ``text``."""
    known = tuple(m.encode() for m in markers)

    def read(batches):
        for part, data, offsets in text_slices(batches, "output"):
            texts = [original(data[a:b].tobytes(), form, known) for form, a, b in zip(
                part.column("form").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).view(pa.string())],
                                             [*part.schema.names, "text"])

    return rows.mapInArrow(read, f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, text string")

"""A positional inverted index over documents, and phrases of test sets found through it.

The index is split by document into segments.  A segment lists, for every word in it, all
the places where the word stands, in files on shared storage.  A phrase is looked up from
its rarest word: the places of that word, shifted to where the phrase would start, are
intersected with those of the other words.  Allowing each word to stand a little off its
place gives proximity matches.
"""

from __future__ import annotations

import json
from functools import lru_cache
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import new_folder, open_folder, read_file, stored, write_file
from eventfeatures.llm.words import NOT_ALPHANUMERIC, text_slices, word_hashes

SEGMENT_WORDS = 1_000_000
GAP = 64
PLACE = np.uint64(32)
BLOCK_ITEMS = 2_000
CANDIDATES = 4_000_000


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Write the segments of ``docs(doc_id, text)`` to ``folder``.

    Words are runs of digits, letters and non-ASCII characters, with A-Z in lower case; null
    has none.  Returns ``segment, ordinal, doc_id, n_words``, a row for each input row.
    """
    def build(batches):
        name, words, firsts, ids = TaskContext.get().partitionId(), [], [], []
        number = 0

        def segment():
            counts = np.concatenate([np.diff(f) for f in firsts])
            starts = np.concatenate(([0], np.cumsum(counts + GAP)))[:-1]
            _write_segment(folder, f"{name}-{number}", np.concatenate(words), counts, starts)
            return pa.RecordBatch.from_arrays(
                [pa.array([f"{name}-{number}"] * len(counts)), pa.array(np.arange(len(counts))),
                 pa.concat_arrays(ids), pa.array(counts)], ["segment", "ordinal", "doc_id", "n_words"])

        for rows, data, offsets in text_slices(batches):
            found, _, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
            words.append(found)
            firsts.append(first)
            ids.append(rows.column("doc_id"))
            if sum(map(len, words)) > SEGMENT_WORDS:
                yield segment()
                words, firsts, ids, number = [], [], [], number + 1
        if ids:
            yield segment()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stored(docs.select("doc_id", "text").mapInArrow(
        build, f"segment string, ordinal long, doc_id {kind}, n_words long"), f"{folder}/documents")


def _write_segment(folder: str, name: str, words, counts, starts) -> None:
    """``name.terms``: the word hashes in order; ``name.places``: how often each occurs, then all
    places by word, then the documents' first places."""
    places = (np.arange(len(words)) + np.repeat(starts - np.cumsum(counts) + counts, counts)).astype(np.uint64)
    order = np.argsort(words)
    words = words[order]
    new = np.concatenate(([True], words[1:] != words[:-1])) if len(words) else np.zeros(0, bool)
    posting = (np.cumsum(new).astype(np.uint64) << PLACE) | places[order]
    posting.sort()
    often = np.diff(np.flatnonzero(new), append=len(words))
    write_file(folder, f"{name}.terms", [words[new].tobytes()])
    write_file(folder, f"{name}.places", [x.astype("<u4").tobytes() for x in (often, posting, starts)])


class Segment:
    """One segment in memory: ``postings`` are (term number << 32 | place), ascending."""

    def __init__(self, folder: str, name: str):
        self.terms = np.frombuffer(read_file(folder, f"{name}.terms"), np.uint64)
        numbers = np.frombuffer(read_file(folder, f"{name}.places"), "<u4")
        self.often = numbers[:len(self.terms)].astype(np.int64)
        self.ends = np.cumsum(self.often)
        total = int(self.ends[-1]) if len(self.ends) else 0
        self.postings = ((np.repeat(np.arange(len(self.terms), dtype=np.uint64), self.often) << PLACE)
                         | numbers[len(self.terms):len(self.terms) + total])
        self.starts = numbers[len(self.terms) + total:].astype(np.int64)

    def find(self, phrases: np.ndarray, slop: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, start)`` of each match of the phrases, rows of equally many word hashes,
        with every word at most ``slop`` places from where it belongs."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.terms) or not len(phrases):
            return none
        term = np.searchsorted(self.terms, phrases)
        known = (self.terms[np.minimum(term, len(self.terms) - 1)] == phrases).all(axis=1)
        which, term = np.flatnonzero(known), term[known]
        often = self.often[term]
        order = np.argsort(often, axis=1)
        rarest = np.take_along_axis(often, order[:, :1], 1)[:, 0]
        found = [none]
        groups = np.cumsum(rarest) // CANDIDATES
        for group in np.unique(groups):
            rows = np.flatnonzero(groups == group)
            found.append(self._intersect(which[rows], term[rows], order[rows], rarest[rows], slop))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _intersect(self, which, term, order, rarest, slop):
        row = np.repeat(np.arange(len(which)), rarest)
        first = term[np.arange(len(which)), order[:, 0]]
        at = np.arange(len(row)) - np.repeat(np.cumsum(rarest) - self.ends[first], rarest)
        start = (self.postings[at] & np.uint64(0xFFFFFFFF)).astype(np.int64) - order[row, 0]
        for k in range(1, term.shape[1]):
            place = start + order[row, k]
            word = term[row, order[row, k]].astype(np.uint64) << PLACE
            low = word | np.maximum(place - slop, 0).astype(np.uint64)
            at = np.minimum(np.searchsorted(self.postings, low), len(self.postings) - 1)
            hit = ((self.postings[at] >= low) & (place + slop >= 0)
                   & (self.postings[at] <= (word | np.maximum(place + slop, 0).astype(np.uint64))))
            row, start = row[hit], start[hit]
        return which[row], start


def _phrases(texts: list[str | None], window: int) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By length: the windows of each text (``window`` words, or all of a shorter text) and the
    number of the text that each comes from."""
    out: dict[int, list] = {}
    number = 0
    for _, data, offsets in text_slices([pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})]):
        words, _, first = word_hashes(data, offsets, NOT_ALPHANUMERIC)
        for a, b in zip(first[:-1], first[1:]):
            if b > a:
                rows = np.lib.stride_tricks.sliding_window_view(words[a:b], min(window, b - a))
                out.setdefault(rows.shape[1], []).append((rows, np.full(len(rows), number)))
            number += 1
    return {n: tuple(np.concatenate(x) for x in zip(*v)) for n, v in out.items()}


def _write_block(folder: str, items: pa.Table, window: int) -> None:
    """The hashed phrases of one block of items, for all tasks that search for them."""
    out = BytesIO()
    phrases = {f"{kind}{n}": x for n, both in _phrases(items["text"].to_pylist(), window).items()
               for kind, x in zip(("phrases", "item"), both)}
    np.savez(out, ids=np.frombuffer(json.dumps(items["item_id"].to_pylist()).encode(), np.uint8), **phrases)
    write_file(folder, f"{items['block'][0].as_py()}.phrases", [out.getvalue()])


@lru_cache(maxsize=4)
def _block(folder: str, block: int) -> tuple[list[str], dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Item ids and phrases by length; a block that no item fell into has none."""
    store, path = open_folder(folder)
    if not store.get_file_info(f"{path}/{block}.phrases").is_file:
        return [], {}
    with np.load(BytesIO(read_file(folder, f"{block}.phrases"))) as found:
        lengths = [int(k.removeprefix("item")) for k in found if k.startswith("item")]
        return (json.loads(found["ids"].tobytes()),
                {n: (found[f"phrases{n}"], found[f"item{n}"]) for n in lengths})


def _matches(segment: Segment, items: list[str], phrases_by_length: dict, slop: int) -> list[dict]:
    """A row for each document with matches: covered spans, items found, items found nearby."""
    hits, near = [], []
    for length, (phrases, item) in phrases_by_length.items():
        which, start = segment.find(phrases)
        hits.append((start, np.full(len(start), length), item[which]))
        if slop:
            which, start = segment.find(phrases, slop)
            near.append((np.maximum(start + slop, 0), np.full(len(start), length), item[which]))
    rows: dict[int, dict] = {}
    for found, key in ((hits, "items"), (near, "near_items")):
        if not found:
            continue
        start, length, item = (np.concatenate(x) for x in zip(*found))
        doc = np.searchsorted(segment.starts, start, side="right") - 1
        for d, n in np.unique(np.stack((doc, item), 1), axis=0).tolist():
            row = rows.setdefault(d, {"ordinal": d, "spans": [], "items": [], "near_items": []})
            row[key].append(items[n])
        if key == "items" and len(start):
            spans = np.unique(np.stack((doc, start - segment.starts[doc], length), 1), axis=0)
            reach = spans[:, 1] + spans[:, 2]
            apart = np.ones(len(spans), bool)
            top = np.maximum.accumulate(reach + (doc_base := spans[:, 0] << 33))
            apart[1:] = spans[1:, 1] + doc_base[1:] > top[:-1]
            ends = np.append(np.flatnonzero(apart)[1:], len(spans)) - 1
            for d, a, b in zip(spans[apart, 0].tolist(), spans[apart, 1].tolist(), (top - doc_base)[ends].tolist()):
                rows[d]["spans"].append({"start": a, "end": b})
    return list(rows.values())


def find_items(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Which texts of ``items(item_id, text)`` occur in ``docs(doc_id, text)``, a row per document.

    An item occurs where ``window`` of its words in a row do, or all words of a shorter one;
    it occurs nearby if each of them is at most ``slop`` places off (with ``slop`` 0: not
    looked for).  Texts that are null or without words match nothing; a null item id counts
    as an empty one, and items that share an id count once.  Repeated documents each get
    a row.  Returns ``doc_id, n_words, n_hit`` (words inside matches), ``items, near_items``.

    Items are hashed once, in blocks of about 2,000, and each block is searched in every segment
    of the index by a task of its own.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "phrase-index")
    rows = build_index(docs, folder)
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    blocks = max(1, -(-items.count() // BLOCK_ITEMS))
    written = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(blocks))).groupBy("block").applyInArrow(
        lambda t: _write_block(folder, t, window) or t.select(["block"]).slice(0, 1), "block long")
    written.write.format("noop").mode("overwrite").save()
    kind = "spans array<struct<start:long,end:long>>, items array<string>, near_items array<string>"

    def search(batches):
        for batch in batches:
            for task in batch.to_pylist():
                found = _matches(Segment(folder, task["segment"]), *_block(folder, task["block"]), slop)
                for at in range(0, len(found), 5_000):
                    yield pa.RecordBatch.from_pylist(
                        [{"segment": task["segment"], **r} for r in found[at:at + 5_000]], schema)

    strings = pa.list_(pa.string())
    schema = pa.schema([("segment", pa.string()), ("ordinal", pa.int64()),
                        ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        ("items", strings), ("near_items", strings)])
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Dealt out by number: by key, Spark would put the few small rows into one task.
    hits = (rows.select("segment").distinct()
            .select("segment", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")).repartition(n)
            .mapInArrow(search, f"segment string, ordinal long, {kind}"))
    every = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c))))
    hits = hits.groupBy("segment", "ordinal").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        every("items").alias("items"), every("near_items").alias("near_items"))
    covered = F.expr("aggregate(spans, named_struct('reach', 0L, 'n', 0L), (a, s) -> named_struct("
                     "'reach', greatest(a.reach, s.end), 'n', a.n + greatest(0L, s.end - greatest(a.reach, s.start)))).n")
    none = F.array().cast("array<string>")
    return rows.join(hits, ["segment", "ordinal"], "left").select(
        "doc_id", "n_words", F.coalesce(covered, F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def without_items(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` without the documents in which an item occurs, with all other columns.

    Texts that are null or without words stay.  All rows that share the id of a dropped one go,
    null ids included.
    """
    hit = find_items(docs, items, window).where("n_hit > 0").select(F.col("doc_id").alias("hit_id")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")

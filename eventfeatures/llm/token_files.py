"""Tokenised corpora as flat unsigned integer files.

A token folder holds, for each shard, ``N.ids`` (the token ids of its documents one
after another) and ``N.idx`` (64-bit integers: where each document starts in ``N.ids``,
then the end of the last one, then the documents' ids).  Shards are in ascending document
order.  A document's position in the whole corpus is its shard's base, a prefix sum over
the shards' lengths, plus its start within the shard.  Readers map the files into memory.
"""

from __future__ import annotations

import json
import zlib
from functools import lru_cache
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.llm.files import read_file, write_file
from eventfeatures.llm.words import text_slices

CACHED_WORDS = 300_000
SLICE = 4 << 20
NULL_ID = -2**63
SHARDS = "shard int, base long, n_docs long, n_tokens long, width int"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


BYTES = np.arange(256)
PLAIN = np.array([chr(c).isalnum() for c in range(128)] + [False] * 128)
#: ASCII characters other than letters and digits.
MARKS = (BYTES < 128) & ~PLAIN
#: First bytes of accented Latin and of Cyrillic letters; the signs for times and division, which
#: share one, end in the bytes of ``SIGNS``.
LETTERS = np.isin(BYTES, [0xC3, 0xC4, 0xC5, 0xD0, 0xD1])
SIGNS = np.isin(BYTES, [0x97, 0xB7])
BREAKS = np.isin(BYTES, [ord(c) for c in " \t\n\r"])
SPACES = np.array([c < 128 and chr(c).isspace() for c in range(256)])
#: White space beyond ASCII, such as the no-break space: its UTF-8 bytes as one number.
WIDE_SPACES = [int.from_bytes(chr(c).encode().ljust(3, b"\0")) for c in range(128, 0xD800) if chr(c).isspace()]
#: First bytes of such white space.
WIDE = np.isin(BYTES, [n >> 16 for n in WIDE_SPACES])


def white_space(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to white space."""
    white = SPACES[data]
    at = np.flatnonzero(WIDE[data])
    if len(at):
        size = np.where(data[at] < 0xE0, 2, 3)
        code = data[at].astype(np.int64) << 16 | data[at + 1].astype(np.int64) << 8
        code |= np.where(size == 3, data[at + size - 1], 0)
        found = np.isin(code, WIDE_SPACES)
        at, size = at[found], size[found]
        white[at] = white[at + 1] = white[at + size - 1] = True
    return white


class WordTokenizer:
    """Byte-level BPE of whole texts through a cache of encoded words.

    The vocabulary's splitting rule always starts a new piece where white space follows something
    else, where a mark follows a letter or digit, and at the last white space before something
    else, which only a space shares with the word after it.  What lies between such places is
    encoded on its own, each different word once.  Texts with marks that the vocabulary adds
    whole, such as an end of text, are cut only where white space follows something else.
    """

    def __init__(self, path: str, width: int = 4):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype(f"<u{width}")
        self.known: dict[str, bytes] = {}
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[n for token, n in vocabulary.items() if token[0] == "\u0120"]] = True

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype) for e in found]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words.  Those with a space in front go many in one text, which costs far
        less than a call for each; ids that stand for a space and more show where each begins."""
        learnt = {}
        plain = [w for w in words if w[0] == " " and w[1:].isalnum()]
        for at in range(0, len(plain), 5_000):
            part = plain[at:at + 5_000]
            ids = self._encode(["".join(part)])[0]
            cuts = (np.append(np.flatnonzero(self.after_space[ids]), len(ids)) * ids.itemsize).tolist()
            ids = ids.tobytes()
            learnt.update(zip(part, (ids[a:b] for a, b in zip(cuts[:-1], cuts[1:])), strict=True))
        rest = [w for w in words if w not in learnt]
        learnt.update(zip(rest, (ids.tobytes() for ids in self._encode(rest))))
        return learnt

    def _word_starts(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Where words begin in ``data``, and its end."""
        starts = np.zeros(len(data) + 1, bool)
        if len(data):
            white, letter, last = white_space(data), PLAIN[data], BREAKS[data]
            letter[1:] |= LETTERS[data[:-1]] & ~SIGNS[data[1:]]
            last[:-1] &= ~white[1:]
            last[offsets[1:] - 1] = False  # white space at the end of a text stays together
            starts[:-1] = last
            starts[1:] |= last & (data != ord(" "))
            starts[1:-1] |= letter[:-1] & MARKS[data[1:]]
            for i, text in enumerate(texts):
                if any(mark in text for mark in self.added):
                    starts[offsets[i]:offsets[i + 1]] = False
            starts[1:-1] |= BREAKS[data[1:]] & ~white[:-1]
        starts[offsets] = True
        return np.flatnonzero(starts)

    def encode(self, texts: list[str], data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The packed ids of each text; ``data`` and ``offsets`` are the same texts in UTF-8."""
        starts = self._word_starts(texts, data, offsets)
        words = pa.LargeStringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self.known.get, different))
        new = [i for i, found in enumerate(ids) if found is None]
        learnt = self._learn([different[i] for i in new])
        for i in new:
            ids[i] = learnt[different[i]]
        # The words met first are the common ones.
        self.known.update(islice(learnt.items(), CACHED_WORDS - len(self.known)))
        packed = pa.array(ids, pa.large_binary()).take(words.indices)
        ends = np.frombuffer(packed.buffers()[1], np.int64)[np.searchsorted(starts, offsets)].tolist()
        packed = memoryview(packed.buffers()[2] or b"")
        return [bytes(packed[a:b]) for a, b in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=2)
def word_tokenizer(path: str, width: int) -> WordTokenizer:
    """The tokenizer of this Python process, whose cache later tasks find filled."""
    return WordTokenizer(path, width)


def id_width(tokenizer_path: str) -> int:
    """Bytes per token id: 2 where the vocabulary allows it, else 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else 4


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs(doc_id, text)`` into the new token folder ``folder``.

    Whole documents are written in ascending ``doc_id`` order, each followed by ``end_id``.
    A null text counts as empty and a null id as the smallest 64-bit integer; rows with
    equal ids stand next to each other.  Without rows there are no shards.
    Returns the list of shards, one row per task, which is also stored in ``shards.json``.
    """
    spark = docs.sparkSession
    width = id_width(tokenizer_path)

    def write(batches):
        tokens = word_tokenizer(tokenizer_path, width)
        end = np.array([end_id], tokens.dtype).tobytes()
        shard, ids, sizes = TaskContext.get().partitionId(), [], []

        def encoded():
            for rows, data, offsets in text_slices(batches, max_bytes=SLICE):
                ids.append(rows.column("doc_id").to_numpy(zero_copy_only=False))
                texts = [t or "" for t in rows.column("text").to_pylist()]
                for one in tokens.encode(texts, data, offsets):
                    sizes.append(len(one) // width + 1)
                    yield one + end

        stream = encoded()
        first = next(stream, None)
        if first is None:
            return
        write_file(folder, f"{shard}.ids", chain([first], stream))
        starts = np.concatenate(([0], np.cumsum(sizes)))
        write_file(folder, f"{shard}.idx", [np.concatenate([starts, *ids]).astype("<i8").tobytes()])
        yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()),
                                          "n_docs": [len(sizes)], "n_tokens": [int(starts[-1])]})

    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("doc_id"), "text")
               .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id"))
    found = ordered.mapInArrow(write, "shard int, n_docs long, n_tokens long").collect()
    found.sort(key=lambda r: r.shard)
    bases = accumulate((r.n_tokens for r in found), initial=0)
    rows = [(r.shard, b, r.n_docs, r.n_tokens, width) for r, b in zip(found, bases)]
    write_file(folder, "shards.json", [json.dumps(rows).encode()])
    return spark.createDataFrame(rows, SHARDS)


def shard_list(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a token folder, as ``write_tokens`` returned them."""
    return spark.createDataFrame([tuple(r) for r in json.loads(bytes(
        read_file(folder, "shards.json")))], SHARDS)


def document_tokens(folder: str, shard: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(ids, starts, doc_ids)`` of one shard; document i is ``ids[starts[i]:starts[i + 1]]``."""
    ids = np.frombuffer(read_file(folder, f"{shard}.ids"), f"<u{width}")
    index = np.frombuffer(read_file(folder, f"{shard}.idx"), "<i8")
    n = len(index) // 2
    return ids, index[:n + 1], index[n + 1:]


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """One row per document read from the files: its position in the corpus, its length with
    the end id, and the CRC-32 of its ids as little-endian 32-bit integers."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, starts, docs = document_tokens(folder, row["shard"], row["width"])
                for at in range(0, len(docs), 10_000):
                    part = starts[at:at + 10_001]
                    crc = [zlib.crc32(ids[a:b].astype("<u4").tobytes())
                           for a, b in zip(part[:-1], part[1:])]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": docs[at:at + 10_000], "start": part[:-1] + row["base"],
                        "n_tokens": np.diff(part), "ids_crc32": pa.array(crc, pa.int64())})

    n = int(shards.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return shards.repartition(n, "shard").mapInArrow(read, DOCUMENTS)

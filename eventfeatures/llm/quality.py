"""Text quality by a small convolutional network over bytes.

The network reads a text as overlapping chunks of bytes that cover all of it.  Learned
filters respond to each chunk, the strongest response of every filter is kept (max pooling),
and a logistic unit turns the responses into the probability that the text is good.  Bytes
of a word that repeats the word before it are symbols of their own, so that filters see
repetition, which no fixed byte pattern shows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.words import WHITE_SPACE, text_slices, word_hashes

GOOD = 0.7
WIDTH, STRIDE, FILTERS = 24, 8, 16
PAD = 512
BLOCK = 1 << 14


@dataclass
class QualityModel:
    """``table[j, s]`` is what symbol s at place j of a chunk adds to each filter."""

    table: np.ndarray
    bias: np.ndarray
    weight: np.ndarray
    offset: float

    def responses(self, chunks: np.ndarray) -> np.ndarray:
        out = np.empty((len(chunks), FILTERS), np.float32)
        for at in range(0, len(chunks), BLOCK):
            part = chunks[at:at + BLOCK]
            total = self.table[0].take(part[:, 0], axis=0)
            for j in range(1, WIDTH):
                total += self.table[j].take(part[:, j], axis=0)
            out[at:at + BLOCK] = total + self.bias
        return out

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of good quality for each text of a slice."""
        chunks, first = text_chunks(data, offsets)
        pooled = np.maximum(np.maximum.reduceat(self.responses(chunks), first[:-1], axis=0), 0)
        return 1 / (1 + np.exp(-(pooled.astype(float) @ self.weight + self.offset)))


def text_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of every chunk and for each text the index of its first chunk (one more entry
    than texts).  An empty text has one chunk of padding."""
    words, starts, first_word = word_hashes(data, offsets, WHITE_SPACE)
    same = np.zeros(len(words), bool)
    same[1:] = words[1:] == words[:-1]
    same[first_word[:-1][first_word[:-1] < len(words)]] = False
    symbols = np.concatenate((data.astype(np.int16), np.full(WIDTH, PAD, np.int16)))
    if len(words):
        spans = np.diff(starts, append=len(data))
        symbols[starts[0]:len(data)] += np.repeat(same, spans).astype(np.int16) * 256
    counts = np.maximum(-(-np.diff(offsets) // STRIDE), 1)
    first = np.concatenate(([0], np.cumsum(counts)))
    at = (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * STRIDE + np.repeat(offsets[:-1], counts)
    left = np.repeat(offsets[1:], counts) - at
    chunks = np.lib.stride_tricks.sliding_window_view(symbols, WIDTH)[at]
    short = np.flatnonzero(left < WIDTH)
    chunks[short] = np.where(np.arange(WIDTH) < left[short, None], chunks[short], PAD)
    return chunks, first


def fit(texts: list[str], labels: list[int], steps: int = 600, seed: int = 7) -> QualityModel:
    """Train the network on whole texts with labels 1 (good) and 0 by Adam, in passes over all
    of them until about ``steps`` batches of 32 are done."""
    rng = np.random.default_rng(seed)
    y = np.array(labels, float)
    share = min(max(y.mean(), 0.02), 0.98) if len(y) else 0.5
    model = QualityModel(rng.normal(0, 0.05, (WIDTH, PAD + 1, FILTERS)).astype(np.float32),
                         np.full(FILTERS, 0.1, np.float32),
                         np.where(np.arange(FILTERS) % 4 == 0, 0.3, -0.3), np.log(share / (1 - share)))
    if len(set(labels)) < 2:
        model.weight[:] = 0
        return model
    slices = [text_chunks(d, o) for _, d, o in text_slices(
        [pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.large_string())})])]
    chunks = [c[a:b] for c, first in slices for a, b in zip(first[:-1], first[1:])]
    state = [np.zeros_like(model.table), np.zeros_like(model.table)]
    small = [np.zeros(2 * FILTERS + 1), np.zeros(2 * FILTERS + 1)]
    step, epochs = 0, max(6, -(-steps * 32 // len(y)))
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs)
        order = rng.permutation(len(y))
        for batch in np.array_split(order, -(-len(y) // 32)):
            step += 1
            together = np.concatenate([chunks[i] for i in batch])
            ends = np.cumsum([len(chunks[i]) for i in batch])
            out = model.responses(together)
            best = np.stack([a + out[a:b].argmax(0) for a, b in zip(np.concatenate(([0], ends[:-1])), ends)])
            top = np.take_along_axis(out, best, 0)
            hidden = np.maximum(top, 0)
            error = (1 / (1 + np.exp(-(hidden @ model.weight + model.offset))) - y[batch]) / len(batch)
            back = error[:, None] * model.weight * (top > 0)
            grad = np.zeros_like(model.table)
            for j in range(WIDTH):
                np.add.at(grad[j], (together[best, j], np.arange(FILTERS)), back)
            rest = np.concatenate((back.sum(0), error @ hidden, [error.sum()]))
            for g, (m, v) in ((grad, state), (rest, small)):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
            scale = rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            model.table -= scale * state[0] / (np.sqrt(state[1]) + 1e-8)
            move = scale * small[0] / (np.sqrt(small[1]) + 1e-8)
            model.bias -= move[:FILTERS].astype(np.float32)
            model.weight -= move[FILTERS:-1]
            model.offset -= move[-1]
    return model


def held_out(doc_id) -> F.Column:
    """Documents kept for measuring: a quarter by the CRC-32 of the id's digits."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 4_000) -> QualityModel:
    """Fit to ``labels(doc_id, quality)`` of ``docs(doc_id, text)``, without held-out ones.

    At most ``max_rows`` labelled documents are used, chosen by a hash of their id; their
    texts are read whole.  Null labels are left out, a null text counts as empty.  Without
    labels of both kinds every text scores the share of good ones.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    # At most max_rows rows of two numbers are broadcast.
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy("doc_id", "text").toArrow())
    return fit([t or "" for t in rows["text"].to_pylist()], rows["quality"].to_pylist())


def _per_slice(model: QualityModel, spark, make):
    shared = spark.sparkContext.broadcast(model)

    def score(batches):
        for rows, data, offsets in text_slices(batches):
            yield make(rows, shared.value.score(data, offsets))
    return score


def scored(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, score`` for each row of ``docs(doc_id, text)``; null texts count as empty."""
    def make(rows, score):
        return pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _per_slice(model, docs.sparkSession, make), f"doc_id {kind}, score double")


def accepted(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` that score 0.7 or more, with all their columns."""
    return docs.mapInArrow(_per_slice(model, docs.sparkSession, lambda rows, score: rows.filter(
        pa.array(score >= GOOD))), docs.schema)

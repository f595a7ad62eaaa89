"""Texts for infilling, packed token sequences and compressed vectors, against plain versions."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from eventfeatures.llm import first_fit, infilling, queries, token_files, vector_codes

TEXTS = [None, "", "\n", "one line", "a\nb\nc", "a\n\n\nb\n", "ends\r\nwith\r\n", "é\n日本\n\U0001f600 x\nz", "has <M> in it\nb",
         "<P", "S>\n<\nM>", "a b\x0bc\nd", "same\ntext\n", "same\ntext\n", "word " * 60_000 + "\nend"]


@pytest.fixture(scope="module")
def docs(spark):
    """With further columns whose names operators use themselves, a null id and a repeated row."""
    rows = [(t, 11 * i, "x", 5) for i, t in enumerate(TEXTS * 4)] + [("null id\nb", None, "x", 5), ("a\nb\nc", 44, "x", 5)]
    return spark.createDataFrame(rows, "text string, doc_id long, output string, start long").repartition(3)


def infilled(doc_id, text, percent=100):
    """``n, form, prefix, middle, output`` by splitting and joining strings."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@pytest.mark.parametrize("percent", [100, 40])
def test_texts_are_rearranged_and_restored(docs, percent):
    rows = infilling.restored(infilling.fill_in_middle(docs, percent=percent)).collect()
    want = sorted(((r.doc_id, *infilled(r.doc_id, r.text, percent), r.text or "") for r in docs.collect()), key=str)
    assert sorted(map(tuple, rows), key=str) == want
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_markers_must_be_told_apart(docs):
    for markers in (("", "b", "c"), ("aba", "x", "y"), ("ab", "bc", "x"), ("a", "a", "b")):
        with pytest.raises(ValueError):
            infilling.fill_in_middle(docs, markers=markers)


def test_tournament_finds_the_first_bin_with_room():
    rng = random.Random(2)
    lengths = sorted((rng.randint(1, 100) for _ in range(700)), reverse=True)
    room, want = [], []
    for n in lengths:
        b = next((k for k, r in enumerate(room) if r >= n), len(room))
        if b == len(room):
            room.append(100)
        room[b] -= n
        want.append(b)
    assert first_fit.first_fit(lengths, 100) == want


@pytest.mark.parametrize("group_tokens", [4_000_000, 500])
def test_packed_sequences_hold_all_token_ids(docs, group_tokens):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = first_fit.packed_tokens(docs, path, capacity=64, group_tokens=group_tokens).collect()
    sequences, ids = defaultdict(list), defaultdict(list)
    for r in rows:
        own = np.frombuffer(r.ids, "<u4").tolist()
        assert len(own) == r.length > 0
        sequences[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id, r.doc_tokens].append((r.start, own))
    want = defaultdict(list)
    for r in docs.collect():
        own = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]
        want[r.doc_id, len(own)] += list(enumerate(own))
    assert {k: sorted((s + i, t) for s, own in v for i, t in enumerate(own)) for k, v in ids.items()} == \
        {k: sorted(v) for k, v in want.items()}
    sizes = []
    for own in sequences.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        sizes.append(sum(n for _, n in own))
    assert max(sizes) <= 64
    padding = sum(64 - n for n in sizes if n & (n - 1))
    assert padding <= 0.01 * sum(sizes)


def test_word_cache_gives_the_ids_of_whole_texts():
    """Random strings of all kinds of white space, marks and letters."""
    import pyarrow as pa
    from tokenizers import Tokenizer

    from eventfeatures.llm.words import text_slices

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\u0085", "\x1c", "᠎", "​", " ", ".", ",", "...",
             "'s", "'", "_", "a", "b", "the", "É", "ж", "日本", "1", "²", "́", "\0", "<|endoftext|>", "\U0001f600", "-"]
    rng = random.Random(4)
    texts = ["a\n ", "a\n  b"] + ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(200_000)]
    want = Tokenizer.from_file(path).encode_batch_fast(texts, add_special_tokens=False)
    words, got = token_files.WordTokenizer(path, 2), []
    for rows, data, offsets in text_slices([pa.RecordBatch.from_pydict({"text": texts})]):
        got += words.encode(rows.column("text").to_pylist(), data, offsets)
    assert [t for t, a, b in zip(texts, got, want) if np.frombuffer(a, "<u2").tolist() != b.ids] == []


def test_words_are_encoded_once_whatever_stands_beside_them():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from eventfeatures.llm.words import text_slices

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = ["stone", "river", "walked", "2027", "café", "Šárka", "слово"]
    marks = ["", ".", ",", "!", "?", ")", ";", ":", "'s", "'", '"', "-", "...", "\n", ".\n\n", "\r\n", "\t", ".  "]
    texts = [f"so {name}{mark} {name}" for name in names for mark in marks]
    rng = random.Random(8)
    parts = [*names, *marks, " ", " ", "  ", "\u00a0", "\u201c", "x\u00d7", "<|endoftext|>"]
    mixed = ["".join(rng.choices(parts, k=12)) for _ in range(50_000)]
    whole, words = Tokenizer.from_file(path), token_files.WordTokenizer(path, 2)
    for some in texts, mixed:
        got = []
        for rows, data, offsets in text_slices([pa.RecordBatch.from_pydict({"text": some})]):
            got += words.encode(rows.column("text").to_pylist(), data, offsets)
        want = whole.encode_batch_fast(some, add_special_tokens=False)
        assert [t for t, a, b in zip(some, got, want) if np.frombuffer(a, "<u2").tolist() != b.ids] == []
        if some is texts:
            assert len(words.known) <= 1 + len(names) + len(marks)


def compressed(rows, entries, rounds, parts=4):
    """Codes, errors and entries by the definition, in whole numbers."""
    x = {k: np.floor(np.array(v, float) * 1024).astype(int).reshape(parts, -1) for k, v in rows}
    books = np.stack([x[k] for k in sorted(x)[:entries]], 1)
    for step in range(rounds + 1):
        d = {k: np.square(v[:, None] - books).sum(2) for k, v in x.items()}
        codes = {k: v.argmin(1) for k, v in d.items()}
        for p in range(parts if step < rounds else 0):
            for e in range(books.shape[1]):
                own = [v[p] for k, v in x.items() if codes[k][p] == e]
                if own:
                    books[p, e] = np.sum(own, 0) // len(own)
    return {k: (bytes(c.tolist()).hex(), int(d[k].min(1).sum())) for k, c in codes.items()}, books.tolist()


@pytest.mark.parametrize("entries,spread", [(20, 0.004), (20, 0.2), (256, 0.05), (3, 90_000.0)])
def test_vector_codes_equal_full_searches(spark, entries, spread):
    """Small spreads give many ties, the largest one numbers beyond exact floating point."""
    rng = np.random.default_rng(6)
    centres = rng.normal(0, spread, (9, 12)).clip(-130_000, 130_000)
    rows = [(int(k), (centres[k % 9] + rng.normal(0, spread / 9, 12)).clip(-131_000, 131_000).tolist())
            for k in rng.permutation(700)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    codes, books = vector_codes.compress(frame, entries=entries, rounds=4)
    want, want_books = compressed(rows, entries, 4)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want
    assert books == want_books


def test_unusable_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    schema = "vec_id long, embedding array<double>, label int, code string"
    good = [(3, [0.5] * 4, None, "x"), (3, [0.5] * 4, None, "x"), (None, [0.25] * 4, 1, "x")]
    bad = [(1, None, 1, "x"), (1, [None] * 4, 1, "x"), (1, [nan, 1.0, 1.0, 1.0], 1, "x"), (1, [inf, 1.0, 1.0, 1.0], 1, "x"), (9, [1.0] * 8, 1, "x"),
           (1, [], 1, "x")]
    codes, _ = vector_codes.compress(spark.createDataFrame(good + bad, schema), keep=("label",), entries=1, rounds=0)
    assert sorted(map(tuple, codes.collect()), key=str) == [(3, None, "00000000", 0)] * 2 + [(None, 1, "00000000", 4 * 256 ** 2)]
    codes, books = vector_codes.compress(spark.createDataFrame(bad[:4], schema))
    assert codes.count() == 0 and books == [[]] * 4


def test_queries_on_empty_tables(spark, docs, tmp_path):
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    for query in (queries.infilled_documents, queries.token_sequences, queries.compressed_vectors):
        assert query(spark, str(tmp_path)).count() == 0


def test_label_errors_add_up(spark, odd):
    rows = queries.compressed_vectors(spark, odd).collect()
    table = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "label").distinct().collect()
    label = {r.vec_id: r.label for r in table}
    total = defaultdict(int)
    for r in rows:
        total[label[r.vec_id]] += r.error
    unique = len(label) == len(table)
    assert not unique or all(r.label_error == total[label[r.vec_id]] for r in rows)

"""Corpus operators on small made-up documents, compared with plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from eventfeatures.llm import exact_dedup, near_duplicates, packing, phrase_index, pseudonyms, quality, token_files
from eventfeatures.llm.files import new_folder

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Random sentences with copies, small edits, odd characters, and null, empty and long texts."""
    rng = random.Random(3)
    words = ["der", "Öl", "the", "of", "cat,", "dog.", "É", "x1", "...", "tree", "sun", "ran", "İs", "a\u00a0b", "日本"]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(25)]
    out = [None, "", " \n\t ", "one", "One", "two words", "two  words\n", "\u00c9", "\u00e9", "w " * 60_000]
    for text in base:
        out += [text, text.translate(LOWER)]
        for edits in (1, 2, 4):
            own = text.split(" ")
            for _ in range(edits):
                own[rng.randrange(len(own))] = rng.choice(words)
            out.append(" ".join(own))
    rng.shuffle(out)
    return [(7 * i + 3, t) for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """With further columns whose names operators use themselves."""
    rows = [(t, i, "x", 1.5, i) for i, t in texts]
    return spark.createDataFrame(rows, "text string, doc_id long, hash string, score double, node long").repartition(3)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_token_files_hold_every_text_in_order(spark, docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = new_folder(spark, "test-tokens")
    token_files.write_tokens(docs, folder, path)
    got = token_files.read_documents(token_files.shard_list(spark, folder), folder)
    tokenizer, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text in sorted(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert _rows(got) == sorted(want, key=str)


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_exact_duplicates_compare_whole_texts_also_when_hashes_collide(docs, texts, hash_bits):
    groups = defaultdict(list)
    for doc_id, text in texts:
        groups[(text or "").translate(LOWER)].append(doc_id)
    want = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert _rows(exact_dedup.exact_duplicates(docs, capacity=5, hash_bits=hash_bits)) == sorted(want, key=str)


def test_directory_splits_only_full_buckets(spark):
    heads = spark.range(64).selectExpr("id % 4 + 8 * (id div 60) as hash").distinct()
    cells = exact_dedup.directory(heads, capacity=3, hash_bits=12).collect()
    sizes = defaultdict(int)
    for row in cells:
        sizes[row.bucket] += 1
    assert len(cells) == heads.count() and max(sizes.values()) <= 3


@pytest.mark.parametrize("width,percent,part", [(3, 90, 1_500_000), (3, 90, 1_000), (5, 80, 20_000), (1, 50, 1_000)])
def test_near_duplicates_equal_all_pairs(docs, texts, monkeypatch, width, percent, part):
    monkeypatch.setattr(near_duplicates, "PART_MEMBERS", part)
    sets = {}
    for doc_id, text in texts:
        w = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(w[i:i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()
    least = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                same = len(sets[a] & sets[b])
                if same and 100 * same >= percent * len(sets[a] | sets[b]) and least[a] > least[b]:
                    least[a], changed = least[b], True
    want = [(i, len(s), least[i]) for i, s in sets.items()]
    assert _rows(near_duplicates.near_duplicates(docs, width, percent)) == sorted(want, key=str)


def test_phrases_equal_a_plain_search(spark, docs, texts):
    find = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    own = {i: find((t or "").translate(LOWER)) for i, t in texts}
    long = [i for i, w in own.items() if 12 < len(w) < 500]
    items = [(str(n), " ".join(own[i][2:2 + n])) for n, i in enumerate(long[:12], 1)] + [("none", None), ("dots", "..")]
    want = []
    for i, words in own.items():
        hit, found = set(), set()
        for item, text in items:
            w = find((text or "").translate(LOWER))
            n = min(4, len(w))
            for k in range(len(w) - n + 1 if w else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == w[k:k + n]:
                        hit |= set(range(at, at + n))
                        found.add(item)
        want.append((i, len(words), len(hit), sorted(found)))
    got = phrase_index.find_items(docs, spark.createDataFrame(items, "item_id string, text string"), window=4)
    assert _rows(got.drop("near_items")) == sorted(want, key=str)


def test_words_nearby_are_found_apart_from_exact_phrases(spark):
    docs = spark.createDataFrame([(1, "a red b fox c"), (2, "red fox"), (3, "red x x x x fox")], "doc_id int, text string")
    items = spark.createDataFrame([(5, "red fox")], "item_id int, text string")
    rows = {r.doc_id: (r.items, r.near_items) for r in phrase_index.find_items(docs, items, slop=1).collect()}
    assert rows == {1: ([], ["5"]), 2: (["5"], ["5"]), 3: ([], [])}


def test_packing_keeps_every_token_once(spark):
    rng = random.Random(5)
    lengths = {i: rng.choice([1, 7, 60, 100, 101, 250, rng.randint(1, 400)]) for i in range(500)}
    rows = spark.createDataFrame([*lengths.items(), (900, None), (901, 0)], "doc_id long, length long")
    bins, pieces = defaultdict(list), defaultdict(list)
    for r in packing.pack(rows, capacities=(50, 100, 200)).collect():
        bins[r.sequence, r.capacity].append((r.place, r.length))
        pieces[r.doc_id].append((r.start, r.length))
    whole = lambda parts: sum(n for _, n in parts) if all(
        a + n == b for (a, n), (b, _) in zip(sorted(parts), sorted(parts)[1:])) and min(parts)[0] == 0 else None
    assert {i: whole(p) for i, p in pieces.items()} == lengths
    for (_, capacity), parts in bins.items():
        assert capacity == min(c for c in (50, 100, 200) if c >= whole(parts))
    assert sum(c for _, c in bins) < 1.1 * sum(lengths.values())


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    rows = [(1, "Call +1 (974) 555-3436 or 10.0.255.1, card 4111 1111 1111 1111."), (2, "4111111111111111 10.0.255.1"),
            (3, None), (4, ""), (5, "30.02.2001 v2.0 3.14 12345"), (6, "on 2001-02-28 and 28.02.2001 to ann@mail.example")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    assert (got[3].text, got[4].text, got[5].text) == (None, "", rows[4][1])
    assert [got[i].n_replaced for i in (1, 2, 3, 4, 6)] == [3, 2, 0, 0, 3]
    phone, address, card = re.fullmatch(r"Call \+1 (\(\d{3}\) \d{3}-\d{4}) or ([\d.]+), card ([\d ]{19})\.", got[1].text).groups()
    assert got[2].text == f"{card.replace(' ', '')} {address}" and phone != "(974) 555-3436"
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    iso, dotted = re.match(r"on (\S+) and (\S+) to", got[6].text).groups()
    assert iso == "-".join(dotted.split(".")[::-1]) != "2001-02-28"


def test_numbers_with_a_wrong_check_digit_stay(spark):
    # Made-up numbers; only the last one has a right check digit.
    text = "at 1718000000001, order 4111 1111 1111 1112, on 30.02.2001, card "
    rows = spark.createDataFrame([(1, f"{text}4111111111111111")], "doc_id int, text string")
    got = pseudonyms.pseudonymised(rows, "key").first()
    assert got.text.startswith(text) and not got.text.endswith("4111111111111111") and got.n_replaced == 1


def test_phone_numbers_of_any_country_are_replaced(spark):
    # Made-up phone numbers.
    phones = ["+49 30 1234567", "+44 20 7946 0958", "+44 (0)20 7946 0958", "+33 1 23 45 67 89", "+33.1.23.45.67.89",
              "+4930/1234567", "+353 1 234 5678", "+1 (974) 555-3436"]
    rows = [(i, f"Call {p} 2001-02-30 or +12 points") for i, p in enumerate(phones)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(spark.createDataFrame(rows, "doc_id int, text string"), "key").collect()}
    new = [got[i].text.removeprefix("Call ").removesuffix(" 2001-02-30 or +12 points") for i in range(len(phones))]
    for old, phone in zip(phones, new):
        code = re.match(r"\+(?:1|353|\d\d)(?: \(0\))?", old)[0]
        assert phone != old and phone.startswith(code) and re.sub(r"\d", "0", phone) == re.sub(r"\d", "0", old)
    assert new[1].split(" ", 1)[1] == new[2].split("(0)")[1] and new[3] == new[4].replace(".", " ")
    assert all(r.n_replaced == 1 for r in got.values())


def test_the_permutation_of_a_format_is_one_to_one(spark):
    from pyspark.sql import functions as F

    n = F.lit(7), F.lit(12)
    pairs = spark.range(84).select(pseudonyms.permuted(F.col("id") % 7, F.floor(F.col("id") / 7), *n, "key").alias("p"))
    assert pairs.distinct().count() == 84


def test_quality_is_learnt_from_bytes():
    rng = random.Random(1)
    good = [" ".join(rng.choices(["lamp", "river", "stone", "green", "walks"], k=40)) for _ in range(120)]
    bad = [" ".join(w + "###" for w in t.split()) if i % 2 else " ".join(w for w in t.split() for _ in range(6))
           for i, t in enumerate(good)]
    model = quality.fit(good[:90] + bad[:90], [1] * 90 + [0] * 90)
    import pyarrow as pa

    from eventfeatures.llm.words import text_slices
    held = pa.RecordBatch.from_pydict({"text": [*good[90:], *bad[90:], None, ""]})
    scores = np.concatenate([model.score(d, o) for _, d, o in text_slices([held])])
    assert (scores[:30] > 0.7).mean() > 0.9 and (scores[30:60] < 0.7).mean() > 0.9
    assert len(scores) == 62 and ((scores >= 0) & (scores <= 1)).all()


def test_quality_of_sample_documents_held_out(spark, data_root):
    from pyspark.sql import functions as F

    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    model = quality.train(read("documents"), read("labels"))
    rows = (quality.scored(read("documents"), model).join(read("labels"), "doc_id")
            .where(quality.held_out(F.col("doc_id"))).collect())
    right = sum((r.score >= quality.GOOD) == (r.quality == 1) for r in rows)
    assert right / len(rows) > 0.97


def test_operators_accept_empty_tables(spark, docs):
    none = docs.where("false")
    items = spark.createDataFrame([], "item_id int, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert phrase_index.find_items(none, items).count() == 0
    assert phrase_index.find_items(docs, items).where("n_hit > 0").count() == 0
    assert packing.pack(none.selectExpr("doc_id", "1L as length")).count() == 0
    assert quality.scored(none, quality.fit([], [])).count() == 0
    folder = new_folder(spark, "test-no-tokens")
    shards = token_files.write_tokens(none, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_documents(shards, folder).count() == 0


@pytest.fixture
def partitions(spark):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", n)
    spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("n", [1, 8, 200])
def test_long_texts_at_the_threshold_are_linked(spark, partitions, n):
    """Two texts of 950,000 words each, of which 900,000 agree: exactly 90 per cent of all."""
    partitions(n)
    text = lambda numbers: " ".join(map(str, numbers))
    rows = [(1, text(range(950_000))), (2, text([*range(900_000), *range(2_000_000, 2_050_000)])),
            (3, text([*range(899_999), *range(3_000_000, 3_050_001)]))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=90)
    assert _rows(found) == [(1, 950_000, 1), (2, 950_000, 1), (3, 950_000, 3)]


def test_only_texts_that_may_have_a_partner_are_compared_whole(spark, monkeypatch):
    """Of 200 made-up texts only two are alike; the others need not be exchanged in full."""
    whole, linkable_sets = [], near_duplicates.linkable_sets

    def watched(docs, *args):
        whole.extend(row.text for row in docs.collect())
        return linkable_sets(docs, *args)

    monkeypatch.setattr(near_duplicates, "linkable_sets", watched)
    rows = [(i, " ".join(f"w{i}x{k}" for k in range(100))) for i in range(199)]
    rows.append((199, f"{rows[7][1]} more"))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), width=3, percent=90)
    assert {row.doc_id: row.component_id for row in found.collect()} == {i: 7 if i == 199 else i for i, _ in rows}
    assert set(whole) == {rows[7][1], rows[199][1]}


@pytest.mark.parametrize("percent", [50, 75, 80, 90, 100])
def test_heads_of_similar_sets_agree(percent):
    random = np.random.default_rng(percent)
    for _ in range(3_000):
        size = int(random.integers(1, 80))
        members = random.permutation(1_000)
        # Sets at the threshold: what one or both lack is as much as the percentage allows.
        spare = (100 - percent) * size // 100
        cut = int(random.integers(0, spare + 1))
        a, b = np.sort(members[:size - cut]), np.sort(members[spare - cut:size])
        same = len(np.intersect1d(a, b))
        if same and 100 * same >= percent * len(np.union1d(a, b)):
            heads = [s[:near_duplicates._head(len(s), percent)] for s in (a, b)]
            assert len(np.intersect1d(*heads)) >= max(near_duplicates._agreeing(len(s), percent) for s in (a, b))


def test_texts_that_nearly_agree_give_no_pairs(spark, tmp_path):
    """Documents that share 85 per cent of their words, each with one near copy."""
    common = " ".join(f"c{k}" for k in range(170))
    rows = [(2 * i + copy, f"{common} {' '.join(f'u{i}x{k}' for k in range(29))} v{copy}x{i}")
            for i in range(150) for copy in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, width=1, percent=90)
    assert _rows(found) == sorted(((i, 200, i - i % 2) for i, _ in rows), key=str)
    members = f"{new_folder(spark, 'test-sets')}/members"
    sets = near_duplicates.stored(near_duplicates.linkable_sets(docs, 1, 75, members, parts=8), f"{tmp_path}/sets")
    assert sets.count() == 300
    # None is linked yet, so the links found must be one for each pair of copies.
    exact = near_duplicates.candidates(sets.withColumn("label", near_duplicates.F.col("node")), 90, members)
    assert exact.count() == 150


def total_cost(lengths, capacities, cost):
    bins, places, final = packing.best_fit(np.array(lengths), capacities, cost)
    for b, size in enumerate(final):
        own = sorted((int(places[i]), lengths[i]) for i in np.flatnonzero(bins == b))
        assert [a for a, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))] and sum(n for _, n in own) <= size
    return sum(map(cost, final.tolist())), sorted(final.tolist())


def test_bin_sizes_follow_from_their_cost():
    lengths = [3, 3, 1, 1, 6, 2]
    assert total_cost(lengths, (4, 8), lambda n: n * n) == (16 * 2 + 64, [4, 4, 8])
    assert total_cost(lengths, (4, 8), lambda n: n ** 0.5)[1] == [8, 8]
    rng = np.random.default_rng(1)
    mixed = rng.lognormal(6.2, 1.1, 5_000).clip(1, 4_096).astype(int).tolist()
    found, sizes = total_cost(mixed, packing.CAPACITIES, packing.attention_cost)
    assert min(map(sizes.count, packing.CAPACITIES)) > 100
    assert found < 0.95 * total_cost(mixed, (4_096,), packing.attention_cost)[0]


def test_packing_costs_little_more_than_the_best():
    def partitions(rest):
        if not rest:
            yield []
            return
        for own in partitions(rest[1:]):
            yield [[rest[0]], *own]
            for k in range(len(own)):
                yield [*own[:k], [rest[0], *own[k]], *own[k + 1:]]

    rng, got, best = random.Random(8), 0, 0
    cost = lambda n: n * (1 + n / 16)
    for _ in range(60):
        lengths = [rng.randint(1, 16) for _ in range(7)]
        price = lambda own: cost(next((c for c in (4, 8, 16) if c >= sum(own)), 10**6))
        least = min(sum(map(price, p)) for p in partitions(lengths))
        found, _ = total_cost(lengths, (4, 8, 16), cost)
        assert found <= 1.6 * least
        got, best = got + found, best + least
    assert got <= 1.1 * best

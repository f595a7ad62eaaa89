"""What filtering steps keep: all columns, clean documents, and one of each group."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventfeatures.llm import exact_dedup, near_duplicates, packing, phrase_index, quality, queries

LONG = " ".join(f"w{k}" for k in range(60))
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
ROWS = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, LONG), (6, f"{LONG} end"), (7, f"x {PASSAGE} y"), (8, "other"),
        (8, "another"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns that bear the names of the steps' own ones."""
    clash = ("kept_id", "dropped", "hit_id", "other_id", "score", "node", "label", "hash")
    rows = spark.createDataFrame(ROWS, "doc_id long, text string")
    return rows.select("*", *(F.lit(-1).alias(c) for c in clash))


def kept(rows, docs):
    assert rows.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def without(*gone):
    return sorted((r for r in ROWS if r not in gone), key=str)


def test_largest_id_of_equal_texts_stays(docs):
    assert kept(exact_dedup.without_duplicates(docs), docs) == without(ROWS[0], ROWS[2])


def test_smallest_id_of_similar_texts_stays(docs):
    assert kept(near_duplicates.one_of_each(docs), docs) == without(ROWS[1], ROWS[5])


def test_documents_with_passages_go(spark, docs):
    items = spark.createDataFrame([("a", PASSAGE.upper()), ("b", None), ("c", "")], "item_id string, text string")
    assert kept(phrase_index.without_items(docs, items), docs) == without(ROWS[6])
    assert kept(phrase_index.without_items(docs, items.limit(0)), docs) == without()


def test_rejected_documents_go(spark, docs):
    good, bad = "The river ran past the old stone house. ", "$$$ WIN!!! @@@ ### "
    labelled = spark.createDataFrame([(100 + i, (good, bad)[i % 2] * (5 + i % 7)) for i in range(200)], "doc_id long, text string")
    labels = labelled.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.train(labelled, labels)
    mixed = docs.where("doc_id = 5").withColumn("text", F.explode(F.array(F.lit(good * 9), F.lit(bad * 9))))
    assert kept(quality.accepted(mixed, model), docs) == [(5, good * 9)]


def test_lengths_count_the_end_mark(docs):
    got = [(r.doc_id, r.length) for r in packing.token_lengths(docs, queries._tokenizer()).collect()]
    assert {(3, 1), (4, 1), (8, 2)} <= set(got) and len(got) == len(ROWS)


def test_empty_tables_stay_empty(spark, docs):
    none, items = docs.limit(0), spark.createDataFrame([("a", PASSAGE)], "item_id string, text string")
    model = quality.train(none, spark.createDataFrame([], "doc_id long, quality int"))
    for rows in (exact_dedup.without_duplicates(none), near_duplicates.one_of_each(none), phrase_index.without_items(none, items),
                 quality.accepted(none, model)):
        assert kept(rows, docs) == []


def test_pseudonyms_need_a_key(spark, odd):
    with pytest.raises(ValueError):
        queries.pseudonymised_documents(spark, odd)

"""Every corpus operator bound to a folder of Parquet tables, ``fn(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.llm import (exact_dedup, first_fit, infilling, near_duplicates, packing, page_text, phrase_index,
                               pseudonyms, quality, token_files, url_filter, vector_codes, warc)
from eventfeatures.llm.files import new_folder, stored

TOKENIZER = "byte_bpe_50k.json"
PSEUDONYM_KEY = "eventfeatures.pseudonymKey"
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents into flat files and list what the files hold."""
    out = new_folder(spark, "tokens")
    shards = token_files.write_tokens(_table(spark, folder, "documents"), out, _tokenizer())
    return token_files.read_documents(shards, out)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep by their url."""
    model = url_filter.train(url_filter.labelled_urls(spark))
    return url_filter.judge(_table(spark, folder, "pages"), URL_RULES, model)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    out = new_folder(spark, "warc")
    written = stored(warc.write_archives(_table(spark, folder, "pages"), f"{out}/archives"),
                     f"{out}/list")
    return warc.read_archives(written, f"{out}/archives").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; 1 is predicted from a score of 0.7."""
    docs = _table(spark, folder, "documents")
    model = quality.train(docs, _table(spark, folder, "labels"))
    return quality.scored(docs, model).select(
        "doc_id", quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= quality.GOOD).cast("int").alias("predicted"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with passages of the benchmark, and how much of them those cover."""
    found = phrase_index.find_items(_table(spark, folder, "documents"),
                                    _table(spark, folder, "benchmark"), window=10, slop=2)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"), F.size("near_items").alias("n_near_items"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 per cent or more."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), width=3, percent=90)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(_table(spark, folder, "pages"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 1,024, 2,048 or 4,096 tokens."""
    return packing.pack(packing.token_lengths(_table(spark, folder, "documents"), _tokenizer()))


def pseudonymised_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    Whoever knows the key can undo them, so there is no default: without ``key`` it is read from
    the setting ``eventfeatures.pseudonymKey``, and a missing or empty one raises ``ValueError``.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"set {PSEUDONYM_KEY} to a secret of your own")
    return pseudonyms.pseudonymised(_table(spark, folder, "documents").select("doc_id", "text"), key)


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Rearrange every document for learning to fill in its middle, and rebuild it from that."""
    rows = infilling.restored(infilling.fill_in_middle(_table(spark, folder, "documents")))
    return rows.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"))


def token_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048; a row for each piece."""
    pieces = first_fit.packed_tokens(_table(spark, folder, "documents"), _tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to four bytes, with the error of each and of its label."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings"), keep=("label",))
    text = ",".join(str(x) for book in books for entry in book for x in entry)
    out = new_folder(spark, "vector-labels")
    labels = stored(codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), out)
    return codes.join(labels, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(text), 256).alias("codebooks_sha256"))

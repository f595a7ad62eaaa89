"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, written to the shared checkpoint folder
in between, so a stage can be repeated alone and lost executors cost only its own work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from eventfeatures.llm import exact_dedup, near_duplicates, packing, phrase_index, quality
from eventfeatures.llm.files import new_folder, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model accepts; it learns from ``labels``."""
    model = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.accepted(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles agree to 80 per cent or more."""
    return near_duplicates.one_of_each(docs, width=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return phrase_index.without_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.token_lengths(docs, tokenizer))


STAGES = [("quality", keep_good), ("exact duplicates", drop_copies),
          ("near duplicates", drop_near_copies), ("benchmark passages", drop_benchmark),
          ("packing", pack_sequences)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents`` in ``folder``."""
    out = new_folder(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, folder), f"{out}/{number}")
    return docs

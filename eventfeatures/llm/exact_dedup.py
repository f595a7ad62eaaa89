"""Exact duplicates through an extendible-hash index on shared files.

Every text gets an entry with its 64-bit hash.  A directory of hash prefixes starts with one
bucket and doubles wherever a bucket holds too many different hashes, so buckets stay small
whatever the data.  The chain heads (one for each hash: how many rows, which one stays) are
stored by bucket, each bucket written by the task that owns its key range.  Texts that share
a hash are then compared byte by byte, and a chain whose texts differ is split by text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventfeatures.llm.files import new_folder, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CELL_BITS = 12


def normalised(text: Column) -> Column:
    """Null as empty, A-Z in lower case, all else unchanged."""
    return F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)


def _cell(hash_bits: int) -> Column:
    """The first bits of a hash as a number from 0."""
    return F.shiftrightunsigned("hash", max(hash_bits - CELL_BITS, 0)).bitwiseAND((1 << CELL_BITS) - 1)


def directory(heads: DataFrame, capacity: int, hash_bits: int = 64) -> DataFrame:
    """``cell, bucket`` for the first 12 bits of ``heads.hash``: at most 4,096 rows.

    A cell's bucket is its shortest prefix that no more than ``capacity`` hashes share.
    """
    cells = heads.groupBy(_cell(hash_bits).alias("cell")).count()
    levels = (cells.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(CELL_BITS))))
              .withColumn("prefix", F.expr(f"cell div shiftleft(1, {CELL_BITS} - depth)")))
    fits = (levels.groupBy("depth", "prefix").agg(F.sum("count").alias("n"))
            .where((F.col("n") <= capacity) | (F.col("depth") == CELL_BITS)))
    return (levels.join(fits, ["depth", "prefix"]).groupBy("cell")
            .agg(F.min_by(F.expr("shiftleft(1L, depth) + prefix"), "depth").alias("bucket")))


def exact_duplicates(docs: DataFrame, capacity: int = 50_000, hash_bits: int = 64) -> DataFrame:
    """Groups of equal texts in ``docs(doc_id, text)``; one row for each input row.

    Texts are equal when identical after lower-casing A-Z; null counts as empty.  The row with
    the largest ``doc_id`` of a group stays; rows that share text and id are marked alike, and
    a null id stays only where its group has no other.  Further columns are ignored.
    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``capacity`` bounds the hashes of a bucket.  ``hash_bits`` shortens the hash, which makes
    collisions likely; results do not change.
    """
    folder = new_folder(docs.sparkSession, "exact-dedup")
    docs = docs.select("doc_id", "text")
    text = normalised(F.col("text"))
    entries = stored(docs.select("doc_id", text.alias("t")).select(
        "doc_id", F.shiftrightunsigned(F.xxhash64("t"), 64 - hash_bits).alias("hash"),
        F.sha2("t", 256).alias("text_sha256")), f"{folder}/entries")

    heads = entries.groupBy("hash").agg(F.max("doc_id").alias("keep_id"),
                                        F.count(F.lit(1)).alias("group_size"))
    # The directory has 4,096 rows at most, whatever the data.
    heads = (heads.withColumn("cell", _cell(hash_bits))
             .join(F.broadcast(directory(entries.select("hash").distinct(), capacity, hash_bits)),
                   "cell").drop("cell"))
    heads.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/index")
    heads = docs.sparkSession.read.schema(heads.schema).parquet(f"{folder}/index").drop("bucket")

    shared = (entries.join(heads.where("group_size > 1").select("hash"), "hash")
              .select(F.col("doc_id").alias("id"), "hash").distinct())
    texts = (docs.join(shared, F.col("doc_id").eqNullSafe(F.col("id")))
             .select("doc_id", "hash", text.alias("t")))
    differ = (texts.groupBy("hash").agg(F.min("t").alias("low"), F.max("t").alias("high"))
              .where("low != high").select("hash"))
    splits = (texts.join(differ, "hash").groupBy("hash", "t")
              .agg(F.max("doc_id").alias("own_keep"), F.count(F.lit(1)).alias("own_size"))
              .select("hash", F.sha2("t", 256).alias("text_sha256"), "own_keep", "own_size"))
    splits = stored(splits, f"{folder}/splits")

    found = entries.join(heads, "hash").join(splits, ["hash", "text_sha256"], "left")
    split = F.col("own_size").isNotNull()
    keep = F.when(split, F.col("own_keep")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("own_size", "group_size").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.  An id that several rows share
    stays if any of their texts does."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")

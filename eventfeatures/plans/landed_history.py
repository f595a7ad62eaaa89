"""What was known about a user and offer before each nightly batch landed.

A model trained on event days sees rows that had not landed yet when its predictions would have
been made.  Counting by landing batch instead leaves no such hindsight: a row of one batch only
ever counts for later batches, and rows that land later change nothing written before.

The history is a table with one row per batch, user and offer, bucketed by user and offer, so
reading it by key moves no rows.  Each batch is a partition of its own: a batch that is stored
again replaces its earlier rows and counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventfeatures.functions.dates import utc_date
from eventfeatures.functions.money import amount_expr, sum_amounts
from eventfeatures.operators.history import KEY
from eventfeatures.operators.prepare import all_events
from eventfeatures.sources.tables import EventTables

BYTES_PER_BUCKET = 256 * 1024 * 1024


def bucket_count(tables: EventTables) -> int:
    """Buckets for a history of ``tables``: one per 256 MB of input, between 8 and 4096."""
    size = sum(int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
               for df in tables.named().values())
    return min(max(8, size // BYTES_PER_BUCKET), 4096)


def landed_batches(tables: EventTables) -> DataFrame:
    """Rows per landing date (UTC), user and offer, with or without a readable event date.

    Rows without user, offer or landing time are left out.  Columns: the key, ``prints``,
    ``taps``, ``payments`` (row counts), ``amount``, ``excess``, ``last_tap`` and ``landed_on``.
    """
    ev, src = all_events(tables), F.col("source")
    return (ev.where("user_id IS NOT NULL AND value_prop IS NOT NULL AND landed_at IS NOT NULL")
            .groupBy(*KEY, utc_date("landed_at").alias("landed_on"))
            .agg(F.count(F.when(src == "prints", 1)).alias("prints"),
                 F.count(F.when(src == "taps", 1)).alias("taps"),
                 F.count(F.when(src == "payments", 1)).alias("payments"), *sum_amounts(),
                 F.max(F.when(src == "taps", F.col("day"))).alias("last_tap"))
            .select(*KEY, "prints", "taps", "payments", "amount", "excess", "last_tap", "landed_on"))


def store_batches(tables: EventTables, table: str, path: str, buckets: int) -> DataFrame:
    """Store the landing batches in ``tables`` in the catalog table ``table``; returns the table.

    The first call creates it under ``path``.  Later calls add batches and replace those that
    ``tables`` holds again, each of which must be whole.
    """
    spark = tables.prints.sparkSession
    # One task writes one bucket, so a batch has at most one file for each.
    rows = landed_batches(tables).repartition(buckets, *KEY)
    if spark.catalog.tableExists(table):
        rows.write.insertInto(table, overwrite=True)
    else:
        (rows.write.partitionBy("landed_on").bucketBy(buckets, *KEY)
         .option("path", path).option("partitionOverwriteMode", "dynamic").saveAsTable(table))
    return spark.table(table)


def known_at_landing(spark: SparkSession, table: str) -> DataFrame:
    """For every batch, user and offer with prints, what all earlier batches held about them.

    ``known_amount`` is 0 and ``last_tap`` null without payments or taps.  Columns: ``landed_on,
    user_id, value_prop, prints, known_prints, known_taps, known_payments, known_amount, last_tap``.
    """
    earlier = Window.partitionBy(*KEY).orderBy("landed_on").rowsBetween(Window.unboundedPreceding, -1)
    known = [F.coalesce(F.sum(c).over(earlier), F.lit(0)).cast("long").alias(f"known_{c}")
             for c in ("prints", "taps", "payments")]
    return (spark.table(table)
            .select("landed_on", *KEY, "prints", *known,
                    F.sum("amount").over(earlier).alias("amount"),
                    F.sum("excess").over(earlier).alias("excess"),
                    F.max("last_tap").over(earlier).alias("last_tap"))
            .where("prints > 0")
            .select("landed_on", *KEY, "prints", "known_prints", "known_taps", "known_payments",
                    F.expr(amount_expr()).alias("known_amount"), "last_tap"))

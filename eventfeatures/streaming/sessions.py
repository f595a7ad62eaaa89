"""Visits of users, kept current as events stream in.

Two tables hold the progress: the events, each once per batch, and the sessions of every user.
A batch revises the sessions of the users it brings events of, from all their stored events, so
late events may extend, start or join sessions and none is dropped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampNTZType)

from eventfeatures.plans.merge import BATCH, write_batch

#: What the stream must hold of each event.
VISIT_EVENTS = StructType([
    StructField("event_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("user_id", LongType()),
    StructField("event_type", StringType()),
])

EVENT = ["user_id", "event_id"]


def distinct_events(rows: DataFrame) -> DataFrame:
    """One row per user and event: its earliest time, and whether any copy is a click or purchase.

    Rows without user or time are left out.
    """
    kind = F.coalesce("event_type", F.lit(""))
    return (rows.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy(*EVENT)
            .agg(F.min("ts").alias("ts"), F.max(kind == "click").alias("click"),
                 F.max(kind == "purchase").alias("purchase")))


def sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of distinct events: a pause longer than the gap starts a new one.

    Events within one stretch of the gap's length always share a session.  They are added up
    first, so that even a user with very many events leaves only one row per stretch to sort.
    Columns: ``user_id, session_start, session_end, events, clicks, purchases``.
    """
    gap = int(gap_minutes)
    pieces = (events.groupBy("user_id", F.window("ts", f"{gap} minutes"))
              .agg(F.min("ts").alias("first"), F.max("ts").alias("last"),
                   F.count(F.lit(1)).alias("events"), F.count_if("click").alias("clicks"),
                   F.count_if("purchase").alias("purchases")))
    by_time = Window.partitionBy("user_id").orderBy("first")
    pause = F.lag("last").over(by_time) + F.expr(f"INTERVAL {gap} MINUTES") < F.col("first")
    return (pieces.withColumn("new", F.coalesce(pause, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("new").over(by_time))
            .groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 *[F.sum(c).alias(c) for c in ("events", "clicks", "purchases")])
            .drop("session"))


def start_sessions(events: DataFrame, table: str, checkpoint: str, trigger: dict,
                   gap_minutes: int = 30) -> StreamingQuery:
    """Keep the sessions under ``table`` current; read them with :func:`stored_sessions`.

    A batch that is repeated after a stop replaces what it wrote before.
    """
    def revise(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(distinct_events(batch), f"{table}/events", batch_id)
        stored = spark.read.parquet(f"{table}/events").where(F.col(BATCH) <= batch_id)
        users = stored.where(F.col(BATCH) == batch_id).select("user_id").distinct()
        known = (stored.join(users, "user_id", "left_semi").groupBy(*EVENT)
                 .agg(F.min("ts").alias("ts"), F.max("click").alias("click"),
                      F.max("purchase").alias("purchase")))
        write_batch(sessions(known, gap_minutes), f"{table}/sessions", batch_id)

    return (events.writeStream.option("checkpointLocation", checkpoint)
            .queryName(f"sessions_{uuid.uuid4().hex[:8]}").trigger(**trigger)
            .foreachBatch(revise).start())


def stored_sessions(spark: SparkSession, table: str) -> DataFrame:
    """All users' sessions, each user's from the latest batch that revised them."""
    rows = spark.read.parquet(f"{table}/sessions")
    latest = rows.groupBy("user_id").agg(F.max(BATCH).alias(BATCH))
    return rows.join(latest, ["user_id", BATCH], "left_semi").drop(BATCH)

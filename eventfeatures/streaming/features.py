"""The standard feature table kept current as prints, taps and payments stream in.

Raw rows are read once.  Each micro-batch folds its rows into three small
persistent tables - daily key activity, each key's earliest tap and the
latest print date seen - and then recomputes the feature rows of the current
output period from those tables alone: the daily rows of
``[anchor - recent - lookback + 1, anchor]`` and the earliest taps.  Late rows and a moving anchor
therefore revise earlier output, and the work per batch is bounded by the
lookback span rather than by the history.  All folds are idempotent per
batch id, so a batch replayed after a restart counts once.
"""

from __future__ import annotations

import uuid

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from eventfeatures.operators.features import active_rows, grain_features, select_features
from eventfeatures.operators.history import KEY, with_history
from eventfeatures.operators.prepare import all_events, check_lookback, matchable
from eventfeatures.plans.merge import table_exists, totals, write_batch
from eventfeatures.sources.tables import EventTables
from eventfeatures.streaming.jobs import ACTIVITY, daily_batch

ANCHOR_SCHEMA = StructType([StructField("latest", DateType())])


def _fold(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    src = F.col("source")
    usable = batch.where(matchable(batch))
    write_batch(daily_batch(batch), f"{state}/daily", batch_id)
    write_batch(usable.where(src == "taps").groupBy(*KEY).agg(F.min("day").alias("first_tap")),
                f"{state}/first_tap", batch_id)
    latest = batch.where((src == "prints") & F.col("day").isNotNull()).agg(F.max("day")).first()[0]
    write_batch(spark.createDataFrame([(latest,)], ANCHOR_SCHEMA), f"{state}/anchor", batch_id)


def current_anchor(spark: SparkSession, state: str) -> dt.date | None:
    """Latest valid print date folded so far (null user or offer included)."""
    if not table_exists(spark, f"{state}/anchor"):
        return None
    return spark.read.parquet(f"{state}/anchor").agg(F.max("latest")).first()[0]


def features_from_state(spark: SparkSession, state: str, lookback_days: int = 21,
                        recent_days: int = 8) -> DataFrame | None:
    """Standard feature rows computed from the folded state tables (None before any print)."""
    n = check_lookback(lookback_days)
    anchor = current_anchor(spark, state)
    if anchor is None:
        return None
    start = anchor - dt.timedelta(days=recent_days - 1)
    lo = start - dt.timedelta(days=n)
    daily = (spark.read.parquet(f"{state}/daily")
             .where(F.col("day").between(F.lit(lo), F.lit(anchor))))
    history = with_history(totals(daily, [*KEY, "day"], ACTIVITY).drop("batch"), n).drop("first_tap")
    first = totals(spark.read.parquet(f"{state}/first_tap"), KEY, [], ("first_tap",)).drop("batch")
    rows = history.join(first, KEY, "left")
    return active_rows(select_features(grain_features(rows, F.lit(start))))


def start_impression_features(streams: EventTables, state: str, output: str, checkpoint: str,
                              trigger: dict, lookback_days: int = 21,
                              recent_days: int = 8) -> StreamingQuery:
    """Start the query; after every batch ``output`` holds the current feature table."""
    spark = streams.prints.sparkSession
    events = all_events(streams).select("source", *KEY, "day", "total", "excess")

    def step(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            _fold(spark, batch, batch_id, state)
        finally:
            batch.unpersist()
        features = features_from_state(spark, state, lookback_days, recent_days)
        if features is not None:
            features.write.mode("overwrite").parquet(output)

    return (events.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
            .queryName(f"impression_features_{uuid.uuid4().hex[:8]}").trigger(**trigger)
            .foreachBatch(step).start())

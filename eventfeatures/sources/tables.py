"""The three event tables and how to load them.

``prints`` and ``taps`` share one layout: ``day`` (date text), ``user_id``,
``event_data`` (a struct with the offer ``value_prop`` and slot ``position``)
and ``landed_at``.  ``payments`` has ``pay_date`` (date text), ``total``,
``user_id``, a flat ``value_prop`` and ``landed_at``.  All tables are bags:
nothing enforces a key and an event may arrive more than once.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, LongType, StringType, StructField, StructType,
                               TimestampType)

EVENT_DATA = StructType([
    StructField("position", LongType()),
    StructField("value_prop", StringType()),
])

#: Declared layout of prints and taps.
EVENT_SCHEMA = StructType([
    StructField("day", StringType()),
    StructField("event_data", EVENT_DATA),
    StructField("user_id", LongType()),
    StructField("landed_at", TimestampType()),
])

#: Declared layout of payments.
PAYMENT_SCHEMA = StructType([
    StructField("pay_date", StringType()),
    StructField("total", DoubleType()),
    StructField("user_id", LongType()),
    StructField("value_prop", StringType()),
    StructField("landed_at", TimestampType()),
])


@dataclass(frozen=True)
class EventTables:
    """Prints (impressions), taps (clicks) and payments of one dataset."""

    prints: DataFrame
    taps: DataFrame
    payments: DataFrame

    def named(self) -> dict[str, DataFrame]:
        return {"prints": self.prints, "taps": self.taps, "payments": self.payments}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def load_tables(spark: SparkSession, folder: str) -> EventTables:
    """Read prints, taps and payments stored as Parquet under ``folder``."""
    return EventTables(
        prints=read_table(spark, folder, "prints"),
        taps=read_table(spark, folder, "taps"),
        payments=read_table(spark, folder, "payments"),
    )

"""Click attribution: first taps, click labels and the print grain.

Joins here are left equi-joins on the key ``(user_id, value_prop)``.  Rows
with a null user or offer can never match, and in a hash shuffle they would
all land in one partition; they are therefore split off before the join and
unioned back with null right-hand columns.  The right-hand sides are
aggregated to one row per key (or key and day) first, so the only skew left
is on the print side, which adaptive execution splits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from eventfeatures.operators.history import KEY
from eventfeatures.operators.prepare import event_frame, latest_day, recent_window
from eventfeatures.sources.tables import EventTables


def first_tap_day(taps: DataFrame) -> DataFrame:
    """Earliest valid tap date and tap row count per ``(user_id, value_prop)``.

    A null user or offer forms its own group; ``first_tap`` is null when the
    group has no valid date.
    """
    t = event_frame(taps, "taps")
    return t.groupBy(*KEY).agg(F.min("day").alias("first_tap"),
                               F.count(F.lit(1)).alias("taps"))


def _keyed_left_join(left: DataFrame, right: DataFrame, on: list[str],
                     fill: dict[str, str]) -> DataFrame:
    """Left join on non-null keys; rows with a null key get typed nulls for ``fill``."""
    has_key = F.lit(True)
    for k in KEY:
        has_key = has_key & F.col(k).isNotNull()
    matched = left.where(has_key).join(right, on=on, how="left")
    unmatched = left.where(~has_key)
    for name, dtype in fill.items():
        unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(unmatched)


def _recent(tables: EventTables, anchor: dt.date | None, recent_days: int) -> DataFrame:
    p = event_frame(tables.prints, "prints")
    if anchor is None:
        anchor = latest_day(p)
    start, end = recent_window(anchor, recent_days)
    return p.where(F.col("day").between(F.lit(start), F.lit(end)))


def _first_taps(tables: EventTables) -> DataFrame:
    t = event_frame(tables.taps, "taps")
    return (t.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()
                    & F.col("day").isNotNull())
            .groupBy(*KEY).agg(F.min("day").alias("first_tap")))


def join_first_tap(tables: EventTables, anchor: dt.date | None = None,
                   recent_days: int = 8) -> DataFrame:
    """Each recent print row with its key's first tap date when that is on or after its day."""
    left = _recent(tables, anchor, recent_days).select("day", *KEY, "position")
    j = _keyed_left_join(left, _first_taps(tables), KEY, {"first_tap": "date"})
    return j.select("day", *KEY, "position",
                    F.when(F.col("first_tap") >= F.col("day"), F.col("first_tap"))
                    .alias("click_day"))


def click_label(tables: EventTables, anchor: dt.date | None = None,
                recent_days: int = 8) -> DataFrame:
    """First-tap label per recent print row: 1 iff the key's earliest tap is on or after its day."""
    j = join_first_tap(tables, anchor, recent_days)
    return j.select("day", *KEY, "position",
                    F.col("click_day").isNotNull().cast(IntegerType()).alias("clicked"))


def click_label_same_day(tables: EventTables, anchor: dt.date | None = None,
                         recent_days: int = 8) -> DataFrame:
    """Intended label per recent print row: 1 iff the same user tapped the same offer that day."""
    left = _recent(tables, anchor, recent_days).select("day", *KEY, "position")
    t = event_frame(tables.taps, "taps")
    tapped = (t.where(F.col("user_id").isNotNull() & F.col("value_prop").isNotNull()
                      & F.col("day").isNotNull())
              .select(*KEY, "day").distinct().withColumn("tapped", F.lit(True)))
    j = _keyed_left_join(left, tapped, [*KEY, "day"], {"tapped": "boolean"})
    return j.select("day", *KEY, "position",
                    F.coalesce(F.col("tapped"), F.lit(False)).cast(IntegerType())
                    .alias("clicked"))


def impression_grain(tables: EventTables, anchor: dt.date | None = None,
                     recent_days: int = 8) -> DataFrame:
    """Recent prints collapsed to one row per day, key and first-tap label, with row counts.

    Prints are aggregated before the label join, so the join sees one row
    per key and day.  Null users or offers form their own groups (label 0).
    """
    grain = (_recent(tables, anchor, recent_days)
             .groupBy("day", *KEY).agg(F.count(F.lit(1)).alias("prints")))
    j = _keyed_left_join(grain, _first_taps(tables), KEY, {"first_tap": "date"})
    return j.select("day", *KEY,
                    F.coalesce(F.col("first_tap") >= F.col("day"), F.lit(False))
                    .cast(IntegerType()).alias("clicked"),
                    "prints")

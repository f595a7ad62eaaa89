"""Normalising raw event rows: dates, nested offers, the anchor and recent prints.

Every operator downstream works on a flat *event frame* with the columns

``source, user_id, value_prop, position, raw_day, day, total, excess, landed_at``

where ``day`` is the lenient date of ``raw_day`` (``day`` of prints and taps,
``pay_date`` of payments) and ``total`` is null except for payments.  Amounts
are exact decimals from the start, so decimal inputs keep every digit and
double inputs are read at their shortest decimal text; ``excess`` holds the few amounts
that are too large for that or no numbers (see :mod:`eventfeatures.functions.money`).
Selecting a required column that an input lacks raises Spark's
``AnalysisException`` when the operator is called.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from eventfeatures.functions.dates import lenient_date_expr
from eventfeatures.functions.money import amount_exprs
from eventfeatures.sources.tables import EventTables

NO_VALID_DATES = "No valid dates found in the prints data."

EVENT_COLUMNS = ["source", "user_id", "value_prop", "position", "raw_day", "day", "total",
                 "excess", "landed_at"]


def flatten_event_data(df: DataFrame, source: str) -> DataFrame:
    """Prints or taps with the offer and slot lifted out of ``event_data``.

    Columns: ``source, day, user_id, value_prop, position, landed_at``; text is
    copied unchanged and both members are null when the payload is null.
    """
    return event_frame(df, source).select(
        "source", F.col("raw_day").alias("day"), "user_id", "value_prop", "position",
        "landed_at")


def event_frame(df: DataFrame, source: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One input table as an event frame (see the module docstring).

    Columns named in ``keep`` are carried along after the event columns.  The
    projection is one SQL select list, so building it costs a single call
    into the JVM however many tables a plan unions.
    """
    # Text ids stay text; ids of all number types become 64-bit integers.
    text = "user_id" in df.columns and df.schema["user_id"].dataType == StringType()
    user = f"CAST(user_id AS {'STRING' if text else 'BIGINT'}) AS user_id"
    landed = ("CAST(landed_at AS TIMESTAMP)" if "landed_at" in df.columns
              else "CAST(NULL AS TIMESTAMP)")
    extra = [f"`{k}`" for k in keep]
    if source == "payments":
        raw = "CAST(pay_date AS STRING)"
        total, excess = amount_exprs("total")
        return df.selectExpr(
            "'payments' AS source", user,
            "CAST(value_prop AS STRING) AS value_prop", "CAST(NULL AS BIGINT) AS position",
            f"{raw} AS raw_day", f"{lenient_date_expr(raw)} AS day",
            f"{total} AS total", f"{excess} AS excess", f"{landed} AS landed_at", *extra)
    raw = "CAST(day AS STRING)"
    # A payload without a slot (older layouts carry only the offer) gives a null position.
    payload = df.schema["event_data"].dataType if "event_data" in df.columns else None
    has_position = hasattr(payload, "fieldNames") and "position" in payload.fieldNames()
    position = "CAST(event_data.position AS BIGINT)" if has_position else "CAST(NULL AS BIGINT)"
    return df.selectExpr(
        f"'{source}' AS source", user,
        "event_data.value_prop AS value_prop", f"{position} AS position",
        f"{raw} AS raw_day", f"{lenient_date_expr(raw)} AS day",
        "CAST(NULL AS DECIMAL(32, 18)) AS total", "CAST(NULL AS DOUBLE) AS excess", f"{landed} AS landed_at", *extra)


SOURCES = ("prints", "taps", "payments")


def all_events(tables: EventTables, include: tuple[str, ...] = SOURCES) -> DataFrame:
    """Prints, taps and payments (or the ``include``d ones) as one event frame, repeats kept."""
    frames = [event_frame(df, name) for name, df in tables.named().items() if name in include]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def normalize_dates(tables: EventTables) -> DataFrame:
    """Every input row with its raw date text and the date it names (or null).

    Columns: ``source, raw_day, day, user_id, value_prop``.
    """
    return all_events(tables).select("source", "raw_day", "day", "user_id", "value_prop")


MATCHABLE = "user_id IS NOT NULL AND value_prop IS NOT NULL AND day IS NOT NULL"


def matchable(events: DataFrame) -> Column:
    """Rows that can join a key: user, offer and date all present."""
    return F.expr(MATCHABLE)


def latest_day(prints: DataFrame) -> dt.date:
    """The anchor: latest valid print date, rows with null keys included.

    ``prints`` is a raw prints table or a prints event frame.  Runs one small
    aggregate job; raises ``ValueError`` when no print has a valid date.
    """
    frame = prints if "raw_day" in prints.columns else event_frame(prints, "prints")
    anchor = frame.agg(F.max("day").alias("anchor")).first()["anchor"]
    if anchor is None:
        raise ValueError(NO_VALID_DATES)
    return anchor


def recent_window(anchor: dt.date, recent_days: int = 8) -> tuple[dt.date, dt.date]:
    """First and last day of the output period ending at ``anchor``."""
    if recent_days < 1:
        raise ValueError("recent_days must be at least 1")
    return anchor - dt.timedelta(days=recent_days - 1), anchor


def recent_prints(prints: DataFrame, anchor: dt.date | None = None,
                  recent_days: int = 8) -> DataFrame:
    """Print rows dated within the ``recent_days`` days ending at the anchor.

    Repeats and rows with null user or offer are kept.  Columns:
    ``day, user_id, value_prop, position, landed_at``.
    """
    frame = event_frame(prints, "prints")
    if anchor is None:
        anchor = latest_day(frame)
    start, end = recent_window(anchor, recent_days)
    return (frame.where(F.col("day").between(F.lit(start), F.lit(end)))
            .select("day", "user_id", "value_prop", "position", "landed_at"))


def check_lookback(lookback_days: int) -> int:
    """The lookback must be a positive whole number of days."""
    if isinstance(lookback_days, bool) or int(lookback_days) != lookback_days or lookback_days < 1:
        raise ValueError(f"lookback_days must be an integer >= 1, got {lookback_days!r}")
    return int(lookback_days)


def anchor_frame(prints: DataFrame) -> DataFrame:
    """The anchor as a one-row DataFrame (``anchor``); fails like :func:`latest_day`."""
    anchor = latest_day(prints)
    spark = prints.sparkSession
    return spark.range(1).select(F.lit(anchor).cast("date").alias("anchor"))

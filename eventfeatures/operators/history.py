"""Per-key daily activity and trailing lookback metrics.

Stated directly, the history features are three left range joins
from each recent print to earlier prints, taps and payments of the same key,
then counts distinct days and sums amounts over the joined rows.  That join
chain grows with the product of the three row counts per key, which is
hopeless for a hot key.  Here every input is first collapsed to one row per
key and day (a hash aggregate with map-side combine, so a hot key shrinks
to at most one row per day before any shuffle), and the lookback becomes a
trailing *range* window over those daily rows.  Distinct days are then a
count of daily rows, row counts a sum, and amounts an exact decimal sum.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.functions.money import amount_expr
from eventfeatures.operators.prepare import all_events, check_lookback, matchable
from eventfeatures.sources.tables import EventTables

KEY = ["user_id", "value_prop"]


DAILY_AGGREGATES = [
    "count(CASE WHEN source = 'prints' THEN 1 END) AS n_prints",
    "count(CASE WHEN source = 'taps' THEN 1 END) AS n_taps",
    "count(CASE WHEN source = 'payments' THEN 1 END) AS n_payments",
    "CAST(sum(total) AS DECIMAL(38, 18)) AS amount",
    "sum(excess) AS excess",
]


def daily_rows(events: DataFrame) -> DataFrame:
    """Collapse matchable event rows to one row per ``(user_id, value_prop, day)``.

    Columns: the key, ``day``, ``n_prints``, ``n_taps``, ``n_payments`` (row
    counts, repeats included), ``amount`` (exact decimal sum of non-null
    payment totals, null when there are none) and ``excess`` (the sum of what
    the decimal cannot hold, else null).
    """
    return (events.where(matchable(events))
            .groupBy(*KEY, "day")
            .agg(*[F.expr(a) for a in DAILY_AGGREGATES]))


def daily_activity(tables: EventTables) -> DataFrame:
    """One row per user, offer and day with print, tap and payment counts and amount paid.

    Rows need a non-null user and offer and a valid date; offers compare
    exactly.  ``amount`` is the exact sum of non-null totals that day (0 when
    none), returned as a double.  Totals of 10**14 or more are added as
    doubles, and a NaN among the totals makes the amount NaN.
    """
    d = daily_rows(all_events(tables))
    return d.select(*KEY, "day", "n_prints", "n_taps", "n_payments",
                    F.expr(amount_expr()).alias("amount"))


def with_history(daily: DataFrame, lookback_days: int,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Add lookback metrics to daily rows.

    Over ``W = [day - N, day - 1]`` of the same key: ``prior_prints``,
    ``prior_taps``, ``prior_payments`` (row counts), ``print_days``,
    ``tap_days``, ``payment_days`` (distinct dates), ``prior_amount``
    (exact decimal sum, null when no total) and ``prior_excess``.  Over the key's whole history:
    ``first_tap`` (earliest day with a tap, or the least ``tap_min`` when
    the rows carry one).  Both frames share one
    partitioning and ordering, so Spark evaluates them in a single window
    operator after one shuffle on the key.  ``extra`` columns (for example an
    as-of date) refine the partitioning.
    """
    n = check_lookback(lookback_days)
    part = ", ".join([*extra, *KEY])
    order = f"PARTITION BY {part} ORDER BY unix_date(day)"
    hist = f"OVER ({order} RANGE BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    whole = f"OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return daily.selectExpr(
        "*",
        f"coalesce(sum(n_prints) {hist}, 0) AS prior_prints",
        f"coalesce(sum(n_taps) {hist}, 0) AS prior_taps",
        f"coalesce(sum(n_payments) {hist}, 0) AS prior_payments",
        f"count(CASE WHEN n_prints > 0 THEN 1 END) {hist} AS print_days",
        f"count(CASE WHEN n_taps > 0 THEN 1 END) {hist} AS tap_days",
        f"count(CASE WHEN n_payments > 0 THEN 1 END) {hist} AS payment_days",
        f"CAST(sum(amount) {hist} AS DECIMAL(38, 18)) AS prior_amount",
        f"sum(excess) {hist} AS prior_excess",
        (f"min(tap_min) {whole} AS first_tap" if "tap_min" in daily.columns
         else f"min(CASE WHEN n_taps > 0 THEN day END) {whole} AS first_tap"),
    )


def trailing_metrics(tables: EventTables, lookback_days: int = 21) -> DataFrame:
    """Lookback metrics for every key and every day with any activity.

    One row per ``(user_id, value_prop, day)`` of :func:`daily_activity`; the
    day itself is never in its window.  ``prior_amount`` is the exact,
    unrounded sum of non-null totals (0 when none).
    """
    h = with_history(daily_rows(all_events(tables)), lookback_days)
    return h.select(*KEY, "day", "prior_prints", "prior_taps", "prior_payments",
                    "print_days", "tap_days", "payment_days",
                    F.expr(amount_expr("prior_amount", "prior_excess")).alias("prior_amount"))


def prior_activity_days(tables: EventTables, lookback_days: int = 21, recent_days: int = 8,
                        anchor=None) -> DataFrame:
    """Each recent print day of a key paired with every earlier active day of its lookback.

    The row-level lookback joins pair every print with every earlier print,
    tap and payment of its key, which grows with the square (or cube) of a
    hot key's rows.  Pairing *days* instead is bounded by the lookback: at
    most ``lookback_days`` rows per recent key-day, each carrying that earlier
    day's print, tap and payment rows and exact amount, from which any
    row-level pairing can be counted.  Columns: ``day, user_id, value_prop,
    prior_day, prints, taps, payments, amount``.
    """
    from eventfeatures.operators.prepare import event_frame, latest_day, recent_window

    n = check_lookback(lookback_days)
    if anchor is None:
        anchor = latest_day(event_frame(tables.prints, "prints"))
    start, _ = recent_window(anchor, recent_days)
    lo = start - dt.timedelta(days=n)
    daily = daily_rows(all_events(tables).where(F.col("day").between(F.lit(lo), F.lit(anchor))))
    recent = (daily.where((F.col("n_prints") > 0) & F.col("day").between(F.lit(start),
                                                                          F.lit(anchor)))
              .select(*KEY, "day"))
    wanted = recent.select(*KEY, "day", F.explode(F.sequence(F.date_sub("day", n),
                                                             F.date_sub("day", 1)))
                           .alias("prior_day"))
    earlier = daily.select(*KEY, F.col("day").alias("prior_day"),
                           F.col("n_prints").alias("prints"), F.col("n_taps").alias("taps"),
                           F.col("n_payments").alias("payments"),
                           F.expr(amount_expr()).alias("amount"))
    return wanted.join(earlier, [*KEY, "prior_day"]).select(
        "day", *KEY, "prior_day", "prints", "taps", "payments", "amount")

"""The labelled point-in-time feature table and its reports.

For each offer shown to a user on one of the last ``recent_days`` days up
to the *anchor* (the latest valid print date), the table gives a click
label and what that user did with the same offer over the preceding
``lookback_days`` days: distinct days with prints, taps and payments, and
the amount spent.

By default the values follow the standard definitions, including two
effects the column names do not suggest:

* ``clicked`` is 1 exactly when the key's *earliest tap ever* is on or after
  the print's day, so an old tap hides a same-day tap and a far-future tap
  counts (``label="first_tap"``);
* ``total_spent`` is the lookback spend multiplied by the fan-out of its join
  chain, ``m * max(V, 1) * max(C, 1)`` for ``m`` same-day prints and ``V``,
  ``C`` earlier print and tap rows (``spend="fanout"``).

``label="same_day"`` (a tap of the key on the print's day) and
``spend="exact"`` (what was actually paid) give the intended semantics.

Sums are exact and rounded once.  Totals of 10**14 or more are added as doubles without
rounding, and a NaN among a row's totals makes its spend NaN.

Plan: one union of the three inputs aggregated to daily key rows, one
trailing range window over them, no joins.  The only value brought back to
the Spark driver is the anchor date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from eventfeatures.functions.money import factor_expr, product_expr, total
from eventfeatures.operators.history import DAILY_AGGREGATES, KEY, with_history
from eventfeatures.operators.prepare import (SOURCES, all_events, check_lookback, event_frame,
                                             latest_day, matchable, recent_window)
from eventfeatures.sources.tables import EventTables

FEATURE_COLUMNS = ["day", "user_id", "value_prop", "clicked", "view_count", "click_count",
                   "payment_count", "total_spent"]

LABELS = ("first_tap", "same_day")
SPENDS = ("fanout", "exact")


def _events_for_run(tables: EventTables, start: dt.date, anchor: dt.date,
                    lookback_days: int, include: tuple[str, ...] = SOURCES) -> DataFrame:
    """Event rows that can influence the output period, with literal date bounds.

    Prints and payments older than the first lookback day play no part.
    Taps are kept whole: the first-tap label needs each key's earliest tap
    ever, however old or late.
    """
    lo = start - dt.timedelta(days=lookback_days)
    last_pay = anchor - dt.timedelta(days=1)
    keep = (f"source = 'taps'"
            f" OR (source = 'prints' AND day BETWEEN DATE'{lo}' AND DATE'{anchor}')"
            f" OR (source = 'payments' AND day BETWEEN DATE'{lo}' AND DATE'{last_pay}')")
    return all_events(tables, include).where(keep)


def _daily_with_tap_history(events: DataFrame, lo: dt.date, anchor: dt.date) -> DataFrame:
    """Daily key rows of ``[lo, anchor]`` plus one row per key for all other taps.

    Taps outside the lookback span only matter through the key's earliest
    tap, so they collapse into a single row with a null day that carries
    ``tap_min``; range frames never reach a null day, and the window operator
    sees at most one extra row per key however long the tap history is.
    """
    in_span = f"day BETWEEN DATE'{lo}' AND DATE'{anchor}'"
    return (events.where(matchable(events))
            .selectExpr("source", *KEY, f"CASE WHEN {in_span} THEN day END AS day", "total", "excess",
                        "CASE WHEN source = 'taps' THEN day END AS tap_day")
            .groupBy(*KEY, "day")
            .agg(*[F.expr(a) for a in DAILY_AGGREGATES], F.min("tap_day").alias("tap_min")))


def feature_frame(tables: EventTables, lookback_days: int = 21, recent_days: int = 8,
                  anchor: dt.date | None = None,
                  include: tuple[str, ...] = SOURCES) -> tuple[DataFrame, dt.date]:
    """All intermediate feature columns for the recent print days, unfiltered.

    Returns the frame and the anchor.  One row per distinct matchable
    ``(day, user_id, value_prop)`` print with ``start <= day <= anchor``, with
    ``m`` (print rows that day), the lookback metrics of
    :func:`~eventfeatures.operators.history.with_history`, both labels and
    both spends (doubles).  ``include`` limits the inputs read; metrics of
    an excluded input are zero.
    """
    n = check_lookback(lookback_days)
    if anchor is None:
        anchor = latest_day(event_frame(tables.prints, "prints"))
    start, _ = recent_window(anchor, recent_days)
    h = with_history(_daily_with_tap_history(
        _events_for_run(tables, start, anchor, n, include), start - dt.timedelta(days=n),
        anchor), n)
    return grain_features(h, F.lit(start)), anchor


def grain_features(history: DataFrame, start: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feature columns for daily rows with prints dated on or after ``start``.

    ``history`` comes from :func:`~eventfeatures.operators.history.with_history`
    (with ``first_tap``); ``keep`` columns are carried in front.
    """
    s = "coalesce(prior_amount, CAST(0 AS DECIMAL(38, 18)))"
    counts = "n_prints", "greatest(prior_prints, 1)", "greatest(prior_taps, 1)"
    rest = "coalesce({}, 0D)"
    return (history.where((F.col("n_prints") > 0) & (F.col("day") >= start))
            .selectExpr(*[f"`{k}`" for k in keep], "day", *KEY,
                        "n_prints AS m", "prior_prints", "prior_taps", "prior_payments",
                        "print_days AS view_count", "tap_days AS click_count",
                        "payment_days AS payment_count", "first_tap",
                        "CAST(coalesce(first_tap >= day, false) AS INT) AS clicked_first_tap",
                        "CAST(n_taps > 0 AS INT) AS clicked_same_day",
                        f"{s} AS spend_sum", f"{factor_expr(*counts)} AS fanout",
                        f"{product_expr(s, *counts)} + {rest.format(' * '.join(('prior_excess', *counts)))}"
                        " AS spend_fanout",
                        f"CAST(round({s}, 2) AS DOUBLE) + {rest.format('prior_excess')} AS spend_exact"))


def _is_active(view: str, click: str, pay: str, spend: str) -> Column:
    return F.expr(f"greatest(CAST({view} AS DOUBLE), CAST({click} AS DOUBLE), "
                  f"CAST({pay} AS DOUBLE), CAST({spend} AS DOUBLE)) > 0")


def select_features(frame: DataFrame, label: str = "first_tap", spend: str = "fanout",
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """The eight feature columns (after ``keep``) from :func:`grain_features` rows."""
    if label not in LABELS:
        raise ValueError(f"label must be one of {LABELS}, got {label!r}")
    if spend not in SPENDS:
        raise ValueError(f"spend must be one of {SPENDS}, got {spend!r}")
    return frame.selectExpr(
        *[f"`{k}`" for k in keep], "day", *KEY, f"clicked_{label} AS clicked",
        "CAST(view_count AS BIGINT) AS view_count", "CAST(click_count AS BIGINT) AS click_count",
        "CAST(payment_count AS BIGINT) AS payment_count",
        f"CAST(spend_{spend} AS DOUBLE) AS total_spent")


def active_rows(features: DataFrame) -> DataFrame:
    """Keep rows where any count or the spend is positive (the clicked flag is ignored)."""
    return features.where(_is_active("view_count", "click_count", "payment_count",
                                     "total_spent"))


def impression_features(tables: EventTables, lookback_days: int = 21, recent_days: int = 8,
                        label: str = "first_tap", spend: str = "fanout",
                        anchor: dt.date | None = None) -> DataFrame:
    """The labelled feature table (see the module docstring for the semantics).

    Raises ``ValueError`` at call time when prints hold no valid date, and
    ``AnalysisException`` when an input lacks a required column.
    """
    frame, _ = feature_frame(tables, lookback_days, recent_days, anchor)
    return active_rows(select_features(frame, label, spend))


def features_with_activity(tables: EventTables, lookback_days: int = 21,
                           recent_days: int = 8) -> DataFrame:
    """Unfiltered standard feature rows with the ``active`` flag the row filter uses."""
    frame, _ = feature_frame(tables, lookback_days, recent_days)
    f = select_features(frame, "first_tap", "fanout")
    return f.select("day", *KEY, "clicked",
                    _is_active("view_count", "click_count", "payment_count", "total_spent")
                    .alias("active"))


def newest_first(features: DataFrame) -> DataFrame:
    """The feature table sorted by day, newest first (order within a day unspecified)."""
    return features.orderBy(F.col("day").desc())


def trailing_columns(tables: EventTables, columns: list[str], lookback_days: int = 21,
                     recent_days: int = 8, include: tuple[str, ...] = SOURCES) -> DataFrame:
    """Chosen metric columns for every recent print day of a key, zero rows kept.

    Accepts ``view_count``, ``click_count``, ``payment_count``,
    ``total_spent`` (fan-out spend) and ``total_spent_exact``.
    """
    frame, _ = feature_frame(tables, lookback_days, recent_days, include=include)
    pick = {
        "view_count": F.col("view_count").cast(LongType()),
        "click_count": F.col("click_count").cast(LongType()),
        "payment_count": F.col("payment_count").cast(LongType()),
        "total_spent": F.col("spend_fanout").cast(DoubleType()),
        "total_spent_exact": F.col("spend_exact").cast(DoubleType()),
    }
    return frame.select("day", *KEY, *[pick[c].alias(c.replace("_exact", "")) for c in columns])


def feature_summary(features: DataFrame, anchor: dt.date) -> DataFrame:
    """One monitoring row for a feature run: counts and totals, zero when empty."""
    z = F.lit(0).cast(LongType())
    return features.agg(
        F.lit(anchor).cast("date").alias("anchor"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("clicked").cast(LongType()), z).alias("clicked_rows"),
        F.coalesce(F.sum("view_count"), z).alias("view_days"),
        F.coalesce(F.sum("click_count"), z).alias("click_days"),
        F.coalesce(F.sum("payment_count"), z).alias("payment_days"),
        total("total_spent").alias("spend"),
        F.count_distinct(F.col("user_id"), F.col("value_prop")).alias("keys"),
        F.count_distinct("day").alias("days"),
    )


def fanout_inflation(tables: EventTables, lookback_days: int = 21,
                     recent_days: int = 8) -> DataFrame:
    """Fan-out spend next to true spend per feature row, with the fan-out factor (null where it
    exceeds 64 bits)."""
    frame, _ = feature_frame(tables, lookback_days, recent_days)
    f = frame.where(_is_active("view_count", "click_count", "payment_count", "spend_fanout"))
    return f.select(
        "day", *KEY,
        F.col("spend_fanout").cast(DoubleType()).alias("spent_reported"),
        F.col("spend_exact").cast(DoubleType()).alias("spent_true"),
        F.col("fanout").try_cast(LongType()).alias("factor"),
        (F.coalesce(F.col("fanout") > 1, F.lit(True)) & (F.col("spend_exact") != 0))
        .alias("inflated"),
    )


def label_agreement(tables: EventTables, recent_days: int = 8) -> DataFrame:
    """Per recent day: keys whose first-tap and same-day labels agree or differ."""
    frame, _ = feature_frame(tables, 21, recent_days, include=("prints", "taps"))
    a, b = F.col("clicked_first_tap") == 1, F.col("clicked_same_day") == 1
    return frame.groupBy("day").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(a & b, 1)).alias("both_1"),
        F.count(F.when(a & ~b, 1)).alias("only_first_tap"),
        F.count(F.when(~a & b, 1)).alias("only_same_day"),
        F.count(F.when(~a & ~b, 1)).alias("both_0"))


_SQL_CLICKED = {"first_tap": "CAST(coalesce(first_tap >= day, false) AS INTEGER)",
                "same_day": "CAST(same_day_taps > 0 AS INTEGER)"}
_SQL_SPEND = {"fanout": "CAST(round(s * m * greatest(v_rows, 1) * greatest(c_rows, 1), 2) AS DOUBLE)",
              "exact": "CAST(round(s, 2) AS DOUBLE)"}
_SQL_ACTIVE = ("greatest(view_count, click_count, payment_count, {spend}) > 0")


def feature_grain_sql(select: str, lookback_days: int = 21, recent_days: int = 8) -> str:
    """Plain SQL over views ``prints``, ``taps``, ``payments`` exposing CTE ``f``.

    ``f`` holds, per recent print day and key: ``m``, ``v_rows``, ``c_rows``,
    ``view_count``, ``click_count``, ``payment_count``, ``s`` (lookback sum),
    ``first_tap`` and ``same_day_taps``; ``select`` is the final statement.
    """
    from eventfeatures.sqltext import statement

    return statement("eventfeatures.operators", "feature_grain",
                     lookback=check_lookback(lookback_days), recent=recent_days, select=select)


def impression_features_sql(lookback_days: int = 21, recent_days: int = 8,
                            label: str = "first_tap", spend: str = "fanout") -> str:
    """The feature table stated in plain SQL."""
    select = (
        f"SELECT day, user_id, value_prop, {_SQL_CLICKED[label]} AS clicked, "
        "CAST(view_count AS BIGINT) AS view_count, CAST(click_count AS BIGINT) AS click_count, "
        "CAST(payment_count AS BIGINT) AS payment_count, "
        f"{_SQL_SPEND[spend]} AS total_spent FROM f "
        f"WHERE {_SQL_ACTIVE.format(spend=_SQL_SPEND[spend])}")
    return feature_grain_sql(select, lookback_days, recent_days)


def trailing_column_sql(column: str) -> str:
    """One metric column per recent print day and key, zero rows kept, in plain SQL."""
    expr = {"view_count": "CAST(view_count AS BIGINT)", "click_count": "CAST(click_count AS BIGINT)",
            "payment_count": "CAST(payment_count AS BIGINT)",
            "total_spent": _SQL_SPEND["fanout"], "total_spent_exact": _SQL_SPEND["exact"]}[column]
    name = column.replace("_exact", "")
    return feature_grain_sql(f"SELECT day, user_id, value_prop, {expr} AS {name} FROM f")


def active_rows_sql() -> str:
    """Unfiltered standard feature rows with the activity flag, in plain SQL."""
    return feature_grain_sql(
        f"SELECT day, user_id, value_prop, {_SQL_CLICKED['first_tap']} AS clicked, "
        f"{_SQL_ACTIVE.format(spend=_SQL_SPEND['fanout'])} AS active FROM f")


def fanout_inflation_sql() -> str:
    """Fan-out against true spend per feature row, in plain SQL."""
    return feature_grain_sql(
        f"SELECT day, user_id, value_prop, {_SQL_SPEND['fanout']} AS spent_reported, "
        f"{_SQL_SPEND['exact']} AS spent_true, "
        "CAST(m * greatest(v_rows, 1) * greatest(c_rows, 1) AS BIGINT) AS factor, "
        "(m * greatest(v_rows, 1) * greatest(c_rows, 1) > 1 AND round(s, 2) <> 0) AS inflated "
        f"FROM f WHERE {_SQL_ACTIVE.format(spend=_SQL_SPEND['fanout'])}")


def feature_summary_sql() -> str:
    """The one-row monitoring summary, in plain SQL."""
    rows = impression_features_sql()
    return (
        "WITH r AS (" + rows + ") "
        "SELECT (SELECT max(" + _lenient("day") + ") FROM prints) AS anchor, "
        "CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(clicked), 0) AS BIGINT) AS clicked_rows, "
        "CAST(coalesce(sum(view_count), 0) AS BIGINT) AS view_days, "
        "CAST(coalesce(sum(click_count), 0) AS BIGINT) AS click_days, "
        "CAST(coalesce(sum(payment_count), 0) AS BIGINT) AS payment_days, "
        "CAST(coalesce(sum(CAST(total_spent AS DECIMAL(38, 2))), 0) AS DOUBLE) AS spend, "
        "CAST(count(DISTINCT (user_id, value_prop)) AS BIGINT) AS keys, "
        "CAST(count(DISTINCT day) AS BIGINT) AS days FROM r")


def label_agreement_sql() -> str:
    """Per recent day, agreement of the two click labels, in plain SQL."""
    a, b = "coalesce(first_tap >= day, false)", "same_day_taps > 0"
    return feature_grain_sql(
        "SELECT day, CAST(count(*) AS BIGINT) AS keys, "
        f"CAST(count(*) FILTER (WHERE {a} AND {b}) AS BIGINT) AS both_1, "
        f"CAST(count(*) FILTER (WHERE {a} AND NOT {b}) AS BIGINT) AS only_first_tap, "
        f"CAST(count(*) FILTER (WHERE NOT {a} AND {b}) AS BIGINT) AS only_same_day, "
        f"CAST(count(*) FILTER (WHERE NOT {a} AND NOT {b}) AS BIGINT) AS both_0 "
        "FROM f GROUP BY day")


def _lenient(column: str) -> str:
    from eventfeatures.sqltext import lenient_date_sql

    return lenient_date_sql(column)

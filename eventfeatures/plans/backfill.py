"""What the daily run produced, or would have produced, on given dates.

The daily run for date ``D`` starts at ``D + 1 day, 06:00 UTC`` and sees
only rows that had landed by then (``landed_at`` before that instant).

:func:`features_as_of` computes one such run.  :func:`backfill_features`
computes many in a single plan instead of one job per date.  Most rows of a
day have landed before any run reports that day or looks back at it; they
are the same for all runs and are summed once, by one window per key.  The
rest is listed beside these sums with the run that saw it first, and added
for the runs from then on.  Rows multiply by the number of runs that report
a day only as output.  The only values brought to the driver are the
per-run anchors, one date per requested run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from eventfeatures.functions.dates import as_date, run_cutoff, run_date
from eventfeatures.functions.money import total
from eventfeatures.operators.features import (active_rows, grain_features, impression_features,
                                              select_features)
from eventfeatures.operators.history import DAILY_AGGREGATES, KEY
from eventfeatures.operators.prepare import all_events, check_lookback, matchable
from eventfeatures.plans.readback import FEATURE_SCHEMA
from eventfeatures.sources.tables import EventTables

BACKFILL_SCHEMA = StructType([StructField("as_of", DateType()), *FEATURE_SCHEMA.fields])



def visible_tables(tables: EventTables, as_of: dt.date | str, run_hour_utc: int = 6) -> EventTables:
    """The rows the run for ``as_of`` sees; rows without a landing time are never seen."""
    cutoff = run_cutoff(as_date(as_of), run_hour_utc)
    return EventTables(*(df.where(F.col("landed_at") < cutoff)
                         for df in (tables.prints, tables.taps, tables.payments)))


def features_as_of(tables: EventTables, as_of: dt.date | str, lookback_days: int = 21,
                   recent_days: int = 8, run_hour_utc: int = 6) -> DataFrame:
    """The standard feature table as the run for ``as_of`` computed it.

    Fails like the daily run when no visible print has a valid date.
    """
    return impression_features(visible_tables(tables, as_of, run_hour_utc), lookback_days,
                               recent_days)


def _date_range(first: dt.date, last: dt.date) -> list[dt.date]:
    if last < first:
        raise ValueError("the last as-of date precedes the first")
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def backfill_features(tables: EventTables, first: dt.date | str, last: dt.date | str,
                      lookback_days: int = 21, recent_days: int = 8,
                      run_hour_utc: int = 6) -> DataFrame:
    """Standard feature rows of every daily run from ``first`` to ``last``, with ``as_of``.

    A run whose visible prints hold no valid date contributes no rows.
    """
    n = check_lookback(lookback_days)
    first, last = as_date(first), as_date(last)
    dates = _date_range(first, last)
    spark = tables.prints.sparkSession

    ev = all_events(tables).where(F.col("landed_at").isNotNull())
    ev = (ev.withColumn("run", F.greatest(run_date("landed_at", run_hour_utc), F.lit(first)))
          .where(F.col("run") <= F.lit(last)))

    # Anchor of each run: the latest valid print date among rows landed by then.
    firsts = dict(ev.where((F.col("source") == "prints") & F.col("day").isNotNull())
                  .groupBy("run").agg(F.max("day").alias("latest")).collect())
    runs, anchor = [], None
    for d in dates:
        latest = firsts.get(d)
        if latest is not None and (anchor is None or latest > anchor):
            anchor = latest
        if anchor is not None:
            start = anchor - dt.timedelta(days=recent_days - 1)
            runs.append((d, anchor, start, start - dt.timedelta(days=n)))
    if not runs:
        return spark.createDataFrame([], BACKFILL_SCHEMA)

    # Each calendar day some run looks at: the first run that does, and the last that reports it.
    spans = {}
    for as_of, anc, start, lo in runs:
        for x in (lo + dt.timedelta(days=i) for i in range((anc - lo).days + 1)):
            first_run, last_run = spans.get(x, (as_of, None))
            spans[x] = (first_run, as_of if x >= start else last_run)
    span_schema = StructType([StructField(c, DateType()) for c in ("day", "first_run", "last_run")])
    span_table = F.broadcast(spark.createDataFrame([(x, *s) for x, s in spans.items()], span_schema))

    known = _with_known_history(_landed_rows(ev, span_table), n)
    rows = (known.join(span_table.where("last_run IS NOT NULL"), "day")
            .withColumn("as_of", F.explode(F.sequence("first_run", "last_run"))))
    frame = grain_features(_as_seen(rows), F.lit(runs[0][2]), keep=("as_of",))
    return active_rows(select_features(frame, keep=("as_of",)))


COUNTS = ["n_prints", "n_taps", "n_payments"]
SUMS = {"prior_prints": "n_prints", "prior_taps": "n_taps", "prior_payments": "n_payments",
        "print_days": "new_prints", "tap_days": "new_taps", "payment_days": "new_payments",
        "prior_amount": "amount", "prior_excess": "excess"}


def _landed_rows(events: DataFrame, span_table: DataFrame) -> DataFrame:
    """Daily key rows: one for what every run that needs the day sees, with a null ``late``, and one
    for each later run that saw more of it first.

    ``tap_day`` is the earliest tap in a row and ``tap_run`` the first run that saw a tap of it.
    Taps of days that no run looks at matter only as a key's earliest tap; they have a null day.
    """
    tap = "CASE WHEN source = 'taps' THEN {} END AS {}"
    return (events.where(matchable(events)).join(span_table, "day", "left")
            .where("first_run IS NOT NULL OR source = 'taps'")
            .selectExpr("source", *KEY, "total", "excess", "CASE WHEN first_run IS NOT NULL THEN day END AS day",
                        "CASE WHEN first_run IS NULL OR run > first_run THEN run END AS late",
                        tap.format("day", "tap_day"), tap.format("run", "tap_run"))
            .groupBy(*KEY, "day", "late")
            .agg(*[F.expr(a) for a in DAILY_AGGREGATES], F.min("tap_day").alias("tap_day"),
                 F.min("tap_run").alias("tap_run")))


def _with_known_history(landed: DataFrame, lookback_days: int) -> DataFrame:
    """One row per key and day with its lookback metrics as all runs see them, the rows that only
    later runs see (``later``, the day's own included) and the key's taps (``seen``)."""
    keys = ", ".join(KEY)
    # Hashed once by key, the rows serve both windows.
    rows = landed.repartition(*KEY).withColumn("day_no", F.expr("unix_date(day)"))
    day = f"OVER (PARTITION BY {keys}, day_no ORDER BY late"
    # A day counts as a day with prints from its first landed print on.
    rows = rows.selectExpr(
        "*", f"row_number() {day}) AS nth",
        *(f"CAST({c} > 0 AND coalesce(sum({c}) {day} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) = 0 AS BIGINT)"
          f" AS {c.replace('n_', 'new_')}" for c in COUNTS))
    order = f"OVER (PARTITION BY {keys} ORDER BY day_no"
    before = f"{order} RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING)"
    upto = f"{order} RANGE BETWEEN {lookback_days} PRECEDING AND CURRENT ROW)"
    whole = f"{order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    fields = ", ".join(["day", "late", *SUMS.values()])
    return rows.selectExpr(
        *KEY, "day", "nth", *(f"CASE WHEN late IS NULL THEN {c} ELSE 0 END AS {c}" for c in COUNTS),
        *(f"sum(CASE WHEN late IS NULL THEN {c} END) {before} AS {name}" for name, c in SUMS.items()),
        f"collect_list(CASE WHEN late IS NOT NULL THEN struct({fields}) END) {upto} AS later",
        f"collect_list(CASE WHEN tap_day IS NOT NULL THEN struct(tap_run, tap_day) END) {whole} AS seen",
    ).where("nth = 1 AND day IS NOT NULL")


def _as_seen(rows: DataFrame) -> DataFrame:
    """Daily rows with history as the run ``as_of`` saw them, from :func:`_with_known_history`."""
    def plus(known: str, c: str, which: str) -> str:
        # 37 digits leave room for the carry, so that sums keep all eighteen decimals.
        kind = {"amount": "DECIMAL(37, 18)", "excess": "DOUBLE"}.get(c, "BIGINT")
        start = f"CAST(coalesce({known}, 0) AS {kind})"
        return (f"CASE WHEN size(later) = 0 THEN {start} ELSE aggregate(filter(later, t -> t.late <= as_of AND t.day {which} day), "
                f"{start}, (s, t) -> CAST(s + CAST(coalesce(t.{c}, 0) AS {kind}) AS {kind})) END")

    return rows.selectExpr(
        "as_of", "day", *KEY, *(f"{plus(c, c, '=')} AS {c}" for c in COUNTS),
        *(f"{plus(name, c, '<')} AS {name}" for name, c in SUMS.items()),
        "array_min(transform(filter(seen, t -> t.tap_run <= as_of), t -> t.tap_day)) AS first_tap")


def _visible_views(as_of: dt.date, run_hour_utc: int = 6) -> str:
    cutoff = dt.datetime.combine(as_of + dt.timedelta(days=1), dt.time(run_hour_utc))
    bound = f"TIMESTAMPTZ '{cutoff.isoformat(sep=' ')}+00'"
    return ", ".join(f"{t} AS (SELECT * FROM main.{t} WHERE landed_at < {bound})"
                     for t in ("prints", "taps", "payments"))


def features_as_of_sql(as_of: dt.date | str, lookback_days: int = 21,
                       recent_days: int = 8, run_hour_utc: int = 6) -> str:
    """The as-of feature table in plain SQL (DuckDB dialect) over views of the three tables."""
    from eventfeatures.operators.features import impression_features_sql

    sql = impression_features_sql(lookback_days, recent_days)
    head, _, body = sql.partition("\nWITH\n")
    return f"{head}\nWITH {_visible_views(as_date(as_of), run_hour_utc)},\n{body}"


def backfill_sql(first: dt.date | str, last: dt.date | str, lookback_days: int = 21,
                 recent_days: int = 8) -> str:
    """Every daily run's feature rows with ``as_of``, in plain SQL: one statement per run."""
    parts = [f"SELECT DATE '{d}' AS as_of, * FROM "
             f"({features_as_of_sql(d, lookback_days, recent_days)})"
             for d in _date_range(as_date(first), as_date(last))]
    return "\nUNION ALL\n".join(parts)


def latest_run_sql(first: dt.date | str, last: dt.date | str) -> str:
    """Each key's row from the latest run that produced it, with that run as ``last_as_of``."""
    return ("SELECT day, user_id, value_prop, clicked, view_count, click_count, payment_count, "
            "total_spent, as_of AS last_as_of FROM (" + backfill_sql(first, last) + ") "
            "QUALIFY row_number() OVER (PARTITION BY day, user_id, value_prop "
            "ORDER BY as_of DESC) = 1")



def revision_report(backfill: DataFrame) -> DataFrame:
    """How each output day's features change from one daily run to the next.

    ``backfill`` holds rows of :func:`backfill_features`.  One row per run and
    output day: feature rows, clicked rows, summed day counts and spend, and
    the change of each against the previous run that also reported that day
    (null for the first).  Late rows and a moving anchor show up here as
    revisions of days already published.
    """
    from pyspark.sql import Window

    per_day = backfill.groupBy("as_of", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("clicked").cast("long").alias("clicked_rows"),
        F.sum("view_count").alias("view_days"),
        F.sum("click_count").alias("click_days"),
        F.sum("payment_count").alias("payment_days"),
        total("total_spent").alias("spend"))
    previous = Window.partitionBy("day").orderBy("as_of")
    out = per_day
    for c in ("rows", "clicked_rows", "view_days", "click_days", "payment_days"):
        out = out.withColumn(f"{c}_change", F.col(c) - F.lag(c).over(previous))
    cents = F.col("spend").try_cast("decimal(37, 2)")
    spend_change = F.coalesce((cents - F.lag(cents).over(previous)).cast("double"),
                              F.col("spend") - F.lag("spend").over(previous))
    return out.withColumn("spend_change", spend_change)


def revision_report_sql(first: dt.date | str, last: dt.date | str) -> str:
    """The revision report in plain SQL over the backfill statement."""
    cols = ("rows", "clicked_rows", "view_days", "click_days", "payment_days")
    changes = ", ".join(f"{c} - lag({c}) OVER (PARTITION BY day ORDER BY as_of) AS {c}_change"
                        for c in cols)
    return (
        "WITH b AS (" + backfill_sql(first, last) + "), d AS ("
        "SELECT as_of, day, CAST(count(*) AS BIGINT) AS rows, "
        "CAST(sum(clicked) AS BIGINT) AS clicked_rows, CAST(sum(view_count) AS BIGINT) AS view_days, "
        "CAST(sum(click_count) AS BIGINT) AS click_days, "
        "CAST(sum(payment_count) AS BIGINT) AS payment_days, "
        "sum(CAST(total_spent AS DECIMAL(38, 2))) AS spend FROM b GROUP BY as_of, day) "
        f"SELECT as_of, day, rows, clicked_rows, view_days, click_days, payment_days, "
        f"CAST(spend AS DOUBLE) AS spend, {changes}, "
        "CAST(spend - lag(spend) OVER (PARTITION BY day ORDER BY as_of) AS DOUBLE) AS spend_change "
        "FROM d")

"""Jobs that maintain persistent keyed tables from daily runs or nightly batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.functions.dates import utc_date
from eventfeatures.functions.money import amount_expr, sum_amounts
from eventfeatures.operators.history import KEY
from eventfeatures.operators.prepare import all_events, matchable
from eventfeatures.plans.backfill import backfill_features
from eventfeatures.plans.merge import BATCH, latest_rows, totals, write_batches
from eventfeatures.sources.tables import EventTables

FEATURE_KEY = ["day", *KEY]
ACTIVITY_KEY = [*KEY, "day"]
ACTIVITY_MEASURES = ["n_prints", "n_taps", "n_payments", "amount", "excess"]


def upsert_feature_runs(tables: EventTables, first: dt.date, last: dt.date, table_path: str,
                        lookback_days: int = 21) -> DataFrame:
    """Merge the feature rows of each daily run from ``first`` to ``last`` into a keyed table.

    The runs are computed in one backfill plan, and each is a batch of the table.  Every key
    keeps the values of the latest run that produced it, with that run's date as
    ``last_as_of``.  Returns the table with these runs in it.
    """
    runs = backfill_features(tables, first, last, lookback_days).withColumnRenamed("as_of", BATCH)
    return latest_rows(write_batches(runs, table_path, *FEATURE_KEY), FEATURE_KEY).select(
        *FEATURE_KEY, "clicked", "view_count", "click_count", "payment_count", "total_spent",
        F.col(BATCH).alias("last_as_of"))


def landed_activity(tables: EventTables) -> DataFrame:
    """Daily key rows per landing batch (UTC landing date).

    Rows without a landing time belong to no batch.
    """
    ev = all_events(tables)
    src = F.col("source")
    return (ev.where(matchable(ev) & F.col("landed_at").isNotNull())
            .withColumn(BATCH, utc_date("landed_at"))
            .groupBy(BATCH, *KEY, "day")
            .agg(F.count(F.when(src == "prints", 1)).alias("n_prints"),
                 F.count(F.when(src == "taps", 1)).alias("n_taps"),
                 F.count(F.when(src == "payments", 1)).alias("n_payments"),
                 *sum_amounts()))


def upsert_daily_activity(tables: EventTables, table_path: str) -> DataFrame:
    """Merge every landing batch of ``tables`` into a persistent daily activity table.

    A nightly job passes the rows of the landing dates that are new or repeated.  Returns the
    table with these batches in it; ``last_landed`` is the latest date that changed a row.
    """
    stored = write_batches(landed_activity(tables), table_path, *ACTIVITY_KEY)
    return totals(stored, ACTIVITY_KEY, ACTIVITY_MEASURES).select(
        *ACTIVITY_KEY, "n_prints", "n_taps", "n_payments",
        F.expr(amount_expr()).alias("amount"), F.col(BATCH).alias("last_landed"))


def upserted_activity_sql() -> str:
    """The folded activity table in plain SQL: daily activity of landed rows, latest landing date."""
    from eventfeatures.sqltext import statement

    return statement("eventfeatures.plans", "daily_activity_upsert")

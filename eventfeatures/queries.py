"""Named queries over a folder of Parquet tables.

Each function takes a ``SparkSession`` and the folder holding the tables
(``prints.parquet``, ``taps.parquet``, ``payments.parquet``,
``landed_lines.parquet``) and returns a DataFrame.  They are thin bindings
of the library operators to stored tables, with the job's standard
parameters (21-day lookback, 8-day output period).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.operators import (attribution, click_model, cohorts, features, history,
                                    payments, prepare, reach, slot_lift)
from eventfeatures.operators import next_offers as further
from eventfeatures.functions.money import total
from eventfeatures.plans import backfill, drift, landed_history
from eventfeatures.plans import tables as keyed
from eventfeatures.plans.readback import read_feature_csv, read_feature_parquet
from eventfeatures.session import run_folder
from eventfeatures.sinks import data_files, write_table
from eventfeatures.sources.tables import load_tables


def impression_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled 21-day feature table with the first-tap label and fan-out spend."""
    return features.impression_features(load_tables(spark, folder))


def impression_features_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table with a same-day click label and true spend."""
    return features.impression_features(load_tables(spark, folder), label="same_day",
                                        spend="exact")


def impression_features_7d(spark: SparkSession, folder: str) -> DataFrame:
    """Standard feature table with a 7-day lookback."""
    return features.impression_features(load_tables(spark, folder), lookback_days=7)


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, offer and day: print, tap and payment counts and amount paid."""
    return history.daily_activity(load_tables(spark, folder))


def trailing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """21-day trailing row counts, distinct days and true spend for every active key-day."""
    return history.trailing_metrics(load_tables(spark, folder))


def trailing_view_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct earlier print days in the lookback, per recent print day and key."""
    return features.trailing_columns(load_tables(spark, folder), ["view_count"],
                                     include=("prints",))


def trailing_click_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct earlier tap days in the lookback, per recent print day and key."""
    return features.trailing_columns(load_tables(spark, folder), ["click_count"],
                                     include=("prints", "taps"))


def trailing_payment_days(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct earlier payment days in the lookback, per recent print day and key."""
    return features.trailing_columns(load_tables(spark, folder), ["payment_count"],
                                     include=("prints", "payments"))


def trailing_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out spend: lookback sum times the join fan-out, per recent print day and key."""
    return features.trailing_columns(load_tables(spark, folder), ["total_spent"])


def trailing_spend_exact(spark: SparkSession, folder: str) -> DataFrame:
    """True lookback spend per recent print day and key."""
    return features.trailing_columns(load_tables(spark, folder), ["total_spent_exact"],
                                     include=("prints", "payments"))


def active_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unfiltered feature rows with the flag that decides whether a row is kept."""
    return features.features_with_activity(load_tables(spark, folder))


def newest_first(spark: SparkSession, folder: str) -> DataFrame:
    """The standard feature table, newest day first."""
    return features.newest_first(features.impression_features(load_tables(spark, folder)))


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One monitoring row for a feature run."""
    tables = load_tables(spark, folder)
    anchor = prepare.latest_day(tables.prints)
    return features.feature_summary(features.impression_features(tables, anchor=anchor), anchor)


def fanout_inflation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out spend against true spend per feature row."""
    return features.fanout_inflation(load_tables(spark, folder))


def recent_impressions(spark: SparkSession, folder: str) -> DataFrame:
    """Print rows of the eight days ending at the anchor."""
    return prepare.recent_prints(load_tables(spark, folder).prints)


def latest_impression_day(spark: SparkSession, folder: str) -> DataFrame:
    """The anchor date as a one-row table."""
    return prepare.anchor_frame(load_tables(spark, folder).prints)


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every input row with its raw date text and parsed date."""
    return prepare.normalize_dates(load_tables(spark, folder))


def flatten_event_data(spark: SparkSession, folder: str) -> DataFrame:
    """Prints and taps with offer and slot as flat columns."""
    t = load_tables(spark, folder)
    return prepare.flatten_event_data(t.prints, "prints").unionByName(
        prepare.flatten_event_data(t.taps, "taps"))


def first_tap_day(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest tap date and tap count per user and offer."""
    return attribution.first_tap_day(load_tables(spark, folder).taps)


def join_first_tap(spark: SparkSession, folder: str) -> DataFrame:
    """Recent prints with their key's first tap when on or after the print day."""
    return attribution.join_first_tap(load_tables(spark, folder)).drop("position")


def click_label(spark: SparkSession, folder: str) -> DataFrame:
    """First-tap click label per recent print row."""
    return attribution.click_label(load_tables(spark, folder))


def click_label_same_day(spark: SparkSession, folder: str) -> DataFrame:
    """Same-day click label per recent print row."""
    return attribution.click_label_same_day(load_tables(spark, folder))


def impression_grain(spark: SparkSession, folder: str) -> DataFrame:
    """Recent prints per day, key and label, with row counts."""
    return attribution.impression_grain(load_tables(spark, folder))


def label_agreement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per recent day, agreement of the first-tap and same-day click labels."""
    return features.label_agreement(load_tables(spark, folder))


def _landed(spark: SparkSession, folder: str) -> DataFrame:
    from eventfeatures.sources.tables import read_table

    return read_table(spark, folder, "landed_lines").select("file", "line_no", "line")


def sink_file_count(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table written as CSV in at most three files: file count, rows and spend read back."""
    path = run_folder(spark, "file-count")
    write_table(features.impression_features(load_tables(spark, folder)), path, "csv",
                max_files=3)
    n_files = len(data_files(spark, path))
    back = read_feature_csv(spark, path)
    return back.agg(F.lit(n_files).cast("long").alias("n_files"),
                    F.count(F.lit(1)).alias("n_rows"),
                    total("total_spent").alias("spend_total"))


def sink_partitioned_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Feature table written as Parquet with one folder per day, read back."""
    path = run_folder(spark, "by-day")
    write_table(features.impression_features(load_tables(spark, folder)), path, "parquet",
                partition_by=["day"])
    return read_feature_parquet(spark, path)


AUGUST_FIRST, AUGUST_LAST = dt.date(2024, 8, 1), dt.date(2024, 8, 31)
AS_OF = dt.date(2024, 8, 20)


def impression_features_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Standard feature table as the daily run for 2024-08-20 computed it."""
    return backfill.features_as_of(load_tables(spark, folder), AS_OF)


def feature_backfill_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Feature rows of every daily run in August 2024."""
    return backfill.backfill_features(load_tables(spark, folder), AUGUST_FIRST, AUGUST_LAST)


def feature_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """August's daily runs merged into one keyed feature table."""
    return keyed.upsert_feature_runs(load_tables(spark, folder), AUGUST_FIRST, AUGUST_LAST,
                                     run_folder(spark, "feature-table"))


def daily_activity_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly landing batches folded into a persistent daily activity table."""
    return keyed.upsert_daily_activity(load_tables(spark, folder),
                                       run_folder(spark, "activity-table"))


def click_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the click model on all but the last eight days; report held-out AUC and weights."""
    _, report = click_model.train(load_tables(spark, folder))
    return report


def click_model_score(spark: SparkSession, folder: str) -> DataFrame:
    """Click probability and per-user rank of each recent key-day with prints."""
    tables = load_tables(spark, folder)
    model, _ = click_model.train(tables)
    return click_model.score_recent(model, tables)


def prior_activity_days(spark: SparkSession, folder: str) -> DataFrame:
    """Recent print key-days paired with each earlier active day of the 21-day lookback."""
    return history.prior_activity_days(load_tables(spark, folder))


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """Daily key activity computed by Spark SQL over views registered under unique names."""
    from eventfeatures.sources.views import daily_activity_sql

    return daily_activity_sql(spark, load_tables(spark, folder))


def feature_revision_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per August daily run and output day, feature totals and their change since the previous run."""
    tables = load_tables(spark, folder)
    return backfill.revision_report(
        backfill.backfill_features(tables, AUGUST_FIRST, AUGUST_LAST))


def payment_last_contact(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with the payer's last tap or view of the offer in the 21 days up to it."""
    return payments.last_contact(load_tables(spark, folder))


def payment_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """200 payments of each offer to check by hand, large ones more likely."""
    return payments.audit_sample(load_tables(spark, folder).payments)


def offer_conversion_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Taps and payments within one, two and three weeks of first seeing an offer, by week."""
    return cohorts.conversion_cohorts(load_tables(spark, folder))


def funnel_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Prints, taps, payments and users for every combination of offer, week and slot."""
    return cohorts.funnel_totals(load_tables(spark, folder))


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How August's daily runs move the distribution of each feature of each output day."""
    return drift.drift_report(backfill.backfill_features(load_tables(spark, folder), AUGUST_FIRST, AUGUST_LAST))


def click_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Week by week in July and August, how a click model of the past predicts the next week."""
    mondays = [dt.date(2024, 7, 1) + dt.timedelta(weeks=k) for k in range(9)]
    return click_model.backtest(load_tables(spark, folder), mondays)


def history_at_landing(spark: SparkSession, folder: str) -> DataFrame:
    """For every nightly batch of prints, what had landed about their users and offers before."""
    tables = load_tables(spark, folder)
    name = f"landed_history_{uuid.uuid4().hex}"
    landed_history.store_batches(tables, name, run_folder(spark, "landed-history"),
                                 landed_history.bucket_count(tables))
    return landed_history.known_at_landing(spark, name)


def offer_reach_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Users reached by each offer in every run of whole weeks of summer 2024."""
    path = run_folder(spark, "daily-reach")
    reach.daily_reach(load_tables(spark, folder).prints).write.parquet(path)
    return reach.reach_by_period(spark.read.parquet(path), dt.date(2024, 6, 3), dt.date(2024, 8, 25))


def next_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three further offers for every paying user."""
    return further.next_offers(load_tables(spark, folder).payments)


def offer_slot_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Taps of each offer in each slot against what offer and slot explain on their own."""
    return slot_lift.slot_lift(load_tables(spark, folder))

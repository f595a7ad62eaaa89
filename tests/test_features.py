"""Hand-derived cases for the feature table, including every documented quirk."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructField, StructType, LongType, StringType

from eventfeatures.operators import features
from eventfeatures.operators.prepare import NO_VALID_DATES
from eventfeatures.sources.tables import EVENT_SCHEMA, PAYMENT_SCHEMA, EventTables
from tests.helpers import rows_of, tables

COLS = ["day", "user_id", "value_prop", "clicked", "view_count", "click_count",
        "payment_count", "total_spent"]


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def test_small_case_compared_by_key(spark):
    t = tables(spark,
               prints=[(1, "2024-08-25", "A"), (1, "2024-08-26", "A"), (2, "2024-08-26", "B")],
               taps=[(1, "2024-08-25", "A"), (2, "2024-08-26", "B")],
               pays=[(1, "2024-08-24", "A", 100.0), (2, "2024-08-25", "B", 150.0)])
    got = rows_of(features.impression_features(t), COLS)
    assert got == sorted([
        (d("2024-08-26"), 1, "A", 0, 1, 1, 1, 100.0),
        (d("2024-08-26"), 2, "B", 1, 0, 0, 1, 150.0),
        (d("2024-08-25"), 1, "A", 1, 0, 0, 1, 100.0),
    ], key=lambda r: tuple(str(x) for x in r))
    assert features.impression_features(t).columns == COLS


# Each user checks one rule; dates are in 2024 and the anchor is 03-31.
EDGE_PRINTS = [
    (1, "2024-03-20", "A"), (1, "2024-03-21", "A"), (1, "2024-03-31", "A"),
    (2, "2024-03-15", "A"), (2, "2024-03-15", "A"), (2, "2024-03-31", "A"), (2, "2024-03-31", "A"),
    (3, "2024-03-31", "A"),
    (4, "2024-03-22", "A"), (4, "2024-03-23", "A"), (4, "2024-03-24", "A"),
    (5, "2024-03-31", "A"),
    (6, "2024-03-25", "A"),
    (7, "2024-03-31", "A"),
    (8, "2024-03-31", "A"),
    (9, "2024-03-31", "A"),
    (None, "2024-03-30", "A"), (None, "2024-03-31", "A"),
    (10, "2024-03-30", None), (10, "2024-03-31", None),
    (11, "not_a_date", "A"), (11, "2024-03-31", "A"),
    (12, "2024-03-31", "A"),
    (13, "2024-03-31", "A"),
]
EDGE_TAPS = [
    (1, "2024-03-20", "A"), (1, "2024-03-21", "A"), (1, "2024-03-22", "A"),
    (5, "2024-01-01", "A"), (5, "2024-03-31", "A"),
    (6, "2024-04-15", "A"),
    (7, "2024-03-31", "A"),
    (11, "31/07/2024", "A"),
]
EDGE_PAYS = [
    (1, "2024-03-25", "A", 10.0),
    (2, "2024-03-16", "A", 5.0), (2, "2024-03-16", "A", 5.0),
    (3, "2024-03-09", "A", 1.0), (3, "2024-03-10", "A", 2.0), (3, "2024-03-30", "A", 4.0),
    (3, "2024-03-31", "A", 8.0),
    (5, "2024-03-30", "A", 1.0),
    (6, "2024-03-24", "A", 1.0),
    (8, "2024-03-30", "A", -5.0),
    (9, "2024-03-30", "A", None),
    (None, "2024-03-29", "A", 1.0),
    (11, "2024-02-30", "A", 7.0), (11, "2024-03-30", "A", 1.0),
    (12, "2024-03-30", "a", 1.0),
    (13, "2024-03-29", "A", 0.004), (13, "2024-03-30", "A", 0.004),
]


def _expected(rows):
    return sorted(rows, key=lambda r: tuple(str(x) for x in r))


def test_standard_rules(spark):
    t = tables(spark, EDGE_PRINTS, EDGE_TAPS, EDGE_PAYS)
    got = rows_of(features.impression_features(t), COLS)
    A = "A"
    assert got == _expected([
        (d("2024-03-31"), 1, A, 0, 2, 3, 1, 60.0),
        (d("2024-03-31"), 2, A, 0, 1, 0, 1, 40.0),
        (d("2024-03-31"), 3, A, 0, 0, 0, 2, 6.0),
        (d("2024-03-24"), 4, A, 0, 2, 0, 0, 0.0),
        (d("2024-03-31"), 5, A, 0, 0, 0, 1, 1.0),
        (d("2024-03-25"), 6, A, 1, 0, 0, 1, 1.0),
        (d("2024-03-31"), 8, A, 0, 0, 0, 1, -5.0),
        (d("2024-03-31"), 9, A, 0, 0, 0, 1, 0.0),
        (d("2024-03-31"), 11, A, 0, 0, 0, 1, 1.0),
        (d("2024-03-31"), 13, A, 0, 0, 0, 2, 0.01),
    ])


def test_intended_semantics(spark):
    t = tables(spark, EDGE_PRINTS, EDGE_TAPS, EDGE_PAYS)
    got = rows_of(features.impression_features(t, label="same_day", spend="exact"),
                  ["user_id", "clicked", "total_spent"])
    assert got == _expected([(1, 0, 10.0), (2, 0, 10.0), (3, 0, 6.0), (4, 0, 0.0), (5, 1, 1.0),
                             (6, 0, 1.0), (8, 0, -5.0), (9, 0, 0.0), (11, 0, 1.0),
                             (13, 0, 0.01)])


def test_null_user_print_still_moves_the_anchor(spark):
    prints = EDGE_PRINTS + [(None, "2024-05-31", "A")]
    t = tables(spark, prints, EDGE_TAPS, EDGE_PAYS)
    assert features.impression_features(t).count() == 0


def test_no_valid_print_date_fails_at_call_time(spark):
    empty = EventTables(spark.createDataFrame([], EVENT_SCHEMA),
                        spark.createDataFrame([], EVENT_SCHEMA),
                        spark.createDataFrame([], PAYMENT_SCHEMA))
    with pytest.raises(ValueError, match=NO_VALID_DATES):
        features.impression_features(empty)
    junk = tables(spark, [(1, "junk", "A"), (2, None, "A")], [], [])
    with pytest.raises(ValueError, match=NO_VALID_DATES):
        features.impression_features(junk)


def test_missing_column_is_rejected(spark):
    schema = StructType([StructField("user_id", LongType()),
                         StructField("invalid_column", StringType())])
    bad = spark.createDataFrame([(1, "2024-08-25")], schema)
    t = tables(spark, [], [], [])
    with pytest.raises(AnalysisException):
        features.impression_features(EventTables(bad, t.taps, t.payments))


@pytest.mark.parametrize("n", [0, -3, 2.5, True])
def test_lookback_must_be_a_positive_integer(spark, n):
    t = tables(spark, [(1, "2024-03-31", "A")], [], [])
    with pytest.raises(ValueError):
        features.impression_features(t, lookback_days=n)


def test_seven_day_lookback_cuts_older_history(spark):
    t = tables(spark, EDGE_PRINTS, EDGE_TAPS, EDGE_PAYS)
    got = dict((r[0], r[1:]) for r in rows_of(
        features.impression_features(t, lookback_days=7),
        ["user_id", "view_count", "click_count", "payment_count", "total_spent"]))
    # user 1: prints 03-20/21 and taps 03-20..22 fall outside [03-24, 03-30]; the payment stays.
    assert got[1] == (0, 0, 1, 10.0)
    # user 2: both prints and payments of 03-15/16 are outside the window.
    assert 2 not in got


def test_trailing_spend_keeps_zero_rows(spark):
    t = tables(spark, EDGE_PRINTS, EDGE_TAPS, EDGE_PAYS)
    got = dict(rows_of(features.trailing_columns(t, ["total_spent"]), ["user_id", "total_spent"]))
    assert got[7] == 0.0 and got[12] == 0.0 and got[1] == 60.0


def test_accepts_integer_ids_and_a_payload_without_slot(spark):
    prints = spark.createDataFrame(
        [(1, "2024-08-25", ("A",)), (1, "2024-08-26", ("A",)), (2, "2024-08-26", ("B",))],
        "user_id int, day string, event_data struct<value_prop: string>")
    taps = spark.createDataFrame([(1, "2024-08-25", ("A",)), (2, "2024-08-26", ("B",))],
                                 "user_id int, day string, event_data struct<value_prop: string>")
    pays = spark.createDataFrame([(1, "2024-08-24", "A", 100.0), (2, "2024-08-25", "B", 150.0)],
                                 "user_id int, pay_date string, value_prop string, total double")
    got = rows_of(features.impression_features(EventTables(prints, taps, pays)), COLS)
    assert got == sorted([
        (d("2024-08-26"), 1, "A", 0, 1, 1, 1, 100.0),
        (d("2024-08-26"), 2, "B", 1, 0, 0, 1, 150.0),
        (d("2024-08-25"), 1, "A", 1, 0, 0, 1, 100.0),
    ], key=lambda r: tuple(str(x) for x in r))

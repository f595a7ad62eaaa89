"""Hand-worked rows for history at landing, reach, further offers, slot lift and sessions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import duckdb
import numpy as np
import pytest

from eventfeatures import queries as q
from eventfeatures.operators import next_offers as further
from eventfeatures.operators import reach, slot_lift
from eventfeatures.plans import landed_history
from eventfeatures.sources.tables import EVENT_SCHEMA, PAYMENT_SCHEMA, EventTables
from eventfeatures.sqltext import lenient_date_sql
from eventfeatures.streaming.sessions import VISIT_EVENTS, start_sessions, stored_sessions
from tests.helpers import events, payments, rows_of, tables


def night(day: int, hour: int = 3) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, tzinfo=dt.timezone.utc)


def landed(spark, prints, taps=(), pays=()):
    return EventTables(
        spark.createDataFrame([(d, (1, o), u, t) for u, o, d, t in prints], EVENT_SCHEMA),
        spark.createDataFrame([(d, (1, o), u, t) for u, o, d, t in taps], EVENT_SCHEMA),
        spark.createDataFrame([("2024-03-01", a, u, o, t) for u, o, a, t in pays], PAYMENT_SCHEMA))


def test_history_holds_only_earlier_batches(spark, tmp_path):
    name, path = f"history_{uuid.uuid4().hex}", str(tmp_path / "history")
    first = landed(spark, [(1, "A", "2024-03-01", night(2)), (1, "A", None, night(2, 23)), (None, "A", "2024-03-01", night(2))],
                   [(1, "A", "2024-02-20", night(2)), (1, "A", "bad", night(2))], [(1, "A", 0.1, night(2)), (1, "A", 0.2, night(2))])
    second = landed(spark, [(1, "A", "2024-02-01", night(5)), (2, "A", "2024-03-04", night(5))],
                    [(1, "A", "2024-03-04", night(5))], [(2, "A", None, night(4))])
    d = dt.date
    before = [(d(2024, 3, 2), 1, "A", 2, 0, 0, 0, 0.0, None)]
    after = [(d(2024, 3, 5), 1, "A", 1, 2, 2, 2, 0.3, d(2024, 2, 20)), (d(2024, 3, 5), 2, "A", 1, 0, 0, 1, 0.0, None)]
    try:
        landed_history.store_batches(first, name, path, 4)
        assert rows_of(landed_history.known_at_landing(spark, name)) == before
        for _ in range(2):  # a batch that is stored again counts once
            landed_history.store_batches(second, name, path, 4)
            assert rows_of(landed_history.known_at_landing(spark, name)) == before + after
        plan = landed_history.known_at_landing(spark, name)._jdf.queryExecution().executedPlan().toString()
        assert "Window" in plan and "Exchange" not in plan
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def test_reach_counts_a_user_once_in_any_period(spark):
    # 4 March 2024 is a Monday.
    prints = events(spark, [(1, "2024-03-04", "A"), (1, "2024-03-10", "A"), (2, "2024-03-11", "A"), (1, "2024-03-11", "A"),
                            (3, "2024-03-03", "A"), (3, "2024-03-18", "A"), (None, "2024-03-04", "A"), (4, "bad", "A"), (5, "2024-03-12", "B")])
    one, two = dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    end_one, end_two = dt.date(2024, 3, 10), dt.date(2024, 3, 17)
    got = reach.reach_by_period(reach.daily_reach(prints), one, end_two)
    assert rows_of(got) == [("A", one, end_one, 1, 2), ("A", one, end_two, 2, 4), ("A", two, end_two, 2, 2),
                            ("B", one, end_two, 1, 1), ("B", two, end_two, 1, 1)]
    with pytest.raises(ValueError):
        reach.reach_by_period(reach.daily_reach(prints), two, one)


def test_reach_is_close_to_exact_numbers(spark, sf01):
    con = duckdb.connect()
    con.execute(f"""CREATE TABLE p AS SELECT user_id, event_data.value_prop AS offer, {lenient_date_sql('day')} AS day
                    FROM read_parquet('{sf01}/prints.parquet') WHERE user_id IS NOT NULL""")
    rows = [r for r in q.offer_reach_periods(spark, sf01).collect() if r.from_day in (dt.date(2024, 6, 3), dt.date(2024, 7, 8))]
    assert len(rows) > 100
    for r in rows:
        users, shown = con.execute("SELECT count(DISTINCT user_id), count(*) FROM p WHERE offer = ? AND day BETWEEN ? AND ?",
                                   [r.value_prop, r.from_day, r.to_day]).fetchone()
        assert shown == r.print_rows and abs(users - r.users) <= max(1, 0.05 * users)


def test_next_offers_by_hand(spark):
    pays = payments(spark, [(1, None, "A", 1.0), (1, None, " b\t", 1.0), (2, None, "a", None), (2, None, "B", 1.0), (2, None, "C", 1.0),
                            (3, None, "A", 1.0), (3, None, "A", 1.0), (4, None, "lonely", 1.0), (5, None, " ", 1.0), (None, None, "A", 1.0),
                            (6, None, "café", 1.0), (6, None, "c", 1.0), (7, None, "CAFÉ", 1.0)])
    # a has users 1 2 3, b has 1 2, c has 2 6, café has 6 7.
    assert rows_of(further.next_offers(pays)) == sorted([
        (1, 1, "c", 0.25, "b"), (2, 1, "café", 0.25, "c"), (3, 1, "b", round(4 / 6, 6), "a"), (3, 2, "c", round(1 / 6, 6), "a"),
        (6, 1, "b", 0.25, "c"), (6, 2, "a", round(1 / 6, 6), "c"), (7, 1, "c", 0.25, "café")], key=lambda r: tuple(map(str, r)))
    assert further.next_offers(pays.limit(0)).count() == 0


def cells(spark, prints: dict, taps: dict):
    def rows(counts):
        return [(1, None, offer, slot) for (offer, slot), n in counts.items() for _ in range(n)]
    return tables(spark, rows(prints), rows(taps), [])


def test_expected_taps_keep_the_totals_of_offers_and_slots(spark):
    shown = {("A", 1): 40, ("A", 2): 10, ("B", 1): 10, ("B", 2): 30, ("B", 3): 5, ("C", 3): 4}
    tapped = {("A", 1): 9, ("A", 2): 1, ("B", 1): 4, ("B", 2): 3, ("C", 1): 7}
    got = {(r.value_prop, r.position): r for r in slot_lift.slot_lift(cells(spark, shown, tapped)).collect()}
    assert set(got) == set(shown)
    want = np.array([[40.0, 10.0], [10.0, 30.0]])
    for _ in range(1000):  # scale rows and columns in turn until both fit
        want *= (np.array([10, 7]) / want.sum(axis=1))[:, None]
        want *= np.array([13, 4]) / want.sum(axis=0)
    for i, offer in enumerate("AB"):
        for j in (0, 1):
            r = got[offer, j + 1]
            assert r.expected_taps == pytest.approx(want[i, j], abs=1e-4)
            assert r.lift == pytest.approx(tapped[offer, j + 1] / want[i, j], rel=1e-4)
    assert [(got[k].taps, got[k].expected_taps, got[k].lift) for k in (("B", 3), ("C", 3))] == [(0, 0.0, 0.0)] * 2


def test_expected_taps_where_only_a_limit_fits(spark):
    # Offer B was shown only in slot 1, whose taps it has all: nothing is left for A there.
    got = slot_lift.slot_lift(cells(spark, {("A", 1): 5, ("A", 2): 5, ("B", 1): 5}, {("A", 2): 3, ("B", 1): 2}))
    assert {(r.value_prop, r.position): round(r.expected_taps, 3) for r in got.collect()} == {("A", 1): 0.0, ("A", 2): 3.0, ("B", 1): 2.0}
    assert slot_lift.slot_lift(cells(spark, {}, {})).count() == 0
    no_taps = slot_lift.slot_lift(cells(spark, {("A", 1): 2}, {}))
    assert rows_of(no_taps) == [("A", 1, 2, 0, 0.0, 0.0)]


def at(hour: int, minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, hour, minute)


def test_late_and_repeated_events_revise_sessions(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "table")

    def land(part, rows):
        spark.createDataFrame(rows, VISIT_EVENTS).coalesce(1).write.parquet(f"{landing}/{part}")
        stream = spark.readStream.schema(VISIT_EVENTS).parquet(f"{landing}/*")
        start_sessions(stream, table, str(tmp_path / "checkpoint"), {"availableNow": True}).awaitTermination()
        return rows_of(stored_sessions(spark, table))

    two = [(1, at(9, 0), at(9, 0), 1, 1, 0), (1, at(9, 50), at(10, 20), 2, 0, 1)]
    other = [(2, at(9, 0), at(9, 0), 1, 0, 0)]
    assert land(0, [(1, at(9, 0), 1, "click"), (2, at(9, 50), 1, "purchase"), (3, at(10, 20), 1, "view"), (3, at(10, 20), 1, "view"),
                    (4, at(9, 0), 2, None), (5, None, 1, "click"), (6, at(9, 0), None, "click")]) == two + other
    # A late event between both sessions joins them; user 2 has no new events.
    joined = [(1, at(9, 0), at(10, 20), 4, 1, 1)]
    assert land(1, [(7, at(9, 25), 1, "view")]) == joined + other
    # Event 3 is sent again with an earlier time, and as a click.
    assert land(2, [(3, at(7, 0), 1, "click")]) == [(1, at(7, 0), at(7, 0), 1, 1, 0), (1, at(9, 0), at(9, 50), 3, 1, 1)] + other

"""Hand-worked rows for payment reports, cohorts, funnel totals and drift; amounts of any size."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from eventfeatures.operators import cohorts, features, history, payments
from eventfeatures.plans.backfill import BACKFILL_SCHEMA
from eventfeatures.plans.drift import drift_report
from tests.helpers import plan_nodes, rows_of, shuffled_rows, tables


def d(day: int, month: int = 3) -> dt.date:
    return dt.date(2024, month, day)


def test_payments_follow_the_latest_contact(spark):
    t = tables(spark,
               prints=[(1, "2024-03-10", "A"), (1, "2024-03-12", "A"), (1, "2024-03-12", "A"), (2, "2024-02-28", "A"),
                       (3, "2024-03-21", "A"), (None, "2024-03-20", "A"), (4, "bad", "A")],
               taps=[(1, "2024-03-12", "A"), (1, "2024-03-25", "A"), (2, "2024-02-27", "A")],
               pays=[(1, "2024-03-11", "A", 1.0), (1, "2024-03-20", "A", None), (1, "2024-03-20", "A", None),
                     (2, "2024-03-20", "A", -2.0), (2, "2024-03-21", "A", 3.0), (3, "2024-03-20", "A", 4.0),
                     (1, "2024-03-20", "a", 5.0), (None, "2024-03-20", "A", 6.0), (1, None, "A", 7.0), (1, "2024-03-20", None, 8.0)])
    assert rows_of(payments.last_contact(t)) == sorted([
        (d(11), 1, "A", 1.0, "print", d(10), 1), (d(20), 1, "A", None, "tap", d(12), 8), (d(20), 1, "A", None, "tap", d(12), 8),
        (d(20), 2, "A", -2.0, "print", d(28, 2), 21), (d(21), 2, "A", 3.0, "none", None, None),
        (d(20), 3, "A", 4.0, "none", None, None), (d(20), 1, "a", 5.0, "none", None, None)],
        key=lambda r: tuple((x is None, str(x)) for x in r))


def test_cohorts_count_from_each_users_first_print(spark):
    # 4 March is a Monday; the last print is on 29 March, so three weeks fit only the first cohort.
    t = tables(spark,
               prints=[(1, "2024-03-04", "A"), (1, "2024-03-20", "A"), (2, "2024-03-10", "A"), (3, "2024-03-12", "A"),
                       (None, "2024-03-30", "A")],
               taps=[(1, "2024-03-01", "A"), (1, "2024-03-11", "A"), (2, "2024-03-16", "A")],
               pays=[(1, "2024-03-10", "A", 0.1), (1, "2024-03-24", "A", 0.2), (1, "2024-03-25", "A", 50.0),
                     (3, "2024-03-12", "A", None)])
    first, second = d(4), d(11)
    assert rows_of(cohorts.conversion_cohorts(t)) == sorted([
        ("A", first, 1, 2, 1, 1, 0.1), ("A", first, 2, 2, 2, 1, 0.1), ("A", first, 3, 2, 2, 1, 0.3),
        ("A", second, 1, 1, 0, 1, 0.0), ("A", second, 2, 1, 0, 1, 0.0)], key=lambda r: tuple((x is None, str(x)) for x in r))


def test_funnel_totals_add_up(spark):
    t = tables(spark, prints=[(1, "2024-03-04", "A", 1), (1, "2024-03-05", "A", 2), (None, "2024-03-11", None, None)],
               taps=[(1, "2024-03-05", "A", 2)], pays=[(2, "2024-03-06", "A", 1.5), (2, "2024-03-06", "B", None)])
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cohorts.funnel_totals(t).collect()}
    none = (None,) * 3
    assert got[False, False, False, *none] == (3, 1, 2, 1, 1, 1, 1.5, 1 / 3)
    assert got[True, False, False, None, None, None] == (1, 0, 0, 0, 0, 0, 0.0, 0.0)
    assert got[True, True, False, "B", d(4), None] == (0, 0, 1, 0, 0, 1, 0.0, None)
    assert got[False, False, True, None, None, 2] == (1, 1, None, 1, 1, None, None, 1.0)
    assert (True, False, True, "B", None, None) not in got
    for by in {k[:3] for k in got}:
        assert sum(v[0] for k, v in got.items() if k[:3] == by) == 3


def test_funnel_totals_shuffle_each_users_groups_twice_at_most(spark):
    prints = [(user, f"2024-03-{day:02}", offer, slot) for user in range(250)
              for day in (4, 12) for offer in "AB" for slot in (1, 2)]
    report = cohorts.funnel_totals(tables(spark, prints, [], []))
    assert shuffled_rows(report) < 2.5 * len(prints)
    assert {r.print_users for r in report.collect()} == {250}


def test_funnel_totals_sort_only_the_columns_they_compare(spark):
    report = cohorts.funnel_totals(tables(spark, [(1, "2024-03-04", "A", 1)], [], []))
    sorts = [[node.output().apply(i) for i in range(node.output().size())] for node in plan_nodes(report)
             if node.getClass().getSimpleName() == "SortExec"]
    assert sorts
    for columns in sorts:
        names = [c.name() for c in columns]
        assert not {"position", "amount"} <= set(names)
        assert sum(c.dataType().typeName() == "string" for c in columns) == 1


def test_funnel_totals_with_repeats_and_missing_keys(spark):
    t = tables(spark, prints=[(1, "2024-03-04", "A", 1)] * 3 + [(None, "2024-03-04", "", 1), (2, "junk", "A", 1)],
               taps=[(None, "2024-03-04", ..., 1)] * 2, pays=[(None, "2024-03-04", None, 2.5)] * 2 + [(3, None, "A", 9.0)])
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cohorts.funnel_totals(t).collect()}
    assert got[False, False, False, None, None, None] == (4, 2, 2, 1, 0, 0, 5.0, 0.5)
    assert got[True, False, False, "A", None, None] == (3, 0, 0, 1, 0, 0, 0.0, 0.0)
    assert got[True, False, False, "", None, None] == (1, 0, 0, 0, 0, 0, 0.0, 0.0)
    assert got[True, False, False, None, None, None] == (0, 2, 2, 0, 0, 0, 5.0, None)
    assert got[False, False, True, None, None, None] == (0, 2, None, 0, 0, None, None, None)


def test_drift_is_the_greatest_gap_between_shares(spark):
    runs = {1: [1.0, 1.0, 2.0, 400.0], 2: [1.0, 2.0, 2.004, 400.0, math.nan], 4: [5.0]}
    rows = [(d(run), d(1), 9, "A", 0, 1, 0, 0, spent) for run, values in runs.items() for spent in values]
    got = {r.feature: tuple(r)[3:] for r in drift_report(spark.createDataFrame(rows, BACKFILL_SCHEMA)).collect()}
    assert got["clicked"] == (4, 5, 0.0, 0.0, 0.0) and got["view_count"] == (4, 5, 1.0, 1.0, 0.0)
    before, after, mean, _, shift = got["total_spent"]
    assert (before, after, mean) == (4, 5, 101.0) and shift == pytest.approx(0.75 - 0.4)


@pytest.mark.parametrize("parts", [1, 7])
def test_audit_sample_stands_for_the_revenue(spark, parts):
    rows = spark.range(6_000).select(
        F.lit("2024-03-01").alias("pay_date"), (F.exp(F.col("id") % 97 / 20) + (F.col("id") == 5).cast("int") * 1e5).alias("total"),
        (F.col("id") % 50).alias("user_id"), F.concat(F.lit("o"), F.col("id") % 20).alias("value_prop"))
    few = spark.createDataFrame([("x", t, 1, "few") for t in (1.0, 1.0, 2.0, 0.0, -1.0, None, math.nan, math.inf)], rows.schema)
    pays = rows.union(few).repartition(parts)
    sample = payments.audit_sample(pays, size=100).collect()
    assert sorted(r.stands_for for r in sample if r.value_prop == "few") == [1.0, 1.0, 2.0]
    assert len(sample) == 20 * 100 + 3
    revenue = {r.value_prop: r.t for r in rows.groupBy("value_prop").agg(F.sum("total").alias("t")).collect()}
    for offer, total in revenue.items():
        own = [r for r in sample if r.value_prop == offer]
        assert len(own) == 100 and sum(r.stands_for for r in own) == pytest.approx(total, rel=0.3)
    assert max(r.total for r in sample) > 1e5
    assert sorted(sample) == sorted(payments.audit_sample(pays.repartition(3), size=100).collect())
    assert sorted(sample) != sorted(payments.audit_sample(pays, size=100, seed=2).collect())


def test_amounts_of_any_size_give_a_result(spark):
    t = tables(spark, prints=[(u, "2024-03-31", "A") for u in (1, 2, 3, 4)], taps=[],
               pays=[(1, "2024-03-30", "A", 1e15), (1, "2024-03-30", "A", 0.5), (2, "2024-03-30", "A", math.nan),
                     (2, "2024-03-30", "A", 1.0), (3, "2024-03-30", "A", -math.inf), (4, "2024-03-30", "A", 0.1),
                     (4, "2024-03-30", "A", 0.2)])
    want = {1: 1e15 + 0.5, 2: math.nan, 3: -math.inf, 4: 0.3}
    for rows, column in ((history.daily_activity(t).where("n_payments > 0"), "amount"),
                         (history.trailing_metrics(t).where("prior_payments > 0"), "prior_amount"),
                         (features.impression_features(t), "total_spent"),
                         (features.impression_features(t, spend="exact"), "total_spent")):
        assert {r.user_id: str(r[column]) for r in rows.collect()} == {u: str(x) for u, x in want.items()}

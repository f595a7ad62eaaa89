"""Approximate profiles against exact answers, and the click model on held-out days."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from eventfeatures.operators import click_model
from eventfeatures.sources.tables import EventTables, load_tables


def test_click_model_beats_chance_on_held_out_days(spark, sf01):
    t = load_tables(spark, sf01)
    model, report = click_model.train(t)
    r = report.first()
    assert r["train_rows"] > 0 and r["test_rows"] > 0
    assert r["test_auc"] > 0.55
    scored = click_model.score_recent(model, t)
    assert scored.where("click_probability < 0 or click_probability > 1").count() == 0
    top = scored.where("rank_in_day = 1").groupBy("day", "user_id").count()
    assert top.where("count > 1").count() == 0


def test_ranking_quality_counts_ties_half(spark):
    rng = random.Random(3)
    rows = [(dt.date(2024, 7, 1), rng.choice([0.1, 0.10001, 0.5, rng.random()]), float(rng.random() < 0.3)) for _ in range(300)]
    rows.append((dt.date(2024, 7, 8), 0.5, 1.0))
    hit, miss = ([p for w, p, y in rows[:300] if y == v] for v in (1.0, 0.0))
    want = sum((a > b) + (a == b) / 2 for a in hit for b in miss) / len(hit) / len(miss)
    got = dict(map(tuple, click_model.ranking_quality(spark.createDataFrame(rows, "week date, p double, label double")).collect()))
    assert got == {rows[0][0]: pytest.approx(want), rows[-1][0]: None}


def test_later_events_change_no_earlier_week(spark, sf001):
    tables, weeks = load_tables(spark, sf001), [dt.date(2024, 7, 1), dt.date(2024, 8, 5)]
    early = EventTables(*(df.where(f"btrim({c}, ' \\t') < '2024-07-08'") for df, c in (
        (tables.prints, "day"), (tables.taps, "day"), (tables.payments, "pay_date"))))
    whole, part = ([tuple(r) for r in click_model.backtest(t, weeks).orderBy("week").collect()] for t in (tables, early))
    assert [r[0] for r in whole] == weeks and len(part) == 1
    assert part[0][0] == weeks[0] and part[0][1:] == pytest.approx(whole[0][1:], rel=1e-5)


def test_counted_rows_train_the_same_model(spark):
    weeks = [dt.date(2024, 7, 1), dt.date(2024, 7, 8)]
    values = ", ".join(f"CAST(id % {k + 2} AS DOUBLE) AS {c}" for k, c in enumerate(click_model.FEATURES))
    rows = spark.range(3000).selectExpr("date_add(DATE'2024-06-28', CAST(id % 12 AS INT)) AS day", *values.split(", "),
                                        "CAST(id % 2 + id % 5 > 3 AS DOUBLE) AS label")
    counted = click_model.counted_rows(rows, weeks)
    assert counted.count() < 1000
    for week in weeks:
        past = rows.where(F.col("day") < F.lit(week))
        known = counted.where(F.col("known_from") <= F.lit(week))
        assert known.agg(F.sum("n")).first()[0] == past.count()
        p = [[r.probability[1] for r in model.transform(rows.limit(50)).collect()]
             for model in (click_model._pipeline().fit(past), click_model.fit_counted(past, known))]
        assert p[0] == pytest.approx(p[1], abs=1e-3)

"""Sinks, keyed merges, backfill runs and the configured job on hand-made tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from eventfeatures.operators import features
from eventfeatures.plans import backfill, job
from eventfeatures.plans import tables as keyed
from eventfeatures.plans.job import run_feature_job
from eventfeatures.plans.readback import read_feature_csv
from eventfeatures.sinks import data_files, write_csv, write_table
from eventfeatures.sources.tables import EVENT_SCHEMA, PAYMENT_SCHEMA, EventTables
from tests.helpers import rows_of, shuffled_rows

UTC = dt.timezone.utc


def landed(day: str, hour: int = 2) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def small_tables(spark) -> EventTables:
    prints = [("2024-08-01", (1, "A"), 1, landed("2024-08-02")),
              ("2024-08-02", (1, "A"), 1, landed("2024-08-03")),
              ("2024-08-03", (1, "A"), 1, landed("2024-08-10")),   # lands a week late
              ("2024-08-03", (1, "B"), 2, landed("2024-08-04")),
              ("2024-08-04", (1, "A"), 1, landed("2024-08-05", 7))]  # after the 06:00 run
    taps = [("2024-08-01", (1, "A"), 1, landed("2024-08-02")),
            ("2024-08-03", (1, "B"), 2, landed("2024-08-04"))]
    pays = [("2024-08-02", 10.0, 1, "A", landed("2024-08-03")),
            ("2024-08-02", 2.5, 2, "B", landed("2024-08-03"))]
    return EventTables(spark.createDataFrame(prints, EVENT_SCHEMA),
                       spark.createDataFrame(taps, EVENT_SCHEMA),
                       spark.createDataFrame(pays, PAYMENT_SCHEMA))


def test_backfill_equals_one_run_per_date(spark):
    t = small_tables(spark)
    first, last = dt.date(2024, 8, 1), dt.date(2024, 8, 12)
    bf = backfill.backfill_features(t, first, last, lookback_days=3)
    got = rows_of(bf)
    want = []
    d = first
    while d <= last:
        try:
            one = backfill.features_as_of(t, d, lookback_days=3)
            want += [(d, *r) for r in rows_of(one)]
        except ValueError:
            pass
        d += dt.timedelta(days=1)
    assert got == sorted(want, key=lambda r: tuple((x is None, str(x)) for x in r))


def test_backfill_shuffles_no_more_rows_for_more_runs(spark):
    days = [dt.date(2024, 8, 1) + dt.timedelta(days=i) for i in range(5)]
    prints = [(str(day), (1, "A"), user, landed(str(day + dt.timedelta(days=1)))) for user in range(200) for day in days]
    t = EventTables(spark.createDataFrame(prints, EVENT_SCHEMA), spark.createDataFrame([], EVENT_SCHEMA),
                    spark.createDataFrame([], PAYMENT_SCHEMA))
    assert shuffled_rows(backfill.backfill_features(t, days[0], dt.date(2024, 8, 12))) < 2.5 * len(prints)


def test_as_of_hides_rows_landed_after_the_run(spark):
    t = small_tables(spark)
    # The run for 08-04 starts 08-05 06:00 and does not see the print landed 08-05 07:00.
    rows = rows_of(backfill.features_as_of(t, "2024-08-04", lookback_days=3),
                   ["day", "user_id", "view_count"])
    assert (dt.date(2024, 8, 4), 1, 2) not in rows
    assert (dt.date(2024, 8, 3), 1, 0) not in rows  # the 08-03 print of user 1 landed 08-10


def test_daily_activity_upsert_equals_one_pass(spark, tmp_path):
    t = small_tables(spark)
    keyed.upsert_daily_activity(t, str(tmp_path / "a"))
    folded = keyed.upsert_daily_activity(t, str(tmp_path / "a"))
    from eventfeatures.operators.history import daily_activity

    assert rows_of(folded.drop("last_landed")) == rows_of(daily_activity(t))
    last = {(r["user_id"], r["value_prop"], r["day"]): r["last_landed"] for r in folded.collect()}
    assert last[(1, "A", dt.date(2024, 8, 3))] == dt.date(2024, 8, 10)


def test_csv_sink_replaces_and_keeps_text(spark, tmp_path):
    path = str(tmp_path / "out")
    spark.range(3).write.option("header", "true").csv(path)
    # Made-up values that stress CSV quoting.
    rows = [(" lead", 'say "hi", ok', "tab\there", "ñandú ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    write_csv(df, path, max_files=1)
    back = spark.read.option("header", "true").csv(path)
    assert back.columns == ["a", "b", "c", "d"]
    assert [tuple(r) for r in back.collect()] == rows
    assert len(data_files(spark, path)) == 1


def test_file_cap_never_adds_partitions(spark, tmp_path):
    df = spark.range(100).repartition(2)
    path = str(tmp_path / "few")
    write_table(df, path, "csv", max_files=5)
    assert 1 <= len(data_files(spark, path)) <= 2
    with pytest.raises(ValueError):
        write_table(df, path, "csv", max_files=0)


def test_capped_sorted_files_follow_each_other(spark, tmp_path):
    from eventfeatures.sinks import cap_files

    days = spark.range(1000).select((F.col("id") * 37 % 1000).alias("day"))
    path = str(tmp_path / "sorted")
    write_table(days, path, "csv", max_files=3, order_by=[F.col("day").desc()])
    read = []
    for name in data_files(spark, path):
        with open(name.replace("file:", "")) as fh:
            read += [int(x) for x in fh.read().split()[1:]]
    assert read == list(range(999, -1, -1)) and len(data_files(spark, path)) == 3
    plan = cap_files(features.impression_features(small_tables(spark)), 3)._jdf.queryExecution()
    plan = plan.executedPlan().toString()
    assert "Exchange" in plan[plan.index("Coalesce"):plan.index("Window")]


def test_configured_job_writes_sorted_csv_and_reruns_cleanly(spark, tmp_path):
    src = tmp_path / "in"
    (src / "prints").mkdir(parents=True)
    (src / "taps").mkdir()
    (src / "pays").mkdir()
    (src / "prints" / "p.json").write_text(
        '{"day":"2024-08-25","event_data":{"position":1,"value_prop":"A"},"user_id":1}\n'
        '{"day":"2024-08-26","event_data":{"position":1,"value_prop":"A"},"user_id":1}\n'
        '{"day":"2024-08-26","event_data":{"position":2,"value_prop":"B"},"user_id":2}\n'
        'truncated {"day":\n')
    (src / "taps" / "t.json").write_text(
        '{"day":"2024-08-25","event_data":{"position":1,"value_prop":"A"},"user_id":1}\n'
        '{"day":"2024-08-26","event_data":{"position":2,"value_prop":"B"},"user_id":2}\n')
    (src / "pays" / "y.csv").write_text(
        "user_id,value_prop,pay_date,total\n1,A,2024-08-24,100.0\n2,B,2024-08-25,150.0\n")
    out = str(tmp_path / "out")
    config = {"sources": {"prints": {"path": str(src / "prints"), "format": "json"},
                          "taps": {"path": str(src / "taps"), "format": "json"},
                          "payments": {"path": str(src / "pays"), "format": "csv"}},
              "transform": {"time_frame_on_days": 21},
              "output": {"path": out, "format": "csv", "partitions": 1}}
    run_feature_job(spark, config)
    run_feature_job(spark, config)
    files = data_files(spark, out)
    assert len(files) == 1
    with open(files[0].replace("file:", "")) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ("day,user_id,value_prop,clicked,view_count,click_count,"
                        "payment_count,total_spent")
    days = [ln.split(",")[0] for ln in lines[1:]]
    assert days == sorted(days, reverse=True)
    assert rows_of(read_feature_csv(spark, out)) == rows_of(
        features.impression_features(_expected_tables(spark)))


def test_configured_job_parses_prints_once(spark, tmp_path, monkeypatch):
    row = '{"day":"%s","event_data":{"position":1,"value_prop":"A"},"user_id":%s}\n'
    (tmp_path / "prints.json").write_text(row % ("2024-08-25", 1) * 2 + row % ("2024-08-26", 1) + "\n{\n"
                                          + row % ("2024-08-27", "null") + row % ("junk", 1))
    (tmp_path / "taps.json").write_text(row % ("2024-08-25", 1))
    (tmp_path / "pays.csv").write_text("user_id,value_prop,pay_date,total\n1,A,2024-08-24,100.0\n")
    config = {"sources": {"prints": {"path": str(tmp_path / "prints.json"), "format": "json"},
                          "taps": {"path": str(tmp_path / "taps.json"), "format": "json"},
                          "payments": {"path": str(tmp_path / "pays.csv"), "format": "csv"}},
              "output": {"path": str(tmp_path / "out")}}
    want = rows_of(job.build_features(spark, config))

    def write_without_prints(features, out):
        (tmp_path / "prints.json").unlink()
        return write(features, out)

    write = job.write_features
    monkeypatch.setattr(job, "write_features", write_without_prints)
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert rows_of(read_feature_csv(spark, run_feature_job(spark, config))) == want
    assert len(want) == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def _expected_tables(spark):
    prints = [("2024-08-25", (1, "A"), 1, None), ("2024-08-26", (1, "A"), 1, None),
              ("2024-08-26", (2, "B"), 2, None)]
    taps = [("2024-08-25", (1, "A"), 1, None), ("2024-08-26", (2, "B"), 2, None)]
    pays = [("2024-08-24", 100.0, 1, "A", None), ("2024-08-25", 150.0, 2, "B", None)]
    return EventTables(spark.createDataFrame(prints, EVENT_SCHEMA),
                       spark.createDataFrame(taps, EVENT_SCHEMA),
                       spark.createDataFrame(pays, PAYMENT_SCHEMA))


def test_upsert_features_keeps_latest_run(spark, tmp_path):
    t = small_tables(spark)
    table = keyed.upsert_feature_runs(t, dt.date(2024, 8, 1), dt.date(2024, 8, 12),
                                      str(tmp_path / "ft"), 3)
    bf = backfill.backfill_features(t, dt.date(2024, 8, 1), dt.date(2024, 8, 12), 3).collect()
    latest = {}
    for r in sorted(bf, key=lambda r: r["as_of"]):
        latest[(r["day"], r["user_id"], r["value_prop"])] = r
    got = {(r["day"], r["user_id"], r["value_prop"]): r for r in table.collect()}
    assert set(got) == set(latest)
    for k, r in got.items():
        assert r["last_as_of"] == latest[k]["as_of"]
        assert r["total_spent"] == latest[k]["total_spent"]
    assert os.path.isdir(str(tmp_path / "ft"))


def test_register_views_leaves_existing_views_alone(spark):
    from eventfeatures.sources.views import register_views

    spark.range(1).createOrReplaceTempView("prints")
    names = register_views(small_tables(spark))
    assert set(names) == {"prints", "taps", "payments"}
    assert "prints" not in names.values()
    assert spark.table("prints").columns == ["id"]
    assert spark.table(names["prints"]).columns[:3] == ["source", "user_id", "value_prop"]
    spark.catalog.dropTempView("prints")

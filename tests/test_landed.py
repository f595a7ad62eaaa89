"""Parsing landed JSON and CSV lines, checked against a direct Python reading of each line."""

from __future__ import annotations

import json
import re

from eventfeatures.plans.erasure import erase_users
from eventfeatures.plans.job import run_feature_job
from eventfeatures.plans.readback import read_feature_csv
from eventfeatures.sinks import data_files
from eventfeatures.sources.config import read_payments_csv, read_source, read_sources

# Made-up landed lines, including the kinds of damage seen in landing areas.
JSON_LINES = [
    '{"day":"2024-06-01","event_data":{"position":1,"value_prop":"A"},"user_id":10}',
    '{"user_id":11,"event_data":{"value_prop":"pr\\u00e9stamo","position":2},"day":"2024-06-02"}',
    '{"day":"2024-06-03","event_data":{"position":3,"value_prop":"B"},"user_id":"12"}',
    '{"day":null,"event_data":{"position":4,"value_prop":"C"},"user_id":13}',
    '{"day":"2024-06-04","event_data":{"position":0,"value_pr',
    '',
    '   ',
    '<html>502 Bad Gateway</html>',
    '{"day":"2024-06-05","event_data":{"position":5,"value_prop":"D"},"user_id":14,'
    '"client":{"app":"android","build":"7"}}',
    '{"day":20240606,"event_data":{"position":"x","value_prop":7},"user_id":15}',
    '{"event_data":"flat","user_id":16}',
    '{"day":"2024-06-07"}',
    '[1, 2]',
]
CSV_A = ["pay_date,total,user_id,value_prop",
         '2024-06-01,7.17,100,"mobile_topup, promo"',
         "2024-06-02,,101,bill_split",
         "2024-06-03,3.04,102,qr,EXTRA",
         "",
         '2024-06-04,"12,50",103,x',
         "2024-06-05,1.5",
         " 2024-06-06 , 2.5 ,104, spaced "]
CSV_B = ["user_id,value_prop,pay_date,total",
         "200,qr_checkout,2024-06-11,672.30",
         "abc,savings_jar,2024-06-12,1.59"]


def lines_frame(spark):
    rows = [(f"prints/dt=2024-06-02/a.json", i + 1, line) for i, line in enumerate(JSON_LINES)]
    rows += [(f"pays/dt=2024-06-02/a.csv", i + 1, line) for i, line in enumerate(CSV_A)]
    rows += [(f"pays/dt=2024-06-12/b.csv", i + 1, line) for i, line in enumerate(CSV_B)]
    return spark.createDataFrame(rows, "file string, line_no long, line string")


def _json_model(line):
    """Fields of one JSON line, with wrong-typed fields null; None when not one object."""
    try:
        o = json.loads(line)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    wrong = False

    def take(v, ok):
        nonlocal wrong
        if v is None:
            return None
        if ok(v):
            return v
        wrong = True
        return None

    def is_int(v):
        return isinstance(v, int) and not isinstance(v, bool)

    day = take(o.get("day"), lambda v: isinstance(v, str))
    user = take(o.get("user_id"), is_int)
    ed = take(o.get("event_data"), lambda v: isinstance(v, dict))
    pos = vp = None
    if ed is not None:
        pos = take(ed.get("position"), is_int)
        vp = take(ed.get("value_prop"), lambda v: isinstance(v, str))
    return day, user, ed is not None, pos, vp, wrong


def test_missing_source_path_fails(spark, tmp_path):
    import pytest
    from pyspark.errors import AnalysisException

    sources = {r: {"path": str(tmp_path / "absent" / r), "format": "json"}
               for r in ("prints", "taps", "payments")}
    with pytest.raises(AnalysisException):
        read_sources(spark, sources)


def test_payment_reader_options_take_effect(spark, tmp_path):
    (tmp_path / "a.csv").write_text("pay_date;total;user_id;value_prop\n2024-08-01;2.5;7;A, B\n")
    spec = {"path": str(tmp_path), "format": "csv", "options": {"header": True, "inferSchema": True, "sep": ";"}}
    row = read_source(spark, "payments", spec).first()
    assert (str(row.pay_date), row.total, row.user_id, row.value_prop) == ("2024-08-01", 2.5, 7, "A, B")


def test_configuration_by_list_position(spark, tmp_path):
    """Sources listed in order, text ids, and earlier output replaced."""
    event = '{{"day": "2024-06-0{}", "event_data": {{"value_prop": "A"}}, "user_id": "u{}"}}\n'
    (tmp_path / "prints.json").write_text(event.format(5, 1) + event.format(4, 1) + event.format(5, "01"))
    (tmp_path / "taps.json").write_text(event.format(5, 1))
    (tmp_path / "pays.csv").write_text("pay_date;total;user_id;value_prop\n2024-06-04;2.5;u1;A\n2024-06-04;9;u2;A\n")
    files = [{"path": str(tmp_path / n), "format": n.rpartition(".")[2]} for n in ("prints.json", "taps.json", "pays.csv")]
    files[2]["options"] = {"header": True, "inferSchema": True, "sep": ";"}
    config = {"ingest": {"files": files}, "transform": {"time_frame_on_days": 21},
              "load": {"output_path": str(tmp_path / "out"), "partitions": 1, "format": "csv"}}
    for _ in range(2):
        out = run_feature_job(spark, config)
    assert [tuple(r)[1:] for r in read_feature_csv(spark, out, text_ids=True).collect()] == [("u1", "A", 1, 1, 0, 1, 2.5)]
    assert len(data_files(spark, out)) == 1


def test_payment_files_may_have_further_columns(spark, tmp_path):
    from eventfeatures.sources.config import read_payments_csv

    (tmp_path / "a.csv").write_text("note,total,user_id,value_prop,pay_date\nx,2.5,7,A,2024-08-01\n")
    (tmp_path / "b.csv").write_text("pay_date,total,user_id,value_prop\n2024-08-02,1.0,8,B\n")
    rows = sorted(tuple(r) for r in read_payments_csv(spark, str(tmp_path)).collect())
    assert rows == [("2024-08-01", 2.5, 7, "A"), ("2024-08-02", 1.0, 8, "B")]


def test_lines_of_erased_users_are_left_out(spark, tmp_path):
    # Lines made up for this test, some damaged.
    files = {"prints/dt=2024-06-01/a b.json": ['{"user_id": 12}', '{"user_id": "12"', "", "user 120\r", "x12y", "é 7"],
             "pays/b.csv": ["total,user_id", "1.12,5", "3,7", "2,512"], "pays/c.csv": ["12"]}
    for name, lines in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes("\n".join(lines).encode())
    users = spark.createDataFrame([(12,), (12,), (None,), (-7,)], "user_id long")
    want = {"prints/dt=2024-06-01/a b.json": b"\nuser 120\r\n", "pays/b.csv": b"total,user_id\n2,512\n"}
    for source, into in (("in", "once"), ("once", "twice"), ("in", "once")):
        assert tuple(erase_users(spark, str(tmp_path / source), users, str(tmp_path / into)).first()) == (2, 4)
        found = {str(p.relative_to(tmp_path / into)): p.read_bytes() for p in (tmp_path / into).rglob("*")
                 if p.is_file() and not p.name.startswith(".")}
        assert found == want

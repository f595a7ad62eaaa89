"""Column helpers: lenient dates, UTC dates and exact money rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventfeatures.functions.dates import lenient_date, run_date, utc_date
from eventfeatures.functions.money import factor_expr, product_expr, round_product

DATE_CASES = [
    ("2024-06-01", dt.date(2024, 6, 1)),
    ("2024-6-1", dt.date(2024, 6, 1)),
    (" 2024-06-09 ", dt.date(2024, 6, 9)),
    ("\t2024-06-09", dt.date(2024, 6, 9)),
    ("2024-06-01T12:30:00", dt.date(2024, 6, 1)),
    ("2024-06-01 anything", dt.date(2024, 6, 1)),
    ("2024", dt.date(2024, 1, 1)),
    ("2024-07", dt.date(2024, 7, 1)),
    ("2024-02-30", None),
    ("2024-02-29", dt.date(2024, 2, 29)),
    ("2023-02-29", None),
    ("31/07/2024", None),
    ("2024/07/31", None),
    ("00-00-0000", None),
    ("not_a_date", None),
    ("NaN", None),
    ("", None),
    ("   ", None),
    (None, None),
    ("+2024-01-01", None),
    ("12024-01-01", None),
    ("2024-07T10", None),
    ("2024-06-001", None),
]


def test_lenient_date(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r[0] for r in df.select(lenient_date("s")).collect()]
    assert got == [d for _, d in DATE_CASES]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2024, 6, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 6, 1)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2024, 6, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("hour,expected", [(5, dt.date(2024, 6, 1)), (6, dt.date(2024, 6, 2))])
def test_run_date_is_first_run_seeing_the_row(spark, hour, expected):
    # The run for D starts at D + 1 day 06:00 UTC.
    ts = dt.datetime(2024, 6, 2, hour, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    assert df.select(run_date("t")).first()[0] == expected


def _py_round(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


amounts = st.decimals(min_value=Decimal("-100000"), max_value=Decimal("100000"), places=10,
                      allow_nan=False, allow_infinity=False)
counts = st.integers(min_value=0, max_value=5000)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(amounts, counts, counts, counts), min_size=1, max_size=20))
def test_round_product_matches_exact_decimal(spark, rows):
    df = spark.createDataFrame([(a, m, v, c) for a, m, v, c in rows],
                               "s decimal(38,10), m long, v long, c long")
    f = factor_expr("m", "greatest(v, 1)", "greatest(c, 1)")
    got = [r[0] for r in df.select(round_product("CAST(s AS DECIMAL(38, 18))", f)).collect()]
    want = [_py_round(a * m * max(v, 1) * max(c, 1)) for a, m, v, c in rows]
    assert got == want


def test_half_cents_round_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("-1.005"),), (Decimal("0.0049999999"),)],
                               "s decimal(38,10)")
    got = [r[0] for r in df.select(round_product("s", "1")).collect()]
    assert got == [Decimal("1.01"), Decimal("-1.01"), Decimal("0.00")]


def test_spend_keeps_every_digit_and_survives_any_factor(spark):
    paid = "CAST(27.42D AS DECIMAL(32, 18)) + CAST(115.01D AS DECIMAL(32, 18)) + CAST(65.32499999999999D AS DECIMAL(32, 18))"
    row = spark.sql(f"SELECT {paid} AS s, 7L AS m, 10000000000L AS n, 1L AS one")
    got = row.selectExpr(product_expr("s", "m"), product_expr("s", "n", "n", "n"), product_expr("s", "n", "n", "n * 100000000"),
                         f"{factor_expr('n', 'n', 'n', 'n')}").first()
    assert got[0] == 1454.28
    assert got[1] == pytest.approx(2.0775499999999999e32) and got[2] == pytest.approx(2.0775499999999999e40)
    assert got[3] is None

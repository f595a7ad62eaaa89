"""The daily-row window plan against a direct nested-loop reading of the feature rules."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventfeatures.operators import features
from tests.helpers import rows_of, tables

BASE = dt.date(2024, 3, 1)
users = st.sampled_from([1, 2, None])
offers = st.sampled_from(["A", "a", "B", None])
days = st.integers(min_value=0, max_value=45)
amounts = st.one_of(st.none(), st.decimals(min_value=Decimal("-50"), max_value=Decimal("50"),
                                           places=3, allow_nan=False, allow_infinity=False))


def _day(i):
    return (BASE + dt.timedelta(days=i)).isoformat()


def model(prints, taps, pays, n, recent, label, spend):
    """Nested loops over raw rows, straight from the rules."""
    valid = [(u, o, BASE + dt.timedelta(days=d)) for u, d, o in prints]
    anchor = max(x[2] for x in valid)
    start = anchor - dt.timedelta(days=recent - 1)
    T = [(u, o, BASE + dt.timedelta(days=d)) for u, d, o in taps]
    P = [(u, o, BASE + dt.timedelta(days=d), t) for u, d, o, t in pays]
    out = []
    keys = {(d, u, o) for u, o, d in valid
            if u is not None and o is not None and start <= d <= anchor}
    for d, u, o in keys:
        lo, hi = d - dt.timedelta(days=n), d - dt.timedelta(days=1)
        m = sum(1 for x in valid if x == (u, o, d))
        v = [x[2] for x in valid if x[0] == u and x[1] == o and lo <= x[2] <= hi]
        c = [x[2] for x in T if x[0] == u and x[1] == o and lo <= x[2] <= hi]
        p = [x for x in P if x[0] == u and x[1] == o and lo <= x[2] <= hi]
        s = sum((Decimal(str(x[3])) for x in p if x[3] is not None), Decimal(0))
        all_taps = [x[2] for x in T if x[0] == u and x[1] == o]
        if label == "first_tap":
            clicked = int(bool(all_taps) and min(all_taps) >= d)
        else:
            clicked = int(d in all_taps)
        total = s * m * max(len(v), 1) * max(len(c), 1) if spend == "fanout" else s
        total = float(total.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        row = (d, u, o, clicked, len(set(v)), len(set(c)), len({x[2] for x in p}), total)
        if max(row[4], row[5], row[6], total) > 0:
            out.append(row)
    return sorted(out, key=lambda r: tuple(str(x) for x in r))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(prints=st.lists(st.tuples(users, days, offers), min_size=1, max_size=25),
       taps=st.lists(st.tuples(users, days, offers), max_size=15),
       pays=st.lists(st.tuples(users, days, offers, amounts), max_size=15),
       n=st.integers(min_value=1, max_value=10), recent=st.integers(min_value=1, max_value=9),
       label=st.sampled_from(["first_tap", "same_day"]), spend=st.sampled_from(["fanout", "exact"]))
def test_window_plan_matches_nested_loops(spark, prints, taps, pays, n, recent, label, spend):
    t = tables(spark,
               [(u, _day(d), o) for u, d, o in prints],
               [(u, _day(d), o) for u, d, o in taps],
               [(u, _day(d), o, None if a is None else float(a)) for u, d, o, a in pays])
    got = rows_of(features.impression_features(t, lookback_days=n, recent_days=recent,
                                               label=label, spend=spend))
    assert got == model(prints, taps, pays, n, recent, label, spend)

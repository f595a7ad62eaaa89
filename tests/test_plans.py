"""Physical plans: the flagship runs as one aggregate and one window, with pruned scans."""

from __future__ import annotations

import os

from eventfeatures import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_has_no_join_expand_or_python(spark, sf001):
    plan = _plan(q.impression_features(spark, sf001))
    for node in ("Join", "Expand", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert node not in plan, node
    assert plan.count("Window") >= 1
    assert plan.count("Exchange") == 2


def test_scans_read_only_needed_columns(spark, sf001):
    df = q.impression_features(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in text
    assert "position" not in text

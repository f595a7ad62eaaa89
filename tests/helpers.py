"""Small builders for hand-made event tables and result comparison."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession

from eventfeatures.sources.tables import EVENT_SCHEMA, PAYMENT_SCHEMA, EventTables

LANDED = dt.datetime(2024, 4, 1, 3, 0, tzinfo=dt.timezone.utc)


def events(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Prints or taps from ``(user_id, day, offer[, position])`` tuples."""
    data = []
    for r in rows:
        user, day, offer = r[0], r[1], r[2]
        pos = r[3] if len(r) > 3 else 1
        payload = None if offer is ... else (pos, offer)
        data.append((day, payload, user, LANDED))
    return spark.createDataFrame(data, EVENT_SCHEMA)


def payments(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Payments from ``(user_id, pay_date, offer, total)`` tuples."""
    return spark.createDataFrame([(d, t, u, o, LANDED) for u, d, o, t in rows], PAYMENT_SCHEMA)


def tables(spark, prints, taps, pays) -> EventTables:
    return EventTables(events(spark, prints), events(spark, taps), payments(spark, pays))


def _canon(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    return v


def rows_of(df: DataFrame, cols: list[str] | None = None) -> list[tuple]:
    cols = cols or df.columns
    out = [tuple(_canon(r[c]) for c in cols) for r in df.select(*cols).collect()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def plan_nodes(df: DataFrame) -> list:
    """Nodes of the physical plan of ``df``, as far as it has been executed."""
    todo, found = [df._jdf.queryExecution().executedPlan()], []
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            found.append(node)
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return found


def shuffled_rows(df: DataFrame) -> int:
    """Rows that all shuffles of ``df`` write when it is computed."""
    df.collect()
    return sum(node.metrics().apply("shuffleRecordsWritten").value() for node in plan_nodes(df)
               if node.getClass().getSimpleName() == "ShuffleExchangeExec")

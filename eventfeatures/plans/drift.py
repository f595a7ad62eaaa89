"""How the feature table's distributions move from one daily run to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfeatures.functions.money import amount_expr
from eventfeatures.plans.backfill import backfill_sql

MEASURES = ("clicked", "view_count", "click_count", "payment_count", "total_spent")
GROUP = ["as_of", "day", "feature"]


def drift_report(backfill: DataFrame) -> DataFrame:
    """Each run's features against those of the run one day before, per output day and feature.

    ``backfill`` holds rows of :func:`~eventfeatures.plans.backfill.backfill_features`.  Days that
    only one of the two runs reports have no row.  ``shift`` is the greatest difference, over all
    values x, between the shares of both runs' rows with a feature of at most x (the two-sample
    Kolmogorov-Smirnov distance): 0 for equal distributions, 1 if one lies wholly below the other.

    Rows are counted per value first.  Running counts are built in two steps, within narrow
    ranges of values and over these ranges, so that no task orders all values of a day.
    Columns: ``as_of, day, feature, rows_before, rows_after, mean_before, mean_after, shift``.
    """
    values = backfill.select("as_of", "day", F.explode(F.array(*(
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in MEASURES))).alias("f"))
    counts = values.groupBy("as_of", "day", "f.feature", "f.value").agg(F.count(F.lit(1)).alias("n"))
    # Each count serves its own run and, as what was before, the next one.
    counts = (counts.select("day", "feature", "value", F.explode(F.array(
        F.struct("as_of", F.lit(0).cast("long").alias("before"), F.col("n").alias("after")),
        F.struct(F.date_add("as_of", 1).alias("as_of"), F.col("n").alias("before"), F.lit(0).cast("long").alias("after"))))
        .alias("c")).groupBy("c.as_of", "day", "feature", "value")
        .agg(F.sum("c.before").alias("before"), F.sum("c.after").alias("after")))
    # A range spans one per cent; NaN comes after all numbers.
    band = F.when(F.isnan("value"), F.lit(2**62)).otherwise(F.floor(100 * F.signum("value") * F.log1p(F.abs("value"))))
    counts = counts.withColumn("band", band)
    inside = Window.partitionBy(*GROUP, "band").orderBy("value")
    sides = ("before", "after")
    running = counts.select("*", *(F.sum(c).over(inside).alias(f"{c}_upto") for c in sides))
    # Sums are exact in cents; values that no decimal holds are added as doubles.
    cents = "try_cast(value AS DECIMAL(25, 2))"
    bands = counts.groupBy(*GROUP, "band").agg(
        *(F.sum(c).alias(c) for c in sides),
        *(F.expr(f"sum(CASE WHEN {c} > 0 THEN {cents} * CAST({c} AS DECIMAL(12, 0)) END)").alias(f"{c}_sum") for c in sides),
        *(F.expr(f"sum(CASE WHEN {c} > 0 AND {cents} IS NULL THEN {c} * value END)").alias(f"{c}_excess") for c in sides))
    order, whole = Window.partitionBy(*GROUP).orderBy("band"), Window.partitionBy(*GROUP)
    bands = bands.select(
        *GROUP, "band", *(F.sum(c).over(whole).alias(f"rows_{c}") for c in sides),
        *(F.sum(f"{c}_{part}").over(whole).alias(f"{c}_{part}") for c in sides for part in ("sum", "excess")),
        *((F.sum(c).over(order) - F.col(c)).alias(f"{c}_below") for c in sides)).where("rows_before > 0 AND rows_after > 0")
    share = lambda c: (F.col(f"{c}_below") + F.col(f"{c}_upto")) / F.col(f"rows_{c}")
    return (running.join(bands, [*GROUP, "band"])
            .groupBy(*GROUP, "rows_before", "rows_after")
            .agg(*((F.first(F.expr(amount_expr(f"{c}_sum", f"{c}_excess"))) / F.col(f"rows_{c}")).alias(f"mean_{c}")
                   for c in sides),
                 F.max(F.abs(share("before") - share("after"))).alias("shift")))


def drift_report_sql(first: dt.date | str, last: dt.date | str) -> str:
    """The drift report in plain SQL over the backfill statement: shares at every value that occurs."""
    rows = " UNION ALL ".join(f"SELECT as_of, day, '{c}' AS feature, CAST({c} AS DOUBLE) AS value FROM b" for c in MEASURES)
    return (
        f"WITH b AS MATERIALIZED ({backfill_sql(first, last)}), v AS MATERIALIZED ({rows}), "
        "s AS (SELECT as_of, day, feature, count(*) AS n, CAST(sum(CAST(value AS DECIMAL(38, 2))) AS DOUBLE) / count(*) AS mean FROM v GROUP BY ALL), "
        "p AS (SELECT a.as_of, a.day, a.feature, z.n AS rows_before, a.n AS rows_after, z.mean AS mean_before, "
        "a.mean AS mean_after FROM s a JOIN s z ON z.as_of = a.as_of - 1 AND z.day = a.day AND z.feature = a.feature), "
        "x AS (SELECT DISTINCT p.*, v.value AS x FROM p JOIN v ON v.day = p.day AND v.feature = p.feature "
        "AND v.as_of IN (p.as_of, p.as_of - 1)), "
        "d AS (SELECT x.as_of, x.day, x.feature, x.x, "
        "count(*) FILTER (WHERE v.as_of < x.as_of AND v.value <= x.x) / any_value(rows_before) AS f, "
        "count(*) FILTER (WHERE v.as_of = x.as_of AND v.value <= x.x) / any_value(rows_after) AS g "
        "FROM x JOIN v ON v.day = x.day AND v.feature = x.feature AND v.as_of IN (x.as_of, x.as_of - 1) GROUP BY ALL) "
        "SELECT p.*, (SELECT max(abs(f - g)) FROM d WHERE d.as_of = p.as_of AND d.day = p.day "
        "AND d.feature = p.feature) AS shift FROM p")

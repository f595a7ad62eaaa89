"""Which offers are clicked more or less in a screen slot than offer and slot explain.

Expected taps have the form ``prints * a * b``, with one factor per offer and one per slot, and
add up to the taps of every offer and of every slot.  Given the slots' factors, those of the
offers follow.  The slots' factors minimise a convex function, found by Newton steps: Spark adds
up its slope and curvature over all offers, and only the few numbers per slot reach the driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.operators.prepare import all_events
from eventfeatures.session import run_folder
from eventfeatures.sources.tables import EventTables

MAX_STEPS = 500


def slots_by_offer(tables: EventTables) -> DataFrame:
    """Per offer the arrays ``position``, ``prints`` and ``taps`` of its slots with prints, and ``clicked``,
    the sum of these taps.  Rows without offer or slot are left out."""
    src = F.col("source")
    cells = (all_events(tables, ("prints", "taps"))
             .where("value_prop IS NOT NULL AND position IS NOT NULL")
             .groupBy("value_prop", "position")
             .agg(F.count(F.when(src == "prints", 1)).alias("prints"),
                  F.count(F.when(src == "taps", 1)).alias("taps"))
             .where("prints > 0"))
    return (cells.groupBy("value_prop")
            .agg(F.collect_list(F.struct("position", "prints", "taps")).alias("slots"),
                 F.sum("taps").alias("clicked"))
            .select("value_prop", "clicked", "slots.position", "slots.prints", "slots.taps"))


def _moments(offers: DataFrame, slots: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expected taps per slot under ``factors``, and how those of two slots fall on the same offers."""
    size = len(slots)

    def add_up(batches):
        sums = np.zeros((size + 1, size))
        for rows in batches:
            share = np.zeros((len(rows), size))
            offer = np.repeat(np.arange(len(rows)), rows["position"].str.len())
            slot = np.searchsorted(slots, np.concatenate(rows["position"].to_numpy()))
            share[offer, slot] = np.concatenate(rows["prints"].to_numpy())
            share *= factors
            share /= share.sum(axis=1, keepdims=True)
            taps = share * rows["clicked"].to_numpy()[:, None]
            sums[0] += taps.sum(axis=0)
            sums[1:] += share.T @ taps
        yield pd.DataFrame({"sums": [sums.ravel()]})

    parts = offers.mapInPandas(add_up, "sums array<double>").toPandas()["sums"]
    sums = np.sum(np.stack(parts.to_numpy()), axis=0).reshape(size + 1, size)
    return sums[0], sums[1:]


def slot_factors(offers: DataFrame) -> dict[int, float]:
    """The factor of every slot; 0 for slots without taps.

    Where only a limit of factors fits, they come close enough for expected taps to be right to
    far less than a thousandth.
    """
    taps = {r["position"]: r["taps"] for r in
            offers.select(F.explode(F.arrays_zip("position", "taps")).alias("s")).select("s.*")
            .groupBy("position").agg(F.sum("taps").alias("taps")).collect()}
    slots = np.array(sorted(taps), dtype=np.int64)
    goal = np.array([taps[s] for s in slots.tolist()], dtype=float)
    live, logs = goal > 0, np.zeros(len(slots))
    clicked = offers.where("clicked > 0")
    for _ in range(MAX_STEPS if live.any() else 0):
        expected, together = _moments(clicked, slots, live * np.exp(logs))
        slope = expected - goal
        step = -np.linalg.lstsq(np.diag(expected) - together, slope, rcond=None)[0] * live
        if -slope @ step <= 1e-9:
            break
        # Shortened so that the function falls at every step, however far the start is off.
        spread = np.ptp(step[live])
        logs += step * np.log1p(spread) / spread
        logs -= logs[live].max()
    else:
        if live.any():
            raise ArithmeticError(f"slot factors did not settle in {MAX_STEPS} steps")
    return dict(zip(slots.tolist(), (live * np.exp(logs)).tolist()))


def slot_lift(tables: EventTables) -> DataFrame:
    """Taps of every offer and slot with prints, the taps expected there, and their ratio.

    Dates and users do not matter and repeats count.  ``lift`` is 0 without taps.  The number of
    slots is that of places on a screen; numbers per slot are kept on the driver.
    Columns: ``value_prop, position, prints, taps, expected_taps, lift``.
    """
    spark = tables.prints.sparkSession
    path = run_folder(spark, "slot-lift")
    slots_by_offer(tables).write.parquet(path)
    offers = spark.read.parquet(path)
    factors = spark.createDataFrame(list(slot_factors(offers).items()), "position long, factor double")
    cells = (offers.select("value_prop", "clicked", F.explode(F.arrays_zip("position", "prints", "taps")).alias("s"))
             .select("value_prop", "clicked", "s.*").join(factors, "position")
             .withColumn("weight", F.col("prints") * F.col("factor")))
    weights = cells.groupBy("value_prop").agg(F.sum("weight").alias("weights"))
    expected = F.when(F.col("clicked") > 0, F.col("clicked") * F.col("weight") / F.col("weights")).otherwise(0.0)
    return (cells.join(weights, "value_prop").withColumn("expected_taps", expected)
            .select("value_prop", "position", "prints", "taps", "expected_taps",
                    F.when(F.col("taps") > 0, F.col("taps") / F.col("expected_taps")).otherwise(0.0).alias("lift")))

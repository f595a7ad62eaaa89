"""How many users each offer reached, for any run of weeks, from small daily summaries.

Distinct users cannot be added up over days.  Each day therefore keeps a sketch of its users,
and the sketches of any days combine into one that counts a user once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventfeatures.operators.prepare import event_frame, matchable

#: Base-2 logarithm of a sketch's registers: 8 kB at most and a standard error of 0.7 per cent.
REGISTERS = 14


def daily_reach(prints: DataFrame, registers: int = REGISTERS) -> DataFrame:
    """Per offer and day the number of ``print_rows`` and a sketch of their ``users``.

    Prints without user, offer or valid date are left out.  Rows for the same offer and day from
    several batches may be stored side by side; they combine when they are read.
    """
    p = event_frame(prints, "prints")
    return (p.where(matchable(p)).groupBy("value_prop", "day")
            .agg(F.hll_sketch_agg("user_id", F.lit(registers)).alias("users"),
                 F.count(F.lit(1)).alias("print_rows")))


def reach_by_period(daily: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Users and prints of each offer in every run of whole weeks from ``first`` to ``last``.

    ``daily`` holds stored summaries, ``first`` is a Monday and ``last`` a Sunday.  Days become
    weeks first; each week then joins all periods that contain it.  Columns: ``value_prop,
    from_day, to_day, users`` (estimated) and ``print_rows`` (exact).
    """
    if first.weekday() != 0 or last.weekday() != 6 or last < first:
        raise ValueError(f"expected a Monday and a later Sunday, got {first} and {last}")
    both = [F.hll_union_agg("users").alias("users"), F.sum("print_rows").alias("print_rows")]
    weeks = (daily.where(F.col("day").between(F.lit(first), F.lit(last)))
             .groupBy("value_prop", F.trunc("day", "week").alias("week")).agg(*both))
    return (weeks
            .withColumn("from_day", F.explode(F.expr(f"sequence(DATE'{first}', week, INTERVAL 7 DAYS)")))
            .withColumn("to_day", F.explode(F.expr(f"sequence(week + 6, DATE'{last}', INTERVAL 7 DAYS)")))
            .groupBy("value_prop", "from_day", "to_day").agg(*both)
            .select("value_prop", "from_day", "to_day",
                    F.hll_sketch_estimate("users").alias("users"), "print_rows"))

"""Reports over weeks: conversion of first-shown cohorts and funnel totals at all levels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfeatures.functions.money import amount_expr, sum_amounts
from eventfeatures.operators.history import KEY, daily_rows
from eventfeatures.operators.prepare import all_events
from eventfeatures.sources.tables import EventTables


def week_of(day: str) -> Column:
    """The Monday on or before a date."""
    return F.expr(f"date_sub({day}, weekday({day}))")


def conversion_cohorts(tables: EventTables, weeks: int = 3) -> DataFrame:
    """How many users tapped and paid for an offer within 1 to ``weeks`` weeks of first seeing it.

    A user belongs to the week of their first print of the offer.  A horizon of n weeks covers the
    7n days from that print on; cohorts whose last members' horizon reaches beyond the latest
    print date are left out.  ``amount`` is the exact sum of the payments within the horizon.

    One pass for all horizons: events shrink to a row per key and day, a window finds each key's
    first print, and every later day counts from the horizon on into which it falls.
    Columns: ``value_prop, cohort_week, weeks, users, tapped, paid, amount``.
    """
    if weeks < 1:
        raise ValueError(f"weeks must be at least 1, got {weeks}")
    ev = all_events(tables)
    last = ev.where("source = 'prints'").agg(F.max("day").alias("last_day"))
    first = F.min(F.when(F.col("n_prints") > 0, F.col("day"))).over(Window.partitionBy(*KEY))
    days = (daily_rows(ev).withColumn("first_day", first)
            .withColumn("horizon", F.expr("datediff(day, first_day) div 7 + 1"))
            .where(f"day >= first_day AND horizon <= {weeks}"))
    keys = days.groupBy(*KEY, "first_day").agg(
        F.min(F.when(F.col("n_taps") > 0, F.col("horizon"))).alias("tapped_in"),
        F.min(F.when(F.col("n_payments") > 0, F.col("horizon"))).alias("paid_in"),
        *(F.expr(f"CAST(sum(CASE WHEN horizon <= {w} THEN amount END) AS DECIMAL(38, 18))").alias(f"amount_{w}")
          for w in range(1, weeks + 1)),
        *(F.expr(f"sum(CASE WHEN horizon <= {w} THEN excess END)").alias(f"excess_{w}") for w in range(1, weeks + 1)))
    each = F.explode(F.array(*(F.struct(F.lit(w).alias("weeks"), F.col(f"amount_{w}").alias("amount"),
                                        F.col(f"excess_{w}").alias("excess")) for w in range(1, weeks + 1))))
    return (keys.select("value_prop", week_of("first_day").alias("cohort_week"), "tapped_in", "paid_in", each.alias("h"))
            .select("value_prop", "cohort_week", "tapped_in", "paid_in", "h.*")
            .groupBy("value_prop", "cohort_week", "weeks")
            .agg(F.count(F.lit(1)).alias("users"),
                 F.count(F.when(F.col("tapped_in") <= F.col("weeks"), 1)).alias("tapped"),
                 F.count(F.when(F.col("paid_in") <= F.col("weeks"), 1)).alias("paid"),
                 F.expr(amount_expr("sum(amount)", "sum(excess)")).alias("amount"))
            .join(F.broadcast(last), F.expr("date_add(cohort_week, 7 * weeks + 5) <= last_day"))  # one row
            .drop("last_day"))


LEVELS = {"by_offer": "value_prop", "by_week": "week", "by_slot": "position"}


def _level_totals(events: DataFrame, levels: list[str]) -> DataFrame:
    """Rows, distinct users and amounts of one source for every combination of ``levels``.

    Rows are counted per user and finest group first and then gathered by user, where one row of
    each user is marked for every group that holds the user.  Marks add up like row counts, so
    neither the combinations nor the distinct users multiply the rows that are shuffled.
    A group may have several rows here, whose values add up.
    """
    users = events.groupBy("user_id", *levels).agg(F.count(F.lit(1)).alias("n"), *sum_amounts())
    people = {tuple(levels): F.count("user_id")}
    for k in range(len(levels)):
        # Sorted by these levels, a user's groups at each leading part of them stand together.
        order = levels[k:] + levels[:k]
        user = Window.partitionBy("user_id").orderBy(*order)
        mark, marks = F.row_number().over(user) == 1, {}
        if k == len(levels) - 1:
            marks[()] = mark
        for n, c in enumerate(order[:-1], 1):
            mark = mark | ~F.col(c).eqNullSafe(F.lag(c).over(user))
            marks[tuple(sorted(order[:n], key=levels.index))] = mark
        names = {s: "_".join(["first", *s]) for s in marks}
        # Marked before the next sort, which then holds flags and not the neighbouring rows' values.
        users = users.withColumns({names[s]: m for s, m in marks.items()})
        people |= {s: F.count(F.when(F.col(name), F.col("user_id"))) for s, name in names.items()}
    counts = {s: "_".join(["people", *s]) for s in people}
    finest = users.groupBy(*levels).agg(F.sum("n").alias("n"), *sum_amounts("amount"),
                                        *(c.alias(counts[s]) for s, c in people.items()))
    each = F.explode(F.array(*(F.struct(
        *(F.lit(c in s).alias(by) for by, c in LEVELS.items()), *(F.when(F.lit(c in s), F.col(c)).alias(c) for c in levels),
        F.col(name).alias("people")) for s, name in counts.items())))
    return finest.select("n", "amount", "excess", each.alias("g")).select("n", "amount", "excess", "g.*")


def funnel_totals(tables: EventTables) -> DataFrame:
    """Prints, taps, payments, their users and amounts for every combination of offer, week and slot.

    ``by_offer``, ``by_week`` and ``by_slot`` tell which levels a row is split by; the columns of the
    others are null, while a null in the data is a group of its own.  Payments have no slot, so
    ``payments``, ``pay_users`` and ``amount`` are null where ``by_slot`` is true.  Rows without a
    valid date are left out.

    Each source is reduced on its own, so that only payments carry amounts and only prints and taps
    are sorted by slot.
    """
    levels = list(LEVELS.values())

    def of(source: str, users: str) -> DataFrame:
        ev = all_events(tables, (source,)).where("day IS NOT NULL").withColumn("week", week_of("day"))
        paid = source == "payments"
        groups = _level_totals(ev, [c for c in levels if not paid or c != "position"])
        return (groups if paid else groups.drop("amount", "excess")).withColumnsRenamed({"n": source, "people": users})

    groups = of("prints", "print_users")
    for other in (of("taps", "tap_users"), of("payments", "pay_users")):
        groups = groups.unionByName(other, allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0))
    whole = lambda c: F.when(~F.col("by_slot"), c)
    return groups.groupBy(*LEVELS, *levels).agg(
        count("prints").alias("prints"), count("taps").alias("taps"), whole(count("payments")).alias("payments"),
        count("print_users").alias("print_users"), count("tap_users").alias("tap_users"),
        whole(count("pay_users")).alias("pay_users"),
        whole(F.expr(amount_expr("sum(amount)", "sum(excess)"))).alias("amount")).withColumn(
        "ctr", F.when(F.col("prints") > 0, F.col("taps") / F.col("prints")))

"""What payments followed from, and which of them to check by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfeatures.operators.history import KEY
from eventfeatures.operators.prepare import all_events, check_lookback, event_frame, matchable
from eventfeatures.sources.tables import EventTables


def last_contact(tables: EventTables, lookback_days: int = 21) -> DataFrame:
    """Each payment with the payer's latest tap or print of that offer, on its day or up to
    ``lookback_days`` before.

    Payments without user, offer or valid date are left out; all others keep their row, repeats
    included.  ``contact`` is ``tap`` where a tap has the latest date, ``print`` where only
    prints have it, and ``none`` without contacts; ``contact_day`` and ``days`` are null then.

    This is an as-of join without pairs: all events shrink to one row per key and day, and a
    window over these carries the latest contact forward.  Payments then look up their day.
    Columns: ``pay_date, user_id, value_prop, total, contact, contact_day, days``.
    """
    n = check_lookback(lookback_days)
    ev = all_events(tables)
    # A tap outranks a print of the same day.
    contact = F.when(F.col("source") != "payments", F.col("source") == "taps")
    days = (ev.where(matchable(ev)).groupBy(*KEY, "day")
            .agg(F.max(contact).alias("tapped"), F.max(F.col("source") == "payments").alias("paid")))
    recent = Window.partitionBy(*KEY).orderBy(F.unix_date("day")).rangeBetween(-n, 0)
    latest = F.max(F.when(F.col("tapped").isNotNull(), F.struct("day", "tapped"))).over(recent)
    days = (days.withColumn("latest", latest).where("paid")
            .select(*KEY, "day", "latest"))

    pay = event_frame(tables.payments.withColumn("amount_paid", F.col("total").cast("double")), "payments",
                      keep=("amount_paid",))
    return (pay.where(matchable(pay)).select(*KEY, "day", "amount_paid").join(days, [*KEY, "day"], "left")
            .select(F.col("day").alias("pay_date"), *KEY, F.col("amount_paid").alias("total"),
                    F.when(F.col("latest").isNull(), "none").when(F.col("latest.tapped"), "tap")
                    .otherwise("print").alias("contact"),
                    F.col("latest.day").alias("contact_day"),
                    F.datediff("day", "latest.day").alias("days")))


def audit_sample(payments: DataFrame, size: int = 200, seed: int = 1) -> DataFrame:
    """``size`` payments of each offer, or all if there are no more, drawn in proportion to amount.

    Payments need an offer and a finite total above 0.  Each gets the priority ``total / u`` with
    its own random ``u`` between 0 and 1, and those with the highest priorities are drawn.  The
    next highest is the offer's threshold: a payment is drawn with chance ``total / threshold``
    and ``stands_for`` the greater of its total and the threshold, so that these add up to the
    offer's revenue on average.

    ``u`` is a hash of the row, the seed and, for equal rows, their number, so the sample does not
    depend on how rows are stored.  Spark keeps only the ``size + 1`` best of each task before it
    moves rows.  Returns the columns of ``payments`` and ``stands_for``.
    """
    if size < 1:
        raise ValueError(f"size must be at least 1, got {size}")
    columns, row = payments.columns, F.struct(*(F.col(f"`{c}`") for c in payments.columns))
    copies = (payments.where("value_prop IS NOT NULL AND total > 0 AND total < double('infinity')")
              .select(row.alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
              .select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")))
    u = (F.shiftrightunsigned(F.xxhash64("row", "copy", F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    offer = Window.partitionBy("row.value_prop")
    rank = F.row_number().over(offer.orderBy(F.desc("priority"), "row", "copy"))
    best = (copies.withColumn("priority", F.col("row.total").cast("double") / u)
            .withColumn("rank", rank).where(F.col("rank") <= size + 1))
    threshold = F.max(F.when(F.col("rank") == size + 1, F.col("priority"))).over(offer)
    return (best.withColumn("threshold", threshold).where(F.col("rank") <= size)
            .select(*(F.col("row")[c].alias(c) for c in columns),
                    F.greatest(F.col("row.total").cast("double"), "threshold").alias("stands_for")))

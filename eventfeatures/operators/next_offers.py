"""Further offers for paying users, from what other payers of the same offers paid for.

Suggestions depend only on which offers a user has.  Users are therefore counted by their set of
offers first: pairs of offers are formed once per distinct set, not once per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfeatures.functions.offers import canonical_offer


def offers_by_user(payments: DataFrame) -> DataFrame:
    """``user_id`` and the sorted array ``offers`` that the user has paid for.

    Offers that differ only in case, outer white space or Unicode form are one; payments without
    user or offer, or with an empty one, are left out.
    """
    paid = (payments.where("user_id IS NOT NULL AND value_prop IS NOT NULL")
            .select("user_id", "value_prop").distinct())
    names = (paid.select("value_prop").distinct()
             .withColumn("offer", canonical_offer("value_prop")).where("offer != ''"))
    return (paid.join(names, "value_prop").groupBy("user_id")
            .agg(F.sort_array(F.collect_set("offer")).alias("offers")))


def closeness(sets: DataFrame) -> DataFrame:
    """For offers ``p`` and ``o`` that share users: the square of the number who have both, divided
    by the product of the numbers who have each.

    ``sets`` has one row per distinct array ``offers`` with its number of ``users``.
    """
    have = sets.withColumn("p", F.explode("offers"))
    both = (have.withColumn("o", F.explode("offers"))
            .groupBy("p", "o").agg(F.sum("users").cast("double").alias("n")))
    # An offer paired with itself counts everyone who has it.
    alone = both.where("p = o")
    return (both.where("p != o")
            .join(alone.select("p", F.col("n").alias("n_p")), "p")
            .join(alone.select("o", F.col("n").alias("n_o")), "o")
            .select("p", "o", (F.col("n") * F.col("n") / (F.col("n_p") * F.col("n_o"))).alias("score")))


def next_offers(payments: DataFrame, count: int = 3) -> DataFrame:
    """Up to ``count`` further offers for every user who paid for one, closest first.

    An offer's score is its greatest closeness to an offer that the user has, named in
    ``based_on``; ties go to the first in code-point order.  Users who have every related offer
    get no row.  Columns: ``user_id, rank, value_prop, score, based_on``.
    """
    users = offers_by_user(payments)
    sets = users.groupBy("offers").agg(F.count(F.lit(1)).alias("users"))
    best = Window.partitionBy("offers").orderBy(F.desc("score"), "value_prop")
    # Of equal scores, the smallest name wins: rows compare by negated score, then name.
    nearest = F.min(F.struct((-F.col("score")).alias("minus"), F.col("p").alias("based_on")))
    ranked = (sets.select("offers", F.explode("offers").alias("p")).join(closeness(sets), "p")
              .where("NOT array_contains(offers, o)")
              .groupBy("offers", F.col("o").alias("value_prop")).agg(nearest.alias("near"))
              .select("offers", "value_prop", (-F.col("near.minus")).alias("score"), "near.based_on")
              .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count))
    return users.join(ranked, "offers").select("user_id", "rank", "value_prop", "score", "based_on")

"""A click-probability model on the point-in-time features, the use the feature table exists for.

Training rows are every day on which a key had prints, with the trailing
features of the days before it (distinct days with prints, taps and
payments, earlier print and tap rows and the true amount spent) and the
same-day tap as label.  The first-tap label is not used: it is 1
only when no earlier tap exists, so it leaks into the click feature.

Rows of the last ``holdout_days`` days up to the anchor are held out; the
model (Spark ML logistic regression, trained with distributed gradient
aggregation) is fitted on earlier days and evaluated on the held-out days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventfeatures.functions.money import amount_expr
from eventfeatures.operators.history import KEY, daily_rows, with_history
from eventfeatures.operators.prepare import all_events, latest_day
from eventfeatures.session import run_folder
from eventfeatures.sources.tables import EventTables

FEATURES = ["print_days", "tap_days", "payment_days", "prior_prints", "prior_taps",
            "log_spend"]


def training_rows(tables: EventTables, lookback_days: int = 21) -> DataFrame:
    """Labelled rows: one per key and day with prints, trailing features and the same-day tap."""
    h = with_history(daily_rows(all_events(tables)), lookback_days)
    # A spend that is no number says nothing, like none.
    spend = F.nanvl(F.expr(amount_expr("prior_amount", "prior_excess")), F.lit(0.0))
    return (h.where(F.col("n_prints") > 0)
            .select("day", *KEY,
                    *[F.col(c).cast("double").alias(c) for c in FEATURES[:-1]],
                    F.log1p(F.greatest(spend, F.lit(0.0))).alias("log_spend"),
                    (F.col("n_taps") > 0).cast("double").alias("label")))


def stored_rows(tables: EventTables, lookback_days: int = 21) -> DataFrame:
    """:func:`training_rows`, written once for the many passes that training makes over them."""
    spark = tables.prints.sparkSession
    path = run_folder(spark, "click-rows")
    training_rows(tables, lookback_days).write.parquet(path)
    return spark.read.parquet(path)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def fit_counted(past: DataFrame, counted: DataFrame) -> PipelineModel:
    """The model of the rows ``past``, trained on ``counted``: its distinct rows with their number ``n``.

    Features are scaled by their deviation over all rows, for which one pass is enough.
    """
    *scaling, _ = _pipeline().getStages()
    scaler = Pipeline(stages=scaling).fit(past)
    regression = LogisticRegression(featuresCol="features", labelCol="label", weightCol="n", maxIter=50,
                                    regParam=0.01, standardization=False)
    return PipelineModel([*scaler.stages, regression.fit(scaler.transform(counted))])


def counted_rows(rows: DataFrame, weeks: list[dt.date]) -> DataFrame:
    """Distinct training rows with their number ``n``, for training up to each of ``weeks``.

    ``known_from`` is the first of the weeks that a row's day precedes.  Features are mostly small
    day and row counts, so few distinct rows stand for many.
    """
    known_from = F.coalesce(*(F.when(F.col("day") < F.lit(w), F.lit(w)) for w in sorted(weeks)))
    return (rows.withColumn("known_from", known_from).where("known_from IS NOT NULL")
            .groupBy("known_from", *FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("n")))


def split_by_day(rows: DataFrame, anchor: dt.date, holdout_days: int = 8):
    """Earlier days for training, the last ``holdout_days`` up to the anchor for evaluation."""
    cut = anchor - dt.timedelta(days=holdout_days - 1)
    return (rows.where(F.col("day") < F.lit(cut)),
            rows.where(F.col("day").between(F.lit(cut), F.lit(anchor))))


def train(tables: EventTables, holdout_days: int = 8,
          lookback_days: int = 21) -> tuple[PipelineModel, DataFrame]:
    """Fit the model; returns it with a one-row report of sizes, held-out AUC and weights."""
    anchor = latest_day(tables.prints)
    rows = stored_rows(tables, lookback_days)
    fit_rows, test_rows = split_by_day(rows, anchor, holdout_days)
    model = _pipeline().fit(fit_rows)
    scored = model.transform(test_rows)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    lr = model.stages[-1]
    cut = anchor - dt.timedelta(days=holdout_days - 1)
    early = F.col("day") < F.lit(cut)
    report = rows.where(F.col("day") <= F.lit(anchor)).agg(
        F.lit(anchor).cast("date").alias("anchor"),
        F.count(F.when(early, 1)).alias("train_rows"),
        F.count(F.when(~early, 1)).alias("test_rows"),
        F.avg(F.when(early, F.col("label"))).alias("train_click_rate"),
        F.lit(float(auc)).alias("test_auc"),
        F.array(*[F.lit(float(w)) for w in lr.coefficients]).alias("weights"),
        F.lit(float(lr.intercept)).alias("intercept"),
        F.array(*[F.lit(c) for c in FEATURES]).alias("feature_names"))
    return model, report


def score_recent(model: PipelineModel, tables: EventTables, recent_days: int = 8,
                 lookback_days: int = 21) -> DataFrame:
    """Click probability of each recent key-day with prints, ranked among the user's offers that day."""
    anchor = latest_day(tables.prints)
    _, recent = split_by_day(training_rows(tables, lookback_days), anchor, recent_days)
    scored = model.transform(recent)
    p = vector_to_array("probability")[1]
    rank = F.row_number().over(Window.partitionBy("day", "user_id").orderBy(F.desc("p"),
                                                                            "value_prop"))
    return (scored.select("day", *KEY, p.alias("p"))
            .select("day", *KEY, F.col("p").alias("click_probability"),
                    rank.alias("rank_in_day")))


BANDS = 10_000


def ranking_quality(scored: DataFrame) -> DataFrame:
    """``auc`` by ``week`` for rows ``week, p, label``: the chance that a clicked row scores above
    another one, ties counting half.  Null where all rows of a week are alike.

    Rows are counted per score.  Running counts come from narrow bands of scores first and then
    from the bands, so that no task orders all scores of a week.
    """
    count = lambda label, name: F.count(F.when(F.col("label") == label, 1)).alias(name)
    scores = (scored.groupBy("week", "p").agg(count(1, "clicked"), count(0, "other"))
              .withColumn("band", F.floor(F.col("p") * BANDS)))
    below = F.sum("other").over(Window.partitionBy("week", "band").orderBy("p")) - F.col("other")
    bands = scores.withColumn("below", below).groupBy("week", "band").agg(
        F.sum("clicked").alias("clicked"), F.sum("other").alias("other"),
        F.sum(F.col("clicked") * (F.col("below") + F.col("other") / 2)).alias("won"))
    lower = F.sum("other").over(Window.partitionBy("week").orderBy("band")) - F.col("other")
    pairs = (F.sum("clicked") * F.sum("other")).cast("double")
    return (bands.withColumn("won", F.col("won") + F.col("clicked") * lower).groupBy("week")
            .agg(F.when(pairs > 0, F.sum("won") / pairs).alias("auc")))


def backtest(tables: EventTables, weeks: list[dt.date], lookback_days: int = 21) -> DataFrame:
    """How well a model trained on all earlier days predicts the clicks of each seven days from a
    date in ``weeks``.

    Columns: ``week, train_rows, test_rows, clicks, log_loss, base_log_loss, auc``.  ``log_loss`` is
    the mean of -ln(probability given to what happened), ``base_log_loss`` the same if every row
    gets the click rate of the training days.  Weeks without rows, or whose training days hold
    only one outcome, are left out.  Nothing from a week's first day on changes its model.
    Training passes over the days before a week many times, so equal rows are counted first.
    """
    rows = stored_rows(tables, lookback_days)
    spark = rows.sparkSession
    before = [F.struct(F.lit(w).alias("week"), F.lit(w + dt.timedelta(days=7)).alias("end")) for w in weeks]
    sizes = (rows.select("day", "label", F.explode(F.array(*before)).alias("w"))
             .select("day", "label", "w.*").where("day < end").groupBy("week")
             .agg(F.count(F.when(F.col("day") < F.col("week"), 1)).alias("train_rows"),
                  F.avg(F.when(F.col("day") < F.col("week"), F.col("label"))).alias("rate"),
                  F.count(F.when(F.col("day") >= F.col("week"), 1)).alias("test_rows"))
             .where("test_rows > 0 AND rate > 0 AND rate < 1"))
    sizes = spark.createDataFrame(sizes.collect(), sizes.schema)  # a row for each week
    scored = rows.limit(0).select(F.lit(None).cast("date").alias("week"), "label", F.lit(0.0).alias("p"))
    tested = sorted(r.week for r in sizes.collect())
    if tested:
        path = run_folder(spark, "click-counts")
        counted_rows(rows, tested).write.parquet(path)
        counted = spark.read.parquet(path)
    for week in tested:
        model = fit_counted(rows.where(F.col("day") < F.lit(week)), counted.where(F.col("known_from") <= F.lit(week)))
        test = rows.where(F.col("day").between(F.lit(week), F.lit(week + dt.timedelta(days=6))))
        scored = scored.union(model.transform(test).select(
            F.lit(week).alias("week"), "label", vector_to_array("probability")[1].alias("p")))
    path = run_folder(spark, "click-backtest")
    scored.write.parquet(path)
    scored = spark.read.parquet(path)
    # A probability of 0 for what happened would make the mean infinite.
    loss = lambda p: -F.log(F.greatest(F.when(F.col("label") == 1, p).otherwise(1 - p), F.lit(1e-15)))
    return (scored.join(F.broadcast(sizes), "week").groupBy("week", "train_rows", "test_rows")
            .agg(F.sum("label").cast("long").alias("clicks"), F.avg(loss(F.col("p"))).alias("log_loss"),
                 F.avg(loss(F.col("rate"))).alias("base_log_loss"))
            .join(ranking_quality(scored), "week"))

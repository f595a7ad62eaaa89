"""URL filtering: rules by host and path, and a classifier for what no rule covers.

The classifier is a logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.
"""

from __future__ import annotations

import csv
from importlib.resources import files

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.llm.exact_dedup import CAPITALS, SMALL

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_parts(urls: DataFrame) -> DataFrame:
    """``urls`` with ``host`` (after the first ``://``, A-Z in lower case) and ``path``.  Both
    are empty for null and for a url without ``://``."""
    url = F.coalesce("url", F.lit(""))
    return (urls.withColumn("host", F.translate(F.regexp_extract(url, PARTS, 1), CAPITALS, SMALL))
            .withColumn("path", F.regexp_extract(url, PARTS, 2)))


def _grams(text: Column, mark: str, n: int) -> Column:
    """Character n-grams of ``text``, marked with the part that they come from."""
    return F.when(F.length(text) >= n, F.transform(
        F.sequence(F.lit(1), F.length(text) - (n - 1)),
        lambda i: F.concat(F.lit(mark), text.substr(i, F.lit(n))))).otherwise(
            F.array().cast("array<string>"))


def with_grams(urls: DataFrame) -> DataFrame:
    """``urls(host, path)`` with the n-grams that the classifier reads."""
    host, path = F.concat(F.lit("."), F.col("host"), F.lit("/")), F.col("path")
    return urls.withColumn("grams", F.concat(
        _grams(host, "h", 3), _grams(host, "h", 4), _grams(host, "h", 5), _grams(path, "p", 4)))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The labelled URLs that come with the library: ``url, label`` (1: block)."""
    text = files("eventfeatures.llm").joinpath("url_labels.csv").read_text()
    rows = [(r["url"], float(r["blocked"])) for r in csv.DictReader(text.splitlines())]
    return spark.createDataFrame(rows, "url string, label double")


def train(labelled: DataFrame, features: int = 1 << 14, regularisation: float = 0.01) -> PipelineModel:
    """Fit the classifier to ``labelled(url, label)``."""
    steps = [HashingTF(inputCol="grams", outputCol="hashed", numFeatures=features, binary=True),
             LogisticRegression(featuresCol="hashed", labelCol="label", regParam=regularisation,
                                standardization=False, predictionCol="blocked",
                                probabilityCol="chances", rawPredictionCol="margins")]
    return Pipeline(stages=steps).fit(with_grams(with_parts(labelled)))


def judge(urls: DataFrame, rules: list[tuple[str, str]], model: PipelineModel) -> DataFrame:
    """Judge ``urls(page_id, url)``; one row per input row, without other columns.

    ``rules`` are ``(verdict, host and path)`` such as ``("block", "example.com/en/")``.  A rule
    fits its host and all subdomains where the path starts with the rule's; the longest
    wins.  Without a rule the classifier decides, also for null or malformed urls.
    Returns ``page_id, host, path, rule, verdict``.
    """
    fits = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        host, _, path = rule.partition("/")
        fit = (F.concat(F.lit("."), F.col("host")).endswith(f".{host}")
               & F.col("path").startswith(f"/{path}"))
        fits = F.when(fit, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(fits)
    scored = model.transform(with_grams(with_parts(urls.select("page_id", "url"))))
    return scored.withColumn("fit", fits).select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("blocked") == 1, "block").otherwise("allow")).alias("verdict"))

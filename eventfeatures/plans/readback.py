"""Reading written feature tables back with their declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

FEATURE_SCHEMA = StructType([
    StructField("day", DateType()),
    StructField("user_id", LongType()),
    StructField("value_prop", StringType()),
    StructField("clicked", IntegerType()),
    StructField("view_count", LongType()),
    StructField("click_count", LongType()),
    StructField("payment_count", LongType()),
    StructField("total_spent", DoubleType()),
])


def read_feature_csv(spark: SparkSession, path: str, text_ids: bool = False) -> DataFrame:
    """A feature table written as CSV with a header; the header must name the columns in order."""
    schema = StructType([StructField(f.name, StringType()) if text_ids and f.name == "user_id" else f
                         for f in FEATURE_SCHEMA])
    return (spark.read.schema(schema).option("header", "true")
            .option("enforceSchema", "false").option("mode", "FAILFAST").csv(path))


def read_feature_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A feature table written as Parquet, possibly partitioned by day."""
    return spark.read.parquet(path).select(*[f.name for f in FEATURE_SCHEMA.fields])

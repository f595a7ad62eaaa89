"""Reading the job's configured sources.

A source is described by a mapping with ``path`` (a path, glob or list of
them), ``format`` (``json``, ``csv`` or ``parquet``) and optional reader
``options``.  Without options, prints and taps are JSON Lines and payments CSV
whose first line names the columns in any order, all parsed exactly as the
scans of :mod:`eventfeatures.sources.landed` do.  With options, Spark's own
reader takes the file and every option has its effect.  ``text_ids`` keeps user
ids as text.  Missing paths raise Spark's ``PATH_NOT_FOUND`` error.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from eventfeatures.sources import landed
from eventfeatures.sources.tables import EVENT_SCHEMA, PAYMENT_SCHEMA, EventTables

ROLES = ("prints", "taps", "payments")


def _declared(role: str, text_ids: bool) -> StructType:
    schema = PAYMENT_SCHEMA if role == "payments" else EVENT_SCHEMA
    return StructType([StructField(f.name, StringType()) if text_ids and f.name == "user_id" else f
                       for f in schema.fields if f.name != "landed_at"])


def read_payments_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Payment CSV files bound by each file's own header line.

    Lines are read as text; a file's header is the line whose fields
    include all payment column names, and data lines take their values from
    the positions that header names.
    """
    paths = [path] if isinstance(path, str) else list(path)
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("line"),
                     F.lit(0).cast("long").alias("line_no"),
                     F.lit("pays").alias("source")))
    return (landed.scan_csv_payments(lines, is_header=landed.header_by_content())
            .select("pay_date", "total", "user_id", "value_prop"))


def read_source(spark: SparkSession, role: str, spec: Mapping) -> DataFrame:
    """Read one configured source in the layout of its role."""
    if role not in ROLES:
        raise ValueError(f"unknown source {role!r}; expected one of {ROLES}")
    fmt = str(spec.get("format", "json")).lower()
    path = spec["path"]
    paths = [path] if isinstance(path, str) else list(path)
    options = {k: str(v).lower() if isinstance(v, bool) else str(v)
               for k, v in dict(spec.get("options", {})).items()}
    text_ids = bool(spec.get("text_ids"))
    if fmt == "csv" and role == "payments" and not text_ids and options.items() <= {("header", "true")}:
        return read_payments_csv(spark, paths)
    if fmt == "json" and role != "payments" and not options:
        lines = spark.read.text(paths).select(F.col("value").alias("line"))
        parsed = landed.parse_json_lines(lines.where(~landed.is_blank(F.col("line"))), text_ids)
        return landed.events_of(parsed).select("day", "event_data", "user_id")
    reader = spark.read.options(**options)
    if fmt == "json":
        reader = reader.schema(_declared(role, text_ids))
    elif fmt == "csv" and "header" not in options:
        reader = reader.option("header", "true")
    rows = reader.format(fmt).load(paths)
    return rows.withColumn("user_id", F.col("user_id").cast("string")) if text_ids else rows


def read_sources(spark: SparkSession, sources: Mapping[str, Mapping]) -> EventTables:
    """Read prints, taps and payments named in a ``sources`` mapping."""
    missing = [r for r in ROLES if r not in sources]
    if missing:
        raise ValueError(f"sources lack {missing}")
    return EventTables(*(read_source(spark, r, sources[r]) for r in ROLES))

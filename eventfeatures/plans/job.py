"""The configuration-driven feature job: read, build features, write.

Configuration (a plain mapping, for example parsed from YAML)::

    sources:
      prints:   {path: <dir or glob>, format: json}
      taps:     {path: <dir or glob>, format: json}
      payments: {path: <dir or glob>, format: csv}
    transform:
      lookback_days: 21        # time_frame_on_days is accepted as well
      recent_days: 8
      label: first_tap         # or same_day
      spend: fanout            # or exact
    output:
      path: <dir>
      format: csv
      max_files: 1             # partitions is accepted as well
      partition_by: []         # e.g. [day] for columnar outputs

The older layout with the sections ``ingest``, ``transform`` and ``load`` is accepted as well
(see :func:`standard_config`).

Each run rereads all inputs and replaces the output, so a daily rerun after
more files land moves the anchor, absorbs late rows, and a run restarted
after a failure leaves exactly the output of an uninterrupted run.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.operators.features import impression_features
from eventfeatures.sinks import write_table
from eventfeatures.sources.config import ROLES, read_sources

#: Reading one column of these costs as much as reading all.
TEXT_FORMATS = ("json", "csv")


def standard_config(config: Mapping) -> Mapping:
    """``config`` in the layout above.

    A configuration with an ``ingest`` section lists its sources as ``ingest.files``: prints, taps
    and payments in this order, each with ``path``, ``format`` and reader ``options``.  Its ``load``
    section has ``output_path``, ``partitions`` (the number of files) and ``format``.  User ids may
    be of any kind there, so they are compared and written as text.
    """
    if "ingest" not in config:
        return config
    files = config["ingest"]["files"]
    if len(files) != len(ROLES):
        raise ValueError(f"ingest.files must list {', '.join(ROLES)}; got {len(files)} entries")
    load = config["load"]
    return {"sources": {role: {**spec, "text_ids": True} for role, spec in zip(ROLES, files)},
            "transform": config.get("transform", {}),
            "output": {"path": load["output_path"], "max_files": load.get("partitions"),
                       "format": load.get("format", "csv")}}


def transform_settings(config: Mapping) -> dict:
    """Feature parameters from the ``transform`` section."""
    t = dict(config.get("transform", {}))
    return {
        "lookback_days": t.get("lookback_days", t.get("time_frame_on_days", 21)),
        "recent_days": t.get("recent_days", 8),
        "label": t.get("label", "first_tap"),
        "spend": t.get("spend", "fanout"),
    }


def build_features(spark: SparkSession, config: Mapping) -> DataFrame:
    """Read the configured sources and return the feature table."""
    config = standard_config(config)
    tables = read_sources(spark, config["sources"])
    return impression_features(tables, **transform_settings(config))


def run_feature_job(spark: SparkSession, config: Mapping) -> str:
    """Run the job once, newest day first; returns the output folder.

    Fails with ``ValueError`` when prints hold no valid date, before
    anything is written.

    The latest print date decides which rows count, so prints are needed twice.  Those in text
    files are parsed once and kept on the executors' disks until the table is written.
    """
    config = standard_config(config)
    out = dict(config["output"])
    if str(config["sources"]["prints"].get("format", "json")).lower() not in TEXT_FORMATS:
        return write_features(build_features(spark, config), out)
    tables = read_sources(spark, config["sources"])
    # Flat columns take less room than the payload as a whole.
    parsed = tables.prints.select("day", "user_id", "event_data.value_prop").persist(StorageLevel.DISK_ONLY)
    prints = parsed.select("day", "user_id", F.struct("value_prop").alias("event_data"))
    try:
        features = impression_features(replace(tables, prints=prints), **transform_settings(config))
        return write_features(features, out)
    finally:
        parsed.unpersist()


def write_features(features: DataFrame, out: Mapping) -> str:
    """Write the feature table as the ``output`` section says."""
    return write_table(features, out["path"], format=out.get("format", "csv"),
                       max_files=out.get("max_files", out.get("partitions")),
                       partition_by=out.get("partition_by") or None,
                       options=out.get("options"), order_by=[F.col("day").desc()])

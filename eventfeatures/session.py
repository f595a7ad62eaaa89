"""Where jobs put intermediate and output folders they create themselves.

Jobs that must write before they can return (sinks read back, merges,
stream checkpoints) work under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh temporary folder of its own; a cluster session without it is an
error, since a machine-local folder is invisible to other executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions when unset."""
    d = spark.conf.get(CHECKPOINT_KEY, None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="eventfeatures-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "eventfeatures", f"{name}-{uuid.uuid4().hex}")

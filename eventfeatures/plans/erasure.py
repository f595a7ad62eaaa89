"""Removing all lines of users who asked for erasure from landed text files."""

from __future__ import annotations

import os
import uuid
from itertools import groupby
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeatures.sources.landed import read_text_lines


def lines_without_users(lines: DataFrame, users: DataFrame) -> DataFrame:
    """``lines(file, line_no, line)`` without those that name one of ``users(user_id)``.

    A line names a user if the digits of the id stand anywhere in it with no other digit next to
    them, so quoted ids and damaged lines are found too.  Null ids ask for nothing, and repeated
    ones count once.  The numbers in each line are looked up by a join, however many users ask.
    """
    asked = users.select(F.regexp_replace(F.col("user_id").cast("string"), "^-", "").alias("number")).dropna().distinct()
    numbers = lines.select("file", "line_no", F.explode(F.array_distinct(
        F.regexp_extract_all("line", F.lit("[0-9]+"), F.lit(0)))).alias("number"))
    named = numbers.join(asked, "number", "left_semi").select("file", "line_no").distinct()
    return lines.join(named, ["file", "line_no"], "left_anti")


def erase_users(spark: SparkSession, landed: str, users: DataFrame, into: str) -> DataFrame:
    """Copy all text files below the folder ``landed`` to the same places below ``into``, without
    the lines of ``users`` (see :func:`lines_without_users`).

    Other lines stay as they are, in order; a file with no line left is not written.  The landed
    files are only read, so a run that stops loses nothing and can simply be repeated; each copy
    appears under its name once it is whole.  The caller then lets the new folder take the place
    of the old one.  Returns one row with the numbers of ``files`` and ``lines`` written.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    qualified = lambda p: (lambda path: path.getFileSystem(conf).makeQualified(path).toString())(jvm.org.apache.hadoop.fs.Path(p))
    source, target = unquote(urlsplit(qualified(landed)).path), qualified(into)

    def write(batches):
        store, root = fs.FileSystem.from_uri("/" + target.removeprefix("file:").lstrip("/") if target.startswith("file:") else target)
        rows = ((f, x) for b in batches for f, x in zip(b.column("file").to_pylist(), b.column("line").to_pylist()))
        for file, own in groupby(rows, key=lambda r: r[0]):
            path = f"{root}/{os.path.relpath(unquote(urlsplit(file).path), source)}"
            folder, name = os.path.split(path)
            store.create_dir(folder, recursive=True)
            draft, n = f"{folder}/.{name}.{uuid.uuid4().hex}", 0
            with store.open_output_stream(draft, compression=None) as out:
                for _, line in own:
                    out.write(line.encode() + b"\n")
                    n += 1
            store.move(draft, path)
            yield pa.RecordBatch.from_pydict({"lines": pa.array([n], pa.int64())})

    lines = read_text_lines(spark, landed, recursiveFileLookup="true", lineSep="\n")
    kept = lines_without_users(lines, users).repartition("file").sortWithinPartitions("file", "line_no")
    written = kept.select("file", "line").mapInArrow(write, "lines long").agg(
        F.count("lines").alias("files"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"))
    return spark.createDataFrame([written.first()], written.schema)

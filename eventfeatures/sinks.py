"""Writing result tables.

Writes always replace what an earlier run left in the target folder
(Spark's overwrite mode deletes the folder, including the temporary
output of a run that was stopped part-way, before the new files are
committed), so rerunning a job after a failure needs no manual cleanup.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession


def cap_files(df: DataFrame, max_files: int | None,
              order_by: Sequence[Column] = ()) -> DataFrame:
    """Limit the number of output files; never raises it.

    Rows pass a shuffle first, so that only the writing runs in few tasks and not what
    computes ``df``.  With ``order_by`` each file holds a range of the order and is sorted.
    """
    if max_files is not None and (int(max_files) != max_files or max_files < 1):
        raise ValueError(f"max_files must be a positive integer, got {max_files!r}")
    files = [] if max_files is None else [int(max_files)]
    if order_by:
        return df.repartitionByRange(*files, *order_by).sortWithinPartitions(*order_by)
    return df.hint("rebalance").coalesce(*files) if files else df


def write_table(df: DataFrame, path: str, format: str = "csv", max_files: int | None = None,
                partition_by: list[str] | None = None, options: dict | None = None,
                order_by: Sequence[Column] = ()) -> str:
    """Write ``df`` to ``path`` replacing earlier content; returns ``path``.

    CSV output gets a header line unless ``options`` says otherwise.
    ``partition_by`` writes one subfolder per value of those columns; ``order_by``
    sorts the rows within and across files.
    """
    # CSV keeps leading and trailing white space of values as written.
    opts = ({"header": "true", "ignoreLeadingWhiteSpace": "false",
             "ignoreTrailingWhiteSpace": "false"} if format == "csv" else {})
    opts.update({k: str(v).lower() if isinstance(v, bool) else str(v)
                 for k, v in (options or {}).items()})
    writer = cap_files(df, max_files, order_by).write.mode("overwrite").format(format).options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, max_files: int | None = None) -> str:
    """CSV with a header line, replacing earlier output."""
    return write_table(df, path, "csv", max_files)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly or in subfolders under ``path`` (names starting with _ or . excluded)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, todo = [], [hpath]
    while todo:
        for st in fs.listStatus(todo.pop()):
            name = st.getPath().getName()
            if name.startswith("_") or name.startswith("."):
                continue
            if st.isDirectory():
                todo.append(st.getPath())
            else:
                found.append(st.getPath().toString())
    return sorted(found)

"""Folders and binary files that Spark tasks share.

Jobs here put their files under the session's checkpoint folder, which every
executor sees.  Tables go through Spark's own readers and writers; flat binary
files are opened with ``pyarrow.fs``, which takes local paths and the usual
object-store and HDFS addresses.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from eventfeatures.session import run_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """A fully qualified, not yet existing shared folder for one run of job ``name``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(run_folder(spark, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .makeQualified(path).toString()


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written as Parquet to the new folder ``path`` and read back: later steps
    start from the files, also after an executor is lost."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it, for use inside tasks."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, name: str, parts: list) -> int:
    """Write byte buffers to ``uri/name`` under a private name and then publish it whole,
    so that a repeated or lost task never leaves a partial file.  Returns its size."""
    import uuid

    store, path = open_folder(uri)
    store.create_dir(path, recursive=True)
    draft = f"{path}/.{name}.{uuid.uuid4().hex}"
    size = 0
    with store.open_output_stream(draft, compression=None) as out:
        for p in parts:
            out.write(p)
            size += len(memoryview(p).cast("B"))
    store.move(draft, f"{path}/{name}")
    return size


def read_file(uri: str, name: str):
    """The whole file as a buffer; memory-mapped where the folder is a local mount."""
    store, path = open_folder(uri)
    if isinstance(store, fs.LocalFileSystem):
        store = fs.LocalFileSystem(use_mmap=True)
    with store.open_input_file(f"{path}/{name}") as f:
        return f.read_buffer()

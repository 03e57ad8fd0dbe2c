"""Streaming reads of tables that grow by new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_directory(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, schema: str, max_files: int | None = None) -> DataFrame:
    """Append-only stream of a parquet table: a folder of files read in file
    order, or a single file (read through its folder with a name filter)."""
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if is_directory(spark, path):
        return r.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return r.option("pathGlobFilter", name).parquet(parent)


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The data files of a table path in name order (a file is its own list)."""
    p, fs = _fs_path(spark, path)
    status = fs.getFileStatus(p)
    if not status.isDirectory():
        return [status.getPath().toString()]
    out = []
    for s in fs.listStatus(p):
        name = s.getPath().getName()
        if s.isFile() and not name.startswith(("_", ".")):
            out.append(s.getPath().toString())
    return sorted(out)

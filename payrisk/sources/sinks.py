"""Writers that replace earlier output and read it back.

Spark's file commit protocol publishes a table's files when the job commits
and writes ``_SUCCESS`` last, so a rerun after a stop replaces whatever the
stopped run left with one complete copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, fmt: str = "parquet", header: bool = True) -> None:
    """Write ``df`` to ``path``, replacing earlier output."""
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w = w.option("header", header).option("escape", '"')
    w.format(fmt).save(path)


def read_back(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Read a table written by ``write_table``."""
    r = spark.read
    if fmt == "csv":
        r = r.option("header", True).option("escape", '"')
        if schema:
            r = r.schema(schema)
    return r.format(fmt).load(path)


def write_and_read(df: DataFrame, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """Write, then return the written table; the result's lineage starts at the files."""
    write_table(df, path, fmt)
    return read_back(df.sparkSession, path, fmt, schema)

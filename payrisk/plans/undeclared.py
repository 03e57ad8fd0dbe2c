"""Load raw CSV deliveries of unknown columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payrisk.session import job_folder, written
from payrisk.sources import sinks
from payrisk.sources.undeclared import column_types, read_text_csv, typed


def load_undeclared_csv(spark: SparkSession, path: str, output_path: str | None = None) -> DataFrame:
    """Load header CSV with the types that its values have, and describe its columns.

    Writes the typed table, one row per record, to ``output_path`` (by default
    below the shared folder). Returns column_name, position (from 1), data_type
    and non_null of every column. The text is parsed once and kept until the
    session ends, for finding the types and for casting to them.
    """
    raw = written(read_text_csv(spark, path))
    types = column_types(raw)
    sinks.write_table(typed(raw, types), output_path or job_folder(spark, "load_undeclared_csv", path) + "/table")
    rows = [(name, i, kind, n) for i, (name, kind, n) in enumerate(types, 1)]
    return spark.createDataFrame(rows, "column_name string, position int, data_type string, non_null bigint")

"""Data-quality profiles: per-column counts of a table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _present(field) -> F.Column:
    c = F.col(f"`{field.name}`")
    kind = field.dataType.simpleString()
    if kind in ("double", "float"):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, position (1-based),
    data_type, rows and non_null (neither null nor NaN)."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(_present(f)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return agg.select(F.col("_rows"), F.explode(entries).alias("_e")).select(
        F.lit(table_name).alias("table_name"),
        "_e.column_name",
        F.col("_e.position").cast("int").alias("position"),
        "_e.data_type",
        F.col("_rows").cast("bigint").alias("rows"),
        F.col("_e.non_null").cast("bigint").alias("non_null"),
    )


def missing_values(df: DataFrame, table_name: str) -> DataFrame:
    """Columns with at least one null or NaN: table_name, column_name, missing."""
    prof = table_profile(df, table_name)
    return prof.select("table_name", "column_name", (F.col("rows") - F.col("non_null")).alias("missing")).where(
        F.col("missing") > 0
    )


def column_drift(baseline: DataFrame, current: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column, how ``current`` differs from ``baseline``.

    One row per column: rows of each side, the mean over finite values of
    each side, their difference (current minus baseline) and each side's
    percent of rows whose value is non-zero. Each side is one aggregation
    (partial on every task) whose single row is turned into one row per
    column; the two small results are joined on the column name.
    """

    def side(df: DataFrame, tag: str) -> DataFrame:
        aggs = [F.count("*").alias("_rows")]
        for i, c in enumerate(columns):
            x = F.col(f"`{c}`").cast("double")
            aggs.append(F.avg(F.when(F.abs(x) < F.lit(float("inf")), x)).alias(f"_m{i}"))
            aggs.append(F.count_if(x != 0).alias(f"_nz{i}"))
        one = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("mean"), F.col(f"_nz{i}").alias("nz"))
            for i, c in enumerate(columns)
        ])
        return one.select("_rows", F.explode(entries).alias("_e")).select(
            "_e.column_name",
            F.col("_rows").cast("bigint").alias(f"{tag}_rows"),
            F.col("_e.mean").alias(f"{tag}_mean"),
            F.try_divide(F.col("_e.nz").cast("double") * 100.0, F.col("_rows").cast("double")).alias(f"{tag}_nonzero_pct"),
        )

    ref, cur = side(baseline, "baseline"), side(current, "current")
    return ref.join(cur, "column_name").select(
        "column_name", "baseline_rows", "current_rows", "baseline_mean", "current_mean",
        (F.col("current_mean") - F.col("baseline_mean")).alias("mean_shift"),
        "baseline_nonzero_pct", "current_nonzero_pct",
    )

"""Readers for the raw tables.

Tables are read by column name with declared types, so the stored column
order does not matter and a missing column fails early with its name. Parquet
is the default format; header CSV is read as text and cast, with the CSV
reader's missing-value tokens applied after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import CSV_NULL_TOKENS, nan_to_null, null_tokens
from payrisk.functions.time import parse_instant, parse_instant_strict
from payrisk.sources import schemas


def _format_of(path: str | list[str], fmt: str | None) -> str:
    if fmt:
        return fmt
    first = path if isinstance(path, str) else path[0]
    return "csv" if first.rstrip("/").lower().endswith(".csv") else "parquet"


def read_declared(
    spark: SparkSession,
    path: str | list[str],
    columns: list[tuple[str, str]],
    fmt: str | None = None,
    optional: tuple[str, ...] = (),
) -> DataFrame:
    """Read ``path`` keeping ``columns`` (name, type) in that order, cast by name.

    Columns named in ``optional`` may be absent and are then left out.
    """
    fmt = _format_of(path, fmt)
    if fmt == "csv":
        raw = (
            spark.read.option("header", True).option("escape", '"')
            .csv(path)
        )
    else:
        raw = spark.read.format(fmt).load(path)
    present = set(raw.columns)
    missing = [n for n, _ in columns if n not in present and n not in optional]
    if missing:
        raise ValueError(f"{path}: missing column(s) {', '.join(missing)}")
    cols = []
    for name, typ in columns:
        if name not in present:
            continue
        c = F.col(f"`{name}`")
        if fmt == "csv":
            c = null_tokens(c, CSV_NULL_TOKENS)
        cols.append(c.cast(typ).alias(name))
    return raw.select(*cols)


def read_users(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Raw users as stored (registration time as text); ``is_fraud`` is optional."""
    return read_declared(spark, path, schemas.USERS, fmt, optional=("is_fraud",))


def read_transactions(spark: SparkSession, path: str | list[str], fmt: str | None = None) -> DataFrame:
    """Raw transactions as stored (attempt time as text)."""
    return read_declared(spark, path, schemas.TRANSACTIONS, fmt)


def read_payments(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The flat labelled payment table as stored."""
    return read_declared(spark, path, schemas.PAYMENTS, fmt, optional=("is_fraud",))


def with_instant(df: DataFrame, column: str, strict: bool = True) -> DataFrame:
    """Replace a time text column by its UTC instant, in place.

    Strict parsing fails the job on a non-null unreadable value, naming the
    column; lenient parsing turns it into null.
    """
    parsed = parse_instant_strict(column, column) if strict else parse_instant(column)
    return df.withColumn(column, parsed)


def load_users(spark: SparkSession, path: str, fmt: str | None = None, strict: bool = True) -> DataFrame:
    """Users with ``timestamp_reg`` as a UTC instant."""
    return with_instant(read_users(spark, path, fmt), "timestamp_reg", strict)


def load_transactions(
    spark: SparkSession, path: str | list[str], fmt: str | None = None, strict: bool = True
) -> DataFrame:
    """Transactions with ``timestamp_tr`` as a UTC instant, from a table or some of its files."""
    return with_instant(read_transactions(spark, path, fmt), "timestamp_tr", strict)


def apply_null_tokens(df: DataFrame, tokens: tuple[str, ...] = CSV_NULL_TOKENS, skip: tuple[str, ...] = ()) -> DataFrame:
    """Null out ``tokens`` in every text column and NaN in every double column.

    Columns named in ``skip`` are left as they are.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.simpleString()
        if field.name in skip:
            pass
        elif kind == "string":
            c = null_tokens(c, tokens)
        elif kind in ("double", "float"):
            c = nan_to_null(c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named parquet table inside a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"

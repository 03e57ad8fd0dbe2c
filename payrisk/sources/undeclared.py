"""Load header CSV whose columns nobody declared.

Each column gets the narrowest type that all its values have. Whether a type
fits is an "and" over all records, so the types depend neither on the order of
the records nor on how they are divided among files, and no sample can miss a
late exception.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import CSV_NULL_TOKENS, null_tokens

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every field as the text it holds; missing-value tokens are null.

    Quoted fields may hold commas, doubled quotes, backslashes and line
    breaks. Because of the last, one task reads a whole file: deliver large
    tables as many files.
    """
    raw = spark.read.csv(path, header=True, multiLine=True, quote='"', escape='"', inferSchema=False)
    return raw.select(*[null_tokens(F.col(_quoted(c)), CSV_NULL_TOKENS).alias(c) for c in raw.columns])


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _fits(value: Column) -> dict[str, Column]:
    """The types that a value may have besides text, first choice first."""
    return {
        "bigint": value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull(),
        "double": value.rlike(NUMBER),
        "boolean": F.lower(value).isin("true", "false"),
    }


def column_types(raw: DataFrame) -> list[tuple[str, str, int]]:
    """(name, type, values present) of each text column, from one pass over all records.

    The type is the first of bigint, double and boolean that all values fit,
    else string. A column without values is double, as CSV readers have it.
    """
    measures = []
    for i, name in enumerate(raw.columns):
        value = F.col(_quoted(name))
        measures.append(F.count(value).alias(f"n{i}"))
        measures += [F.bool_and(F.when(value.isNotNull(), fit)).alias(f"{kind}{i}") for kind, fit in _fits(value).items()]
    if not measures:
        return []
    found = raw.agg(*measures).first()
    types = []
    for i, name in enumerate(raw.columns):
        fitting = [kind for kind in ("bigint", "double", "boolean") if found[f"{kind}{i}"]]
        types.append((name, "double" if not found[f"n{i}"] else (fitting or ["string"])[0], found[f"n{i}"]))
    return types


def typed(raw: DataFrame, types: list[tuple[str, str, int]]) -> DataFrame:
    """Text columns cast to their types."""
    return raw.select(*[F.col(_quoted(name)).cast(kind).alias(name) for name, kind, _ in types])

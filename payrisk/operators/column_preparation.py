"""Prepare tables whose columns are not known in advance, each column by its type.

What is learned stays in two tables: one row per column, and one row per
category of the text-like ones. Categories are numbered and looked up on the
cluster, by joins, however many there are; rows become sparse vectors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from payrisk.operators.distributions import exact_quantiles
from payrisk.operators.ranking import running_totals
from payrisk.session import written


@dataclass
class Preparation:
    """What was learned.

    ``columns``: column_name, kind, fill_number, mean, deviation, fill_text and
    categories (their number) of every feature. ``categories``: column_name,
    category, rows and position.
    """

    columns: DataFrame
    categories: DataFrame


def _name(column: str) -> Column:
    return F.col("`" + column.replace("`", "``") + "`")


def number(column: str) -> Column:
    """The column as a double; NaN is a missing value, infinities are not."""
    value = _name(column).cast("double")
    return F.when(~F.isnan(value), value)


def _each(df: DataFrame, columns: list[str], value) -> DataFrame:
    """(column_name, value) of every value present."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in columns])
    return df.select(F.inline(pairs)).where("value IS NOT NULL")


def number_statistics(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None, float | None]]:
    """(median, mean, population deviation) of each numeric column.

    The median is over the values present, the other two over all rows after
    it has filled the gaps. A column without values has none of them.
    """
    if not columns:
        return {}
    found = exact_quantiles(_each(df, columns, number), "value", {"median": 0.5}, ["column_name"])
    medians = {r["column_name"]: r["median"] for r in found.collect()}
    present = [c for c in columns if c in medians]
    measures = []
    for i, c in enumerate(present):
        filled = F.coalesce(number(c), F.lit(medians[c]))
        measures += [F.avg(filled).alias(f"m{i}"), F.stddev_pop(filled).alias(f"d{i}")]
    found = df.agg(*measures).first() if present else {}
    return {c: (None, None, None) for c in columns} | {c: (medians[c], found[f"m{i}"], found[f"d{i}"]) for i, c in enumerate(present)}


def scaled(column: str, median: float | None, mean: float | None, deviation: float | None) -> Column:
    """The filled column less its mean, in deviations; a constant column is only centred."""
    if median is None:
        return F.lit(None).cast("double")
    return (F.coalesce(number(column), F.lit(median)) - F.lit(mean)) / F.lit(deviation or 1.0)


def fit_preparation(df: DataFrame, exclude: list[str]) -> Preparation:
    """Learn from every column that is not excluded.

    Number columns are numeric, all others categorical: their values count as
    text, booleans as false and true. A gap is filled by the median or by the
    most frequent value, the smallest by code point among equals. Categories
    are numbered from 0 within their column, in an order that depends on them
    alone.
    """
    features = [f for f in df.schema.fields if f.name not in exclude]
    numeric = [f.name for f in features if isinstance(f.dataType, NumericType)]
    texts = [f.name for f in features if f.name not in numeric]
    spark = df.sparkSession
    statistics = number_statistics(df, numeric)
    none = (None, None, None)
    order = spark.createDataFrame(
        [(i, f.name, "categorical" if f.name in texts else "numeric", *statistics.get(f.name, none)) for i, f in enumerate(features)],
        "place int, column_name string, kind string, fill_number double, mean double, deviation double",
    )
    values = _each(df, texts, lambda c: _name(c).cast("string")) if texts else spark.createDataFrame([], "column_name string, value string")
    counts = written(values.groupBy("column_name", F.col("value").alias("category")).agg(F.count(F.lit(1)).alias("rows")))
    spread = counts.withColumn("spread", F.xxhash64("category"))
    categories = running_totals(spread, "spread", None, ["column_name"], "position", tiebreak=("category",)).select(
        "column_name", "category", "rows", (F.col("position") - 1).alias("position")
    )
    of_column = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("rows")).alias("less"), "category"))["category"].alias("fill_text"), F.count(F.lit(1)).alias("categories")
    )
    columns = order.join(of_column, "column_name", "left").withColumn(
        "categories", F.when(F.col("kind") == "categorical", F.coalesce("categories", F.lit(0)))
    )
    return Preparation(columns.orderBy("place").drop("place"), categories)


def prepare(df: DataFrame, preparation: Preparation, keep: list[str]) -> DataFrame:
    """``keep`` and each row as a sparse vector: size, indices and values.

    Scaled numbers come first, then one place per category. A category that
    was not there in fitting has no place. Each categorical column is looked up
    by a join, which Spark broadcasts where its categories are few.
    """
    columns = preparation.columns.collect()  # one row per column
    numeric = [c for c in columns if c["kind"] == "numeric"]
    parts = []
    for i, c in enumerate(numeric):
        value = scaled(c["column_name"], c["fill_number"], c["mean"], c["deviation"])
        parts.append(F.struct(F.lit(i).cast("bigint").alias("index"), value.alias("value")))
    size = len(numeric)
    found = df
    for i, c in enumerate(c for c in columns if c["kind"] == "categorical"):
        places = preparation.categories.where(F.col("column_name") == c["column_name"]).select(
            F.col("category").alias(f"_category{i}"), (F.col("position") + size).alias(f"_place{i}")
        )
        value = F.coalesce(_name(c["column_name"]).cast("string"), F.lit(c["fill_text"]))
        found = found.join(places, value == F.col(f"_category{i}"), "left")
        parts.append(F.struct(F.col(f"_place{i}").alias("index"), F.lit(1.0).alias("value")))
        size += c["categories"]
    present = F.filter(F.array(*parts), lambda p: p["index"].isNotNull() & (p["value"] != 0)) if parts else F.array()
    return found.select(*map(_name, keep), F.lit(size).cast("bigint").alias("size"), present.alias("_present")).select(
        *map(_name, keep), "size", F.col("_present.index").alias("indices"), F.col("_present.value").alias("values")
    )

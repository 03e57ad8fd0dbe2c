"""Design matrices from fitted statistics.

Numeric columns: nulls (and +/-Infinity) become the fitted median, then
(x - mean) / population deviation of the filled column (a constant column is
divided by 1). Categorical columns (text or boolean): nulls become the
fitted mode (most frequent, ties to the smallest value), then one indicator
per fitted category in ascending order; an unseen category is all zeros.

Fitting runs as Spark aggregations: medians by distributed running totals
over (column, value) counts, the mode by two aggregations, the vocabularies
as distinct values. Only the fitted statistics reach the driver: a few
numbers per numeric column and each categorical column's categories. Applying
them is pure column expressions.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.distributions import exact_quantiles


def _num(c: str) -> Column:
    x = F.col(f"`{c}`").cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def _cat(c: str) -> Column:
    return F.col(f"`{c}`").cast("string")


def _long(df: DataFrame, cols: list[str], value) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(c).alias("column_name"), value(c).alias("value")) for c in cols])
    return df.select(F.explode(arr).alias("_e")).select("_e.column_name", "_e.value")


def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of the non-null, finite values of each column."""
    if not cols:
        return {}
    values = _long(df, cols, _num).where(F.col("value").isNotNull())
    q = exact_quantiles(values, "value", {"median": 0.5}, ["column_name"])
    got = {r["column_name"]: r["median"] for r in q.collect()}
    return {c: got.get(c) for c in cols}


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column as text, ties to the smallest."""
    if not cols:
        return {}
    counts = _long(df, cols, _cat).where(F.col("value").isNotNull()).groupBy("column_name", "value").count()
    top = counts.groupBy("column_name").agg(F.max("count").alias("_m"))
    best = counts.join(top, "column_name").where(F.col("count") == F.col("_m")).groupBy("column_name").agg(
        F.min("value").alias("mode")
    )
    got = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: got.get(c) for c in cols}


def numeric_fill(c: str, median: float | None) -> Column:
    x = _num(c)
    return x if median is None else F.coalesce(x, F.lit(float(median)))


def categorical_fill(c: str, mode: str | None) -> Column:
    x = _cat(c)
    return x if mode is None else F.coalesce(x, F.lit(mode))


@dataclass
class Preprocessor:
    """Fitted statistics of a design matrix."""

    numeric: list[str]
    categorical: list[str]
    medians: dict[str, float | None] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    scales: dict[str, float] = field(default_factory=dict)
    modes: dict[str, str | None] = field(default_factory=dict)
    categories: dict[str, list[str]] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return len(self.numeric) + sum(len(self.categories[c]) for c in self.categorical)

    def scaled(self, c: str) -> Column:
        filled = numeric_fill(c, self.medians[c])
        return (filled - F.lit(self.means[c])) / F.lit(self.scales[c])

    def filled_category(self, c: str) -> Column:
        return categorical_fill(c, self.modes[c])

    def indicators(self, c: str) -> list[Column]:
        v = self.filled_category(c)
        return [F.when(v == F.lit(k), 1.0).otherwise(0.0) for k in self.categories[c]]

    def position(self, c: str) -> Column:
        """0-based index of the filled category, null if unseen."""
        v = self.filled_category(c)
        idx = F.array_position(F.array(*[F.lit(k) for k in self.categories[c]]), v) if self.categories[c] else F.lit(0)
        return F.when(idx > 0, (idx - 1).cast("int"))

    def features(self) -> Column:
        """array<double>: scaled numerics, then one-hot blocks."""
        parts = [self.scaled(c) for c in self.numeric]
        for c in self.categorical:
            parts.extend(self.indicators(c))
        return F.array(*[p.cast("double") for p in parts])

    def transform(self, df: DataFrame, keep: list[str], out: str = "features") -> DataFrame:
        return df.select(*keep, self.features().alias(out))

    def to_json(self) -> str:
        return json.dumps(self.__dict__)

    @staticmethod
    def from_json(text: str) -> "Preprocessor":
        return Preprocessor(**json.loads(text))


def fit_preprocessor(df: DataFrame, numeric: list[str], categorical: list[str]) -> Preprocessor:
    """Fit medians, means, population deviations, modes and vocabularies on ``df``."""
    medians = fit_medians(df, numeric)
    modes = fit_modes(df, categorical)
    prep = Preprocessor(numeric, categorical, medians=medians, modes=modes)
    if numeric:
        aggs = []
        for i, c in enumerate(numeric):
            f = numeric_fill(c, medians[c])
            aggs += [F.avg(f).alias(f"m{i}"), F.stddev_pop(f).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        for i, c in enumerate(numeric):
            m, s = row[f"m{i}"], row[f"s{i}"]
            prep.means[c] = float(m) if m is not None else 0.0
            prep.scales[c] = float(s) if s is not None and s > 0 else 1.0
    if categorical:
        vocab = _long(df.select(*[prep.filled_category(c).alias(c) for c in categorical]), categorical, _cat)
        vocab = vocab.where(F.col("value").isNotNull()).distinct()
        cats: dict[str, list[str]] = {c: [] for c in categorical}
        for r in vocab.collect():
            cats[r["column_name"]].append(r["value"])
        prep.categories = {c: sorted(v) for c, v in cats.items()}
    return prep


def balanced_weights(df: DataFrame, label: str = "is_fraud", out: str = "weight") -> DataFrame:
    """Append n / (k x n_c) for the rows with a label (k present classes)."""
    labelled = df.where(F.col(label).isNotNull())
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    n, k = sum(sizes.values()), len(sizes)
    w = F.lit(None).cast("double")
    for c, nc in sizes.items():
        w = F.when(F.col(label) == c, F.lit(n / (k * nc))).otherwise(w)
    return labelled.withColumn(out, w)

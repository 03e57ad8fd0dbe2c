"""Repeatable stratified holdout split.

The holdout holds ceil(fraction x n) rows; class c gets floor(h n_c / n) and
the remaining places go one each to the classes with the largest fractional
parts (ties to the smaller label). Within a class, rows are ordered by a
seeded 64-bit hash of the key (then the key), and the first quota rows are
held out. The order is a pure function of key and seed, so the split does not
depend on row order, partitioning or retries, and the per-class ranks come
from distributed running totals, never a whole class in one task.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ranking import running_totals


def holdout_quotas(class_sizes: dict[int, int], fraction: float = 0.2) -> dict[int, int]:
    """Holdout places per class by largest remainder."""
    n = sum(class_sizes.values())
    if n == 0:
        return {c: 0 for c in class_sizes}
    h = math.ceil(Fraction(str(fraction)) * n)
    base = {c: (h * k) // n for c, k in class_sizes.items()}
    rema = {c: (h * k) % n for c, k in class_sizes.items()}
    left = h - sum(base.values())
    for c in sorted(class_sizes, key=lambda c: (-rema[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(
    df: DataFrame,
    label: str = "is_fraud",
    key: str = "id_user",
    fraction: float = 0.2,
    seed: int = 42,
    out: str = "split",
) -> DataFrame:
    """Append ``out`` ('train' or 'holdout') to the rows with a non-null label."""
    labelled = df.where(F.col(label).isNotNull())
    # Class sizes: one row per label value, a handful of fitted counts.
    sizes = {r[0]: r[1] for r in labelled.groupBy(label).count().collect()}
    quotas = holdout_quotas(sizes, fraction)
    hashed = labelled.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    ranked = running_totals(hashed, "_h", None, [label], "_rank", tiebreak=(key,))
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.withColumn(out, F.when(F.col("_rank") <= quota, "holdout").otherwise("train")).drop("_h", "_rank")

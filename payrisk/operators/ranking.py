"""Running totals over a global order without putting a whole group in one task.

A window partitioned only by a group key sends every row of the group to a
single task; with a binary label that is half the data per task. Instead the
order key is cut into ranges at approximate quantiles (a few hundred split
points reach the driver), each range gets a local running total from a window
over (group, range), and per-range totals, a table of groups x ranges rows,
give every range its offset. Ranges come from a pure function of the value, so
recomputing a lost partition puts every row back in the same range.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_ranges(df: DataFrame, key: str, buckets: int, error: float | None = None) -> list[float]:
    """Ends of about ``buckets`` ranges of the numeric ``key`` that hold about equally many rows.

    There are always two ranges at least, as ``Bucketizer`` asks for: without
    a finite cut point (one bucket, no rows, infinite values only) they meet at 0.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = df.approxQuantile(key, probs, error or 1.0 / (4 * buckets)) if probs else []
    return [-math.inf, *(sorted({c for c in cuts if math.isfinite(c)}) or [0.0]), math.inf]


def running_totals(
    df: DataFrame,
    order_col: str,
    weight: Column | None = None,
    group_cols: tuple[str, ...] | list[str] = (),
    out_col: str = "cum",
    tiebreak: tuple[str, ...] | list[str] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Append ``out_col``: the inclusive running sum of ``weight`` (default 1)
    within each group, ordered by the numeric ``order_col`` then ``tiebreak``.

    ``order_col`` must not be NaN; +/-Infinity sort last / first.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    n_buckets = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    w = weight if weight is not None else F.lit(1)
    keyed = df.withColumn("_rk", F.col(order_col).cast("double")).withColumn("_rw", w.cast("bigint") if weight is None else w)
    splits = value_ranges(keyed, "_rk", n_buckets)
    bucketed = Bucketizer(splits=splits, inputCol="_rk", outputCol="_rb", handleInvalid="keep").transform(keyed)

    local_w = (
        Window.partitionBy(*group_cols, "_rb")
        .orderBy(F.col(order_col), *[F.col(c) for c in tiebreak])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = bucketed.withColumn("_rl", F.sum("_rw").over(local_w))
    totals = bucketed.groupBy(*group_cols, "_rb").agg(F.sum("_rw").alias("_rt"))
    off_w = Window.partitionBy(*group_cols).orderBy("_rb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_rb", F.coalesce(F.sum("_rt").over(off_w), F.lit(0)).alias("_ro"))
    # ``local`` is already partitioned by (group, range); the offsets table is
    # small and is either shuffled to it or broadcast by adaptive execution.
    joined = local.join(offsets, [*group_cols, "_rb"])
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], (F.col("_rl") + F.col("_ro")).alias(out_col))


def dense_rank_by_count(
    df: DataFrame, count_col: str, value_col: str, out_col: str = "rank"
) -> DataFrame:
    """Rank 1 for the largest count, consecutive, ties by ``value_col`` ascending.

    ``df`` has one row per value.
    """
    neg = df.withColumn("_neg", -F.col(count_col))
    ranked = running_totals(neg, "_neg", None, (), out_col, tiebreak=(value_col,))
    return ranked.drop("_neg").withColumn(out_col, F.col(out_col).cast("int"))

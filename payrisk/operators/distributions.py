"""Distribution summaries per group: exact and approximate quantiles, box
summaries and Gaussian kernel densities.

Equal values are grouped first, so a heavily repeated value is one row with a
count. Exact quantiles use distributed running totals (``ranking``) to find the
values at the needed ranks, never a sort inside one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.operators.ranking import running_totals
from payrisk.session import written

#: Bandwidths beyond which a value adds nothing to a density.
REACH = 9.0

BOX_COLUMNS = ["q1", "median", "q3", "low_whisker", "high_whisker", "outliers"]


def _groups(group_cols):
    return list(group_cols) if group_cols else []


def value_counts(df: DataFrame, value_col: str, group_cols=(), weight: Column | None = None) -> DataFrame:
    """(group..., value, _c): how many rows hold each value."""
    w = F.count("*") if weight is None else F.sum(weight)
    return df.groupBy(*_groups(group_cols), value_col).agg(w.alias("_c"))


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: dict[str, float],
    group_cols=(),
    counts: DataFrame | None = None,
) -> DataFrame:
    """One row per group: ``_n`` (rows) and one column per entry of ``probs``,
    each the linearly interpolated quantile (position p x (n - 1) in sorted order).

    Distributed running totals over (value, count) find the values at the
    needed ranks.

    ``counts``, when given, is a value-count table the caller has already
    written (it is read more than once). ``df`` must hold no null or NaN in
    ``value_col``. Groups are meant to be
    few (a class or category label): the table of wanted ranks, groups x
    quantiles x 2 rows, is broadcast.
    """
    groups = _groups(group_cols)
    gkeys = groups or ["_g"]
    if counts is None:
        # Written once: the cut points, the ranks and the sizes would otherwise
        # each recompute the input.
        counts = written(value_counts(df, value_col, groups))
    if not groups:
        counts = counts.withColumn("_g", F.lit(0))
    ranked = running_totals(counts, value_col, F.col("_c"), gkeys, "_cum")
    sizes = counts.groupBy(*gkeys).agg(F.sum("_c").alias("_n"))
    names = list(probs)
    targets = sizes.select(
        *gkeys, "_n",
        F.explode(F.array(*[F.struct(F.lit(n).alias("_name"), F.lit(float(p)).alias("_p")) for n, p in probs.items()])).alias("_t"),
    ).select(*gkeys, "_n", "_t._name", "_t._p")
    targets = targets.withColumn("_pos", F.col("_p") * (F.col("_n") - 1))
    ends = targets.select(
        *gkeys, "_n", "_name", "_pos",
        F.explode(F.array(
            F.struct(F.lit("lo").alias("_end"), F.floor("_pos").cast("bigint").alias("_k")),
            F.struct(F.lit("hi").alias("_end"), F.ceil("_pos").cast("bigint").alias("_k")),
        )).alias("_e"),
    ).select(*gkeys, "_n", "_name", "_pos", "_e._end", "_e._k")
    # The row at 0-based rank k is the value whose cumulative range holds k.
    cond = [ranked[g] == ends[g] for g in gkeys] + [
        (ranked["_cum"] - ranked["_c"]) <= ends["_k"],
        ends["_k"] < ranked["_cum"],
    ]
    found = F.broadcast(ends).join(ranked.select(*gkeys, value_col, "_c", "_cum"), cond).select(
        *[ends[g] for g in gkeys], "_n", "_name", "_pos", "_end", F.col(value_col).cast("double").alias("_v")
    )
    per_name = found.groupBy(*gkeys, "_n", "_name", "_pos").agg(
        F.max(F.when(F.col("_end") == "lo", F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_end") == "hi", F.col("_v"))).alias("_hi"),
    )
    frac = F.col("_pos") - F.floor("_pos")
    per_name = per_name.withColumn(
        "_q", F.when(F.col("_hi") == F.col("_lo"), F.col("_lo")).otherwise(F.col("_lo") + frac * (F.col("_hi") - F.col("_lo")))
    )
    out = per_name.groupBy(*gkeys, "_n").agg(*[F.max(F.when(F.col("_name") == n, F.col("_q"))).alias(n) for n in names])
    return out.drop("_g") if not groups else out


def box_summary(
    df: DataFrame,
    value_col: str,
    group_cols=(),
    whisker: float = 1.5,
    with_mean: bool = False,
    weight: Column | None = None,
) -> DataFrame:
    """Per group: ``n``, q1, median, q3 (interpolated), whiskers at the furthest
    values within ``whisker`` x IQR of the quartiles, and the count outside;
    with ``with_mean``, also the mean, from the same value counts. ``weight``
    (a row count per row, default 1) lets ``df`` be a table of counted rows."""
    groups = _groups(group_cols)
    gkeys = groups or ["_g"]
    # Written once and shared by the quantiles and the whisker pass, instead
    # of recomputing the input for each.
    counts = written(value_counts(df, value_col, groups, weight))
    if not groups:
        counts = counts.withColumn("_g", F.lit(0))
    q = exact_quantiles(None, value_col, {"q1": 0.25, "median": 0.5, "q3": 0.75}, gkeys, counts=counts)
    iqr = F.col("q3") - F.col("q1")
    fences = q.select(*gkeys, "_n", "q1", "median", "q3",
                      (F.col("q1") - whisker * iqr).alias("_lof"), (F.col("q3") + whisker * iqr).alias("_hif"))
    v = F.col(value_col).cast("double")
    inside = (v >= F.col("_lof")) & (v <= F.col("_hif"))
    stats = counts.join(F.broadcast(fences.select(*gkeys, "_lof", "_hif")), gkeys).groupBy(*gkeys).agg(
        F.min(F.when(inside, v)).alias("low_whisker"),
        F.max(F.when(inside, v)).alias("high_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("bigint").alias("outliers"),
        (F.sum(v * F.col("_c")) / F.sum("_c")).alias("mean"),
    )
    out = fences.join(stats, gkeys).select(
        *gkeys, F.col("_n").cast("bigint").alias("n"), "q1", "median", "q3", "low_whisker", "high_whisker", "outliers",
        *(["mean"] if with_mean else []),
    )
    return out.drop("_g") if not groups else out


def approx_quantiles(
    df: DataFrame, value_col: str, probs: dict[str, float], group_cols=(), accuracy: int = 10_000
) -> DataFrame:
    """Per group: ``n`` and each quantile as a value held by the group, within
    a rank error of about n / accuracy (Greenwald-Khanna summaries merged
    across tasks)."""
    pa = F.percentile_approx(value_col, list(probs.values()), accuracy)
    agg = df.groupBy(*_groups(group_cols)).agg(F.count("*").alias("n"), pa.alias("_qs"))
    return agg.select(*_groups(group_cols), "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(probs)])


def kernel_density(
    df: DataFrame,
    value_col: str,
    group_cols=(),
    grid_points: int = 200,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density per group on an even grid.

    Bandwidth h = sample standard deviation x n^(-1/5). The grid runs from
    min - cut x h to max + cut x h. Groups with fewer than two values or a
    constant value have no rows. Output: group..., point, x, density.

    Equal values are counted once, and the input is read once. Each distinct
    value adds its kernel only to the grid points within ``REACH`` bandwidths;
    beyond, a kernel is less than 1e-17 of its peak. The sums combine partially
    on each task, so nothing is gathered in one place.
    """
    groups = _groups(group_cols)
    gkeys = groups or ["_g"]
    src = df if groups else df.withColumn("_g", F.lit(0))
    v = F.col(value_col).cast("double")
    counts = written(src.where(v.isNotNull()).groupBy(*gkeys, v.alias("_v")).agg(F.count("*").alias("_c")))
    means = counts.groupBy(*gkeys).agg(
        F.sum("_c").alias("_n"), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"), F.min("_v").alias("_min"), F.max("_v").alias("_max")
    ).where((F.col("_n") >= 2) & (F.col("_max") > F.col("_min")))
    # One row per group, and groups are few, here and below.
    squares = counts.join(F.broadcast(means), gkeys).groupBy(*means.columns).agg(
        F.sum(F.col("_c") * F.pow(F.col("_v") - F.col("_mean"), 2)).alias("_squares")
    )
    h = F.sqrt(F.col("_squares") / (F.col("_n") - 1)) * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = squares.select(*gkeys, "_n", "_min", "_max", h.alias("_h")).select(*gkeys, "_n", "_h", (F.col("_min") - cut * F.col("_h")).alias("_lo"), "_max")
    stats = stats.withColumn("_step", (F.col("_max") + cut * F.col("_h") - F.col("_lo")) / F.lit(float(grid_points - 1))).drop("_max")

    place = lambda value: (value - F.col("_lo")) / F.col("_step")
    first = F.greatest(F.ceil(place(F.col("_v") - REACH * F.col("_h"))).cast("int"), F.lit(0))
    last = F.least(F.floor(place(F.col("_v") + REACH * F.col("_h"))).cast("int"), F.lit(grid_points - 1))
    reached = counts.join(F.broadcast(stats), gkeys).select("*", F.explode(F.sequence(first, last)).alias("point"))
    x = F.col("_lo") + F.col("point") * F.col("_step")
    z = (x - F.col("_v")) / F.col("_h")
    sums = reached.groupBy(*gkeys, "point").agg(F.sum(F.col("_c") * F.exp(-0.5 * z * z)).alias("_sum"))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(grid_points - 1))).alias("point"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    out = grid.join(sums, [*gkeys, "point"], "left").select(
        *gkeys, "point", x.alias("x"), (F.coalesce("_sum", F.lit(0.0)) * norm / (F.col("_n") * F.col("_h"))).alias("density")
    )
    return out.drop("_g") if not groups else out

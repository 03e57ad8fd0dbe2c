"""Target encoding of a category by the mean label of the training rows.

The mapping has one row per category seen in training plus an overall row
(category null). It is joined back without a hint: adaptive execution
broadcasts it if its measured size allows and shuffles it otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit_target_encoding(train: DataFrame, category: str = "traffic_type", label: str = "is_fraud") -> DataFrame:
    """Mean of the non-null label per non-null category, plus an overall row.

    Columns: ``category``, labelled_users, fraud_mean. The overall row has a
    null category and averages every labelled row. No smoothing.
    """
    if label not in train.columns:
        raise ValueError(f"label column '{label}' not found")
    y = F.col(label)
    per_cat = (
        train.where(F.col(category).isNotNull())
        .groupBy(category)
        .agg(F.count(y).alias("labelled_users"), F.avg(y).alias("fraud_mean"))
    )
    overall = train.agg(
        F.lit(None).cast("string").alias(category),
        F.count(y).alias("labelled_users"),
        F.avg(y).alias("fraud_mean"),
    )
    return per_cat.unionByName(overall)


def apply_target_encoding(
    df: DataFrame,
    mapping: DataFrame,
    category: str = "traffic_type",
    out: str | None = None,
    drop: bool = True,
) -> DataFrame:
    """Append ``{category}_enc`` from a fitted mapping; unseen, null or
    unlabelled categories get the overall mean."""
    out = out or f"{category}_enc"
    cats = mapping.where(F.col(category).isNotNull()).select(
        F.col(category).alias("_cat"), F.col("fraud_mean").alias("_mean")
    )
    overall = mapping.where(F.col(category).isNull()).select("fraud_mean").first()
    default = F.lit(overall[0] if overall else None).cast("double")
    joined = df.join(cats, df[category] == cats["_cat"], "left")
    result = joined.withColumn(out, F.coalesce(F.col("_mean"), default)).drop("_cat", "_mean")
    return result.drop(category) if drop else result

"""Class-balanced classifiers on MLlib and their scores.

The design matrix comes from ``preprocessing.Preprocessor`` (an array column
turned into an MLlib vector on the JVM); rows carry balanced weights so both
classes weigh the same in training.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.operators.preprocessing import Preprocessor, balanced_weights


def design(df: DataFrame, prep: Preprocessor, keep: list[str]) -> DataFrame:
    """``keep`` columns plus ``features`` as an MLlib vector."""
    return df.select(*keep, array_to_vector(prep.features()).alias("features"))


# Rows per training partition: small enough to spread a modest table over the
# cores, large enough that per-task overhead does not dominate the many
# passes of an iterative fit. Every task of every pass reports to the driver, so
# beyond PARTITIONS partitions grow up to MOST_ROWS before there are more of them.
ROWS_PER_PARTITION = 20_000
PARTITIONS = 10
MOST_ROWS = 500_000


def training_input(weighted: DataFrame, rows: int, prep: Preprocessor, label: str) -> DataFrame:
    """The design matrix, kept in memory (spilling to disk) for the fit's passes.

    Which partition a row is in, and its place there, depend on the rows alone
    and not on the cores, so that the same rows give the same model anywhere.
    """
    parts = max(1, min(math.ceil(rows / ROWS_PER_PARTITION), PARTITIONS), math.ceil(rows / MOST_ROWS))
    placed = weighted.repartition(parts, *weighted.columns).sortWithinPartitions(*weighted.columns)
    return design(placed, prep, [F.col(label).cast("double").alias("label"), "weight"]).persist(StorageLevel.MEMORY_AND_DISK)


def fit_boosted_trees(
    train: DataFrame,
    prep: Preprocessor,
    label: str = "is_fraud",
    rounds: int = 100,
    step: float = 0.1,
    depth: int = 5,
    min_rows_per_leaf: int = 20,
    seed: int = 42,
) -> GBTClassificationModel:
    """Gradient-boosted trees on balanced weights."""
    weighted = balanced_weights(train, label, "weight")
    data = training_input(weighted, weighted.count(), prep, label)
    gbt = GBTClassifier(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=rounds, stepSize=step,
        maxDepth=depth, minInstancesPerNode=min_rows_per_leaf, seed=seed, checkpointInterval=10,
    )
    try:
        return gbt.fit(data)
    finally:
        data.unpersist()


def fit_logistic(
    train: DataFrame,
    prep: Preprocessor,
    label: str = "is_fraud",
    inverse_strength: float = 1.0,
    max_iter: int = 300,
) -> LogisticRegressionModel:
    """L2 logistic regression on balanced weights.

    The penalty matches 0.5 ||w||^2 + C x sum(weight x loss): MLlib divides the
    loss by the total weight (n for balanced weights), so regParam = 1 / (C n).
    """
    weighted = balanced_weights(train, label, "weight")
    n = weighted.count()
    data = training_input(weighted, n, prep, label)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", weightCol="weight", maxIter=max_iter,
        regParam=1.0 / (inverse_strength * max(n, 1)), elasticNetParam=0.0, standardization=False,
        fitIntercept=True,
    )
    try:
        return lr.fit(data)
    finally:
        data.unpersist()


def fraud_scores(model, df: DataFrame, prep: Preprocessor, keep: list[str], out: str = "fraud_score") -> DataFrame:
    """``keep`` columns plus the class-1 probability."""
    scored = model.transform(design(df, prep, keep))
    return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def decisions(scores: DataFrame, threshold: float = 0.3, score: str = "fraud_score", out: str = "is_fraud") -> DataFrame:
    """1 where the score is at least ``threshold``, else 0."""
    return scores.withColumn(out, (F.col(score) >= threshold).cast("int"))

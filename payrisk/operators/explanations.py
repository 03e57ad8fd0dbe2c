"""Split a boosted-tree score into what each predictor adds to it.

A predictor's part is its Shapley value for the log-odds, where a set of
predictors is worth the model's log-odds with both branches followed at splits
on all others, averaged by their shares of the training rows. A leaf's part in
this depends only on which of the few predictors on its path lead to it, so
it is worked out once per leaf for every case and looked up per row.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column, DataFrame


@dataclass
class Leaf:
    """A leaf's log-odds, and per predictor on its path the values (above, up to) that lead to it and their share."""

    value: float
    path: dict[int, tuple[float, float, float]]


def leaves(model: GBTClassificationModel) -> list[Leaf]:
    """The leaves of all trees; a boosted margin counts twice in the log-odds."""
    found = []
    for tree, weight in zip(model.trees, model.treeWeights):
        nodes = [(tree._java_obj.rootNode(), {})]
        while nodes:
            node, path = nodes.pop()
            if node.subtreeDepth() == 0:
                found.append(Leaf(2.0 * weight * node.prediction(), path))
                continue
            split, rows = node.split(), node.impurityStats().rawCount()
            predictor, threshold = split.featureIndex(), split.threshold()
            above, up_to, share = path.get(predictor, (-math.inf, math.inf, 1.0))
            for child, low, high in ((node.leftChild(), above, min(up_to, threshold)), (node.rightChild(), max(above, threshold), up_to)):
                nodes.append((child, {**path, predictor: (low, high, share * child.impurityStats().rawCount() / rows)}))
    return found


def parts_of(leaf: Leaf) -> np.ndarray:
    """What each predictor on the path adds (columns), for every case of predictors that lead to the leaf (rows).

    Bit j of a row's number says whether predictor j does. For one predictor,
    the sum over all sets of the others is gathered by their size.
    """
    n = len(leaf.path)
    shares = [share for _, _, share in leaf.path.values()]
    leads = (np.arange(1 << n)[:, None] >> np.arange(n) & 1).astype(float)
    parts = np.zeros((1 << n, n))
    for i in range(n):
        by_size = np.zeros((1 << n, n))
        by_size[:, 0] = 1.0
        for j in range(n):
            if j != i:
                with_j = np.roll(by_size, 1, 1) * leads[:, [j]]
                by_size = by_size * shares[j] + with_j
        weights = [math.factorial(k) * math.factorial(n - k - 1) / math.factorial(n) for k in range(n)]
        parts[:, i] = leaf.value * (leads[:, i] - shares[i]) * (by_size @ weights)
    return parts


def base_value(found: list[Leaf]) -> float:
    """The log-odds where nothing is known of a row."""
    return sum(leaf.value * math.prod(share for _, _, share in leaf.path.values()) for leaf in found)


def explain(df: DataFrame, model: GBTClassificationModel, features: Column, names: list[str], keep: str) -> DataFrame:
    """``keep``, base_value and, under each predictor's name, what it adds to the row's log-odds.

    ``features`` is the array that the model was fitted on, in the order of
    ``names``. Base value and parts sum to the log-odds of the model's score.
    """
    found = leaves(model)
    base = base_value(found)
    tables = [([(p, low, high) for p, (low, high, _) in leaf.path.items()], parts_of(leaf)) for leaf in found if leaf.path]

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            x = np.array(frame["features"].tolist(), float).reshape(len(frame), len(names)).T
            sums = np.zeros_like(x)
            for path, parts in tables:
                case = sum(((x[p] > low) & (x[p] <= high)).astype(np.int64) << j for j, (p, low, high) in enumerate(path))
                for j, (p, _, _) in enumerate(path):
                    sums[p] += parts[case, j]
            yield pd.DataFrame({keep: frame[keep], "base_value": base, **dict(zip(names, sums))})

    schema = f"`{keep}` {dict(df.dtypes)[keep]}, base_value double, " + ", ".join(f"`{n}` double" for n in names)
    return df.select(keep, features.alias("features")).mapInPandas(add_up, schema)

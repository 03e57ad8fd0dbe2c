"""Score explanations against Shapley values summed over all sets of predictors."""

import math
import random
from itertools import combinations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from payrisk.operators.explanations import explain
from payrisk.plans.user_model import PREDICTORS, _test_rows, explain_test_users, test_user_scores as scores_of_test_users

NAMES = ["a", "b", "c", "unused"]


@pytest.fixture(scope="module")
def fitted(spark):
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        a, b, c = rnd.randint(0, 5), rnd.randint(0, 3), rnd.random()
        rows.append((i, [float(a), float(b), c, 0.0], float((a > 2) != (b > 1) or c > 0.9), 1.0 + 3.0 * (a > 3)))
    df = spark.createDataFrame(rows, "id long, x array<double>, label double, weight double")
    data = df.withColumn("features", array_to_vector("x"))
    return df, data, GBTClassifier(maxIter=4, maxDepth=4, weightCol="weight", seed=3).fit(data)


def worth(model, x, known):
    """The log-odds with both branches followed at splits on predictors that are not known."""

    def value(node):
        if node.subtreeDepth() == 0:
            return node.prediction()
        split, left, right = node.split(), node.leftChild(), node.rightChild()
        if split.featureIndex() in known:
            return value(left if x[split.featureIndex()] <= split.threshold() else right)
        n, m = left.impurityStats().rawCount(), right.impurityStats().rawCount()
        return (n * value(left) + m * value(right)) / (n + m)

    return 2 * sum(w * value(t._java_obj.rootNode()) for t, w in zip(model.trees, model.treeWeights))


def test_parts_equal_sums_over_all_sets(fitted):
    df, _, model = fitted
    for row in explain(df.where("id < 4"), model, F.col("x"), NAMES, "id").collect():
        x = df.where(F.col("id") == row.id).first().x
        known = {s: worth(model, x, s) for k in range(5) for s in combinations(range(4), k)}
        assert math.isclose(row.base_value, known[()], abs_tol=1e-9)
        for i, name in enumerate(NAMES):
            part = sum(
                math.factorial(len(s)) * math.factorial(3 - len(s)) / 24 * (known[tuple(sorted((*s, i)))] - v)
                for s, v in known.items() if i not in s
            )
            assert math.isclose(row[name], part, abs_tol=1e-9)
        assert row.unused == 0


def test_parts_sum_to_the_log_odds(fitted):
    df, data, model = fitted
    p = model.transform(data).select("id", vector_to_array("probability")[1].alias("p"))
    total = sum((F.col(n) for n in NAMES), F.col("base_value"))
    off = explain(df, model, F.col("x"), NAMES, "id").join(p, "id").select(F.max(F.abs(total - F.log(F.col("p") / (1 - F.col("p"))))))
    assert off.first()[0] < 1e-9


def test_explained_users_are_not_sent_through_the_driver(spark, sf_tiny, fitted):
    features = F.array("has_night_tx", "is_country_mismatch", "total_unique_cards", "success_rate")
    explained = explain(_test_rows(spark, sf_tiny), fitted[2], features, NAMES, "id_user")
    plan = explained._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") >= 3  # users with their values, counts and signals


def test_every_test_user_is_explained(spark, sf_tiny, tmp_path):
    parts = explain_test_users(spark, sf_tiny, str(tmp_path))
    total = sum((F.col(n) for n in PREDICTORS), F.col("base_value"))
    odds = F.log(F.col("fraud_score") / (1 - F.col("fraud_score")))
    row = parts.join(scores_of_test_users(spark, sf_tiny), "id_user").agg(F.count("*"), F.max(F.abs(total - odds)), F.count_distinct("base_value")).first()
    assert row[0] == spark.read.parquet(f"{sf_tiny}/test_users.parquet").count() and row[1] < 1e-6 and row[2] == 1
    means = [r.mean_contribution for r in spark.read.parquet(str(tmp_path / "importance")).collect()]
    assert len(means) == len(PREDICTORS) and means == sorted(means, reverse=True)

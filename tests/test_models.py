"""Laws of the fitted models: score ranges, repeatability, holdout quality."""

import pytest
from pyspark.sql import functions as F

from payrisk.operators.models import fit_boosted_trees, fit_logistic, fraud_scores, training_input
from payrisk.operators.preprocessing import fit_preprocessor
from payrisk.plans import payments, user_model


def test_models_depend_on_the_rows_and_not_on_their_places(spark):
    columns = [(F.rand(i) * 10).alias(f"x{i}") for i in range(3)]
    rows = spark.range(0, 3000, 1, 2).select("id", *columns).withColumn("is_fraud", (F.col("x0") + F.rand(9) * 4 > 9).cast("int"))
    rows = spark.createDataFrame(rows.toPandas())
    prep = fit_preprocessor(rows, ["x0", "x1", "x2"], [])
    for fit in (lambda df: fit_boosted_trees(df, prep, rounds=4), lambda df: fit_logistic(df, prep, max_iter=20)):
        first, second = (
            {r.id: r.fraud_score for r in fraud_scores(fit(df), rows, prep, ["id"]).collect()}
            for df in (rows, rows.repartition(7, F.rand(3)))
        )
        assert first == pytest.approx(second, abs=1e-12)


def test_large_tables_are_not_trained_in_thousands_of_tasks(spark):
    rows = spark.range(100).select((F.col("id") % 2).alias("is_fraud"), F.col("id").alias("x"), F.lit(1.0).alias("weight"))
    prep = fit_preprocessor(rows, ["x"], [])
    for n, parts in ((1, 1), (100_000, 5), (200_000, 10), (1_800_000, 10), (11_000_000, 22), (100_000_000, 200)):
        data = training_input(rows, n, prep, "is_fraud")
        assert data.rdd.getNumPartitions() == parts
        data.unpersist()


def test_scored_users_are_not_sent_through_the_driver(spark, sf_tiny):
    plan = user_model._test_rows(spark, sf_tiny)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") >= 3  # users with their values, counts and signals


def test_user_model_laws(spark, sf_small):
    ev = user_model.train_and_evaluate(spark, sf_small).first()
    assert ev.holdout_users == -(-(ev.train_users + ev.holdout_users) // 5)
    assert 0.0 <= ev.roc_auc <= 1.0
    if ev.holdout_fraud >= 30:
        assert ev.roc_auc > 0.75
    again = user_model.train_and_evaluate(spark, sf_small).first()
    assert again == ev
    scores = user_model.test_user_scores(spark, sf_small)
    decisions = user_model.score_test_users(spark, sf_small)
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    flagged = {r.id_user for r in scores.where(F.col("fraud_score") >= 0.3).collect()}
    assert flagged == {r.id_user for r in decisions.where(F.col("is_fraud") == 1).collect()}
    stricter = user_model.score_test_users(spark, sf_small, threshold=0.6, output_path=None)
    assert stricter.where(F.col("is_fraud") == 1).count() <= len(flagged)
    report = {r.label: r for r in user_model.holdout_report(spark, sf_small).collect()}
    assert report["0"].support + report["1"].support == ev.holdout_users
    assert report["1"].support == ev.holdout_fraud


def test_payment_model_laws(spark, sf_small):
    scores = payments.payment_scores(spark, sf_small)
    assert scores.count() == spark.read.parquet(f"{sf_small}/payment_log.parquet").count()
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0
    prep, model, split = payments.fit_payment_model(spark, sf_small)
    hold = split.where(F.col("split") == "holdout")
    from payrisk.operators.metrics import roc_auc
    from payrisk.operators.models import fraud_scores

    auc = roc_auc(fraud_scores(model, hold, prep, ["is_fraud"]), "fraud_score").first()
    if auc.positives >= 30:
        assert auc.auc > 0.65
    rep = payments.payment_holdout_report(spark, sf_small).collect()
    assert sum(r.support for r in rep if r.label in ("0", "1")) == hold.count()


def test_training_needs_label(spark, scratch_dir):
    df = spark.createDataFrame([(1, 2.0)], "id_user long, x double")
    with pytest.raises(ValueError, match="is_fraud"):
        user_model.require_label(df)


def test_holdout_curve_area_is_reported_area(spark, sf_small):
    ev = user_model.train_and_evaluate(spark, sf_small).first()
    pts = user_model.holdout_curve(spark, sf_small).orderBy(F.desc("threshold")).collect()
    assert pts[-1].true_positives == ev.holdout_fraud
    assert pts[-1].true_positives + pts[-1].false_positives == ev.holdout_users
    area, x0, y0 = 0.0, 0.0, 0.0
    for r in pts:
        area += (r.fpr - x0) * (r.tpr + y0) / 2
        x0, y0 = r.fpr, r.tpr
    assert area == pytest.approx(ev.roc_auc)

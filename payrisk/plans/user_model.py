"""The per-user fraud classifier: training, holdout evaluation and scoring.

Training follows the feature job: labelled train users' signals are split
80/20 by class, the channel encoding and the preprocessing are fitted on the
training part only, and class-balanced boosted trees are fitted on it. The
fitted model, its preprocessing and the holdout scores are stored below the
shared folder, named by the inputs' signature, so the scoring jobs reuse the
same model instead of refitting it.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import features as feat
from payrisk.operators.encoding import apply_target_encoding, fit_target_encoding
from payrisk.operators.explanations import explain
from payrisk.operators.metrics import classification_report, roc_auc, roc_curve
from payrisk.operators.models import decisions, fit_boosted_trees, fraud_scores
from payrisk.operators.preprocessing import Preprocessor, balanced_weights as add_weights, fit_preprocessor
from payrisk.operators.ranking import running_totals
from payrisk.operators.split import stratified_split as split_rows
from payrisk.plans import features as feature_jobs
from payrisk.session import input_signature, job_folder, path_exists, written
from payrisk.sources import sinks, tables
from payrisk.sources.tables import table_path

log = logging.getLogger(__name__)

PREDICTORS = [*feat.SIGNAL_COLUMNS, "traffic_type_enc"]
LABEL = "is_fraud"


@dataclass
class UserModel:
    prep: Preprocessor
    model: GBTClassificationModel
    holdout: DataFrame  # id_user, is_fraud, fraud_score
    train_users: int


def require_label(df: DataFrame, label: str = LABEL) -> None:
    """Fail clearly when the training table has no label column."""
    if label not in df.columns:
        raise ValueError(f"label column '{label}' not found; training needs labelled rows")


def _train_paths(data_dir: str) -> list[str]:
    return [table_path(data_dir, "train_users"), table_path(data_dir, "train_transactions")]


def split_features(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Labelled train users' signals with a ``split`` column, written once."""
    labelled = feature_jobs.user_features(spark, data_dir).where(F.col(LABEL).isNotNull())
    return written(split_rows(labelled, LABEL, "id_user", 0.2, seed))


def fit_user_model(spark: SparkSession, data_dir: str, rounds: int = 100, seed: int = 42) -> UserModel:
    """Fit (or load the stored) class-balanced boosted trees on train users."""
    folder = job_folder(spark, "user_model", *input_signature(spark, *_train_paths(data_dir)), str(rounds), str(seed))
    done = f"{folder}/holdout"
    if path_exists(spark, f"{done}/_SUCCESS"):
        prep = Preprocessor.from_json(spark.read.text(f"{folder}/prep").first()[0])
        model = GBTClassificationModel.load(f"{folder}/model")
        meta = spark.read.parquet(f"{folder}/meta").first()
        return UserModel(prep, model, spark.read.parquet(done), int(meta["train_users"]))

    parts = split_features(spark, data_dir, seed)
    train = parts.where(F.col("split") == "train")
    hold = parts.where(F.col("split") == "holdout")
    mapping = fit_target_encoding(train)
    train = apply_target_encoding(train, mapping)
    hold = apply_target_encoding(hold, mapping)
    prep = fit_preprocessor(train, PREDICTORS, [])
    model = fit_boosted_trees(train, prep, LABEL, rounds=rounds, seed=seed)
    n_train = train.count()

    model.write().overwrite().save(f"{folder}/model")
    sinks.write_table(spark.createDataFrame([(prep.to_json(),)], "value string"), f"{folder}/prep", "text")
    sinks.write_table(spark.createDataFrame([(n_train,)], "train_users bigint"), f"{folder}/meta")
    scores = fraud_scores(model, hold, prep, ["id_user", LABEL])
    holdout = sinks.write_and_read(scores, done)
    return UserModel(prep, model, holdout, n_train)


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of labelled train users; ROC area on the 20% holdout.

    Logs the holdout's precision, recall, F1 and support per class as well.
    """
    require_label(tables.read_users(spark, table_path(data_dir, "train_users")), LABEL)
    m = fit_user_model(spark, data_dir)
    for r in holdout_report(spark, data_dir).collect():  # five rows
        log.info("holdout %s: precision %s, recall %s, f1 %s, support %s", *r)
    auc = roc_auc(m.holdout, "fraud_score", LABEL)
    return auc.select(
        F.lit(m.train_users).cast("bigint").alias("train_users"),
        (F.col("positives") + F.col("negatives")).alias("holdout_users"),
        F.col("positives").alias("holdout_fraud"),
        F.col("auc").alias("roc_auc"),
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_user_model(spark, data_dir).holdout.select("id_user", LABEL, "fraud_score")


def holdout_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of the boosted-tree model on the holdout, the points behind its area."""
    return roc_curve(fit_user_model(spark, data_dir).holdout, "fraud_score", LABEL)


def holdout_report(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    """Classification report on the holdout, predicting 1 above ``cut``."""
    h = fit_user_model(spark, data_dir).holdout
    return classification_report(h.withColumn("_p", (F.col("fraud_score") > cut).cast("int")), LABEL, "_p")


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    _, test = feature_jobs.encoded_features(spark, data_dir)
    return test


def test_user_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Class-1 probability of every test user; written with header id,fraud_score."""
    m = fit_user_model(spark, data_dir)
    scores = fraud_scores(m.model, _test_rows(spark, data_dir), m.prep, ["id_user"])
    out = output_path or job_folder(spark, "test_user_scores", data_dir) + "/scores.csv"
    sinks.write_table(scores.select(F.col("id_user").alias("id"), "fraud_score"), out, "csv")
    back = sinks.read_back(spark, out, "csv", "id bigint, fraud_score double")
    return back.select(F.col("id").alias("id_user"), "fraud_score")


def score_test_users(spark: SparkSession, data_dir: str, threshold: float = 0.3, output_path: str | None = None) -> DataFrame:
    """Fraud decision (score >= threshold) per test user; written with header id_user,is_fraud."""
    m = fit_user_model(spark, data_dir)
    scores = fraud_scores(m.model, _test_rows(spark, data_dir), m.prep, ["id_user"])
    dec = decisions(scores, threshold).select("id_user", LABEL)
    out = output_path or job_folder(spark, "score_test_users", data_dir, str(threshold)) + "/decisions.csv"
    sinks.write_table(dec, out, "csv")
    return sinks.read_back(spark, out, "csv", "id_user bigint, is_fraud int")


def explain_test_users(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """What each predictor adds to every test user's fraud log-odds.

    Writes ``contributions``, which is returned, and ``importance``: each
    predictor's mean absolute contribution over all test users, largest first.
    """
    m = fit_user_model(spark, data_dir)
    out = output_path or job_folder(spark, "explain_test_users", data_dir)
    parts = explain(_test_rows(spark, data_dir), m.model, m.prep.features(), PREDICTORS, "id_user")
    parts = sinks.write_and_read(parts, f"{out}/contributions")
    means = parts.agg(*[F.avg(F.abs(c)).alias(c) for c in PREDICTORS])
    importance = means.unpivot([], PREDICTORS, "predictor", "mean_contribution").orderBy(F.desc("mean_contribution"), "predictor")
    sinks.write_table(importance.coalesce(1), f"{out}/importance")
    return parts


def stratified_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    users = tables.read_users(spark, table_path(data_dir, "train_users")).select("id_user", LABEL)
    return split_rows(users, LABEL, "id_user", 0.2, seed).select("id_user", LABEL, "split")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    users = tables.read_users(spark, table_path(data_dir, "train_users")).select("id_user", LABEL)
    return add_weights(users, LABEL, "weight")


def signal_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each single signal over labelled train users.

    All ten signals share one pass: (signal, value) counts of each class,
    ordered within each signal by distributed running totals.
    """
    f = feature_jobs.user_features(spark, data_dir).where(F.col(LABEL).isNotNull())
    arr = F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).cast("double").alias("v")) for s in feat.SIGNAL_COLUMNS])
    long = f.select(LABEL, F.explode(arr).alias("_e")).select("_e.signal", "_e.v", LABEL)
    # One row per (signal, distinct value): written once so that the cut
    # points and the ordering do not both recompute the signals.
    tab = written(long.groupBy("signal", "v").agg(
        F.count_if(F.col(LABEL) == 1).alias("_pos"), F.count_if(F.col(LABEL) == 0).alias("_neg")
    ))
    ranked = running_totals(tab, "v", F.col("_neg"), ["signal"], "_cumneg")
    below = F.col("_cumneg") - F.col("_neg")
    agg = ranked.groupBy("signal").agg(
        F.sum("_pos").alias("p"), F.sum("_neg").alias("n"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + 0.5 * F.col("_neg").cast("double"))).alias("u"),
    )
    auc = agg.select("signal", F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("u") / (F.col("p").cast("double") * F.col("n"))).alias("auc"))
    names = spark.createDataFrame([(s,) for s in feat.SIGNAL_COLUMNS], "signal string")
    return names.join(auc, "signal", "left")


def signal_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the rule 'a gateway fraud error means fraud' against the labels."""
    f = feature_jobs.user_features(spark, data_dir).where(F.col(LABEL).isNotNull())
    return classification_report(f, LABEL, "has_fraud_error")

"""Jobs over the flat labelled payment table: calendar features, the quarantine
of unreadable times, preprocessing steps and the payment-level logistic model."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.time import calendar_columns, parse_instant, unreadable_instant
from payrisk.operators import column_preparation as preparation
from payrisk.operators.metrics import approx_roc_auc, classification_report, roc_auc
from payrisk.operators.models import fit_logistic, fraud_scores
from payrisk.operators.preprocessing import Preprocessor, fit_preprocessor
from payrisk.operators.split import stratified_split
from payrisk.plans.inputs import payments_path
from payrisk.session import input_signature, job_folder, path_exists, written
from payrisk.sources import sinks, tables

log = logging.getLogger(__name__)

LABEL = "is_fraud"
TIME = "transaction_time"
NUMERIC = ["amount", "amount_usd_7d", "account_age_days", "attempts_24h"]
CALENDAR = [f"{TIME}_hour", f"{TIME}_dayofweek", f"{TIME}_is_weekend"]
CATEGORICAL = ["payment_method", "merchant_category", "device_os", "ip_country", "card_country", "is_3ds"]


def with_calendar(payments: DataFrame, column: str = TIME) -> DataFrame:
    """Add hour, weekday (Monday 0) and weekend flag of a time text column,
    read leniently; no-op when the column is absent."""
    if column not in payments.columns:
        return payments
    return payments.select("*", *calendar_columns(parse_instant(column), column))


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_payments(spark, payments_path(data_dir))


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_calendar(_payments(spark, data_dir))


def time_features_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Payments with calendar features, written as the model's training input."""
    out = output_path or job_folder(spark, "time_features_job", data_dir) + "/payments"
    return sinks.write_and_read(time_features(spark, data_dir), out)


def quarantine(payments: DataFrame, column: str = TIME) -> DataFrame:
    """Rows whose time text is present but unreadable, as stored."""
    return payments.where(unreadable_instant(column)).select("transaction_id", "id_user", column)


def payment_time_quarantine(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Set aside payments with unreadable times; writes them and logs the count."""
    out = output_path or job_folder(spark, "payment_time_quarantine", data_dir) + "/quarantine"
    back = sinks.write_and_read(quarantine(_payments(spark, data_dir)), out)
    log.info("quarantined payments: %d", back.count())
    return back


def payment_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return time_features(spark, data_dir).orderBy("transaction_id").limit(n)


def _fit_all(spark: SparkSession, data_dir: str, numeric: list[str], categorical: list[str]) -> tuple[DataFrame, Preprocessor]:
    pay = time_features(spark, data_dir)
    return pay, fit_preprocessor(pay, numeric, categorical)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric payment columns with nulls and NaN as the column's median; other values stay, infinities too."""
    pay = _payments(spark, data_dir)
    fitted = preparation.number_statistics(pay, NUMERIC)
    return pay.select("transaction_id", *[F.coalesce(preparation.number(c), F.lit(fitted[c][0])).cast("double").alias(c) for c in NUMERIC])


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The median-filled numeric payment columns, less their mean and in population deviations."""
    pay = _payments(spark, data_dir)
    fitted = preparation.number_statistics(pay, NUMERIC)
    return pay.select("transaction_id", *[preparation.scaled(c, *fitted[c]).alias(c) for c in NUMERIC])


def fit_payment_preparation(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Learn how to prepare payments from whatever columns they have, and keep it.

    Every column but the ids, the time text and the label is a feature, and so
    are the calendar features. Writes ``columns`` and ``categories`` below
    ``output_path`` and returns the former.
    """
    pay = with_calendar(spark.read.parquet(payments_path(data_dir)))
    fitted = preparation.fit_preparation(pay, ["transaction_id", "id_user", TIME, LABEL])
    out = output_path or job_folder(spark, "payment_preparation", data_dir)
    sinks.write_table(fitted.categories, f"{out}/categories")
    return sinks.write_and_read(fitted.columns.coalesce(1), f"{out}/columns")


def prepare_payments(payments: DataFrame, fitted_path: str) -> DataFrame:
    """New payments as sparse vectors, by what ``fit_payment_preparation`` kept in ``fitted_path``."""
    read = payments.sparkSession.read
    fitted = preparation.Preparation(read.parquet(f"{fitted_path}/columns"), read.parquet(f"{fitted_path}/categories"))
    return preparation.prepare(with_calendar(payments), fitted, ["transaction_id"])


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    pay, prep = _fit_all(spark, data_dir, [], CATEGORICAL)
    cols = []
    for c in CATEGORICAL:
        v = prep.filled_category(c)
        cols.append((v.cast("boolean") if c == "is_3ds" else v).alias(c))
    return pay.select("transaction_id", *cols)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment and categorical column: the filled category and its indicator position."""
    pay, prep = _fit_all(spark, data_dir, [], CATEGORICAL)
    arr = F.array(*[
        F.struct(F.lit(c).alias("column_name"), prep.filled_category(c).alias("category"), prep.position(c).alias("position"))
        for c in CATEGORICAL
    ])
    return pay.select("transaction_id", F.explode(arr).alias("_e")).select(
        "transaction_id", "_e.column_name", "_e.category", "_e.position"
    )


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full design matrix fitted and applied on all payments."""
    pay, prep = _fit_all(spark, data_dir, NUMERIC + CALENDAR, CATEGORICAL)
    return prep.transform(pay, ["transaction_id"])


def fit_payment_model(spark: SparkSession, data_dir: str, seed: int = 42):
    """Split, fit preprocessing on the training part and fit the logistic model.

    Stored below the shared folder by the input's signature and reused.
    Returns (preprocessor, model, payments with split column).
    """
    folder = job_folder(spark, "payment_model", *input_signature(spark, payments_path(data_dir)), str(seed))
    pay = time_features(spark, data_dir)
    if LABEL not in pay.columns:
        raise ValueError(f"label column '{LABEL}' not found; training needs labelled payments")
    if path_exists(spark, f"{folder}/split/_SUCCESS"):
        prep = Preprocessor.from_json(spark.read.text(f"{folder}/prep").first()[0])
        model = LogisticRegressionModel.load(f"{folder}/model")
        return prep, model, spark.read.parquet(f"{folder}/split")
    parts = written(stratified_split(pay, LABEL, "transaction_id", 0.2, seed))
    train = parts.where(F.col("split") == "train")
    prep = fit_preprocessor(train, NUMERIC + CALENDAR, CATEGORICAL)
    model = fit_logistic(train, prep, LABEL)
    model.write().overwrite().save(f"{folder}/model")
    sinks.write_table(spark.createDataFrame([(prep.to_json(),)], "value string"), f"{folder}/prep", "text")
    split = sinks.write_and_read(parts, f"{folder}/split")
    return prep, model, split


def payment_scores(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Fraud score of every payment; written with header id,fraud_score.

    The holdout ROC area is logged.
    """
    prep, model, split = fit_payment_model(spark, data_dir)
    scores = fraud_scores(model, split, prep, ["transaction_id", LABEL, "split"])
    out = output_path or job_folder(spark, "payment_scores", data_dir) + "/scores.csv"
    sinks.write_table(scores.select(F.col("transaction_id").alias("id"), "fraud_score"), out, "csv")
    back = sinks.read_back(spark, out, "csv", "id bigint, fraud_score double")
    hold = scores.where(F.col("split") == "holdout")
    log.info("payment holdout roc_auc: %s", roc_auc(hold, "fraud_score", LABEL).first()["auc"])
    return back.select(F.col("id").alias("transaction_id"), "fraud_score")


def payment_holdout_report(spark: SparkSession, data_dir: str, cut: float = 0.5) -> DataFrame:
    prep, model, split = fit_payment_model(spark, data_dir)
    hold = fraud_scores(model, split.where(F.col("split") == "holdout"), prep, ["transaction_id", LABEL])
    return classification_report(hold.withColumn("_p", (F.col("fraud_score") > cut).cast("int")), LABEL, "_p")


def approx_amount_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of the raw amount as a fraud score, by equal-mass score ranges."""
    pay = _payments(spark, data_dir)
    return approx_roc_auc(pay, "amount", LABEL).select("positives", "negatives", F.col("auc").alias("auc_est"))

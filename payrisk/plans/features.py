"""Feature jobs: per-user signals, the train/test feature job and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.functions.text import CSV_NULL_TOKENS
from payrisk.functions.time import parse_instant
from payrisk.operators import features as feat
from payrisk.operators.encoding import apply_target_encoding, fit_target_encoding
from payrisk.operators.profiling import column_drift
from payrisk.plans.inputs import load_side, payments_path, test_side, train_side
from payrisk.session import job_folder
from payrisk.sources import sinks, tables
from payrisk.sources.tables import table_path

FEATURE_COLUMNS = ["id_user", "is_fraud", *feat.SIGNAL_COLUMNS, "traffic_type_enc"]


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud signals of every train user."""
    side = train_side(spark, data_dir)
    return feat.user_features(side.users, side.transactions)


def test_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud signals of every unlabelled test user."""
    side = test_side(spark, data_dir)
    return feat.user_features(side.users.drop("is_fraud"), side.transactions)


def user_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per signal, train users against test users: means and non-zero shares.

    Checks that the population the model scores looks like the one it was
    trained on. Train is the baseline side, test the current side; every
    user of each table counts, active or not, as in the feature tables.
    """
    drift = column_drift(user_features(spark, data_dir), test_user_features(spark, data_dir), feat.SIGNAL_COLUMNS)
    return drift.select(
        F.col("column_name").alias("signal"),
        F.col("baseline_rows").alias("train_users"),
        F.col("current_rows").alias("test_users"),
        F.col("baseline_mean").alias("train_mean"),
        F.col("current_mean").alias("test_mean"),
        "mean_shift",
        F.col("baseline_nonzero_pct").alias("train_nonzero_pct"),
        F.col("current_nonzero_pct").alias("test_nonzero_pct"),
    )


def encoded_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Train and test feature tables with the channel replaced by its train fraud rate."""
    train = user_features(spark, data_dir)
    test = test_user_features(spark, data_dir)
    mapping = fit_target_encoding(train)
    train_enc = apply_target_encoding(train, mapping).select(*FEATURE_COLUMNS)
    test_enc = apply_target_encoding(test, mapping).withColumn("is_fraud", F.lit(None).cast("int"))
    return train_enc, test_enc.select(*FEATURE_COLUMNS)


def feature_job(spark: SparkSession, data_dir: str, output_dir: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Load, build train and test signals, encode the channel, write both tables.

    Writes ``{output_dir}/train_features`` and ``{output_dir}/test_features``,
    replacing earlier output, and returns both read back with a ``split`` column.
    """
    out = output_dir or job_folder(spark, "feature_job", data_dir)
    train, test = encoded_features(spark, data_dir)
    sinks.write_table(train, f"{out}/train_features", fmt)
    sinks.write_table(test, f"{out}/test_features", fmt)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in train.schema.fields)
    back_train = sinks.read_back(spark, f"{out}/train_features", fmt, schema)
    back_test = sinks.read_back(spark, f"{out}/test_features", fmt, schema)
    cols = [c for c in FEATURE_COLUMNS]
    return back_train.select(cols[0], F.lit("train").alias("split"), *cols[1:]).unionByName(
        back_test.select(cols[0], F.lit("test").alias("split"), *cols[1:])
    )


def feature_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first rows (smallest id_user) of the encoded train feature table."""
    train, _ = encoded_features(spark, data_dir)
    return train.orderBy("id_user").limit(n)


def encode_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train and test user's channel with its train fraud rate."""
    train = tables.read_users(spark, table_path(data_dir, "train_users"))
    test = tables.read_users(spark, table_path(data_dir, "test_users"))
    mapping = fit_target_encoding(train)
    parts = []
    for name, users in (("train", train), ("test", test)):
        enc = apply_target_encoding(users.select("id_user", "traffic_type"), mapping, drop=False)
        parts.append(enc.select("id_user", F.lit(name).alias("split"), "traffic_type", "traffic_type_enc"))
    return parts[0].unionByName(parts[1])


def target_encoding_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel encoding learned from train users."""
    users = tables.read_users(spark, table_path(data_dir, "train_users"))
    return fit_target_encoding(users)


def load_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train transactions with declared types and strict UTC instants.

    All four raw tables are loaded by the same rule: a missing column or an
    unreadable time in any of them fails the job and names the column.
    """
    train, test = (load_side(spark, data_dir, side) for side in ("train", "test"))
    for table, column in ((train.users, "timestamp_reg"), (test.users, "timestamp_reg"), (test.transactions, "timestamp_tr")):
        table.agg(F.max(column)).first()  # reads every time of the table, and no other column
    return train.transactions


def null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train transactions with the CSV reader's missing-value tokens and NaN as nulls."""
    raw = tables.read_transactions(spark, table_path(data_dir, "train_transactions"))
    return tables.apply_null_tokens(raw, CSV_NULL_TOKENS, skip=("timestamp_tr",))


def timestamps_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment times as UTC instants, unreadable text as null."""
    pay = tables.read_payments(spark, payments_path(data_dir))
    return pay.select("transaction_id", parse_instant("transaction_time").alias("transaction_time"))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.enrich_transactions(side.transactions, side.users)


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.label_transactions(side.transactions, side.users)


def holder_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.holder_token_rows(feat.user_holders(side.transactions), side.users)


def holder_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.holder_email_pairs(feat.user_holders(side.transactions), side.users)


def mismatch_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.mismatch_policies(side.users, side.transactions)


def seconds_to_first_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.seconds_to_first_tx(side.users, side.transactions)


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return feat.orphan_transactions(side.transactions, side.users)


__all__ = [
    "user_features", "test_user_features", "feature_job", "feature_preview",
    "encode_channels", "target_encoding_fit", "load_inputs", "null_tokens",
    "timestamps_lenient", "enrich_transactions", "label_transactions",
    "holder_tokens", "holder_email_pairs", "mismatch_policies",
    "seconds_to_first_tx", "orphan_transactions", "load_side",
]

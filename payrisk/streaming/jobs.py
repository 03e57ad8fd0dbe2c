"""Streaming and incremental jobs.

* Per-user signals: each micro-batch of transactions is merged into the
  versioned state of ``state.UserSignalState`` under the name of its epoch;
  the stream's checkpoint and the state's batch list together make a restart
  neither lose nor double-count rows. Signals are merged by min, max, sum and
  distinct pairs, so late and out-of-order rows count like any other and the
  result does not depend on batch boundaries.
* Payments: calendar features and scores are per-row maps written by the file
  sink, whose commit log makes every micro-batch land exactly once.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from payrisk.operators.models import fraud_scores
from payrisk.operators.preprocessing import Preprocessor
from payrisk.plans.payments import fit_payment_model, quarantine, with_calendar
from payrisk.session import input_signature, job_folder, path_exists
from payrisk.sources import schemas, tables
from payrisk.sources.sinks import write_table
from payrisk.sources.tables import table_path, with_instant
from payrisk.streaming.sources import data_files, read_stream
from payrisk.streaming.state import UserSignalState


def _users(spark: SparkSession, users_path: str, label: str) -> DataFrame:
    return tables.load_users(spark, users_path)


def stream_user_features(
    spark: SparkSession,
    users_path: str,
    tx_path: str,
    folder: str,
    label: str = "is_fraud",
    max_files: int | None = None,
) -> DataFrame:
    """Merge every transaction file that has arrived at ``tx_path`` into the
    per-user state below ``folder`` and return the published table."""
    state = UserSignalState(spark, f"{folder}/state", _users(spark, users_path, label), label)
    src = read_stream(spark, tx_path, schemas.ddl(schemas.TRANSACTIONS), max_files)

    def on_batch(batch: DataFrame, epoch_id: int) -> None:
        state.merge(with_instant(batch, "timestamp_tr"), f"epoch-{epoch_id}")

    query = (
        src.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return state.features()


def merge_transaction_files(
    spark: SparkSession, users_path: str, tx_path: str, folder: str, label: str = "is_fraud"
) -> DataFrame:
    """Merge each data file of ``tx_path`` as a batch named by its path, skipping
    files merged before, and return the stored per-user table.

    All new files are merged together: the table is published once, however
    many there are."""
    state = UserSignalState(spark, f"{folder}/state", _users(spark, users_path, label), label)
    done = state.merged_batches()
    new = [f for f in data_files(spark, tx_path) if f not in done]
    if new:
        state.merge(tables.load_transactions(spark, new), *new)
    return state.features()


def _side_paths(data_dir: str, side: str) -> tuple[str, str]:
    return table_path(data_dir, f"{side}_users"), table_path(data_dir, f"{side}_transactions")


def streaming_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user signals of train users kept current while train transactions stream in."""
    u, t = _side_paths(data_dir, "train")
    folder = job_folder(spark, "streaming_user_features", u, t)
    return stream_user_features(spark, u, t, folder)


def streaming_test_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user signals of test users kept current while test transactions stream in."""
    u, t = _side_paths(data_dir, "test")
    folder = job_folder(spark, "streaming_test_user_features", u, t)
    return stream_user_features(spark, u, t, folder)


def incremental_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored train per-user table, updated by merging each new transaction file."""
    u, t = _side_paths(data_dir, "train")
    folder = job_folder(spark, "incremental_user_features", *input_signature(spark, u), t)
    return merge_transaction_files(spark, u, t, folder)


def stream_payment_features(spark: SparkSession, payments_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Calendar features of streamed payments appended to ``{folder}/result``;
    rows with unreadable times also go to ``{folder}/quarantine``."""
    src = read_stream(spark, payments_path, schemas.ddl(schemas.PAYMENTS), max_files)
    sinks = [
        (with_calendar(src), "result"),
        (quarantine(src), "quarantine"),
    ]
    queries = [
        df.writeStream.format("parquet").option("path", f"{folder}/{name}")
        .option("checkpointLocation", f"{folder}/checkpoint-{name}").trigger(availableNow=True).start()
        for df, name in sinks
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(f"{folder}/result")


def streaming_payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    p = table_path(data_dir, "payment_log")
    return stream_payment_features(spark, p, job_folder(spark, "streaming_payment_features", p))


def _fixed_model(spark: SparkSession, data_dir: str, folder: str) -> tuple[Preprocessor, LogisticRegressionModel]:
    if not path_exists(spark, f"{folder}/preparation/_SUCCESS"):
        prep, model, _ = fit_payment_model(spark, data_dir)
        model.write().overwrite().save(f"{folder}/fitted")
        write_table(spark.createDataFrame([(prep.to_json(),)], "value string"), f"{folder}/preparation", "text")
    prep = Preprocessor.from_json(spark.read.text(f"{folder}/preparation").first()[0])
    return prep, LogisticRegressionModel.load(f"{folder}/fitted")


def stream_payment_scores(
    spark: SparkSession, data_dir: str, folder: str, max_files: int | None = None, stream_path: str | None = None
) -> DataFrame:
    """Score streamed payments with one payment model for the whole life of the stream.

    The first run fits it on a static read of ``data_dir``'s payment table and
    keeps it in ``folder``; later runs load it from there, so that payments
    which arrive since then neither refit it nor change an earlier score. The
    stream reads ``stream_path`` (default: that same table)."""
    prep, model = _fixed_model(spark, data_dir, f"{folder}/model")
    p = stream_path or table_path(data_dir, "payment_log")
    src = with_calendar(read_stream(spark, p, schemas.ddl(schemas.PAYMENTS), max_files))
    scores = fraud_scores(model, src, prep, ["transaction_id"])
    q = (
        scores.writeStream.format("parquet").option("path", f"{folder}/scores")
        .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
    )
    q.awaitTermination()
    return spark.read.parquet(f"{folder}/scores")


def streaming_payment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    p = table_path(data_dir, "payment_log")
    return stream_payment_scores(spark, data_dir, job_folder(spark, "streaming_payment_scores", p))

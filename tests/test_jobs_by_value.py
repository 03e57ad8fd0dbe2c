"""Whole jobs compared row by row with their SQL, and the files they leave."""

import csv
import glob
import math

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from payrisk.plans import features, features_sql, payments, payments_sql, reports, user_model
from payrisk.sources import sinks

JOBS = {
    "feature_job": (features.feature_job, features_sql.FEATURE_JOB_SQL),
    "feature_preview": (features.feature_preview, features_sql.FEATURE_PREVIEW_SQL),
    "load_inputs": (features.load_inputs, features_sql.LOAD_INPUTS_SQL),
    "enrich_transactions": (features.enrich_transactions, features_sql.ENRICH_TRANSACTIONS_SQL),
    "label_transactions": (features.label_transactions, features_sql.LABEL_TRANSACTIONS_SQL),
    "holder_tokens": (features.holder_tokens, features_sql.HOLDER_TOKENS_SQL),
    "null_tokens": (features.null_tokens, features_sql.NULL_TOKENS_SQL),
    "timestamps_lenient": (features.timestamps_lenient, payments_sql.TIMESTAMPS_LENIENT_SQL),
    "time_features_job": (payments.time_features_job, payments_sql.TIME_FEATURES_SQL),
    "payment_time_quarantine": (payments.payment_time_quarantine, payments_sql.PAYMENT_TIME_QUARANTINE_SQL),
    "payment_preview": (payments.payment_preview, payments_sql.PAYMENT_PREVIEW_SQL),
    "impute_median": (payments.impute_median, payments_sql.IMPUTE_MEDIAN_SQL),
    "standard_scale": (payments.standard_scale, payments_sql.STANDARD_SCALE_SQL),
    "one_hot": (payments.one_hot, payments_sql.ONE_HOT_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_equals_its_sql(spark, sf_small, name):
    job, sql = JOBS[name]
    assert_same(job(spark, sf_small), sf_small, sql)


def test_design_matrix_joins_scaled_numbers_and_indicators(spark, sf_tiny):
    scaled = {r.transaction_id: r for r in payments.standard_scale(spark, sf_tiny).collect()}
    places, sizes = {}, {}
    for r in payments.one_hot(spark, sf_tiny).collect():
        places[r.transaction_id, r.column_name] = r.position
        sizes[r.column_name] = max(sizes.get(r.column_name, 0), r.position + 1)
    for r in payments.preprocess(spark, sf_tiny).collect():
        numbers = r.features[: len(payments.NUMERIC)]
        assert all(math.isclose(x, scaled[r.transaction_id][c], abs_tol=1e-9) for x, c in zip(numbers, payments.NUMERIC))
        at = len(payments.NUMERIC + payments.CALENDAR)
        for c in payments.CATEGORICAL:
            assert r.features[at : at + sizes[c]] == [float(i == places[r.transaction_id, c]) for i in range(sizes[c])]
            at += sizes[c]
        assert at == len(r.features)


def test_profile_counts_values_as_stored(spark, sf_small):
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in reports.table_profile(spark, sf_small).collect()}
    for table in ("train_users", "train_transactions"):
        columns = duck(sf_small, f"DESCRIBE SELECT * FROM {table}")[1]
        assert sum(t == table for t, _ in got) == len(columns)
        for i, (name, kind, *_) in enumerate(columns, 1):
            present = f"{name} IS NOT NULL" + (f" AND NOT isnan({name})" if kind == "DOUBLE" else "")
            ((n, filled),) = duck(sf_small, f"SELECT count(*), count(*) FILTER ({present}) FROM {table}")[1]
            named = {"BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string"}[kind]
            assert got[table, name] == (i, named, n, filled)


def test_redundancy_is_the_mean_of_the_flags_correlations(spark, sf_small):
    (row,) = reports.signal_redundancy(spark, sf_small).collect()
    flags = reports.signal_table(spark, sf_small).toPandas()[["has_fraud_error", "has_mismatch", "many_cards"]].astype(float).corr().abs()
    mean = (flags.iloc[0, 1] + flags.iloc[0, 2] + flags.iloc[1, 2]) / 3
    assert math.isclose(row.mean_abs_r, mean, abs_tol=1e-9)
    assert row.verdict == ("independent" if mean < 0.4 else "moderate" if mean < 0.7 else "high")


def test_feature_tables_are_written_and_replaced(spark, sf_tiny, tmp_path):
    features.feature_job(spark, sf_tiny, str(tmp_path))
    job = features.feature_job(spark, sf_tiny, str(tmp_path))
    for split in ("train", "test"):
        stored = spark.read.parquet(str(tmp_path / f"{split}_features"))
        assert stored.columns == features.FEATURE_COLUMNS
        assert stored.exceptAll(job.where(F.col("split") == split).drop("split")).isEmpty()
        assert stored.count() == spark.read.parquet(f"{sf_tiny}/{split}_users.parquet").count()


def test_decisions_are_written_with_a_header_and_replaced(spark, sf_tiny, tmp_path):
    out = str(tmp_path / "decisions.csv")
    sinks.write_table(spark.createDataFrame([(1, "old")], "a int, b string"), out, "csv")
    got = {r.id_user: r.is_fraud for r in user_model.score_test_users(spark, sf_tiny, output_path=out).collect()}
    stored = {}
    for path in glob.glob(f"{out}/*.csv"):
        with open(path, newline="") as f:
            header, *rows = csv.reader(f)
        assert header == ["id_user", "is_fraud"]
        stored |= {int(i): int(y) for i, y in rows}
    assert stored == got and set(got.values()) <= {0, 1}

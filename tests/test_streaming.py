"""Streaming and incremental jobs against their batch versions, over several
batches built by the test from the small tables (shuffled, rows repeated)."""

import os

from pyspark.sql import functions as F

from payrisk.operators import features as feat
from payrisk.plans import payments
from payrisk.sources import tables
from payrisk.streaming import jobs
from payrisk.streaming.state import UserSignalState


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_files(spark, src, dst, parts=4, seed=11):
    """Write ``src`` rows, shuffled and with some repeated, as ``parts`` files."""
    df = spark.read.parquet(src)
    df = df.unionByName(df.where(F.xxhash64(*df.columns) % 13 == 0))
    df.withColumn("_p", F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(parts))).repartition(parts, "_p").drop(
        "_p"
    ).write.mode("overwrite").parquet(dst)
    return dst


def test_stream_user_features_equals_batch_over_batches(spark, sf_tiny, scratch_dir):
    tx_dir = _split_files(spark, os.path.join(sf_tiny, "train_transactions.parquet"), os.path.join(scratch_dir, "tx"))
    users_path = os.path.join(sf_tiny, "train_users.parquet")
    folder = os.path.join(scratch_dir, "stream")
    got = jobs.stream_user_features(spark, users_path, tx_dir, folder, max_files=1)
    expected = feat.user_features(tables.load_users(spark, users_path), tables.load_transactions(spark, tx_dir))
    assert got.columns == expected.columns
    assert _rows(got) == _rows(expected)
    # A restart finds nothing new and keeps the same table.
    again = jobs.stream_user_features(spark, users_path, tx_dir, folder, max_files=1)
    assert _rows(again) == _rows(expected)


def test_incremental_merge_skips_replayed_batch(spark, sf_tiny, scratch_dir):
    tx_dir = _split_files(spark, os.path.join(sf_tiny, "train_transactions.parquet"), os.path.join(scratch_dir, "tx"), 3)
    users_path = os.path.join(sf_tiny, "train_users.parquet")
    users = tables.load_users(spark, users_path)
    state = UserSignalState(spark, os.path.join(scratch_dir, "state"), users)
    files = sorted(f for f in os.listdir(tx_dir) if f.endswith(".parquet"))
    first = os.path.join(tx_dir, files[0])
    assert state.merge(tables.load_transactions(spark, first), "b0")
    after_one = _rows(state.features())
    assert not state.merge(tables.load_transactions(spark, first), "b0")
    assert _rows(state.features()) == after_one
    for i, f in enumerate(files[1:], 1):
        state.merge(tables.load_transactions(spark, os.path.join(tx_dir, f)), f"b{i}")
    expected = feat.user_features(users, tables.load_transactions(spark, tx_dir))
    assert _rows(state.features()) == _rows(expected)


def test_new_files_are_merged_together(spark, sf_tiny, scratch_dir):
    source = os.path.join(sf_tiny, "train_transactions.parquet")
    tx_dir = _split_files(spark, source, os.path.join(scratch_dir, "tx"), 3)
    users_path, folder = os.path.join(sf_tiny, "train_users.parquet"), os.path.join(scratch_dir, "job")
    for versions in (1, 2, 2):
        got = jobs.merge_transaction_files(spark, users_path, tx_dir, folder)
        assert UserSignalState(spark, f"{folder}/state", tables.load_users(spark, users_path)).current() == versions
        expected = feat.user_features(tables.load_users(spark, users_path), tables.load_transactions(spark, tx_dir))
        assert _rows(got) == _rows(expected)
        if versions == 1:
            spark.read.parquet(source).limit(100).coalesce(1).write.mode("append").parquet(tx_dir)


def test_stopped_merge_leaves_previous_version(spark, sf_tiny, scratch_dir):
    users = tables.load_users(spark, os.path.join(sf_tiny, "train_users.parquet"))
    tx = tables.load_transactions(spark, os.path.join(sf_tiny, "train_transactions.parquet"))
    state = UserSignalState(spark, os.path.join(scratch_dir, "state"), users)
    state.merge(tx, "all")
    before = _rows(state.features())
    # A version folder without its committed batch list, as a stop mid-merge leaves it.
    tx.limit(5).write.parquet(os.path.join(scratch_dir, "state", "v2", "partials"))
    assert state.current() == 1 and _rows(state.features()) == before


def test_stream_payment_features_and_scores(spark, sf_tiny, scratch_dir):
    pay_dir = _split_files(spark, os.path.join(sf_tiny, "payment_log.parquet"), os.path.join(scratch_dir, "pay"), 3)
    got = jobs.stream_payment_features(spark, pay_dir, os.path.join(scratch_dir, "pf"), max_files=1)
    expected = payments.with_calendar(tables.read_payments(spark, pay_dir))
    assert _rows(got.select(*expected.columns)) == _rows(expected)
    q = spark.read.parquet(os.path.join(scratch_dir, "pf", "quarantine"))
    assert _rows(q) == _rows(payments.quarantine(tables.read_payments(spark, pay_dir)))
    scores = jobs.stream_payment_scores(spark, sf_tiny, os.path.join(scratch_dir, "ps"), max_files=1, stream_path=pay_dir)
    batch = payments.payment_scores(spark, sf_tiny)
    assert scores.count() == expected.count()
    assert set(_rows(scores)) == set(_rows(batch))
    assert scores.where((F.col("fraud_score") < 0) | (F.col("fraud_score") > 1)).count() == 0


def test_merges_fold_into_bases_and_match_batch(spark, sf_tiny, scratch_dir):
    tx_dir = _split_files(spark, os.path.join(sf_tiny, "train_transactions.parquet"), os.path.join(scratch_dir, "tx"), 5)
    users = tables.load_users(spark, os.path.join(sf_tiny, "train_users.parquet"))
    root = os.path.join(scratch_dir, "state")
    state = UserSignalState(spark, root, users, compact_every=2)
    files = sorted(os.path.join(tx_dir, f) for f in os.listdir(tx_dir) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        assert state.merge(tables.load_transactions(spark, f), f"b{i}")
        if i == 2:
            # v2 is a base and v3 a delta after it.
            merged = [tables.load_transactions(spark, g) for g in files[:3]]
            expected = feat.user_features(users, merged[0].unionByName(merged[1]).unionByName(merged[2]))
            assert _rows(state.features()) == _rows(expected)
    assert state.current() == len(files)
    assert state.merged_batches() == {f"b{i}" for i in range(len(files))}
    expected = feat.user_features(users, tables.load_transactions(spark, tx_dir))
    assert _rows(state.features()) == _rows(expected)
    # Versions folded into the newest base were removed; it and a later delta stay.
    n = len(files)
    newest_base = n - n % 2
    assert sorted(os.listdir(root)) == sorted({f"v{newest_base}", f"v{n}"})
    # Only the newest version keeps a published table.
    published = [v for v in os.listdir(root) if os.path.isdir(os.path.join(root, v, "features"))]
    assert published == [f"v{n}"]
    # A fresh object over the same folder reads the same table and skips replays.
    again = UserSignalState(spark, root, users, compact_every=2)
    assert not again.merge(tables.load_transactions(spark, files[0]), "b0")
    assert _rows(again.features()) == _rows(expected)


def test_new_payments_change_no_earlier_score(spark, sf_tiny, sf_small, scratch_dir):
    stream, folder = os.path.join(scratch_dir, "pay"), os.path.join(scratch_dir, "scores")
    pay = spark.read.parquet(os.path.join(sf_tiny, "payment_log.parquet"))
    pay.where("transaction_id % 2 = 0").write.parquet(stream)
    before = _rows(jobs.stream_payment_scores(spark, sf_tiny, folder, stream_path=stream))
    pay.where("transaction_id % 2 = 1").write.mode("append").parquet(stream)
    # The folder to learn from has other payments by now.
    after = _rows(jobs.stream_payment_scores(spark, sf_small, folder, stream_path=stream))
    assert set(before) < set(after) and len(after) == pay.count()
    assert after == _rows(payments.payment_scores(spark, sf_tiny))

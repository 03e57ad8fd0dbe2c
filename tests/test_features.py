import math

from pyspark.sql import functions as F

from payrisk.operators import features as feat
from payrisk.operators.encoding import apply_target_encoding, fit_target_encoding
from payrisk.sources import tables

from golden import EXPECTED, write_case


def _golden(spark, tmp):
    u, t = write_case(tmp)
    return tables.load_users(spark, u), tables.load_transactions(spark, t)


def test_golden_features_and_encoding(spark, scratch_dir):
    users, tx = _golden(spark, scratch_dir)
    out = feat.user_features(users, tx)
    assert out.columns == ["id_user", "traffic_type", "is_fraud", *feat.SIGNAL_COLUMNS]
    enc = apply_target_encoding(out, fit_target_encoding(out))
    rows = {r.id_user: r for r in enc.collect()}
    assert set(rows) == set(EXPECTED)
    names = ["is_fraud", *feat.SIGNAL_COLUMNS, "traffic_type_enc"]
    for uid, exp in EXPECTED.items():
        got = tuple(rows[uid][n] for n in names)
        for n, g, e in zip(names, got, exp):
            if isinstance(e, float) and math.isinf(e):
                assert math.isinf(g), (uid, n, g)
            elif isinstance(e, float):
                assert abs(g - e) < 1e-12, (uid, n, g, e)
            else:
                assert g == e, (uid, n, g, e)


def test_golden_mismatch_policies(spark, scratch_dir):
    users, tx = _golden(spark, scratch_dir)
    rows = {r.id_user: r for r in feat.mismatch_policies(users, tx).collect()}
    assert {u for u, r in rows.items() if r.null_differs} == {1, 2, 4}
    assert {u for u, r in rows.items() if r.left_known} == {2, 4}
    assert {u for u, r in rows.items() if r.both_known} == {2}


def test_strict_time_fails_naming_column(spark, scratch_dir):
    import pytest

    # made-up bad time text for the test
    df = spark.createDataFrame([("2024-01-01T00:00:00Z",), ("31/02/2024 10:00",)], "timestamp_tr string")
    with pytest.raises(Exception, match="timestamp_tr"):
        tables.with_instant(df, "timestamp_tr").collect()


def test_features_ignore_row_order_and_partitioning(spark, scratch_dir):
    users, tx = _golden(spark, scratch_dir)
    a = feat.user_features(users, tx).orderBy("id_user").collect()
    b = feat.user_features(users.repartition(3), tx.repartition(5, F.rand(7))).orderBy("id_user").collect()
    assert [tuple(r) for r in a] == [tuple(r) for r in b]


def test_users_are_not_sent_through_the_driver(spark):
    users = spark.sql("select id as id_user, timestamp'2024-01-01' as timestamp_reg, 'DE' as reg_country, 'a@b.c' as email, 'ads' as traffic_type from range(9)")
    tx = spark.sql("""select id as id_user, timestamp'2024-01-02' as timestamp_tr, 1.0D as amount, 'success' as status, 'x' as error_group,
        'c' as card_mask_hash, 'h' as card_holder, 'DE' as card_country, 'DE' as payment_country from range(9)""")
    plan = feat.user_features(users, tx)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("SortMergeJoin") == 3  # users with their values, counts and signals

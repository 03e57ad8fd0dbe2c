import pytest

from payrisk.plans import features as jobs
from payrisk.plans import features_sql as sql

from compare import assert_same

CASES = [
    (jobs.user_features, sql.USER_FEATURES_SQL),
    (jobs.test_user_features, sql.TEST_USER_FEATURES_SQL),
    (jobs.target_encoding_fit, sql.TARGET_ENCODING_FIT_SQL),
    (jobs.encode_channels, sql.ENCODE_CHANNELS_SQL),
    (jobs.seconds_to_first_tx, sql.SECONDS_TO_FIRST_TX_SQL),
    (jobs.mismatch_policies, sql.MISMATCH_POLICIES_SQL),
    (jobs.holder_email_pairs, sql.HOLDER_EMAIL_PAIRS_SQL),
    (jobs.orphan_transactions, sql.ORPHAN_TRANSACTIONS_SQL),
    (jobs.user_feature_drift, sql.USER_FEATURE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_query_matches_sql(spark, sf_small, job, query):
    assert_same(job(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("job,query", CASES[:2], ids=["user_features_odd", "test_user_features_odd"])
def test_feature_query_matches_sql_on_odd_rows(spark, data_root, job, query):
    import os

    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, query)

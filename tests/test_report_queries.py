import os

import pytest

from payrisk.plans import reports as jobs
from payrisk.plans import reports_sql as sql

from compare import assert_same

CASES = [
    (jobs.class_balance, sql.CLASS_BALANCE_SQL),
    (jobs.traffic_mix, sql.TRAFFIC_MIX_SQL),
    (jobs.channel_fraud_rate, sql.CHANNEL_FRAUD_RATE_SQL),
    (jobs.transaction_type_mix, sql.TRANSACTION_TYPE_MIX_SQL),
    (jobs.amount_box, sql.AMOUNT_BOX_SQL),
    (jobs.user_tx_counts, sql.USER_TX_COUNTS_SQL),
    (jobs.tx_count_summary, sql.TX_COUNT_SUMMARY_SQL),
    (jobs.tx_count_p95, sql.TX_COUNT_P95_SQL),
    (jobs.fraud_error_rate, sql.FRAUD_ERROR_RATE_SQL),
    (jobs.night_rate, sql.NIGHT_RATE_SQL),
    (jobs.mismatch_rate, sql.MISMATCH_RATE_SQL),
    (jobs.name_match_rate, sql.NAME_MATCH_RATE_SQL),
    (jobs.mean_unique_cards, sql.MEAN_UNIQUE_CARDS_SQL),
    (jobs.unique_cards_mix, sql.UNIQUE_CARDS_MIX_SQL),
    (jobs.mean_success_rate, sql.MEAN_SUCCESS_RATE_SQL),
    (jobs.first_tx_delay_summary, sql.FIRST_TX_DELAY_SUMMARY_SQL),
    (jobs.instant_rate, sql.INSTANT_RATE_SQL),
    (jobs.instant_lift, sql.INSTANT_LIFT_SQL),
    (jobs.signal_table, sql.SIGNAL_TABLE_SQL),
    (jobs.top_active_users, sql.TOP_ACTIVE_USERS_SQL),
    (jobs.fraud_in_top_users, sql.FRAUD_IN_TOP_USERS_SQL),
    (jobs.ranked_counts, sql.RANKED_COUNTS_SQL),
    (jobs.missing_values, sql.MISSING_VALUES_SQL),
    (jobs.channel_signal_rates, sql.CHANNEL_SIGNAL_RATES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_small, job, query):
    assert_same(job(spark, sf_small), sf_small, query)


@pytest.mark.parametrize("job,query", [CASES[4], CASES[6], CASES[15]], ids=["amount_box", "tx_count_summary", "first_tx_delay_summary"])
def test_boxes_on_odd_rows(spark, data_root, job, query):
    odd = os.path.join(data_root, "odd")
    assert_same(job(spark, odd), odd, query)


def test_summary_values_equal_their_reports(spark, sf_small):
    summary = {r.signal: r for r in jobs.signal_summary(spark, sf_small).collect()}
    for signal, job in [("instant_payment", jobs.instant_rate), ("fraud_error", jobs.fraud_error_rate),
                        ("night_payment", jobs.night_rate), ("country_mismatch", jobs.mismatch_rate)]:
        per_class = {r.is_fraud: r.pct for r in job(spark, sf_small).collect()}
        assert summary[signal].fraud_value == pytest.approx(per_class.get(1))
        assert summary[signal].legit_value == pytest.approx(per_class.get(0))


def test_exploration_sections_equal_their_reports(spark, sf_small):
    rep = jobs.exploration_report(spark, sf_small)
    mix = {(r.is_fraud, r.item): r.value for r in rep.where("section = 'transaction_type_mix'").collect()}
    want = {(r.is_fraud, f"{r.transaction_type}:share"): r.share for r in jobs.transaction_type_mix(spark, sf_small).collect()}
    assert mix.keys() == want.keys()
    assert all(mix[k] == pytest.approx(want[k]) for k in want)
    amount = {(r.is_fraud, r.item): r.value for r in rep.where("section = 'amount'").collect()}
    for r in jobs.amount_box(spark, sf_small).collect():
        for c in ("n", "q1", "median", "q3"):
            assert amount[(r.is_fraud, c)] == pytest.approx(float(r[c]))
    plain = {(r.section, r.item): r.value for r in rep.where("is_fraud IS NULL").collect()}
    for r in jobs.table_profile(spark, sf_small).collect():
        assert plain["table_profile", f"{r.table_name}.{r.column_name}:non_null"] == r.non_null
    for r in jobs.channel_fraud_rate(spark, sf_small).collect():
        assert plain["channel_fraud_rate", f"{r.traffic_type}:fraud_pct"] == pytest.approx(r.fraud_pct)
    for r in jobs.signal_summary(spark, sf_small).collect():
        assert plain["signal_summary", f"{r.signal}:fraud_value"] == pytest.approx(r.fraud_value)
    assert plain["signal_redundancy", "mean_abs_r"] == pytest.approx(jobs.signal_redundancy(spark, sf_small).first().mean_abs_r)
    top = jobs.fraud_in_top_users(spark, sf_small).first()
    assert (plain["top_users", "top_users"], plain["top_users", "fraud_users"]) == (top.top_users, top.fraud_users)

"""Reference SQL (DuckDB dialect) for the report queries, used by the tests."""

# White space as Python's str.split() sees it.
_WS = r"'[\s\x0b\x1c-\x1f\x85\p{Z}]+'"

# Per labelled active user signals.
_SIGNALS = """
WITH u AS (SELECT * FROM train_users WHERE is_fraud IS NOT NULL),
pairs AS (
  SELECT DISTINCT t.id_user, t.card_holder, u.email
  FROM train_transactions t JOIN u USING (id_user)
  WHERE t.card_holder IS NOT NULL AND u.email IS NOT NULL),
nm AS (
  SELECT id_user, max(CASE WHEN coalesce(list_bool_or(list_transform(
    list_filter(string_split_regex(lower(card_holder), """ + _WS + """), lambda x: length(x) > 2),
    lambda x: contains(lower(email), x))), false) THEN 1 ELSE 0 END) AS name_match
  FROM pairs GROUP BY id_user),
s0 AS (
  SELECT t.id_user, any_value(u.is_fraud) AS is_fraud, any_value(u.traffic_type) AS traffic_type,
    count(*)::BIGINT AS tx_count,
    max(CASE WHEN t.error_group = 'fraud' THEN 1 ELSE 0 END) AS has_fraud_error,
    max(CASE WHEN ((epoch_us(CAST(t.timestamp_tr AS TIMESTAMPTZ)) // 3600000000) % 24) BETWEEN 0 AND 5 THEN 1 ELSE 0 END) AS has_night,
    max(CASE WHEN t.card_country IS NULL OR u.reg_country IS NULL OR t.card_country <> u.reg_country THEN 1 ELSE 0 END) AS mismatch_any,
    max(CASE WHEN t.card_country <> u.reg_country THEN 1 ELSE 0 END) AS mismatch_known,
    count(DISTINCT t.card_mask_hash)::BIGINT AS unique_cards,
    count(CASE WHEN t.status = 'success' THEN 1 END) AS success_rows,
    (min(epoch_us(CAST(t.timestamp_tr AS TIMESTAMPTZ))) - epoch_us(CAST(any_value(u.timestamp_reg) AS TIMESTAMPTZ))) / 1e6 AS delay
  FROM train_transactions t JOIN u USING (id_user) GROUP BY t.id_user),
s AS (SELECT s0.*, success_rows / tx_count AS success_rate, coalesce(nm.name_match, 0) AS name_match
      FROM s0 LEFT JOIN nm USING (id_user))
"""

_LTX = """
WITH ltx AS (SELECT t.*, u.is_fraud FROM train_transactions t JOIN train_users u USING (id_user)
             WHERE u.is_fraud IS NOT NULL)
"""


def _rate(cond: str) -> str:
    return _SIGNALS + f"""
SELECT is_fraud, count(*)::BIGINT AS users, 100.0 * count(*) FILTER (WHERE {cond}) / count(*) AS pct
FROM s GROUP BY is_fraud
"""


def _box(values_cte: str, value: str, n_name: str, extra: str = "") -> str:
    return values_cte + f""",
q AS (SELECT is_fraud, count(*) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
             quantile_cont({value}, 0.75) AS q3 {extra} FROM vals GROUP BY is_fraud)
SELECT q.is_fraud, q.n::BIGINT AS {n_name}, q.q1, q.median, q.q3,
  min({value}) FILTER (WHERE {value} >= q1 - 1.5 * (q3 - q1) AND {value} <= q3 + 1.5 * (q3 - q1)) AS low_whisker,
  max({value}) FILTER (WHERE {value} >= q1 - 1.5 * (q3 - q1) AND {value} <= q3 + 1.5 * (q3 - q1)) AS high_whisker,
  (count(*) FILTER (WHERE {value} < q1 - 1.5 * (q3 - q1) OR {value} > q3 + 1.5 * (q3 - q1)))::BIGINT AS outliers
  {", any_value(q.mean) AS mean" if extra else ""}
FROM vals JOIN q USING (is_fraud) GROUP BY q.is_fraud, q.n, q.q1, q.median, q.q3
"""


CLASS_BALANCE_SQL = """
SELECT is_fraud, count(*)::BIGINT AS users,
  round_even(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM train_users WHERE is_fraud IS NOT NULL GROUP BY is_fraud
"""

TRAFFIC_MIX_SQL = """
SELECT is_fraud, traffic_type, count(*)::BIGINT AS users,
  count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS share
FROM train_users WHERE is_fraud IS NOT NULL AND traffic_type IS NOT NULL GROUP BY is_fraud, traffic_type
"""

CHANNEL_FRAUD_RATE_SQL = """
SELECT traffic_type, count(*)::BIGINT AS users, 100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_pct
FROM train_users WHERE is_fraud IS NOT NULL AND traffic_type IS NOT NULL GROUP BY traffic_type
"""

TRANSACTION_TYPE_MIX_SQL = _LTX + """
SELECT is_fraud, transaction_type, count(*)::BIGINT AS n,
  count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS share
FROM ltx WHERE transaction_type IS NOT NULL GROUP BY is_fraud, transaction_type
"""

AMOUNT_BOX_SQL = _box(_LTX + ", vals AS (SELECT is_fraud, amount FROM ltx WHERE amount IS NOT NULL AND NOT isnan(amount))", "amount", "n")

USER_TX_COUNTS_SQL = _SIGNALS + "SELECT id_user, is_fraud, tx_count FROM s"

TX_COUNT_SUMMARY_SQL = _box(_SIGNALS + ", vals AS (SELECT is_fraud, tx_count FROM s)", "tx_count", "users", ", avg(tx_count) AS mean")

TX_COUNT_P95_SQL = _SIGNALS + """
SELECT quantile_cont(tx_count, 0.95) AS p95, 1.5 * quantile_cont(tx_count, 0.95) AS cap FROM s
"""

FRAUD_ERROR_RATE_SQL = _rate("has_fraud_error = 1")
NIGHT_RATE_SQL = _rate("has_night = 1")
MISMATCH_RATE_SQL = _rate("mismatch_any = 1")
NAME_MATCH_RATE_SQL = _rate("name_match = 1")

MEAN_UNIQUE_CARDS_SQL = _SIGNALS + """
SELECT is_fraud, count(*)::BIGINT AS users, avg(unique_cards) AS mean_cards FROM s GROUP BY is_fraud
"""

UNIQUE_CARDS_MIX_SQL = _SIGNALS + """
SELECT is_fraud, unique_cards AS cards, count(*)::BIGINT AS users,
  count(*) / sum(count(*)) OVER (PARTITION BY is_fraud) AS share
FROM s GROUP BY is_fraud, unique_cards
"""

MEAN_SUCCESS_RATE_SQL = _SIGNALS + """
SELECT is_fraud, count(*)::BIGINT AS users, 100.0 * avg(success_rate) AS pct FROM s GROUP BY is_fraud
"""

FIRST_TX_DELAY_SUMMARY_SQL = _box(_SIGNALS + ", vals AS (SELECT is_fraud, delay FROM s WHERE delay > 0)", "delay", "users")

INSTANT_RATE_SQL = _SIGNALS + """
SELECT is_fraud, count(*)::BIGINT AS users, 100.0 * count(*) FILTER (WHERE delay < 60) / count(*) AS pct
FROM s WHERE delay > 0 GROUP BY is_fraud
"""

INSTANT_LIFT_SQL = _SIGNALS + """,
r AS (SELECT is_fraud, 100.0 * count(*) FILTER (WHERE delay < 60) / count(*) AS pct FROM s WHERE delay > 0 GROUP BY is_fraud),
one AS (SELECT coalesce(max(pct) FILTER (WHERE is_fraud = 1), 0.0) AS fraud_pct,
               coalesce(max(pct) FILTER (WHERE is_fraud = 0), 1.0) AS legit_pct FROM r)
SELECT fraud_pct, legit_pct, CASE WHEN legit_pct <> 0 THEN fraud_pct / legit_pct END AS lift FROM one
"""

SIGNAL_TABLE_SQL = _SIGNALS + """
SELECT id_user, is_fraud, has_fraud_error::INT AS has_fraud_error, mismatch_known::INT AS has_mismatch,
  unique_cards, CASE WHEN unique_cards > 2 THEN 1 ELSE 0 END::INT AS many_cards FROM s
"""

TOP_ACTIVE_USERS_SQL = _SIGNALS + """
SELECT row_number() OVER (ORDER BY tx_count DESC, id_user)::INT AS rank, id_user, is_fraud, tx_count
FROM s ORDER BY tx_count DESC, id_user LIMIT 10
"""

FRAUD_IN_TOP_USERS_SQL = _SIGNALS + """,
top AS (SELECT * FROM s ORDER BY tx_count DESC, id_user LIMIT 10)
SELECT count(*)::BIGINT AS top_users, (count(*) FILTER (WHERE is_fraud = 1))::BIGINT AS fraud_users FROM top
"""

RANKED_COUNTS_SQL = """
SELECT transaction_type, count(*)::BIGINT AS n,
  row_number() OVER (ORDER BY count(*) DESC, transaction_type)::INT AS rank
FROM train_transactions WHERE transaction_type IS NOT NULL GROUP BY transaction_type
"""

MISSING_VALUES_SQL = """
SELECT 'train_users' AS table_name, 'timestamp_reg' AS column_name, count(*) FILTER (WHERE timestamp_reg IS NULL) AS missing FROM train_users
UNION ALL SELECT 'train_users', 'reg_country', count(*) FILTER (WHERE reg_country IS NULL) FROM train_users
UNION ALL SELECT 'train_users', 'email', count(*) FILTER (WHERE email IS NULL) FROM train_users
UNION ALL SELECT 'train_users', 'traffic_type', count(*) FILTER (WHERE traffic_type IS NULL) FROM train_users
UNION ALL SELECT 'train_users', 'is_fraud', count(*) FILTER (WHERE is_fraud IS NULL) FROM train_users
UNION ALL SELECT 'train_users', 'id_user', count(*) FILTER (WHERE id_user IS NULL) FROM train_users
UNION ALL SELECT 'train_transactions', 'id_user', count(*) FILTER (WHERE id_user IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'timestamp_tr', count(*) FILTER (WHERE timestamp_tr IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'amount', count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'status', count(*) FILTER (WHERE status IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'error_group', count(*) FILTER (WHERE error_group IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'transaction_type', count(*) FILTER (WHERE transaction_type IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'card_mask_hash', count(*) FILTER (WHERE card_mask_hash IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'card_country', count(*) FILTER (WHERE card_country IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'payment_country', count(*) FILTER (WHERE payment_country IS NULL) FROM train_transactions
UNION ALL SELECT 'train_transactions', 'card_holder', count(*) FILTER (WHERE card_holder IS NULL) FROM train_transactions
"""
MISSING_VALUES_SQL = "SELECT table_name, column_name, missing::BIGINT AS missing FROM (" + MISSING_VALUES_SQL + ") WHERE missing > 0"

CHANNEL_SIGNAL_RATES_SQL = _SIGNALS + """
SELECT traffic_type, is_fraud, count(*)::BIGINT AS users,
  100.0 * count(*) FILTER (WHERE has_fraud_error = 1) / count(*) AS fraud_error_pct,
  100.0 * count(*) FILTER (WHERE mismatch_any = 1) / count(*) AS mismatch_pct,
  avg(unique_cards) AS mean_cards,
  100.0 * count(*) FILTER (WHERE has_night = 1) / count(*) AS night_pct,
  100.0 * count(*) FILTER (WHERE name_match = 1) / count(*) AS name_match_pct,
  100.0 * avg(success_rate) AS success_pct
FROM s GROUP BY traffic_type, is_fraud
"""

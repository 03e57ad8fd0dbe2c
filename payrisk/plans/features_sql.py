"""Reference SQL (DuckDB dialect) for the feature queries, used by the tests.

Each constant computes the same table as the job of the same name over the
raw tables registered as views under their own names.
"""

# Instants as microseconds since the epoch from the ISO 8601 text.
_TIMES = """
u AS (
  SELECT id_user, traffic_type, @LABEL@ reg_country, email,
         epoch_us(CAST(timestamp_reg AS TIMESTAMPTZ)) AS reg_us
  FROM @USERS@),
t AS (
  SELECT id_user, epoch_us(CAST(timestamp_tr AS TIMESTAMPTZ)) AS tr_us, amount, status,
         error_group, card_mask_hash, card_country, payment_country, card_holder
  FROM @TX@)
"""

# White space as Python's str.split() sees it.
_WS = r"'[\s\x0b\x1c-\x1f\x85\p{Z}]+'"

_FEATURES = """
WITH """ + _TIMES + """,
e AS (SELECT t.*, u.reg_country, u.email FROM t JOIN u USING (id_user)),
agg AS (
  SELECT id_user,
    min(tr_us) AS first_us,
    max(CASE WHEN ((tr_us // 3600000000) % 24) BETWEEN 0 AND 5 THEN 1 ELSE 0 END) AS night,
    max(CASE WHEN card_country IS NOT NULL AND (reg_country IS NULL OR card_country <> reg_country) THEN 1 ELSE 0 END) AS cm,
    max(CASE WHEN payment_country IS NOT NULL AND (reg_country IS NULL OR payment_country <> reg_country) THEN 1 ELSE 0 END) AS pm,
    count(CASE WHEN amount IS NOT NULL AND NOT isnan(amount) THEN 1 END) AS n_amount,
    count(DISTINCT card_mask_hash) AS cards,
    count(CASE WHEN status = 'success' THEN 1 END) AS n_success,
    max(CASE WHEN error_group = 'fraud' THEN 1 ELSE 0 END) AS fe
  FROM e GROUP BY id_user),
pairs AS (
  SELECT DISTINCT id_user, card_holder, email FROM e
  WHERE card_holder IS NOT NULL AND email IS NOT NULL),
nm AS (
  SELECT id_user, max(CASE WHEN coalesce(list_bool_or(list_transform(
      list_filter(string_split_regex(lower(card_holder), """ + _WS + """), lambda x: length(x) > 2),
      lambda x: contains(lower(email), x))), false) THEN 1 ELSE 0 END) AS m
  FROM pairs GROUP BY id_user)
SELECT u.id_user, u.traffic_type, @LABEL_OUT@
  CASE WHEN a.first_us - u.reg_us < 60000000 THEN 1 ELSE 0 END::INT AS is_instant_registration,
  coalesce(a.night, 0)::INT AS has_night_tx,
  coalesce(a.cm, 0)::INT AS is_country_mismatch,
  coalesce(a.pm, 0)::INT AS is_pay_mismatch,
  coalesce(a.n_amount, 0)::BIGINT AS total_transactions,
  coalesce(a.cards, 0)::BIGINT AS total_unique_cards,
  CASE WHEN coalesce(a.n_amount, 0) > 0 THEN a.n_success / a.n_amount
       WHEN coalesce(a.n_success, 0) > 0 THEN 'inf'::DOUBLE ELSE 0.0 END AS success_rate,
  (coalesce(a.n_amount, 0) - coalesce(a.n_success, 0))::BIGINT AS failed_tx_count,
  coalesce(a.fe, 0)::INT AS has_fraud_error,
  coalesce(nm.m, 0)::INT AS has_name_email_match
FROM u LEFT JOIN agg a USING (id_user) LEFT JOIN nm USING (id_user)
"""



def _features_sql(label: str, users: str, tx: str, label_out: str) -> str:
    return (
        _FEATURES.replace("@LABEL_OUT@", label_out).replace("@LABEL@", label)
        .replace("@USERS@", users).replace("@TX@", tx)
    )


USER_FEATURES_SQL = _features_sql("is_fraud,", "train_users", "train_transactions", "u.is_fraud,")

TEST_USER_FEATURES_SQL = _features_sql("", "test_users", "test_transactions", "")

# The per-user signals, in the order of the feature table.
_SIGNAL_NAMES = [
    "is_instant_registration", "has_night_tx", "is_country_mismatch", "is_pay_mismatch",
    "total_transactions", "total_unique_cards", "success_rate", "failed_tx_count",
    "has_fraud_error", "has_name_email_match",
]


def _drift_side(view: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS signal, count(*)::BIGINT AS n, avg(CASE WHEN isfinite({c}::DOUBLE) THEN {c}::DOUBLE END) AS m, "
        f"100.0 * count(*) FILTER (WHERE {c} <> 0) / count(*) AS nz FROM {view}"
        for c in _SIGNAL_NAMES
    )


USER_FEATURE_DRIFT_SQL = (
    "WITH tr AS (" + USER_FEATURES_SQL + "), te AS (" + TEST_USER_FEATURES_SQL + "),\n"
    "a AS (" + _drift_side("tr") + "),\nb AS (" + _drift_side("te") + ")\n"
    "SELECT a.signal, a.n AS train_users, b.n AS test_users, a.m AS train_mean, b.m AS test_mean,\n"
    "  b.m - a.m AS mean_shift, a.nz AS train_nonzero_pct, b.nz AS test_nonzero_pct\n"
    "FROM a JOIN b USING (signal)"
)

TARGET_ENCODING_FIT_SQL = """
SELECT traffic_type, count(is_fraud)::BIGINT AS labelled_users, avg(is_fraud) AS fraud_mean
FROM train_users WHERE traffic_type IS NOT NULL GROUP BY traffic_type
UNION ALL
SELECT NULL, count(is_fraud)::BIGINT, avg(is_fraud) FROM train_users
"""

ENCODE_CHANNELS_SQL = """
WITH m AS (SELECT traffic_type, avg(is_fraud) AS enc FROM train_users
           WHERE traffic_type IS NOT NULL GROUP BY traffic_type),
g AS (SELECT avg(is_fraud) AS d FROM train_users),
both_sides AS (
  SELECT id_user, 'train' AS split, traffic_type FROM train_users
  UNION ALL SELECT id_user, 'test', traffic_type FROM test_users)
SELECT b.id_user, b.split, b.traffic_type, coalesce(m.enc, g.d) AS traffic_type_enc
FROM both_sides b LEFT JOIN m USING (traffic_type), g
"""

SECONDS_TO_FIRST_TX_SQL = """
SELECT t.id_user,
  (min(epoch_us(CAST(t.timestamp_tr AS TIMESTAMPTZ))) - epoch_us(CAST(any_value(u.timestamp_reg) AS TIMESTAMPTZ))) / 1e6 AS seconds
FROM train_transactions t JOIN train_users u USING (id_user)
GROUP BY t.id_user
"""

MISMATCH_POLICIES_SQL = """
SELECT t.id_user,
  max(CASE WHEN t.card_country IS NOT NULL AND (u.reg_country IS NULL OR t.card_country <> u.reg_country) THEN 1 ELSE 0 END)::INT AS left_known,
  max(CASE WHEN t.card_country IS NULL OR u.reg_country IS NULL OR t.card_country <> u.reg_country THEN 1 ELSE 0 END)::INT AS null_differs,
  max(CASE WHEN t.card_country <> u.reg_country THEN 1 ELSE 0 END)::INT AS both_known
FROM train_transactions t JOIN train_users u USING (id_user)
GROUP BY t.id_user
"""

HOLDER_EMAIL_PAIRS_SQL = """
WITH pairs AS (
  SELECT DISTINCT t.id_user, t.card_holder, u.email
  FROM train_transactions t JOIN train_users u USING (id_user)
  WHERE t.card_holder IS NOT NULL AND u.email IS NOT NULL)
SELECT id_user, card_holder, email,
  CASE WHEN coalesce(list_bool_or(list_transform(
    list_filter(string_split_regex(lower(card_holder), """ + _WS + """), lambda x: length(x) > 2),
    lambda x: contains(lower(email), x))), false) THEN 1 ELSE 0 END::INT AS match
FROM pairs
"""

ORPHAN_TRANSACTIONS_SQL = """
SELECT id_user, count(*)::BIGINT AS rows,
  min(CAST(timestamp_tr AS TIMESTAMPTZ)) AS first_seen,
  max(CAST(timestamp_tr AS TIMESTAMPTZ)) AS last_seen
FROM train_transactions
WHERE id_user NOT IN (SELECT id_user FROM train_users)
GROUP BY id_user
"""

_SIGNALS = """is_instant_registration, has_night_tx, is_country_mismatch, is_pay_mismatch, total_transactions,
  total_unique_cards, success_rate, failed_tx_count, has_fraud_error, has_name_email_match"""

FEATURE_JOB_SQL = """
WITH signals AS (
  SELECT id_user, 'train' AS split, is_fraud, traffic_type, """ + _SIGNALS + """ FROM (""" + USER_FEATURES_SQL + """)
  UNION ALL SELECT id_user, 'test', NULL, traffic_type, """ + _SIGNALS + """ FROM (""" + TEST_USER_FEATURES_SQL + """)),
channels AS (SELECT traffic_type, avg(is_fraud) AS fraud_rate FROM train_users WHERE traffic_type IS NOT NULL GROUP BY traffic_type)
SELECT id_user, split, is_fraud, """ + _SIGNALS + """,
  coalesce(fraud_rate, (SELECT avg(is_fraud) FROM train_users)) AS traffic_type_enc
FROM signals LEFT JOIN channels USING (traffic_type)
"""

FEATURE_PREVIEW_SQL = "SELECT * EXCLUDE split FROM (" + FEATURE_JOB_SQL + ") WHERE split = 'train' ORDER BY id_user LIMIT 5"

_PAID_AT = "* REPLACE (CAST(timestamp_tr AS TIMESTAMPTZ) AS timestamp_tr)"

LOAD_INPUTS_SQL = "SELECT " + _PAID_AT + " FROM train_transactions"

ENRICH_TRANSACTIONS_SQL = """
SELECT t.""" + _PAID_AT + """, reg_country, email, CAST(timestamp_reg AS TIMESTAMPTZ) AS timestamp_reg
FROM train_transactions t LEFT JOIN train_users USING (id_user)
"""

LABEL_TRANSACTIONS_SQL = """
SELECT t.""" + _PAID_AT + """, CAST(timestamp_reg AS TIMESTAMPTZ) AS timestamp_reg, reg_country, email, traffic_type, is_fraud
FROM train_transactions t JOIN train_users USING (id_user)
"""

HOLDER_TOKENS_SQL = """
SELECT id_user, card_holder, email, unnest(list_filter(
  string_split_regex(lower(card_holder), """ + _WS + """), lambda x: length(x) > 2)) AS token
FROM (SELECT DISTINCT id_user, card_holder, email FROM train_transactions JOIN train_users USING (id_user)
      WHERE card_holder IS NOT NULL AND email IS NOT NULL)
"""

_TOKENS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA',
  'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

NULL_TOKENS_SQL = "SELECT id_user, timestamp_tr, CASE WHEN NOT isnan(amount) THEN amount END AS amount, " + ", ".join(
    f"CASE WHEN {c} NOT IN {_TOKENS} THEN {c} END AS {c}"
    for c in ("status", "error_group", "transaction_type", "card_mask_hash", "card_country", "payment_country", "card_holder")
) + " FROM train_transactions"

"""Reference SQL (DuckDB dialect) for the account jobs, used by the tests."""

VALIDATE_INPUTS_SQL = """
WITH u AS (
  SELECT 'train' AS side, id_user, timestamp_reg FROM train_users
  UNION ALL SELECT 'test', id_user, timestamp_reg FROM test_users),
t AS (
  SELECT 'train' AS side, * FROM train_transactions
  UNION ALL SELECT 'test', * FROM test_transactions),
sides AS (SELECT unnest(['train', 'test']) AS side),
failed AS (
  SELECT side, 'repeated_transaction' AS check_name, n - 1 AS failed_rows
  FROM (SELECT side, count(*) AS n FROM t GROUP BY side, id_user, timestamp_tr, amount, status, error_group, transaction_type,
          card_mask_hash, card_country, payment_country, card_holder)
  UNION ALL SELECT side, 'unknown_user', 1 FROM t WHERE (side, id_user) NOT IN (SELECT (side, id_user) FROM u)
  UNION ALL SELECT side, 'unreadable_payment_time', 1 FROM t
    WHERE timestamp_tr IS NOT NULL AND try_cast(timestamp_tr AS TIMESTAMPTZ) IS NULL
  UNION ALL SELECT side, 'unreadable_registration_time', 1 FROM u
    WHERE timestamp_reg IS NOT NULL AND try_cast(timestamp_reg AS TIMESTAMPTZ) IS NULL
  UNION ALL SELECT t.side, 'payment_before_registration', 1 FROM t JOIN u USING (side, id_user)
    WHERE try_cast(timestamp_tr AS TIMESTAMPTZ) < try_cast(timestamp_reg AS TIMESTAMPTZ)
  UNION ALL SELECT side, 'user_on_both_sides', 1 FROM u
    WHERE id_user IN (SELECT id_user FROM train_users INTERSECT SELECT id_user FROM test_users)),
names AS (SELECT unnest(['repeated_transaction', 'unknown_user', 'unreadable_payment_time', 'unreadable_registration_time',
  'payment_before_registration', 'user_on_both_sides']) AS check_name)
SELECT side, check_name, coalesce(sum(failed_rows), 0)::BIGINT AS failed_rows
FROM sides CROSS JOIN names LEFT JOIN failed USING (side, check_name)
GROUP BY side, check_name
"""

TRANSACTION_HISTORY_SQL = """
WITH t AS (
  SELECT id_user, CAST(timestamp_tr AS TIMESTAMPTZ) AS tr_at, amount, status, card_mask_hash FROM train_transactions),
first_use AS (SELECT id_user, card_mask_hash, min(tr_at) AS first_at FROM t WHERE tr_at IS NOT NULL GROUP BY ALL),
timed AS (
  SELECT *, count(*) OVER (PARTITION BY id_user ORDER BY tr_at
      RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS attempts_24h,
    sum(CASE WHEN status = 'success' AND amount > 0 AND NOT isnan(amount) THEN amount END) OVER (PARTITION BY id_user ORDER BY tr_at
      RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS paid
  FROM t WHERE tr_at IS NOT NULL)
SELECT id_user, tr_at AS timestamp_tr, amount, card_mask_hash, attempts_24h, coalesce(paid, 0.0) AS amount_usd_7d,
  floor((epoch_us(tr_at) - epoch_us(CAST(timestamp_reg AS TIMESTAMPTZ))) / 86400000000)::INT AS account_age_days,
  CASE WHEN card_mask_hash IS NOT NULL AND tr_at = first_at THEN 1 ELSE 0 END AS is_new_card
FROM timed LEFT JOIN first_use USING (id_user, card_mask_hash) LEFT JOIN train_users USING (id_user)
UNION ALL SELECT id_user, tr_at, amount, card_mask_hash, NULL, NULL, NULL, NULL FROM t WHERE tr_at IS NULL
"""

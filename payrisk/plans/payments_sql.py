"""Reference SQL (DuckDB dialect) for the payment jobs, used by the tests."""

_READABLE = r"""regexp_full_match(transaction_time,
  '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})')"""
_PAID_AT = "CASE WHEN " + _READABLE + " THEN try_cast(transaction_time AS TIMESTAMPTZ) END"

TIMESTAMPS_LENIENT_SQL = "SELECT transaction_id, " + _PAID_AT + " AS transaction_time FROM payment_log"

PAYMENT_TIME_QUARANTINE_SQL = """
SELECT transaction_id, id_user, transaction_time FROM payment_log
WHERE transaction_time IS NOT NULL AND """ + _PAID_AT + """ IS NULL
"""

TIME_FEATURES_SQL = """
SELECT * EXCLUDE paid_at, hour(paid_at)::INT AS transaction_time_hour, (isodow(paid_at) - 1)::INT AS transaction_time_dayofweek,
  coalesce((isodow(paid_at) > 5)::INT, 0) AS transaction_time_is_weekend
FROM (SELECT *, (""" + _PAID_AT + """) AT TIME ZONE 'UTC' AS paid_at FROM payment_log)
"""

PAYMENT_PREVIEW_SQL = "SELECT * FROM (" + TIME_FEATURES_SQL + ") ORDER BY transaction_id LIMIT 5"

_NUMBERS = ("amount", "amount_usd_7d", "account_age_days", "attempts_24h")

IMPUTE_MEDIAN_SQL = "SELECT transaction_id, " + ", ".join(
    f"coalesce({c}, (SELECT median({c}) FROM payment_log))::DOUBLE AS {c}" for c in _NUMBERS
) + " FROM payment_log"

STANDARD_SCALE_SQL = "SELECT transaction_id, " + ", ".join(
    f"({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () AS {c}" for c in _NUMBERS
) + " FROM (" + IMPUTE_MEDIAN_SQL + ")"

_TEXTS = ("payment_method", "merchant_category", "device_os", "ip_country", "card_country", "is_3ds")

ONE_HOT_SQL = """
WITH stored AS (""" + " UNION ALL ".join(
    f"SELECT transaction_id, '{c}' AS column_name, {c}::VARCHAR AS category FROM payment_log" for c in _TEXTS
) + """),
modes AS (
  SELECT column_name, category AS fill FROM stored WHERE category IS NOT NULL GROUP BY column_name, category
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) = 1)
SELECT transaction_id, column_name, coalesce(category, fill) AS category,
  (dense_rank() OVER (PARTITION BY column_name ORDER BY coalesce(category, fill)) - 1)::INT AS position
FROM stored JOIN modes USING (column_name)
"""

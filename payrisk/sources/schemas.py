"""Declared column types of the raw inputs, in stored order.

Raw tables keep their time columns as ISO 8601 text; the readers in
``payrisk.sources.tables`` turn them into UTC instants.
"""

from __future__ import annotations

USERS = [
    ("id_user", "bigint"),
    ("timestamp_reg", "string"),
    ("reg_country", "string"),
    ("email", "string"),
    ("traffic_type", "string"),
    ("is_fraud", "int"),
]

TRANSACTIONS = [
    ("id_user", "bigint"),
    ("timestamp_tr", "string"),
    ("amount", "double"),
    ("status", "string"),
    ("error_group", "string"),
    ("transaction_type", "string"),
    ("card_mask_hash", "string"),
    ("card_country", "string"),
    ("payment_country", "string"),
    ("card_holder", "string"),
]

PAYMENTS = [
    ("transaction_id", "bigint"),
    ("id_user", "bigint"),
    ("transaction_time", "string"),
    ("amount", "double"),
    ("amount_usd_7d", "double"),
    ("account_age_days", "int"),
    ("attempts_24h", "int"),
    ("payment_method", "string"),
    ("merchant_category", "string"),
    ("device_os", "string"),
    ("ip_country", "string"),
    ("card_country", "string"),
    ("is_3ds", "boolean"),
    ("is_fraud", "int"),
]

# Time columns of each raw table, parsed into instants on load.
TIME_COLUMNS = {
    "users": "timestamp_reg",
    "transactions": "timestamp_tr",
    "payments": "transaction_time",
}


def ddl(columns: list[tuple[str, str]]) -> str:
    """Spark DDL string for a list of (name, type) pairs."""
    return ", ".join(f"`{n}` {t}" for n, t in columns)

"""Per-user fraud signals from users and their payment attempts.

Plan shape: the transaction side is reduced before any join, in two
aggregations that combine partially on every map task, so an account holding
a large share of all rows never lands whole in one task:

* numeric partials per user (earliest attempt, night flag, amount and success
  counts, fraud error), all fixed-width buffers, so Spark hash-aggregates them;
* the distinct (user, kind, value) pairs of cards, holder names, card
  countries and payment countries. A user has few distinct values of each, so
  this table is small next to the transactions.

Only the pairs are joined to the users (email, registration country) to
decide name matches and country mismatches; the per-user results are then
left-joined onto the users, which keeps inactive users and drops
transactions of unknown users. Both reduced tables merge by min, max, sum and
union, which the incremental and streaming jobs rely on.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.countries import country_differs
from payrisk.functions.numeric import any_flag, flag
from payrisk.functions.text import holder_tokens, name_in_email
from payrisk.functions.time import MICROS_PER_SECOND, elapsed_seconds, epoch_micros, is_night
from payrisk.operators.skew import hot_keys, salted_user_join

SIGNAL_COLUMNS = [
    "is_instant_registration",
    "has_night_tx",
    "is_country_mismatch",
    "is_pay_mismatch",
    "total_transactions",
    "total_unique_cards",
    "success_rate",
    "failed_tx_count",
    "has_fraud_error",
    "has_name_email_match",
]

FLAG_COLUMNS = [
    "is_instant_registration", "has_night_tx", "is_country_mismatch",
    "is_pay_mismatch", "has_fraud_error", "has_name_email_match",
]

COUNT_COLUMNS = ["total_transactions", "total_unique_cards", "failed_tx_count"]

# Kinds of the distinct per-user values and the transaction column of each.
VALUE_KINDS = {
    "card": "card_mask_hash",
    "holder": "card_holder",
    "card_country": "card_country",
    "payment_country": "payment_country",
}


def has_label(users: DataFrame, label: str = "is_fraud") -> bool:
    return label in users.columns


def partial_aggregates(night_hours: tuple[int, int] = (0, 5)) -> list[Column]:
    amount_known = F.col("amount").isNotNull() & ~F.isnan("amount")
    return [
        F.count("*").alias("n_rows"),
        F.min(epoch_micros("timestamp_tr")).alias("first_tx_micros"),
        any_flag(is_night("timestamp_tr", *night_hours)).alias("night"),
        F.count_if(amount_known).alias("n_amount"),
        F.count_if(F.col("status") == "success").alias("n_success"),
        any_flag(F.col("error_group") == "fraud").alias("fraud_error"),
    ]


def transaction_partials(tx: DataFrame, night_hours: tuple[int, int] = (0, 5)) -> DataFrame:
    """One row per ``id_user`` of the transactions with mergeable numeric partials.

    Columns: n_rows (rows), first_tx_micros (earliest attempt), night (0/1), n_amount
    (non-null, non-NaN amounts), n_success (status 'success'), fraud_error (0/1).
    """
    return tx.groupBy("id_user").agg(*partial_aggregates(night_hours))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine several partial rows of the same user into one."""
    return partials.groupBy("id_user").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_tx_micros").alias("first_tx_micros"),
        F.max("night").alias("night"),
        F.sum("n_amount").alias("n_amount"),
        F.sum("n_success").alias("n_success"),
        F.max("fraud_error").alias("fraud_error"),
    )


def transaction_values(tx: DataFrame, kinds: Collection[str] = VALUE_KINDS) -> DataFrame:
    """Distinct non-null (id_user, kind, value) of cards, holders and countries, or those of the named ``kinds``."""
    arr = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(VALUE_KINDS[k]).alias("value")) for k in kinds])
    pairs = tx.select("id_user", F.explode(arr).alias("_v")).select("id_user", "_v.kind", "_v.value")
    return pairs.where(F.col("value").isNotNull()).distinct()


def value_signals(
    values: DataFrame, users: DataFrame, min_length: int = 3, partials: DataFrame | None = None
) -> DataFrame:
    """Per known user: n_cards, name_match, cc_mismatch and pc_mismatch (left_known policy).

    Users with very many distinct values are spread over sub-keys (see
    ``payrisk.operators.skew``) and combined in a second aggregation. When the
    users' ``transaction_partials`` are given, their row counts pick those
    users, so the value pairs are not counted per user a second time.
    """
    u = users.select("id_user", "email", "reg_country")
    hot = hot_keys(partials, "n_rows", len(VALUE_KINDS)) if partials is not None else None
    j = salted_user_join(values, u, "value", hot=hot)
    kind, value, reg = F.col("kind"), F.col("value"), F.col("reg_country")
    partial = j.groupBy("id_user", "_salt").agg(
        F.count_if(kind == "card").alias("n_cards"),
        any_flag((kind == "holder") & name_in_email(value, F.col("email"), min_length)).alias("name_match"),
        any_flag((kind == "card_country") & country_differs(value, reg, "left_known")).alias("cc_mismatch"),
        any_flag((kind == "payment_country") & country_differs(value, reg, "left_known")).alias("pc_mismatch"),
    )
    return partial.groupBy("id_user").agg(
        F.sum("n_cards").alias("n_cards"),
        F.max("name_match").alias("name_match"),
        F.max("cc_mismatch").alias("cc_mismatch"),
        F.max("pc_mismatch").alias("pc_mismatch"),
    )


def user_holders(tx: DataFrame) -> DataFrame:
    """Distinct non-null (id_user, card_holder) pairs."""
    return tx.where(F.col("card_holder").isNotNull()).select("id_user", "card_holder").distinct()


def holder_email_pairs(holders: DataFrame, users: DataFrame, min_length: int = 3) -> DataFrame:
    """Distinct (id_user, card_holder, email) with ``match`` 0/1, for known users
    whose holder and email are both non-null."""
    emails = users.select("id_user", "email").where(F.col("email").isNotNull())
    return salted_user_join(holders, emails, "card_holder").select(
        "id_user", "card_holder", "email",
        flag(name_in_email("card_holder", "email", min_length)).alias("match"),
    )


def holder_token_rows(holders: DataFrame, users: DataFrame, min_length: int = 3) -> DataFrame:
    """One row per token longer than two characters of each distinct triple."""
    emails = users.select("id_user", "email").where(F.col("email").isNotNull())
    return salted_user_join(holders, emails, "card_holder").select(
        "id_user", "card_holder", "email",
        F.explode(holder_tokens("card_holder", min_length)).alias("token"),
    )


def assemble(
    users: DataFrame,
    partials: DataFrame,
    signals: DataFrame,
    label: str = "is_fraud",
    instant_seconds: float = 60.0,
) -> DataFrame:
    """Feature table from numeric partials and ``value_signals`` per user."""
    keep = ["id_user", "traffic_type"] + ([label] if has_label(users, label) else [])
    u = users.select(*keep, "timestamp_reg")
    delay_micros = F.col("first_tx_micros") - epoch_micros("timestamp_reg")
    n_amount = F.coalesce(F.col("n_amount"), F.lit(0)).cast("bigint")
    n_success = F.coalesce(F.col("n_success"), F.lit(0)).cast("bigint")
    success_rate = (
        F.when(n_amount > 0, n_success.cast("double") / n_amount.cast("double"))
        .when(n_success > 0, F.lit(float("inf")))
        .otherwise(F.lit(0.0))
    )

    def zero(c: str, kind: str = "int") -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(kind)

    # One row per user on every side: shuffled, not sent through the driver.
    joined = u.join(partials.hint("merge"), "id_user", "left").join(signals.hint("merge"), "id_user", "left")
    return joined.select(
        *keep,
        flag(delay_micros < F.lit(int(instant_seconds * MICROS_PER_SECOND))).alias("is_instant_registration"),
        zero("night").alias("has_night_tx"),
        zero("cc_mismatch").alias("is_country_mismatch"),
        zero("pc_mismatch").alias("is_pay_mismatch"),
        n_amount.alias("total_transactions"),
        zero("n_cards", "bigint").alias("total_unique_cards"),
        success_rate.alias("success_rate"),
        (n_amount - n_success).alias("failed_tx_count"),
        zero("fraud_error").alias("has_fraud_error"),
        zero("name_match").alias("has_name_email_match"),
    )


def user_features(
    users: DataFrame,
    tx: DataFrame,
    label: str = "is_fraud",
    instant_seconds: float = 60.0,
    night_hours: tuple[int, int] = (0, 5),
    min_token_length: int = 3,
) -> DataFrame:
    """One row of fraud signals per user, inactive users zero-filled.

    ``users`` and ``tx`` carry instants (see ``payrisk.sources.tables``). The
    label column is copied when present.
    """
    partials = transaction_partials(tx, night_hours)
    signals = value_signals(transaction_values(tx), users, min_token_length, partials)
    return assemble(users, partials, signals, label, instant_seconds)


def seconds_to_first_tx(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Per active known user: earliest attempt minus registration, in seconds."""
    first = tx.groupBy("id_user").agg(F.min("timestamp_tr").alias("first_tr"))
    return first.join(users.select("id_user", "timestamp_reg"), "id_user").select(
        "id_user", elapsed_seconds("first_tr", "timestamp_reg").alias("seconds")
    )


def mismatch_policies(users: DataFrame, tx: DataFrame) -> DataFrame:
    """Per active known user, the card-country flag under each null policy.

    A user's flags need only whether some card country is null (a count) and
    which distinct non-null card countries differ from the registration
    country, so the transactions are reduced before the join.
    """
    nulls = tx.groupBy("id_user").agg(
        F.count_if(F.col("card_country").isNull()).alias("_nulls"), F.count("*").alias("_rows")
    )
    countries = tx.where(F.col("card_country").isNotNull()).select("id_user", F.col("card_country").alias("value")).distinct()
    u = users.select("id_user", "reg_country")
    # A user has no more distinct countries than rows: hot users come from the counts above.
    hot = hot_keys(nulls, "_rows")
    differs = salted_user_join(countries, u, "value", hot=hot).groupBy("id_user", "_salt").agg(
        any_flag(F.col("value") != F.col("reg_country")).alias("_diff")
    ).groupBy("id_user").agg(F.max("_diff").alias("_diff"))
    j = u.join(nulls, "id_user").join(differs, "id_user", "left")
    reg = F.col("reg_country")
    known = F.coalesce(F.col("_diff"), F.lit(0)) == 1
    some_country = F.col("_diff").isNotNull()
    return j.select(
        "id_user",
        flag(some_country & (reg.isNull() | known)).alias("left_known"),
        flag((F.col("_nulls") > 0) | reg.isNull() | known).alias("null_differs"),
        flag(reg.isNotNull() & known).alias("both_known"),
    )


def enrich_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Transactions with the user's reg_country, email and timestamp_reg; unknown users keep their rows."""
    return tx.join(users.select("id_user", "reg_country", "email", "timestamp_reg"), "id_user", "left")


def label_transactions(tx: DataFrame, users: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Transactions of known users with all user attributes and the label."""
    cols = ["id_user", "timestamp_reg", "reg_country", "email", "traffic_type"]
    if has_label(users, label):
        cols.append(label)
    return tx.join(users.select(*cols), "id_user")


def orphan_transactions(tx: DataFrame, users: DataFrame) -> DataFrame:
    """Per id_user absent from users: row count and first and last attempt."""
    per_user = tx.groupBy("id_user").agg(
        F.count("*").alias("rows"),
        F.min("timestamp_tr").alias("first_seen"),
        F.max("timestamp_tr").alias("last_seen"),
    )
    return per_user.join(users.select("id_user"), "id_user", "left_anti")

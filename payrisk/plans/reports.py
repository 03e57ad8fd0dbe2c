"""Exploration reports over the train users and transactions.

Each job reads the raw train tables from ``data_dir`` and returns one report
table; ``exploration_report`` gathers the per-class values into one long table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import comparison as cmp
from payrisk.operators import profiling
from payrisk.operators.ranking import dense_rank_by_count
from payrisk.plans.inputs import train_side
from payrisk.session import written
from payrisk.sources import tables
from payrisk.sources.tables import table_path


def _signals(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return cmp.report_signals(side.users, side.transactions, kinds=kinds)


def _labelled_tx(spark: SparkSession, data_dir: str) -> DataFrame:
    side = train_side(spark, data_dir)
    return cmp.labelled_transactions(side.users, side.transactions)


def _train_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_users(spark, table_path(data_dir, "train_users"))


def _as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A raw table with all its columns, in stored order and with stored types."""
    return spark.read.parquet(table_path(data_dir, name))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of the raw train users and transactions."""
    users, tx = (profiling.table_profile(_as_stored(spark, data_dir, t), t) for t in ("train_users", "train_transactions"))
    return users.unionByName(tx)


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the raw train tables with nulls or NaN, and how many."""
    users, tx = (profiling.missing_values(_as_stored(spark, data_dir, t), t) for t in ("train_users", "train_transactions"))
    return users.unionByName(tx)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_balance(_train_users(spark, data_dir))


def traffic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.traffic_mix(_train_users(spark, data_dir))


def channel_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.channel_fraud_rate(_train_users(spark, data_dir))


def amount_box(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.amount_box(_labelled_tx(spark, data_dir))


def amount_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.amount_density(_labelled_tx(spark, data_dir))


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.transaction_type_mix(_labelled_tx(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.approx_amount_quantiles(_labelled_tx(spark, data_dir))


def user_tx_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.user_tx_counts(_signals(spark, data_dir))


def tx_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.tx_count_summary(_signals(spark, data_dir))


def tx_count_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.tx_count_p95(_signals(spark, data_dir))


def approx_tx_count_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.approx_tx_count_summary(_signals(spark, data_dir))


def fraud_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_rate(_signals(spark, data_dir), F.col("has_fraud_error") == 1)


def night_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_rate(_signals(spark, data_dir), F.col("has_night") == 1)


def mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_rate(_signals(spark, data_dir, "card_country"), F.col("mismatch_any") == 1)


def name_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_rate(_signals(spark, data_dir, "holder"), F.col("name_match") == 1)


def mean_unique_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_mean(_signals(spark, data_dir, "card"), F.col("unique_cards"), "mean_cards")


def unique_cards_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.unique_cards_mix(_signals(spark, data_dir, "card"))


def mean_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.class_mean(_signals(spark, data_dir), F.col("success_rate"), "pct", scale=100.0)


def success_rate_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.success_rate_density(_signals(spark, data_dir))


def first_tx_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.first_tx_delay_summary(_signals(spark, data_dir))


def approx_first_tx_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.approx_first_tx_delay_summary(_signals(spark, data_dir))


def instant_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.instant_rate(_signals(spark, data_dir))


def instant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.instant_lift(cmp.instant_rate(_signals(spark, data_dir)))


def signal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.signal_table(_signals(spark, data_dir, "card", "card_country"))


def signal_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.signal_correlation(cmp.signal_table(_signals(spark, data_dir, "card", "card_country")))


def signal_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.signal_redundancy(cmp.signal_correlation(cmp.signal_table(_signals(spark, data_dir, "card", "card_country"))))


def channel_signal_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.channel_signal_rates(_signals(spark, data_dir, *cmp.VALUE_SIGNALS))


def signal_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.signal_summary(_signals(spark, data_dir, *cmp.VALUE_SIGNALS))


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.top_active_users(_signals(spark, data_dir))


def fraud_in_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cmp.fraud_in_top_users(cmp.top_active_users(_signals(spark, data_dir)))


def ranked_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment types of all train transactions by frequency, most common first."""
    tx = tables.read_transactions(spark, table_path(data_dir, "train_transactions"))
    counts = tx.where(F.col("transaction_type").isNotNull()).groupBy("transaction_type").agg(F.count("*").alias("n"))
    return dense_rank_by_count(counts, "n", "transaction_type").select("transaction_type", "n", "rank")


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole exploration as one long table (section, is_fraud, item, value).

    Sections: class_balance (users and pct per class), traffic_mix (share per
    channel), transaction_type_mix (share per type), tx_count (mean, quartiles
    and whiskers of transactions per user), first_tx_delay (median and
    quartiles), amount (quartiles), unique_cards_mix (share per number of
    cards), success_rate_density (x and density per grid point) and the eight
    per-class signal values. Not by class, is_fraud null: table_profile (rows
    and non-null values per column), missing_values, channel_fraud_rate,
    top_users (how many of the most active are fraudulent), signal_correlation
    (r per flag pair), signal_redundancy (mean absolute r) and, last,
    signal_summary (both classes' value of each signal). The per-user signal
    table is computed once and shared by every section, and the labelled
    transactions are joined once, into counts per (class, payment type,
    amount) that the payment-type and amount sections share.
    """
    side = train_side(spark, data_dir)
    # One row per labelled active user, shared by most sections: written once
    # to the checkpoint folder so every section reads it instead of
    # recomputing it from the transactions.
    signals = written(cmp.report_signals(side.users, side.transactions))
    users = side.users
    ltx = cmp.type_amount_counts(cmp.labelled_transactions(side.users, side.transactions))

    def long(df: DataFrame, section: str, item_col: str | None, value_cols: list[str]) -> DataFrame:
        item = F.col(item_col).cast("string") if item_col else F.lit(None).cast("string")
        return df.select(
            F.lit(section).alias("section"),
            (F.col("is_fraud") if "is_fraud" in df.columns else F.lit(None)).cast("int").alias("is_fraud"),
            F.explode(F.array(*[
                F.struct(F.concat_ws(":", item, F.lit(v)).alias("item"), F.col(v).cast("double").alias("value"))
                for v in value_cols
            ])).alias("_e"),
        ).select("section", "is_fraud", "_e.item", "_e.value")

    by_column = lambda df: df.withColumn("column", F.concat_ws(".", "table_name", "column_name"))
    correlation = cmp.signal_correlation(cmp.signal_table(signals))
    parts = [
        long(by_column(table_profile(spark, data_dir)), "table_profile", "column", ["rows", "non_null"]),
        long(by_column(missing_values(spark, data_dir)), "missing_values", "column", ["missing"]),
        long(cmp.class_balance(users), "class_balance", None, ["users", "pct"]),
        long(cmp.traffic_mix(users), "traffic_mix", "traffic_type", ["share"]),
        long(cmp.transaction_type_mix(ltx, rows="rows"), "transaction_type_mix", "transaction_type", ["share"]),
        long(cmp.tx_count_summary(signals), "tx_count", None, ["users", "mean", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"]),
        long(cmp.first_tx_delay_summary(signals), "first_tx_delay", None, ["users", "median", "q1", "q3"]),
        long(cmp.amount_box(ltx, rows="rows"), "amount", None, ["n", "q1", "median", "q3"]),
        cmp.class_values(signals).select(F.lit("signals").alias("section"), "is_fraud", F.col("signal").alias("item"), "value"),
        long(cmp.unique_cards_mix(signals), "unique_cards_mix", "cards", ["share"]),
        long(cmp.success_rate_density(signals), "success_rate_density", "point", ["x", "density"]),
        long(cmp.channel_fraud_rate(users), "channel_fraud_rate", "traffic_type", ["users", "fraud_pct"]),
        long(cmp.fraud_in_top_users(cmp.top_active_users(signals)), "top_users", None, ["top_users", "fraud_users"]),
        correlation.select(
            F.lit("signal_correlation").alias("section"), F.lit(None).cast("int").alias("is_fraud"),
            F.concat_ws(":", "a", "b").alias("item"), F.col("r").alias("value"),
        ),
        long(cmp.signal_redundancy(correlation), "signal_redundancy", None, ["mean_abs_r"]),
        long(cmp.signal_summary(signals), "signal_summary", "signal", ["fraud_value", "legit_value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_unique_cards(spark: SparkSession, data_dir: str, log_size: int = 12) -> DataFrame:
    """Estimated distinct cards per id_user of the train transactions.

    The sketches hold up to 2 ** ``log_size`` entries and start small, as most
    users have a handful of cards.
    """
    tx = tables.read_transactions(spark, table_path(data_dir, "train_transactions"))
    sketch = F.hll_sketch_agg("card_mask_hash", F.lit(log_size))
    return tx.groupBy("id_user").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("cards_est"))

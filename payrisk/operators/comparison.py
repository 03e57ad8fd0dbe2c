"""Fraud-versus-legitimate comparisons.

Reports work per user, not per transaction, because fraudulent accounts make
many more attempts and would dominate per-transaction rates. The per-user
table ``report_signals`` is built with one aggregation of the transactions
(partial on every task, so a very active account stays cheap) joined to the
labelled users; every per-class report is a small aggregation over it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.countries import country_differs
from payrisk.functions.numeric import any_flag, flag, percent, ratio, rounded_percent
from payrisk.functions.text import name_in_email
from payrisk.functions.time import MICROS_PER_SECOND, epoch_micros, is_night
from payrisk.operators import features as feat
from payrisk.operators.distributions import approx_quantiles, box_summary, kernel_density
from payrisk.operators.skew import hot_keys, salted_user_join
from payrisk.session import written

LABEL = "is_fraud"


def labelled_users(users: DataFrame, label: str = LABEL) -> DataFrame:
    return users.where(F.col(label).isNotNull())


def labelled_transactions(users: DataFrame, tx: DataFrame, label: str = LABEL) -> DataFrame:
    """Transactions of known users with a label (the base of per-transaction reports)."""
    return feat.label_transactions(tx, users, label).where(F.col(label).isNotNull())


#: Values of an account that report signals are built from, and the signals that each gives.
VALUE_SIGNALS = {"card": ["unique_cards"], "holder": ["name_match"], "card_country": ["mismatch_any", "mismatch_known"]}


def report_signals(users: DataFrame, tx: DataFrame, label: str = LABEL, kinds: Collection[str] = VALUE_SIGNALS) -> DataFrame:
    """One row per labelled user with at least one transaction.

    Columns: id_user, is_fraud, traffic_type, tx_count (rows), has_fraud_error, has_night,
    mismatch_any (card country null, registration country null or different),
    mismatch_known (both known and different), unique_cards, success_rows,
    success_rate (success rows / rows), delay (seconds from registration to the
    first attempt) and name_match. Signals of values that are not among
    ``kinds`` are left out, and those values are not read.
    """
    per_user = tx.groupBy("id_user").agg(
        F.count("*").alias("tx_count"),
        any_flag(F.col("error_group") == "fraud").alias("has_fraud_error"),
        any_flag(is_night("timestamp_tr")).alias("has_night"),
        F.count_if(F.col("card_country").isNull()).alias("_cc_null"),
        F.count_if(F.col("status") == "success").alias("success_rows"),
        F.min(epoch_micros("timestamp_tr")).alias("_first"),
    )
    u = labelled_users(users, label).select("id_user", label, "traffic_type", "reg_country", "timestamp_reg", "email")
    counted = ["id_user", label, "traffic_type", "tx_count", "has_fraud_error", "has_night", "success_rows", "success_rate", "delay"]
    known = u.join(per_user, "id_user").select(
        *u.columns, F.col("tx_count").cast("bigint").alias("tx_count"), "has_fraud_error", "has_night", "_cc_null",
        F.col("success_rows").cast("bigint").alias("success_rows"), (F.col("success_rows") / F.col("tx_count")).alias("success_rate"),
        ((F.col("_first") - epoch_micros("timestamp_reg")) / F.lit(float(MICROS_PER_SECOND))).alias("delay"),
    )
    if not kinds:
        return known.select(counted)
    values = feat.transaction_values(tx, kinds)
    kind, value, reg = F.col("kind"), F.col("value"), F.col("reg_country")
    # Hot users from the row counts above: one row gives at most one pair per kind.
    hot = hot_keys(per_user, "tx_count", len(kinds))
    joined = salted_user_join(values, u.select("id_user", "email", "reg_country"), "value", hot=hot)
    per_value = joined.groupBy("id_user", "_salt").agg(
        F.count_if(kind == "card").alias("_cards"),
        any_flag((kind == "holder") & name_in_email(value, F.col("email"))).alias("_nm"),
        any_flag((kind == "card_country") & country_differs(value, reg, "both_known")).alias("_cc_diff"),
    ).groupBy("id_user").agg(F.sum("_cards").alias("_cards"), F.max("_nm").alias("_nm"), F.max("_cc_diff").alias("_cc_diff"))
    cc_diff = F.coalesce(F.col("_cc_diff"), F.lit(0)) == 1
    signals = {
        "mismatch_any": flag((F.col("_cc_null") > 0) | reg.isNull() | cc_diff),
        "mismatch_known": flag(cc_diff),
        "unique_cards": F.coalesce(F.col("_cards"), F.lit(0)).cast("bigint"),
        "name_match": F.coalesce(F.col("_nm"), F.lit(0)).cast("int"),
    }
    built = [signals[s].alias(s) for k in kinds for s in VALUE_SIGNALS[k]]
    return known.join(per_value, "id_user", "left").select(*counted, *built)


def class_rate(signals: DataFrame, cond: Column, label: str = LABEL) -> DataFrame:
    """Per class: users and pct, 100 x users meeting ``cond`` / users."""
    return signals.groupBy(label).agg(
        F.count("*").alias("users"), percent(F.count_if(cond), F.count("*")).alias("pct")
    )


def channel_signal_rates(signals: DataFrame, label: str = LABEL) -> DataFrame:
    """Per acquisition channel and class: users and the headline signal values.

    Shows whether a channel explains the class gaps of the signals: if the
    gaps hold within every channel, the channel mix does not account for
    them. Signals are the report definitions (mismatch counts a missing
    country as different; success rate is successes over rows). Users with
    no channel form a group of their own.
    """
    n = F.count("*")
    return signals.groupBy("traffic_type", label).agg(
        n.alias("users"),
        percent(F.count_if(F.col("has_fraud_error") == 1), n).alias("fraud_error_pct"),
        percent(F.count_if(F.col("mismatch_any") == 1), n).alias("mismatch_pct"),
        F.avg("unique_cards").alias("mean_cards"),
        percent(F.count_if(F.col("has_night") == 1), n).alias("night_pct"),
        percent(F.count_if(F.col("name_match") == 1), n).alias("name_match_pct"),
        (F.avg("success_rate") * 100.0).alias("success_pct"),
    ).select("traffic_type", label, F.col("users").cast("bigint").alias("users"), "fraud_error_pct",
             "mismatch_pct", "mean_cards", "night_pct", "name_match_pct", "success_pct")


def class_mean(signals: DataFrame, value: Column, name: str, label: str = LABEL, scale: float = 1.0) -> DataFrame:
    """Per class: users and the unweighted mean of ``value`` x ``scale``."""
    return signals.groupBy(label).agg(F.count("*").alias("users"), (F.avg(value) * scale).alias(name))


def share_within_class(counts: DataFrame, count_col: str, label: str = LABEL, out: str = "share") -> DataFrame:
    """Append ``out``: the row's count over its class total (few rows per class)."""
    w = Window.partitionBy(label)
    return counts.withColumn(out, F.col(count_col) / F.sum(count_col).over(w))


def user_tx_counts(signals: DataFrame, label: str = LABEL) -> DataFrame:
    return signals.select("id_user", label, "tx_count")


def tx_count_summary(signals: DataFrame, label: str = LABEL) -> DataFrame:
    box = box_summary(signals, "tx_count", [label], with_mean=True)
    return box.select(
        label, F.col("n").alias("users"), "mean", "q1", "median", "q3", "low_whisker", "high_whisker", "outliers"
    )


def tx_count_p95(signals: DataFrame) -> DataFrame:
    from payrisk.operators.distributions import exact_quantiles

    # The aggregation over no key gives one row without any user too.
    q = exact_quantiles(signals, "tx_count", {"p95": 0.95}).agg(F.max("p95").alias("p95"))
    return q.select("p95", (F.col("p95") * 1.5).alias("cap"))


def positive_delays(signals: DataFrame) -> DataFrame:
    return signals.where(F.col("delay") > 0)


def first_tx_delay_summary(signals: DataFrame, label: str = LABEL) -> DataFrame:
    box = box_summary(positive_delays(signals), "delay", [label])
    return box.select(label, F.col("n").alias("users"), "median", "q1", "q3", "low_whisker", "high_whisker", "outliers")


def instant_rate(signals: DataFrame, seconds: float = 60.0, label: str = LABEL) -> DataFrame:
    return class_rate(positive_delays(signals), F.col("delay") < seconds, label)


def instant_lift(rates: DataFrame, label: str = LABEL) -> DataFrame:
    """fraud_pct (class 1, else 0), legit_pct (class 0, else 1) and their ratio."""
    one = rates.agg(
        F.coalesce(F.max(F.when(F.col(label) == 1, F.col("pct"))), F.lit(0.0)).alias("fraud_pct"),
        F.coalesce(F.max(F.when(F.col(label) == 0, F.col("pct"))), F.lit(1.0)).alias("legit_pct"),
    )
    return one.select("fraud_pct", "legit_pct", ratio(F.col("fraud_pct"), F.col("legit_pct")).alias("lift"))


def unique_cards_mix(signals: DataFrame, label: str = LABEL) -> DataFrame:
    counts = signals.groupBy(label, F.col("unique_cards").alias("cards")).agg(F.count("*").alias("users"))
    return share_within_class(counts, "users", label)


def signal_table(signals: DataFrame, many_cards: int = 2, label: str = LABEL) -> DataFrame:
    return signals.select(
        "id_user", label, "has_fraud_error", F.col("mismatch_known").alias("has_mismatch"), "unique_cards",
        flag(F.col("unique_cards") > many_cards).alias("many_cards"),
    )


CORRELATION_VARIABLES = ["has_fraud_error", "has_mismatch", "many_cards", "is_fraud"]


def signal_correlation(table: DataFrame, variables: list[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson r of every ordered pair of ``variables``; null if either is constant."""
    v = [F.col(c).cast("double") for c in variables]
    aggs = [F.stddev_samp(c).alias(f"_sd{i}") for i, c in enumerate(v)]
    for i in range(len(v)):
        for j in range(i + 1, len(v)):
            aggs.append(F.covar_samp(v[i], v[j]).alias(f"_cv{i}_{j}"))
    one = table.agg(*aggs)

    def r(i, j):
        sd_i, sd_j = F.col(f"_sd{i}"), F.col(f"_sd{j}")
        if i == j:
            return F.when(sd_i > 0, F.lit(1.0))
        a, b = min(i, j), max(i, j)
        raw = F.try_divide(F.col(f"_cv{a}_{b}"), sd_i * sd_j)
        return F.when((sd_i > 0) & (sd_j > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))

    pairs = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r(i, j).alias("r"))
        for i, a in enumerate(variables) for j, b in enumerate(variables)
    ])
    return one.select(F.explode(pairs).alias("_p")).select("_p.a", "_p.b", "_p.r")


def signal_redundancy(corr: DataFrame, flags: list[str] = CORRELATION_VARIABLES[:3]) -> DataFrame:
    """Mean |r| over the flag pairs and a verdict: independent below 0.4,
    moderate below 0.7, else high; both null if any r is null."""
    pairs = [(flags[i], flags[j]) for i in range(len(flags)) for j in range(i + 1, len(flags))]
    cond = F.lit(False)
    for a, b in pairs:
        cond = cond | ((F.col("a") == a) & (F.col("b") == b))
    sel = corr.where(cond)
    one = sel.agg(F.count("r").alias("_known"), F.avg(F.abs("r")).alias("_m"))
    m = F.when(F.col("_known") == len(pairs), F.col("_m"))
    return one.select(
        m.alias("mean_abs_r"),
        F.when(m < 0.4, "independent").when(m < 0.7, "moderate").when(m.isNotNull(), "high").alias("verdict"),
    )


def class_balance(users: DataFrame, label: str = LABEL) -> DataFrame:
    counts = labelled_users(users, label).groupBy(label).agg(F.count("*").alias("users"))
    total = F.sum("users").over(Window.partitionBy(F.lit(1)))
    return counts.select(label, "users", rounded_percent(F.col("users"), total).alias("pct"))


def traffic_mix(users: DataFrame, label: str = LABEL) -> DataFrame:
    counts = (
        labelled_users(users, label).where(F.col("traffic_type").isNotNull())
        .groupBy(label, "traffic_type").agg(F.count("*").alias("users"))
    )
    return share_within_class(counts, "users", label)


def channel_fraud_rate(users: DataFrame, label: str = LABEL) -> DataFrame:
    base = labelled_users(users, label).where(F.col("traffic_type").isNotNull())
    return base.groupBy("traffic_type").agg(
        F.count("*").alias("users"), percent(F.count_if(F.col(label) == 1), F.count("*")).alias("fraud_pct")
    )


def transaction_type_mix(labelled_tx: DataFrame, label: str = LABEL, rows: str | None = None) -> DataFrame:
    """Share of each payment type within each class. With ``rows``, each input
    row stands for that many transactions."""
    n = F.count("*") if rows is None else F.sum(rows).cast("bigint")
    counts = (
        labelled_tx.where(F.col("transaction_type").isNotNull())
        .groupBy(label, "transaction_type").agg(n.alias("n"))
    )
    return share_within_class(counts, "n", label)


def known_amounts(labelled_tx: DataFrame) -> DataFrame:
    return labelled_tx.where(F.col("amount").isNotNull() & ~F.isnan("amount"))


def amount_box(labelled_tx: DataFrame, label: str = LABEL, rows: str | None = None) -> DataFrame:
    """Box summary of known amounts per class. With ``rows``, each input row
    stands for that many transactions."""
    weight = None if rows is None else F.col(rows)
    return box_summary(known_amounts(labelled_tx), "amount", [label], weight=weight)


def type_amount_counts(labelled_tx: DataFrame, label: str = LABEL) -> DataFrame:
    """Transactions per (class, payment type, amount), written once so the
    payment-type mix and the amount summary share one pass over the join."""
    return written(labelled_tx.groupBy(label, "transaction_type", "amount").agg(F.count("*").alias("rows")))


def amount_density(labelled_tx: DataFrame, label: str = LABEL, grid_points: int = 200, cut: float = 3.0) -> DataFrame:
    logs = known_amounts(labelled_tx).where(F.col("amount") > -1).select(label, F.log1p("amount").alias("v"))
    return kernel_density(logs, "v", [label], grid_points, cut)


def success_rate_density(signals: DataFrame, label: str = LABEL, grid_points: int = 100, cut: float = 2.0) -> DataFrame:
    return kernel_density(signals, "success_rate", [label], grid_points, cut)


def approx_tx_count_summary(signals: DataFrame, label: str = LABEL, accuracy: int = 10_000) -> DataFrame:
    q = approx_quantiles(signals, "tx_count", {"q1": 0.25, "median": 0.5, "q3": 0.75, "p95": 0.95}, [label], accuracy)
    return q.select(label, F.col("n").alias("users"), *[F.col(c).cast("bigint").alias(c) for c in ("q1", "median", "q3", "p95")])


def approx_first_tx_delay_summary(signals: DataFrame, label: str = LABEL, accuracy: int = 10_000) -> DataFrame:
    q = approx_quantiles(positive_delays(signals), "delay", {"q1": 0.25, "median": 0.5, "q3": 0.75}, [label], accuracy)
    return q.select(label, F.col("n").alias("users"), "q1", "median", "q3")


def approx_amount_quantiles(labelled_tx: DataFrame, label: str = LABEL, accuracy: int = 100_000) -> DataFrame:
    probs = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}
    return approx_quantiles(known_amounts(labelled_tx), "amount", probs, [label], accuracy)


def top_active_users(signals: DataFrame, k: int = 10, label: str = LABEL) -> DataFrame:
    """The ``k`` users with the most rows, ties to the smaller id (a top-k report)."""
    top = signals.select("id_user", label, "tx_count").orderBy(F.desc("tx_count"), "id_user").limit(k)
    w = Window.orderBy(F.desc("tx_count"), "id_user")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id_user", label, "tx_count")


def fraud_in_top_users(top: DataFrame, label: str = LABEL) -> DataFrame:
    return top.agg(F.count("*").alias("top_users"), F.count_if(F.col(label) == 1).alias("fraud_users"))


SUMMARY_SIGNALS = [
    ("country_mismatch", "mismatch_rate"),
    ("unique_cards", "mean_unique_cards"),
    ("fraud_error", "fraud_error_rate"),
    ("success_rate", "mean_success_rate"),
    ("instant_payment", "instant_rate"),
    ("name_match", "name_match_rate"),
    ("night_payment", "night_rate"),
    ("tx_per_user", "tx_count_summary"),
]


def class_values(signals: DataFrame, label: str = LABEL) -> DataFrame:
    """Long table (signal, is_fraud, value) of every per-class headline value."""
    per_user = signals.groupBy(label).agg(
        percent(F.count_if(F.col("mismatch_any") == 1), F.count("*")).alias("country_mismatch"),
        F.avg("unique_cards").alias("unique_cards"),
        percent(F.count_if(F.col("has_fraud_error") == 1), F.count("*")).alias("fraud_error"),
        (F.avg("success_rate") * 100.0).alias("success_rate"),
        percent(F.count_if(F.col("name_match") == 1), F.count("*")).alias("name_match"),
        percent(F.count_if(F.col("has_night") == 1), F.count("*")).alias("night_payment"),
        F.avg("tx_count").alias("tx_per_user"),
        # As instant_rate: among users whose first payment came after
        # registration, the percent who paid within a minute (null if none).
        percent(F.count_if((F.col("delay") > 0) & (F.col("delay") < 60.0)), F.count_if(F.col("delay") > 0)).alias(
            "instant_payment"
        ),
    )
    names = [n for n, _ in SUMMARY_SIGNALS]
    return per_user.select(
        label,
        F.explode(F.array(*[F.struct(F.lit(n).alias("signal"), F.col(n).cast("double").alias("value")) for n in names])).alias("_s"),
    ).select("_s.signal", label, "_s.value")


def signal_summary(signals: DataFrame, label: str = LABEL) -> DataFrame:
    vals = class_values(signals, label)
    one = vals.groupBy("signal").agg(
        F.max(F.when(F.col(label) == 1, F.col("value"))).alias("fraud_value"),
        F.max(F.when(F.col(label) == 0, F.col("value"))).alias("legit_value"),
    )
    hi = F.greatest("fraud_value", "legit_value")
    lo = F.least("fraud_value", "legit_value")
    r = F.when(F.col("fraud_value").isNotNull() & F.col("legit_value").isNotNull() & (lo != 0), F.try_divide(hi, lo))
    names = [n for n, _ in SUMMARY_SIGNALS]
    everything = vals.sparkSession.createDataFrame([(n,) for n in names], "signal string")
    return everything.join(one, "signal", "left").select("signal", "fraud_value", "legit_value", r.alias("ratio"))

"""Checks of raw tables that count failing rows and never stop a job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.functions.time import parse_instant, unreadable_instant


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows beyond the first of each set that agrees in all columns; null equals null and NaN equals NaN."""
    counts = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("rows_alike"))
    return counts.select(F.coalesce(F.sum(F.col("rows_alike") - 1), F.lit(0)).alias("failed_rows"))


def side_checks(users: DataFrame, transactions: DataFrame, other_users: DataFrame) -> dict[str, DataFrame]:
    """One failed_rows count per check of a side's raw users and transactions.

    Times are text as delivered. A row may fail several checks; each repeated
    row counts. An unreadable or missing time, or an unknown account, never
    counts as a payment before registration.
    """
    ids = users.select("id_user").distinct()
    per_user = transactions.groupBy("id_user").agg(F.count(F.lit(1)).alias("n"))
    paid = transactions.select("id_user", parse_instant("timestamp_tr").alias("paid_at")).where("paid_at IS NOT NULL")
    registered = users.groupBy("id_user").agg(F.max(parse_instant("timestamp_reg")).alias("registered_at"))
    count = F.count(F.lit(1)).alias("failed_rows")
    return {
        "repeated_transaction": repeated_rows(transactions),
        "unknown_user": per_user.join(ids, "id_user", "left_anti").select(F.coalesce(F.sum("n"), F.lit(0)).alias("failed_rows")),
        "unreadable_payment_time": transactions.where(unreadable_instant("timestamp_tr")).select(count),
        "unreadable_registration_time": users.where(unreadable_instant("timestamp_reg")).select(count),
        "payment_before_registration": paid.join(registered, "id_user").where("paid_at < registered_at").select(count),
        "user_on_both_sides": users.join(other_users.select("id_user").distinct(), "id_user", "left_semi").select(count),
    }

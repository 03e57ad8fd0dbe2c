"""Jobs about accounts over both sides of the data: payment history, links between accounts and checks of the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators import checks, history, links
from payrisk.plans.inputs import train_side
from payrisk.sources import tables
from payrisk.sources.tables import table_path

SIDES = ("train", "test")


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train payment attempt with what its account had done before it."""
    side = train_side(spark, data_dir)
    return history.transaction_history(side.transactions, side.users)


def _both(spark: SparkSession, data_dir: str, read, table: str, columns: list[str]) -> DataFrame:
    parts = [read(spark, table_path(data_dir, f"{side}_{table}")).withColumn("split", F.lit(side)) for side in SIDES]
    return parts[0].select("split", *columns).unionByName(parts[1].select("split", *[c for c in columns if c in parts[1].columns]), True)


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train and test account's group by shared cards and emails, and the known fraudsters in it."""
    users = _both(spark, data_dir, tables.read_users, "users", ["id_user", "email", "is_fraud"])
    transactions = _both(spark, data_dir, tables.read_transactions, "transactions", ["id_user", "card_mask_hash"])
    return links.linked_accounts(users, transactions)


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the four raw tables that fail each of six checks, per side; always twelve rows."""
    users = {side: tables.read_users(spark, table_path(data_dir, f"{side}_users")) for side in SIDES}
    counts = []
    for side, other in (SIDES, SIDES[::-1]):
        transactions = tables.read_transactions(spark, table_path(data_dir, f"{side}_transactions"))
        for name, failed in checks.side_checks(users[side], transactions, users[other]).items():
            counts.append(failed.select(F.lit(side).alias("side"), F.lit(name).alias("check_name"), F.col("failed_rows").cast("bigint")))
    return reduce(DataFrame.unionByName, counts)

"""Loading the job's inputs from a folder of tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from payrisk.sources import tables
from payrisk.sources.tables import table_path


@dataclass
class Side:
    """Users and transactions of one side (train or test), times as instants."""

    users: DataFrame
    transactions: DataFrame


def load_side(spark: SparkSession, data_dir: str, side: str = "train", strict: bool = True) -> Side:
    users = tables.load_users(spark, table_path(data_dir, f"{side}_users"), strict=strict)
    tx = tables.load_transactions(spark, table_path(data_dir, f"{side}_transactions"), strict=strict)
    return Side(users, tx)


def train_side(spark: SparkSession, data_dir: str) -> Side:
    return load_side(spark, data_dir, "train")


def test_side(spark: SparkSession, data_dir: str) -> Side:
    return load_side(spark, data_dir, "test")


def payments_path(data_dir: str) -> str:
    return table_path(data_dir, "payment_log")

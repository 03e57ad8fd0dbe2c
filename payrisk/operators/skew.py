"""Joining many rows per user to one row per user when a few users are hot.

A shuffle join on the user id sends all rows of a user to one task, and a
following aggregation by user keeps that layout, so adaptive execution cannot
split the partition. Here users with more than ``hot_rows`` rows are found
first, the ``HOT_KEYS`` with the most rows at most, so that their list can be
broadcast at any size of the data; a user beyond those has less than one in
``HOT_KEYS`` rows and needs no spreading. Their rows are spread over ``salts`` sub-keys by
a hash of a value column and their user row is copied once per sub-key.
Callers aggregate by (user, ``_salt``) first and then by user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 100_000
HOT_KEYS = 100_000
SALTS = 64


def hot_keys(counts: DataFrame, count_col: str, per_row: int = 1, key: str = "id_user", hot_rows: int = HOT_ROWS) -> DataFrame:
    """Keys that may have more than ``hot_rows`` joined rows, from a per-key
    count table the job computes anyway.

    ``per_row`` is the most joined rows one counted row can give (for example
    one transaction gives at most one pair per value kind), so keys with more
    than ``hot_rows / per_row`` counted rows are a superset of the hot keys.
    """
    return counts.where(F.col(count_col) * per_row > hot_rows).orderBy(F.desc(count_col), key).limit(HOT_KEYS).select(key)


def salted_user_join(
    rows: DataFrame,
    users: DataFrame,
    spread_by: str,
    key: str = "id_user",
    hot_rows: int = HOT_ROWS,
    salts: int = SALTS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner join of ``rows`` to ``users`` on ``key`` with a ``_salt`` column.

    ``hot`` (one column, ``key``) may name the keys to spread, from
    ``hot_keys`` over counts the caller has already aggregated; otherwise the
    keys with more than ``hot_rows`` rows are counted here. Spreading a key
    that turns out not to be hot costs only its copies, never a wrong row.
    """
    if hot is None:
        hot = hot_keys(rows.groupBy(key).count(), "count", 1, key, hot_rows)
    hot = F.broadcast(hot.select(key, F.lit(True).alias("_hot")))
    salted = rows.join(hot, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0))
    ).drop("_hot")
    copies = users.join(hot, key, "left").withColumn(
        "_salt",
        F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    ).drop("_hot")
    # Users are as many as the data has: they are shuffled, not sent to every executor through the driver.
    return salted.join(copies.hint("merge"), [key, "_salt"])

"""What an account had done before each of its payment attempts.

An account's attempts are divided by the hour, so that one that makes half of
all attempts is spread over many tasks. Sums over the last day and week are
those of the whole hours between, carried over from a table of hourly totals,
and of the two hours at either end. For the far end, every attempt is copied
to the hour that lies a window later, where it counts for the attempts whose
window still reaches back to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from payrisk.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros

DAY, WEEK = 24, 7 * 24


def _paid(status: Column, amount: Column) -> Column:
    """The amount of a successful charge, else null."""
    return F.when((status == "success") & (amount > 0) & ~F.isnan(amount), amount)


def transaction_history(transactions: DataFrame, users: DataFrame) -> DataFrame:
    """One row per attempt with its account's history up to, and without, its instant.

    Adds attempts_24h (earlier attempts within 24 hours), amount_usd_7d
    (successful positive amounts within 7 days), account_age_days (whole days
    since registration, null if that is unknown) and is_new_card (1 if no
    earlier attempt used the card). Attempts at the same instant do not count
    for each other; repeated rows each count. Without an instant all four are
    null. Later attempts change no row.
    """
    kept = ["id_user", "timestamp_tr", "amount", "card_mask_hash"]
    rows = transactions.select(
        *kept, epoch_micros("timestamp_tr").alias("at"), _paid(F.col("status"), F.col("amount")).alias("paid")
    )
    timed = rows.where("at IS NOT NULL").withColumn("hour", F.floor(F.col("at") / F.lit(MICROS_PER_HOUR)))

    # A card's first instant; the join's keys hold the instant, so a busy card is spread as well.
    first_use = timed.where("card_mask_hash IS NOT NULL").groupBy("id_user", "card_mask_hash").agg(F.min("at").alias("at"))
    timed = timed.join(first_use.withColumn("is_first", F.lit(True)), ["id_user", "card_mask_hash", "at"], "left")

    own = timed.select(*kept, "at", "hour", "paid", "is_first", F.lit(0).alias("copied"))
    nothing = {c: F.lit(None).cast(timed.schema[c].dataType).alias(c) for c in ("timestamp_tr", "amount", "card_mask_hash", "is_first")}
    copies = [
        timed.where(useful).select(
            "id_user", *[nothing[c] for c in kept[1:]], (F.col("at") + hours * MICROS_PER_HOUR).alias("at"),
            (F.col("hour") + hours).alias("hour"), "paid", nothing["is_first"], F.lit(hours).alias("copied"),
        )
        for hours, useful in ((DAY, F.lit(True)), (WEEK, F.col("paid").isNotNull()))
    ]
    in_hour = W.partitionBy("id_user", "hour")
    before = in_hour.orderBy("at").rangeBetween(W.unboundedPreceding, -1)
    reached = in_hour.orderBy(F.desc("at")).rangeBetween(W.unboundedPreceding, W.currentRow)
    copied = F.col("copied")
    ends = own.unionByName(copies[0]).unionByName(copies[1]).select(
        "*",
        (F.count_if(copied == 0).over(before) + F.count_if(copied == DAY).over(reached)).alias("near_attempts"),
        F.coalesce(F.sum(F.when(copied == 0, F.col("paid"))).over(before), F.lit(0.0)).alias("near_paid"),
        F.coalesce(F.sum(F.when(copied == WEEK, F.col("paid"))).over(reached), F.lit(0.0)).alias("far_paid"),
    ).where("copied = 0")

    hours = timed.groupBy("id_user", "hour").agg(F.count(F.lit(1)).alias("n"), F.sum("paid").alias("paid"))
    by_hour = W.partitionBy("id_user").orderBy("hour")
    between = hours.select(
        "id_user", "hour",
        F.coalesce(F.sum("n").over(by_hour.rangeBetween(1 - DAY, -1)), F.lit(0)).alias("between_attempts"),
        F.coalesce(F.sum("paid").over(by_hour.rangeBetween(1 - WEEK, -1)), F.lit(0.0)).alias("between_paid"),
    ).join(users.select("id_user", epoch_micros("timestamp_reg").alias("registered")), "id_user", "left")

    found = ends.join(between, ["id_user", "hour"]).select(
        *kept,
        (F.col("near_attempts") + F.col("between_attempts")).cast("bigint").alias("attempts_24h"),
        (F.col("near_paid") + F.col("between_paid") + F.col("far_paid")).alias("amount_usd_7d"),
        F.floor((F.col("at") - F.col("registered")) / F.lit(MICROS_PER_DAY)).cast("int").alias("account_age_days"),
        F.when(F.col("is_first"), 1).otherwise(0).alias("is_new_card"),
    )
    untimed = rows.where("at IS NULL").select(*kept, *[F.lit(None).cast(t).alias(c) for c, t in found.dtypes if c not in kept])
    return found.unionByName(untimed)

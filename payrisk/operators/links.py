"""Groups of accounts that share cards or emails, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.session import written


def shared_values(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """(account, value): the cards and the email by which each account can be linked.

    ``accounts`` has account, id_user, split and email; ``transactions`` has
    id_user, split and card_mask_hash. Empty cards, null emails and emails
    without an @ link nobody, nor do transactions of unknown accounts.
    """
    cards = transactions.where(F.col("card_mask_hash") != "").select("id_user", "split", "card_mask_hash").distinct()
    by_card = cards.join(accounts.select("id_user", "split", "account"), ["id_user", "split"]).select(
        "account", F.concat(F.lit("card:"), "card_mask_hash").alias("value")
    )
    email = F.btrim(F.lower("email"))
    by_email = accounts.where(F.contains("email", F.lit("@"))).select("account", F.concat(F.lit("email:"), email).alias("value"))
    return by_card.unionByName(by_email)


def groups_by_value(shared: DataFrame) -> DataFrame:
    """(account, first): the smallest account that each account with a value is linked to.

    Accounts are never paired. In each round every value learns the smallest
    group of its accounts and every account the smallest of its values; then
    accounts follow their group's own group, which halves the way that is
    left. The rounds are written to the shared folder, and end when none of
    them changes an account.
    """
    shared = written(shared.distinct())
    groups = written(shared.select("account", F.col("account").alias("first")).distinct())
    while True:
        of_value = shared.join(groups, "account").groupBy("value").agg(F.min("first").alias("first"))
        near = shared.join(of_value, "value").groupBy("account").agg(F.min("first").alias("near"))
        # A group's first account takes the smallest group that any of its members has found.
        found = groups.join(near, "account")
        hooked = found.groupBy("first").agg(F.min("near").alias("hooked"))
        moved = found.join(hooked, "first").select("account", "first", F.least("near", "hooked").alias("next"))
        ahead = moved.select(F.col("account").alias("next"), F.col("next").alias("after"))
        step = written(moved.join(ahead, "next").select("account", F.col("first").alias("was"), F.least("next", "after").alias("first")))
        groups = step.select("account", "first")
        if step.where("first <> was").isEmpty():
            return groups


def linked_accounts(users: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every account's group, its size and how many other accounts of it are known fraudsters.

    ``users`` has id_user, split, email and is_fraud, ``transactions`` id_user,
    split and card_mask_hash; split keeps apart accounts of equal id. A group
    is named by its smallest id_user. Accounts without a link are groups of
    their own.
    """
    accounts = users.select("*", F.struct("id_user", "split").alias("account"))
    groups = groups_by_value(shared_values(accounts, transactions))
    fraud = F.when(F.col("is_fraud") == 1, 1).otherwise(0)
    placed = accounts.join(groups, "account", "left").select(
        "id_user", "split", fraud.alias("fraud"), F.coalesce("first", "account").alias("first")
    )
    sizes = placed.groupBy("first").agg(F.count(F.lit(1)).alias("group_accounts"), F.sum("fraud").alias("known"))
    return placed.join(sizes, "first").select(
        "id_user", "split", F.col("first.id_user").alias("group_id"), "group_accounts", (F.col("known") - F.col("fraud")).alias("linked_fraud")
    )

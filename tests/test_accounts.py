"""Payment history, account links and table checks against brute-force versions."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from payrisk.operators.checks import side_checks
from payrisk.operators.history import transaction_history
from payrisk.operators.links import linked_accounts
from payrisk.plans import accounts, accounts_sql
from compare import assert_same

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def test_history_equals_looking_back_over_all_rows(spark):
    rnd = random.Random(7)
    steps = [HOUR * h for h in range(0, 24 * 9)] + [DAY, DAY - dt.timedelta(microseconds=1), 7 * DAY, 7 * DAY + dt.timedelta(microseconds=1)]
    rows = [
        (
            1 if rnd.random() < 0.5 else rnd.randint(2, 6),  # one account makes half of the attempts
            None if rnd.random() < 0.02 else START + rnd.choice(steps) + dt.timedelta(microseconds=rnd.choice([0, 0, 0, 1, 1_800_000_000])),
            rnd.choice([None, float("nan"), -5.0, 0.0, 0.1, 12.5, 99.99]), rnd.choice(["success", "success", "fail", None]),
            rnd.choice([None, "", "a", "b", "c"]),
        )
        for _ in range(900)
    ]
    rows += rows[:40]
    registered = {1: START + 3 * DAY + HOUR, 2: None, 3: START - 40 * DAY, 4: START, 5: START}
    got = transaction_history(
        spark.createDataFrame(rows, "id_user long, timestamp_tr timestamp, amount double, status string, card_mask_hash string"),
        spark.createDataFrame(list(registered.items()), "id_user long, timestamp_reg timestamp"),
    ).collect()

    def expected(user, at, amount, card):
        if at is None:
            return None, None, None, None
        earlier = [r for r in rows if r[0] == user and r[1] is not None and r[1] < at]
        paid = sum(r[2] for r in earlier if r[1] >= at - 7 * DAY and r[3] == "success" and r[2] is not None and r[2] > 0)
        age = registered.get(user) and (at - registered[user]) // DAY
        return sum(r[1] >= at - DAY for r in earlier), round(float(paid), 6), age, int(card is not None and card not in {r[4] for r in earlier})

    shown = lambda rows: sorted(map(str, rows))
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert shown(
        (r.id_user, utc(r.timestamp_tr), r.amount, r.card_mask_hash, r.attempts_24h, r.amount_usd_7d if r.amount_usd_7d is None else round(r.amount_usd_7d, 6), r.account_age_days, r.is_new_card)
        for r in got
    ) == shown((u, at, amount, card, *expected(u, at, amount, card)) for u, at, amount, _, card in rows)


@pytest.mark.parametrize("seed", range(3))
def test_linked_accounts_equal_a_search(spark, seed):
    rnd = random.Random(seed)
    n = 150
    users = [(i, rnd.choice(["train", "test"]), rnd.choice([None, "none", "", f"u{rnd.randint(0, 200)}@x", f" U{rnd.randint(0, 200)}@X "]), rnd.choice([0, 1, None])) for i in range(n)]
    users.append((3, "test" if users[3][1] == "train" else "train", None, 1))
    # A long chain, a card of many accounts and cards of few.
    cards = [(i + d, f"chain{i}") for i in range(40) for d in (0, 1)] + [(i, "busy") for i in range(60, 100)]
    cards += [(rnd.randrange(n + 20), rnd.choice([None, "", f"c{rnd.randint(0, 200)}"])) for _ in range(100)]
    tx = [(i, users[i][1] if i < n else "train", card) for i, card in cards]
    by_value, owner = defaultdict(set), {(u[0], u[1]): (u[0], u[1]) for u in users}

    def top(a):
        while owner[a] != a:
            a = owner[a]
        return a

    for i, split, mail, _ in users:
        if mail and "@" in mail:
            by_value["m", mail.lower().strip()].add((i, split))
    for i, split, card in tx:
        if card and (i, split) in owner:
            by_value["c", card].add((i, split))
    for members in by_value.values():
        first, *others = members
        for other in others:
            owner[top(other)] = top(first)
    members = defaultdict(list)
    for u in users:
        members[top((u[0], u[1]))].append(u)
    want = sorted(
        (u[0], u[1], min(g)[0], len(g), sum(v[3] == 1 for v in g) - (u[3] == 1)) for g in members.values() for u in g
    )
    got = linked_accounts(
        spark.createDataFrame(users, "id_user long, split string, email string, is_fraud int"),
        spark.createDataFrame(tx + tx[:30], "id_user long, split string, card_mask_hash string"),
    )
    assert sorted(map(tuple, got.collect())) == want


def test_checks_count_every_failing_row(spark):
    users = spark.createDataFrame(
        [(1, "2024-01-02T00:00:00Z", None), (2, "never", "a"), (3, None, "b"), (4, "2024-01-01 00:00:00+02:00", "c")],
        "id_user long, timestamp_reg string, email string",
    )
    nan = float("nan")
    tx = spark.createDataFrame(
        [(1, "2024-01-01T00:00:00Z", nan), (1, "2024-01-01T00:00:00Z", nan), (1, "2024-01-01T00:00:00+00:00", None),
         (2, "2023-01-01T00:00:00Z", 1.0), (9, "bad", 1.0), (9, "bad", 1.0), (9, "bad", 1.0), (4, None, 0.0), (4, None, -0.0)],
        "id_user long, timestamp_tr string, amount double",
    )
    other = spark.createDataFrame([(4,), (4,), (7,)], "id_user long")
    got = {name: df.first()[0] for name, df in side_checks(users, tx, other).items()}
    assert got == {
        "repeated_transaction": 4, "unknown_user": 3, "unreadable_payment_time": 3, "unreadable_registration_time": 1,
        "payment_before_registration": 3, "user_on_both_sides": 1,
    }
    empty = {name: df.first()[0] for name, df in side_checks(users.limit(0), tx.limit(0), other).items()}
    assert set(empty.values()) == {0}


def test_history_and_checks_equal_their_sql(spark, sf_small):
    assert_same(accounts.validate_inputs(spark, sf_small), sf_small, accounts_sql.VALIDATE_INPUTS_SQL)
    assert_same(accounts.transaction_history_features(spark, sf_small), sf_small, accounts_sql.TRANSACTION_HISTORY_SQL, tol=1e-6)

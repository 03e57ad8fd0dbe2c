"""Preparing tables by column type, against the rules computed by hand."""

import math
import statistics
from collections import Counter

from payrisk.operators.column_preparation import fit_preparation, number_statistics, prepare, scaled
from payrisk.plans import payments

ROWS = [
    (1, 1.0, 5, True, "b", None, None), (2, None, 5, False, "a", None, None), (3, 4.0, 5, True, "b", None, None),
    (4, float("nan"), None, None, "a", None, None), (5, 3.0, 5, True, None, None, None), (6, 9.5, 5, None, "", None, None),
]
SCHEMA = "id long, amount double, fixed int, flag boolean, `odd ``name` string, no_number double, no_text string"


def test_statistics_follow_the_rules(spark):
    fitted = fit_preparation(spark.createDataFrame(ROWS, SCHEMA), ["id"])
    got = {r.column_name: tuple(r)[1:] for r in fitted.columns.collect()}
    filled = [3.5 if r[1] is None or math.isnan(r[1]) else r[1] for r in ROWS]
    kind, median, mean, deviation, *others = got.pop("amount")
    assert (kind, median, others) == ("numeric", 3.5, [None, None])
    assert math.isclose(mean, statistics.mean(filled)) and math.isclose(deviation, statistics.pstdev(filled))
    assert got == {
        "fixed": ("numeric", 5.0, 5.0, 0.0, None, None),
        "flag": ("categorical", None, None, None, "true", 2),
        "odd `name": ("categorical", None, None, None, "a", 3),
        "no_number": ("numeric", None, None, None, None, None),
        "no_text": ("categorical", None, None, None, None, 0),
    }


def test_rows_become_sparse_vectors(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    fitted = fit_preparation(df, ["id"])
    places = {(r.column_name, r.category): r.position for r in fitted.categories.collect()}
    assert sorted(p for (c, _), p in places.items() if c == "odd `name") == [0, 1, 2]
    new = df.unionByName(spark.createDataFrame([(7, 3.5, 6, False, "unseen", 2.0, "x")], SCHEMA))
    got = {r.id: r for r in prepare(new, fitted, ["id"]).collect()}
    assert len(got) == 7 and {r.size for r in got.values()} == {3 + 2 + 3}
    for id_, _, _, flag, text, *_ in ROWS:
        flag_at = 3 + places["flag", "true" if flag is None else str(flag).lower()]
        text_at = 5 + places["odd `name", "a" if text is None else text]
        assert got[id_].indices[-2:] == [flag_at, text_at] and got[id_]["values"][-2:] == [1.0, 1.0]
    assert got[7].indices[-1] == 3 + places["flag", "false"]  # the unseen text has no place


def test_infinite_values_count_in_the_median_and_stay(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("inf"),), (None,)], "x double")
    assert number_statistics(df, ["x"])["x"][0] == 3.0


def test_a_new_column_is_prepared_without_being_declared(spark, tmp_path):
    rows = [(i, 1, "2024-01-01T10:00:00Z", float(i), f"shop{i % 3}", i % 2) for i in range(9)]
    table = spark.createDataFrame(rows, "transaction_id long, id_user long, transaction_time string, amount double, shop string, is_fraud int")
    table.write.parquet(str(tmp_path / "payment_log.parquet"))
    out = str(tmp_path / "fitted")
    got = {r.column_name: r for r in payments.fit_payment_preparation(spark, str(tmp_path), out).collect()}
    assert set(got) == {"amount", "shop", "transaction_time_hour", "transaction_time_dayofweek", "transaction_time_is_weekend"}
    assert got["shop"].categories == 3 and got["transaction_time_hour"].fill_number == 10.0
    prepared = payments.prepare_payments(table, out).collect()
    assert Counter(r.indices[-1] for r in prepared) == {4: 3, 5: 3, 6: 3} and len(prepared) == 9


def test_scaled_constant_column_is_centred(spark):
    (row,) = spark.createDataFrame([(5.0,)], "x double").select(scaled("x", 5.0, 5.0, 0.0)).collect()
    assert row[0] == 0.0

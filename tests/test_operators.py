"""Operators checked against small hand-made inputs and brute-force versions."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.operators import comparison as cmp
from payrisk.operators.distributions import approx_quantiles, box_summary, exact_quantiles, kernel_density
from payrisk.operators.metrics import approx_roc_auc, classification_report, roc_auc, roc_curve
from payrisk.operators.preprocessing import balanced_weights, fit_preprocessor
from payrisk.operators.profiling import column_drift
from payrisk.operators.ranking import dense_rank_by_count, running_totals
from payrisk.operators.split import holdout_quotas, stratified_split


def _brute_auc(pos, neg):
    s = 0.0
    for p in pos:
        for n in neg:
            s += 1.0 if p > n else 0.5 if p == n else 0.0
    return s / (len(pos) * len(neg))


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(-50, 50) + rnd.random(), rnd.randint(1, 5)) for g in (0, 1) for _ in range(300)]
    df = spark.createDataFrame(rows, "g int, v double, w int").dropDuplicates(["g", "v"])
    got = running_totals(df, "v", F.col("w"), ["g"], "cum", buckets=7).collect()
    local = {}
    for g in (0, 1):
        vals = sorted((r.v, r.w) for r in got if r.g == g)
        acc = 0
        for v, w in vals:
            acc += w
            local[(g, v)] = acc
    assert all(r.cum == local[(r.g, r.v)] for r in got)


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(5)
    vals = [float(rnd.choice([0, 1, 1, 2, 3, 5, 8, 100])) + (rnd.random() if rnd.random() < 0.5 else 0) for _ in range(501)]
    df = spark.createDataFrame([(x,) for x in vals], "v double")
    q = exact_quantiles(df, "v", {"q1": 0.25, "median": 0.5, "q95": 0.95}).first()
    for name, p in (("q1", 0.25), ("median", 0.5), ("q95", 0.95)):
        assert q[name] == pytest.approx(float(np.quantile(vals, p)), rel=1e-12)


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_order_without_finite_cut_points(spark, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        for vals in ([7.0], [3.0, 3.0], [math.inf, -math.inf], [math.inf], [1.0, 2.0, math.inf]):
            df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(vals)], "v double, is_fraud int")
            q = exact_quantiles(df, "v", {"low": 0.0, "high": 1.0}).first()
            assert (q._n, q.low, q.high) == (len(vals), min(vals), max(vals))
            assert roc_auc(df, "v").first().positives == len(vals) // 2
        none = spark.createDataFrame([(None, 1), (None, 0)], "v double, is_fraud int")
        assert exact_quantiles(none.where("v IS NOT NULL"), "v", {"low": 0.0}).count() == 0
        for area in (roc_auc, approx_roc_auc):
            assert tuple(area(none, "v").first()) == (0, 0, None)
        assert tuple(cmp.tx_count_p95(none.withColumnRenamed("v", "tx_count").where("tx_count > 0")).first()) == (None, None)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_box_summary_whiskers_and_outliers(spark):
    vals = [1, 2, 3, 4, 5, 6, 7, 8, 9, 100, -50, 5, 5]
    df = spark.createDataFrame([(0, float(v)) for v in vals], "g int, v double")
    b = box_summary(df, "v", ["g"]).first()
    q1, q3 = np.quantile(vals, [0.25, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    inside = [v for v in vals if lo <= v <= hi]
    assert (b.n, b.q1, b.q3) == (len(vals), q1, q3)
    assert (b.low_whisker, b.high_whisker) == (min(inside), max(inside))
    assert b.outliers == len(vals) - len(inside)


def test_kernel_density_matches_formula_and_integrates(spark):
    rnd = random.Random(9)
    vals = [rnd.gauss(0, 1) for _ in range(200)] + [0.5] * 20
    df = spark.createDataFrame([(1, v) for v in vals] + [(0, 3.0), (0, 3.0)], "g int, v double")
    out = kernel_density(df, "v", ["g"], grid_points=50, cut=3.0).orderBy("g", "point").collect()
    assert {r.g for r in out} == {1}  # the constant class has no rows
    a = np.array(vals)
    h = a.std(ddof=1) * len(a) ** (-0.2)
    grid = np.linspace(a.min() - 3 * h, a.max() + 3 * h, 50)
    dens = np.exp(-0.5 * ((grid[:, None] - a[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    assert np.allclose([r.x for r in out], grid)
    assert np.allclose([r.density for r in out], dens, rtol=1e-9)
    assert abs(np.trapezoid([r.density for r in out], grid) - 1) < 0.01


def test_roc_auc_small_case_and_brute_force(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (1, 0.3), (0, 0.5), (0, 0.2), (0, 0.1)], "y int, s double")
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(7.5 / 9)
    rnd = random.Random(1)
    rows = [(int(rnd.random() < 0.3), float(rnd.randint(0, 40))) for _ in range(400)] + [(1, float("inf"))]
    df = spark.createDataFrame(rows, "y int, s double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    assert roc_auc(df, "s", "y").first().auc == pytest.approx(_brute_auc(pos, neg), abs=1e-12)
    assert abs(approx_roc_auc(df.where(F.col("s") < 1e9), "s", "y").first().auc - _brute_auc(pos[:-1], neg)) < 0.005


def test_classification_report_small_case(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (1, 0.3), (0, 0.5), (0, 0.2), (0, 0.1)], "y int, s double")
    rep = {r.label: r for r in classification_report(df.withColumn("p", (F.col("s") > 0.5).cast("int")), "y", "p").collect()}
    assert (rep["1"].precision, rep["1"].recall, rep["1"].f1) == pytest.approx((1.0, 1 / 3, 0.5))
    assert (rep["0"].precision, rep["0"].recall, rep["0"].f1) == pytest.approx((0.6, 1.0, 0.75))
    assert rep["accuracy"].f1 == pytest.approx(2 / 3) and rep["accuracy"].precision is None
    assert rep["macro avg"].support == 6


def test_quotas_and_split_properties(spark):
    assert holdout_quotas({0: 2213, 1: 84}, 0.2) == {0: 443, 1: 17}
    assert sum(holdout_quotas({0: 7, 1: 3, 2: 1}).values()) == math.ceil(0.2 * 11)
    rows = [(i, int(i % 9 == 0)) for i in range(1, 1001)] + [(5000, None)]
    df = spark.createDataFrame(rows, "id_user long, is_fraud int")
    a = stratified_split(df, "is_fraud", "id_user").collect()
    b = stratified_split(df.repartition(7, F.rand(3)), "is_fraud", "id_user").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    hold = [r for r in a if r.split == "holdout"]
    assert len(a) == 1000 and len(hold) == 200
    assert sum(r.is_fraud for r in hold) == holdout_quotas({0: 888, 1: 112})[1]


def test_preprocessing_small_cases(spark):
    df = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (3.0, "c"), (10.0, None), (None, "a")], "x double, c string"
    )
    prep = fit_preprocessor(df, ["x"], ["c"])
    assert prep.medians["x"] == 2.5 and prep.modes["c"] == "a"
    four = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    p4 = fit_preprocessor(four, ["x"], [])
    assert p4.means["x"] == 4.0 and p4.scales["x"] == pytest.approx(3.535534, rel=1e-6)
    fit = spark.createDataFrame([("a",), ("b",)], "c string")
    pc = fit_preprocessor(fit, [], ["c"])
    apply = spark.createDataFrame([("a",), ("b",), ("z",)], "c string")
    got = [r.features for r in pc.transform(apply, ["c"]).orderBy("c").collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0]]
    w = balanced_weights(spark.createDataFrame([(0,), (0,), (0,), (1,)], "is_fraud int")).collect()
    assert sorted(r.weight for r in w) == pytest.approx([2 / 3] * 3 + [2.0])


def test_dense_rank_ties_by_value(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 9), ("d", 1)], "t string, n long")
    got = {r.t: r.rank for r in dense_rank_by_count(df, "n", "t").collect()}
    assert got == {"c": 1, "a": 2, "b": 3, "d": 4}


def test_approx_quantiles_within_rank_error(spark):
    rnd = random.Random(2)
    vals = [rnd.randint(1, 2000) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    q = approx_quantiles(df, "v", {"p50": 0.5, "p95": 0.95}).first()
    s = sorted(vals)
    for name, p in (("p50", 0.5), ("p95", 0.95)):
        ranks = [i + 1 for i, x in enumerate(s) if x == q[name]]
        assert any(abs(r - p * len(s)) <= 0.01 * len(s) for r in ranks)


def test_signal_correlation_matches_numpy_and_nulls_constants(spark):
    rnd = random.Random(4)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 1), 0, rnd.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(rows, "has_fraud_error int, has_mismatch int, many_cards int, is_fraud int")
    got = {(r.a, r.b): r.r for r in cmp.signal_correlation(df).collect()}
    arr = np.array(rows, dtype=float)
    assert got[("has_fraud_error", "is_fraud")] == pytest.approx(np.corrcoef(arr[:, 0], arr[:, 3])[0, 1])
    assert got[("many_cards", "many_cards")] is None and got[("has_mismatch", "many_cards")] is None
    assert got[("is_fraud", "is_fraud")] == 1.0
    red = cmp.signal_redundancy(cmp.signal_correlation(df)).first()
    assert red.mean_abs_r is None and red.verdict is None


def test_salted_join_equals_plain_join_with_hot_user(spark):
    from payrisk.operators.skew import salted_user_join

    rows = [(1, f"card{i}") for i in range(500)] + [(2, "x"), (2, "y"), (3, "z"), (9, "orphan")]
    pairs = spark.createDataFrame(rows, "id_user long, value string")
    users = spark.createDataFrame([(1, "a@b"), (2, "c@d"), (3, None)], "id_user long, email string")
    got = salted_user_join(pairs, users, "value", hot_rows=100, salts=8)
    assert got.select("_salt").distinct().count() > 1
    plain = pairs.join(users, "id_user")
    assert sorted(map(tuple, got.drop("_salt").collect())) == sorted(map(tuple, plain.collect()))


def test_salted_join_with_hot_keys_from_counts(spark):
    from payrisk.operators.skew import hot_keys, salted_user_join

    rows = [(1, f"card{i}") for i in range(500)] + [(2, "x"), (2, "y"), (3, "z"), (9, "orphan")]
    pairs = spark.createDataFrame(rows, "id_user long, value string")
    users = spark.createDataFrame([(1, "a@b"), (2, "c@d"), (3, None)], "id_user long, email string")
    # Row counts per user as a job would have them; user 2 is picked too (a superset).
    counts = spark.createDataFrame([(1, 250), (2, 60), (3, 1)], "id_user long, n long")
    hot = hot_keys(counts, "n", per_row=2, hot_rows=100)
    assert sorted(r.id_user for r in hot.collect()) == [1, 2]
    got = salted_user_join(pairs, users, "value", hot_rows=100, salts=8, hot=hot)
    assert got.where("id_user = 1").select("_salt").distinct().count() > 1
    plain = pairs.join(users, "id_user")
    assert sorted(map(tuple, got.drop("_salt").collect())) == sorted(map(tuple, plain.collect()))


def test_roc_curve_matches_brute_force_and_area(spark):
    rnd = random.Random(11)
    # Scores on a coarse grid so many rows tie; a few null scores and labels.
    rows = [(i, float(rnd.randint(0, 20)) / 20, int(rnd.random() < 0.3)) for i in range(400)]
    rows += [(400, None, 1), (401, 0.5, None), (402, float("inf"), 1)]
    df = spark.createDataFrame(rows, "id long, s double, y int")
    got = roc_curve(df, "s", "y").orderBy(F.desc("threshold")).collect()
    kept = [(s, y) for _, s, y in rows if s is not None and y is not None]
    p = sum(y for _, y in kept)
    n = len(kept) - p
    thresholds = sorted({s for s, _ in kept}, reverse=True)
    assert [r.threshold for r in got] == thresholds
    for r in got:
        tp = sum(1 for s, y in kept if s >= r.threshold and y == 1)
        fp = sum(1 for s, y in kept if s >= r.threshold and y == 0)
        assert (r.true_positives, r.false_positives) == (tp, fp)
        assert r.tpr == pytest.approx(tp / p) and r.fpr == pytest.approx(fp / n)
    area, x0, y0 = 0.0, 0.0, 0.0
    for r in got:
        area += (r.fpr - x0) * (r.tpr + y0) / 2
        x0, y0 = r.fpr, r.tpr
    assert area == pytest.approx(roc_auc(df, "s", "y").first().auc)


def test_roc_curve_one_class_has_null_rates(spark):
    df = spark.createDataFrame([(0.1, 1), (0.7, 1)], "s double, y int")
    got = roc_curve(df, "s", "y").collect()
    assert len(got) == 2 and all(r.fpr is None and r.tpr is not None for r in got)


def test_column_drift_small_case(spark):
    ref = spark.createDataFrame([(1.0, 0), (3.0, 0), (float("inf"), 2), (None, 1)], "a double, b int")
    cur = spark.createDataFrame([(2.0, 1), (float("nan"), 1)], "a double, b int")
    got = {r.column_name: r for r in column_drift(ref, cur, ["a", "b"]).collect()}
    a, b = got["a"], got["b"]
    assert (a.baseline_rows, a.current_rows) == (4, 2)
    assert a.baseline_mean == pytest.approx(2.0) and a.current_mean == pytest.approx(2.0)
    assert a.mean_shift == pytest.approx(0.0)
    assert a.baseline_nonzero_pct == pytest.approx(75.0) and a.current_nonzero_pct == pytest.approx(100.0)
    assert b.baseline_mean == pytest.approx(0.75) and b.current_mean == pytest.approx(1.0)
    assert b.baseline_nonzero_pct == pytest.approx(50.0)

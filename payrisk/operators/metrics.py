"""Model and rule quality: exact and approximate ROC area, classification report."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.operators.ranking import running_totals, value_ranges


def _pos_neg(df: DataFrame, label: str) -> list[Column]:
    return [F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")]


def _auc_from_table(tab: DataFrame, order_col: str, exact: bool) -> DataFrame:
    """Area from per-score (or per-range) positive and negative counts.

    Pairs with the same score (or range) count one half.
    """
    if exact:
        ranked = running_totals(tab, order_col, F.col("_neg"), (), "_cumneg")
    else:
        w = Window.orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = tab.withColumn("_cumneg", F.sum("_neg").over(w))
    below = F.col("_cumneg") - F.col("_neg")
    agg = ranked.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (below.cast("double") + 0.5 * F.col("_neg").cast("double"))).alias("_u"),
    )
    return agg.select(
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(F.col("negatives"), F.lit(0)).cast("bigint").alias("negatives"),
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))).alias("auc"),
    )


def roc_auc(df: DataFrame, score: str, label: str = "is_fraud") -> DataFrame:
    """Exact ROC area of ``score`` for a 0/1 ``label``: one row (positives,
    negatives, auc). Null when a class is absent. Rows with a null score or
    label are ignored; +Infinity ranks above every finite score."""
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    tab = base.groupBy(F.col(score).cast("double").alias("_s")).agg(*_pos_neg(base, label))
    return _auc_from_table(tab, "_s", exact=True)


def roc_curve(df: DataFrame, score: str, label: str = "is_fraud") -> DataFrame:
    """ROC curve points: one row per distinct score, highest first.

    Each row is the cut 'score >= threshold': threshold, true_positives,
    false_positives, tpr and fpr (null when a class is absent). Rows with a
    null score or label are ignored. Only the table of distinct scores with
    their class counts is ordered, by distributed running totals, so the
    trapezoids under these points (from (0, 0)) give ``roc_auc``'s area.
    """
    base = df.where(F.col(score).isNotNull() & F.col(label).isNotNull())
    tab = base.groupBy(F.col(score).cast("double").alias("threshold")).agg(*_pos_neg(base, label))
    tab = tab.withColumn("_desc", -F.col("threshold"))
    tp = running_totals(tab, "_desc", F.col("_pos"), (), "true_positives")
    both = running_totals(tp, "_desc", F.col("_neg"), (), "false_positives")
    totals = tab.agg(F.sum("_pos").alias("p"), F.sum("_neg").alias("n")).first()
    p, n = float(totals["p"] or 0), float(totals["n"] or 0)
    return both.select(
        "threshold",
        F.col("true_positives").cast("bigint").alias("true_positives"),
        F.col("false_positives").cast("bigint").alias("false_positives"),
        F.try_divide(F.col("true_positives").cast("double"), F.lit(p)).alias("tpr"),
        F.try_divide(F.col("false_positives").cast("double"), F.lit(n)).alias("fpr"),
    )


def approx_roc_auc(df: DataFrame, score: str, label: str = "is_fraud", ranges: int = 4000) -> DataFrame:
    """ROC area with scores cut into about ``ranges`` ranges of equal mass.

    Pairs inside one range count one half, so the error is at most about half
    the largest range's share of negatives (about 1 / (2 x ranges) plus the
    quantile error). Only a table of ``ranges`` rows is ordered.
    """
    base = df.where(F.col(score).isNotNull() & ~F.isnan(score) & F.col(label).isNotNull()).withColumn(
        "_s", F.col(score).cast("double")
    )
    splits = value_ranges(base, "_s", ranges, 1.0 / (10 * ranges))
    binned = Bucketizer(splits=splits, inputCol="_s", outputCol="_b").transform(base)
    tab = binned.groupBy("_b").agg(*_pos_neg(binned, label))
    return _auc_from_table(tab, "_b", exact=False)


def classification_report(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows '0', '1', 'accuracy', 'macro avg', 'weighted avg' with precision,
    recall, f1 and support; 0/0 is 0."""
    y, p = F.col(label), F.col(prediction)
    c = df.where(y.isNotNull()).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p != 1)).alias("tn"),
        F.count_if((y == 1) & (p != 1)).alias("fn"),
    )

    def div(a: Column, b: Column) -> Column:
        return F.when(b > 0, a.cast("double") / b.cast("double")).otherwise(F.lit(0.0))

    def f1(pr: Column, rc: Column) -> Column:
        return F.when(pr + rc > 0, 2 * pr * rc / (pr + rc)).otherwise(F.lit(0.0))

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1 = div(tp, tp + fp), div(tp, tp + fn)
    p0, r0 = div(tn, tn + fn), div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    f1_1, f1_0 = f1(p1, r1), f1(p0, r0)
    def row(name, pr, rc, f, sup):
        return F.struct(
            F.lit(name).alias("label"), pr.cast("double").alias("precision"), rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"), sup.cast("bigint").alias("support"),
        )

    none = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", none, none, div(tp + tn, total), total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", div(p0 * s0 + p1 * s1, total), div(r0 * s0 + r1 * s1, total),
            div(f1_0 * s0 + f1_1 * s1, total), total),
    )
    return c.select(F.explode(rows).alias("_r")).select(
        "_r.label", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast("bigint").alias("support")
    )

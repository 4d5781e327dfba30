"""Evaluation metrics over scored tables.

All metrics are aggregations, so they run as partial aggregates on the
executors; where a row needs a global total, the one-row aggregate is used as
a scalar subquery.  Curves over score thresholds need running sums in score
order; :func:`running_totals` computes them without a single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkyard.operators.ranges import with_running_sums


def join_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame (a global aggregate) to every row of ``df``.

    The row becomes a scalar subquery: Spark runs it once and inlines the
    result as a constant, so no join (and no cross product) is planned.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return df.select("*", *[packed.getField(c).alias(c) for c in one_row.columns])


def attach_totals(df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
    """Add one-row global aggregates to every row."""
    totals = df.agg(*[expr.alias(name) for name, expr in aggs.items()])
    return join_one_row(df, totals)


def running_totals(df: DataFrame, order_col: str, sum_cols: Sequence[str],
                   descending: bool = True) -> DataFrame:
    """Cumulative sums ``cum_<col>`` in ``order_col`` order; ``df`` has one row per distinct value."""
    order = F.desc(order_col) if descending else F.asc(order_col)
    return with_running_sums(df, [order], {f"cum_{c}": c for c in sum_cols})


def binary_confusion(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Totals, right/wrong, TP/TN/FP/FN and both ratios in one aggregation."""
    lab, pred = F.col(label), F.col(prediction)
    out = scored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == pred).alias("right"),
        F.count_if(lab != pred).alias("wrong"),
        F.count_if((pred == 1) & (lab == 1)).alias("tp"),
        F.count_if((pred == 0) & (lab == 0)).alias("tn"),
        F.count_if((pred == 1) & (lab == 0)).alias("fp"),
        F.count_if((pred == 0) & (lab == 1)).alias("fn"))
    return (out.withColumn("right_ratio", F.try_divide(F.col("right"), F.col("total")))
            .withColumn("wrong_ratio", F.try_divide(F.col("wrong"), F.col("total"))))


def regression_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """MSE, MAE, RMSE, R^2 and explained variance (mean squared gap to the mean label)."""
    lab, pred = F.col(label).cast("double"), F.col(prediction).cast("double")
    with_mean = attach_totals(scored.select(lab.alias("l"), pred.alias("p")),
                              {"m": F.avg("l")})
    return (with_mean.agg(
        F.avg(F.pow(F.col("p") - F.col("l"), 2)).alias("mse"),
        F.avg(F.abs(F.col("p") - F.col("l"))).alias("mae"),
        F.sum(F.pow(F.col("l") - F.col("p"), 2)).alias("_sse"),
        F.sum(F.pow(F.col("l") - F.col("m"), 2)).alias("_sst"),
        F.avg(F.pow(F.col("p") - F.col("m"), 2)).alias("explained_variance"))
        .select("mse", "mae", F.sqrt("mse").alias("rmse"),
                (1 - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"),
                "explained_variance"))


def threshold_counts(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Per distinct score: positives, negatives, and cumulative counts at score >= t."""
    per = (scored.groupBy(F.col(score).cast("double").alias("threshold"))
           .agg(F.count_if(F.col(label) == 1).alias("tp_at"),
                F.count_if(F.col(label) != 1).alias("fp_at")))
    cum = running_totals(per, "threshold", ["tp_at", "fp_at"], descending=True)
    return attach_totals(cum, {"P": F.sum("tp_at"), "N": F.sum("fp_at")})


def roc_pr(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC/PR points per threshold and both trapezoid areas on every row.

    A point's trapezoid only needs its own cumulative counts and the counts
    at its score, so both areas are plain sums.
    """
    c = threshold_counts(scored, score, label)
    TP, FP, tp, fp = F.col("cum_tp_at"), F.col("cum_fp_at"), F.col("tp_at"), F.col("fp_at")
    P, N = F.col("P"), F.col("N")
    prev_tp, prev_fp = TP - tp, FP - fp
    precision = TP / (TP + FP)
    prev_precision = F.when(prev_tp + prev_fp == 0, precision).otherwise(prev_tp / (prev_tp + prev_fp))
    points = c.select(
        "threshold",
        F.try_divide(TP, P).alias("tpr"),
        F.try_divide(FP, N).alias("fpr"),
        precision.alias("precision"),
        F.try_divide(TP, P).alias("recall"),
        F.try_divide(fp * (2 * TP - tp), 2.0 * P * N).alias("_roc"),
        F.try_divide(tp * (precision + prev_precision), 2.0 * P).alias("_pr"))
    return (attach_totals(points, {"area_under_roc": F.sum("_roc"), "area_under_pr": F.sum("_pr")})
            .drop("_roc", "_pr"))


def best_threshold(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Precision, recall and F1 at every threshold; the best F1 (ties: largest threshold)."""
    c = threshold_counts(scored, score, label)
    TP, FP, P = F.col("cum_tp_at"), F.col("cum_fp_at"), F.col("P")
    prec = F.try_divide(TP, TP + FP)
    rec = F.try_divide(TP, P)
    f1 = F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
    pts = c.select("threshold", prec.alias("precision"), rec.alias("recall"), f1.alias("f1"))
    best = pts.agg(F.max_by("threshold", F.struct("f1", "threshold")).alias("_best"))
    return (join_one_row(pts, best)
            .withColumn("is_best", F.col("threshold") == F.col("_best")).drop("_best"))


def multiclass_metrics(scored: DataFrame, label: str = "label",
                       prediction: str = "prediction") -> DataFrame:
    """Per-label count, TP/FP/FN, precision, recall, FPR, F1, plus accuracy and weighted scores.

    Everything derives from the confusion counts, whose size is bounded by
    the number of classes squared.
    """
    conf = scored.groupBy(F.col(label).alias("l"), F.col(prediction).alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    by_label = conf.groupBy(F.col("l").alias("label")).agg(
        F.sum("n").alias("count"), F.sum(F.when(F.col("l") == F.col("p"), F.col("n"))
                                        .otherwise(0)).alias("tp"))
    by_pred = conf.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("_predicted"))
    total = conf.agg(F.sum("n").alias("_total"),
                     F.sum(F.when(F.col("l") == F.col("p"), F.col("n")).otherwise(0)).alias("_right"))
    m = (join_one_row(by_label.join(by_pred, "label", "left"), total)
         .withColumn("fp", F.coalesce(F.col("_predicted"), F.lit(0)) - F.col("tp"))
         .withColumn("fn", F.col("count") - F.col("tp")))

    def ratio(a, b):
        return F.when(b == 0, F.lit(0.0)).otherwise(a / b)

    m = (m.withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
         .withColumn("recall", ratio(F.col("tp"), F.col("tp") + F.col("fn")))
         .withColumn("fpr", ratio(F.col("fp"), F.col("_total") - F.col("count")))
         .withColumn("f1", ratio(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")))
         .withColumn("accuracy", F.col("_right") / F.col("_total"))
         .withColumn("_w", F.col("count") / F.col("_total")))
    weighted = m.agg(F.sum(F.col("_w") * F.col("precision")).alias("weighted_precision"),
                     F.sum(F.col("_w") * F.col("recall")).alias("weighted_recall"),
                     F.sum(F.col("_w") * F.col("f1")).alias("weighted_f1"))
    return (join_one_row(m, weighted)
            .select(F.col("label").cast("int"), "count", "tp", "fp", "fn", "precision", "recall",
                    "fpr", "f1", "accuracy", "weighted_precision", "weighted_recall",
                    "weighted_f1"))

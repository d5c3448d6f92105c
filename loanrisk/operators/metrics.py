"""Decision-threshold evaluation of scored applicants.

Inputs are scored tables `(label, probability)`; a row is predicted positive
when `probability >= threshold`.  The 200-point threshold search is one scan:
every score is mapped in O(1) to the number of grid thresholds at or below
it, giving a histogram of at most 201 rows from which every candidate's
error counts follow by running sums.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.operators.ordered import roc_auc

COST_FN = 10.0
COST_FP = 1.0
GRID_START, GRID_STOP, GRID_SIZE = 0.01, 0.99, 200
# Clip of predicted probabilities in the log loss: machine epsilon of float64.
LOG_LOSS_EPS = float(np.finfo(np.float64).eps)


def threshold_grid(start: float = GRID_START, stop: float = GRID_STOP, size: int = GRID_SIZE) -> list[float]:
    """The candidate thresholds, evenly spaced with both ends included."""
    return [float(t) for t in np.linspace(start, stop, size)]


def grid_index(p: Column, grid: list[float]) -> Column:
    """Number of grid thresholds <= p, computed with one guess and one correction."""
    arr = F.array(*[F.lit(t) for t in grid])
    last = len(grid) - 1
    step = (grid[-1] - grid[0]) / last
    k = F.least(F.greatest(F.floor((p - F.lit(grid[0])) / F.lit(step)), F.lit(-1)), F.lit(last)).cast("int")
    t_k = F.element_at(arr, F.greatest(k + 1, F.lit(1)))
    t_next = F.element_at(arr, F.least(k + 2, F.lit(len(grid))))
    return (F.when((k >= 0) & (t_k > p), k)
            .when((k < last) & (t_next <= p), k + 2)
            .otherwise(k + 1))


def threshold_cost_curve(scores: DataFrame, cost_fn: float = COST_FN, cost_fp: float = COST_FP,
                         grid: list[float] | None = None, label: str = "label",
                         score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """Error counts and business cost at every candidate threshold, for each group of the columns `by` that has scores."""
    grid = grid or threshold_grid()
    spark = scores.sparkSession
    hist = scores.where(F.col(score).isNotNull()).groupBy(
        *by, grid_index(F.col(score).cast("double"), grid).alias("idx")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"),
        F.count(F.lit(1)).alias("rows"))
    slots = spark.range(0, len(grid) + 1).select(F.col("id").cast("int").alias("idx"))
    if by:
        slots = hist.select(*by).distinct().select(*by, F.explode(F.sequence(F.lit(0), F.lit(len(grid)))).alias("idx"))
    full = slots.join(hist, [*by, "idx"], "left").na.fill(0, ["pos", "neg", "rows"])
    # At most len(grid)+1 rows a group: a single ordered window over them is bounded.
    ordered = Window.partitionBy(*by).orderBy("idx") if by else Window.orderBy("idx")
    w = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    arr = F.array(*[F.lit(t) for t in grid])
    cum = full.select(
        *by, "idx", F.sum("pos").over(w).alias("fn"),
        (F.sum("neg").over(everything) - F.sum("neg").over(w)).alias("fp"),
        F.sum("rows").over(everything).alias("n"))
    return cum.where(F.col("idx") < len(grid)).select(
        *by, F.col("idx").alias("threshold_index"),
        F.element_at(arr, F.col("idx") + 1).alias("threshold"),
        F.col("fn").cast("long").alias("fn"), F.col("fp").cast("long").alias("fp"),
        F.when(F.col("n") > 0, (F.lit(cost_fn) * F.col("fn") + F.lit(cost_fp) * F.col("fp")) / F.col("n"))
        .alias("business_cost"))


def optimal_threshold(scores: DataFrame, cost_fn: float = COST_FN, cost_fp: float = COST_FP,
                      grid: list[float] | None = None, label: str = "label",
                      score: str = "probability", by: Sequence[str] = ()) -> DataFrame:
    """The cheapest candidate threshold, overall or for each group of `by`; equal costs go to the lowest threshold."""
    curve = threshold_cost_curve(scores, cost_fn, cost_fp, grid, label, score, by)
    best = curve.groupBy(*by).agg(F.min(F.struct("business_cost", "threshold_index", "threshold", "fn", "fp")).alias("b"))
    return best.select(*by, F.col("b.threshold_index").alias("threshold_index"),
                       F.col("b.threshold").alias("threshold"),
                       F.col("b.business_cost").alias("business_cost"),
                       F.col("b.fn").alias("fn"), F.col("b.fp").alias("fp"))


def best_threshold_value(scores: DataFrame, cost_fn: float = COST_FN, cost_fp: float = COST_FP,
                         label: str = "label", score: str = "probability") -> float:
    """The optimal threshold as a number (one bounded row reaches the Spark driver)."""
    row = optimal_threshold(scores, cost_fn, cost_fp, label=label, score=score).first()
    return 0.5 if row is None or row["threshold"] is None else float(row["threshold"])


def confusion_counts(scores: DataFrame, threshold: float, label: str = "label",
                     score: str = "probability") -> DataFrame:
    """One row with n, tp, fn, tn, fp at the threshold."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label)
    return scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & pred).alias("tp"), F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"))


def business_cost(scores: DataFrame, threshold: float = 0.5, cost_fn: float = COST_FN,
                  cost_fp: float = COST_FP, label: str = "label", score: str = "probability") -> DataFrame:
    """(cost_fn*FN + cost_fp*FP) / n at one threshold."""
    c = confusion_counts(scores, threshold, label, score)
    return c.select(F.lit(float(threshold)).alias("threshold"), "n", "fn", "fp",
                    F.when(F.col("n") > 0, (F.lit(cost_fn) * F.col("fn") + F.lit(cost_fp) * F.col("fp"))
                           / F.col("n")).alias("business_cost"))


def confusion_matrix_normalized(scores: DataFrame, threshold: float = 0.5, label: str = "label",
                                score: str = "probability") -> DataFrame:
    """The four (actual, predicted) cells with counts and shares of their true class."""
    c = confusion_counts(scores, threshold, label, score)
    cells = F.explode(F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )).alias("cell")
    rows = c.select(cells, (F.col("tn") + F.col("fp")).alias("neg"), (F.col("tp") + F.col("fn")).alias("pos"))
    denom = F.when(F.col("cell.actual") == 0, F.col("neg")).otherwise(F.col("pos"))
    return rows.select(F.col("cell.actual").cast("int").alias("actual"),
                       F.col("cell.predicted").cast("int").alias("predicted"),
                       F.col("cell.count").cast("long").alias("count"),
                       F.when(denom > 0, F.col("cell.count") / denom).alias("share"))


METRIC_NAMES = ["threshold", "business_cost", "roc_auc", "recall", "fpr", "tp", "fn", "tn", "fp",
                "predicted_positive_rate", "actual_positive_rate", "log_loss", "precision", "f1"]


def metric_values(scores: DataFrame, threshold: float, cost_fn: float = COST_FN,
                  cost_fp: float = COST_FP, label: str = "label", score: str = "probability") -> DataFrame:
    """One wide row of every metric (unrounded)."""
    pred = F.col(score) >= F.lit(float(threshold))
    y = F.col(label).cast("double")
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(LOG_LOSS_EPS)), F.lit(1.0 - LOG_LOSS_EPS))
    counts = scores.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & pred).alias("tp"), F.count_if((y == 1) & ~pred).alias("fn"),
        F.count_if((y == 0) & ~pred).alias("tn"), F.count_if((y == 0) & pred).alias("fp"),
        F.avg(-(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))).alias("log_loss"))
    auc = roc_auc(scores, label, score).first()["roc_auc"]
    m = counts.withColumn("roc_auc", F.lit(auc).cast("double"))
    n = F.col("n")
    tp, fn, tn, fp = (F.col(c) for c in ("tp", "fn", "tn", "fp"))
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return m.select(
        F.lit(float(threshold)).alias("threshold"),
        ((F.lit(cost_fn) * fn + F.lit(cost_fp) * fp) / n).alias("business_cost"),
        F.col("roc_auc"),
        recall.alias("recall"),
        F.when(fp + tn > 0, fp / (fp + tn)).otherwise(0.0).alias("fpr"),
        (tp / n).alias("tp"), (fn / n).alias("fn"), (tn / n).alias("tn"), (fp / n).alias("fp"),
        ((tp + fp) / n).alias("predicted_positive_rate"),
        ((tp + fn) / n).alias("actual_positive_rate"),
        F.col("log_loss"), precision.alias("precision"), f1.alias("f1"))


def classification_metrics(scores: DataFrame, threshold: float | None = None, cost_fn: float = COST_FN,
                           cost_fp: float = COST_FP, label: str = "label",
                           score: str = "probability") -> DataFrame:
    """(metric, value) rows of the thirteen metrics and the threshold, rounded to 4 decimals.

    Without a threshold the cheapest grid threshold is used.
    """
    if threshold is None:
        threshold = best_threshold_value(scores, cost_fn, cost_fp, label, score)
    wide = metric_values(scores, threshold, cost_fn, cost_fp, label, score)
    return long_metrics(wide)


def long_metrics(wide: DataFrame, names: list[str] = METRIC_NAMES) -> DataFrame:
    """Unpivot a wide metrics row into rounded (metric, value) rows."""
    keep = [c for c in wide.columns if c not in names]
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                        F.round(F.col(m).cast("double"), 4).alias("value"))
                               for m in names])).alias("_m")
    return wide.select(*keep, rows).select(*keep, "_m.metric", "_m.value")

import random

import numpy as np
import pytest

from loanrisk.operators import metrics as mt
from loanrisk.operators import ordered as od


def _scores(spark, n=400, seed=3, ties=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        p = round(rng.random(), 2) if ties else rng.random()
        y = 1 if rng.random() < 0.2 + 0.5 * p else 0
        rows.append((i, y, p))
    return rows, spark.createDataFrame(rows, "SK_ID_CURR long, label int, probability double")


def _brute_auc(rows):
    pos = [p for _, y, p in rows if y == 1]
    neg = [p for _, y, p in rows if y == 0]
    s = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    return s / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 4, 64])
def test_auc_matches_pairwise_count(spark, buckets):
    rows, df = _scores(spark)
    got = od.roc_auc(df, n_buckets=buckets).first()
    assert got["roc_auc"] == pytest.approx(_brute_auc(rows), abs=1e-12)
    flipped = df.selectExpr("label", "-probability AS probability")
    assert od.roc_auc(flipped).first()["roc_auc"] == pytest.approx(1 - got["roc_auc"], abs=1e-12)


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.4)], "label int, probability double")
    assert od.roc_auc(df).first()["roc_auc"] is None


def test_roc_curve_points(spark):
    rows, df = _scores(spark)
    pts = sorted(od.roc_curve(df, n_buckets=8).collect(), key=lambda r: -r["threshold"])
    assert pts[0]["threshold"] == float("inf") and pts[0]["tpr"] == 0.0
    assert len(pts) == len({p for _, _, p in rows}) + 1
    assert pts[-1]["tpr"] == 1.0 and pts[-1]["fpr"] == 1.0
    for a, b in zip(pts, pts[1:]):
        assert b["tpr"] >= a["tpr"] and b["fpr"] >= a["fpr"]


def test_grid_matches_linspace_and_index_is_exact(spark):
    grid = mt.threshold_grid()
    assert grid == [float(t) for t in np.linspace(0.01, 0.99, 200)]
    assert grid[17] == 0.09371859296482411 and grid[-1] == 0.99
    probes = sorted(set(grid + [0.0, 1.0, 0.005] + [round(x / 1000, 3) for x in range(1001)]))
    df = spark.createDataFrame([(p,) for p in probes], "p double")
    got = {r["p"]: r["i"] for r in df.select("p", mt.grid_index(df.p, grid).alias("i")).collect()}
    for p in probes:
        assert got[p] == sum(1 for t in grid if t <= p)


def test_cost_curve_and_optimum_match_brute_force(spark):
    rows, df = _scores(spark)
    grid = mt.threshold_grid()
    curve = {r["threshold_index"]: r for r in mt.threshold_cost_curve(df).collect()}
    costs = []
    for i, t in enumerate(grid):
        fn = sum(1 for _, y, p in rows if y == 1 and p < t)
        fp = sum(1 for _, y, p in rows if y == 0 and p >= t)
        assert (curve[i]["fn"], curve[i]["fp"]) == (fn, fp)
        costs.append((10 * fn + fp) / len(rows))
    best = min(range(200), key=lambda i: (costs[i], i))
    opt = mt.optimal_threshold(df).first()
    assert opt["threshold_index"] == best and opt["business_cost"] == pytest.approx(costs[best])
    heavier = mt.optimal_threshold(df, cost_fn=1.0, cost_fp=10.0).first()
    assert heavier["threshold"] >= opt["threshold"]


def test_confusion_shares_and_metrics(spark):
    rows, df = _scores(spark)
    cells = {(r["actual"], r["predicted"]): r for r in mt.confusion_matrix_normalized(df, 0.5).collect()}
    assert len(cells) == 4
    for a in (0, 1):
        assert cells[(a, 0)]["share"] + cells[(a, 1)]["share"] == pytest.approx(1.0)
    m = {r["metric"]: r["value"] for r in mt.classification_metrics(df, 0.5).collect()}
    n = len(rows)
    tp = sum(1 for _, y, p in rows if y == 1 and p >= 0.5)
    assert m["tp"] == round(tp / n, 4)
    y = np.array([r[1] for r in rows], float)
    p = np.clip(np.array([r[2] for r in rows]), mt.LOG_LOSS_EPS, 1 - mt.LOG_LOSS_EPS)
    assert m["log_loss"] == pytest.approx(round(float(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))), 4))
    assert m["roc_auc"] == pytest.approx(round(_brute_auc(rows), 4))

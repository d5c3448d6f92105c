"""Labelled texts for fitting: a bounded, repeatable sample, and a small logistic calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """Up to per_class whole texts of each label value, chosen by a hash of their id, and their labels.

    Rows without an id or label are left out, as are ids with both labels.
    """
    marked = labels.where(f"doc_id is not null and {label} in (0, 1)").groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
    marked = marked.where("label = other").drop("other").withColumn("_order", F.xxhash64("doc_id"))
    chosen = marked.where("label = 0").orderBy("_order", "doc_id").limit(per_class).unionByName(
        marked.where("label = 1").orderBy("_order", "doc_id").limit(per_class))
    # at most 2 * per_class ids, so the broadcast is bounded
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.drop_duplicates("doc_id").sort_values(["_order", "doc_id"])
    return rows["text"].tolist(), rows["label"].to_numpy(np.float64)


def standardise(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return x.mean(0), x.std(0) + 1e-9


def fit_logistic(x: np.ndarray, y: np.ndarray, share: float | None = None, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression by Newton steps; share: the share of ones that scores should assume."""
    if not len(y) or y.min() == y.max():
        return np.zeros(x.shape[1]), 6.0 if len(y) and y[0] else -6.0
    weight = np.ones(len(y)) if share is None else np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    a, beta = np.c_[x, np.ones(len(y))], np.zeros(x.shape[1] + 1)
    ridge = np.diag(np.r_[np.full(x.shape[1], penalty * len(y)), 1e-6])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(a @ beta, -30, 30)))
        step = np.linalg.solve((a * (weight * p * (1 - p))[:, None]).T @ a + ridge, a.T @ (weight * (y - p)) - ridge @ beta)
        beta += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-8:
            break
    return beta[:-1], float(beta[-1])


def logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

"""Repeatable sampling, stratified splits, folds and class weights.

Row order comes from `md5(seed:key)`, which does not depend on partitioning
or on the engine.  Ranks within a class use the bucketed `positions` helper,
so a class holding most rows is still ranked by many tasks.  Only the class
counts (one row per class) reach the Spark driver, to fix exact per-class quotas.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanrisk.functions.columns import map_lookup
from loanrisk.operators.ordered import positions

MAX_CLASSES = 1000


def seeded_hash(key: Column, seed: int) -> Column:
    """A 60-bit integer from md5('seed:key'), uniform and stable across engines."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hash_rank(df: DataFrame, group_cols: Sequence[str], key: str, seed: int,
              name: str = "_rank") -> DataFrame:
    """0-based rank of every row within its group, ordered by the seeded hash then key."""
    hashed = df.withColumn("_h", seeded_hash(F.col(key), seed))
    ranked = positions(hashed, list(group_cols), ["_h", key], name=name)
    return ranked.withColumn(name, F.col(name) - 1).drop("_h")


def class_counts(df: DataFrame, label: str) -> dict:
    rows = df.groupBy(label).count().limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"{label} has more than {MAX_CLASSES} classes")
    return {r[label]: r["count"] for r in rows}


def allocate(counts: dict, share: float) -> dict:
    """Per-class quota: ceil(share*n) overall, floor or ceil of share*n_c per class."""
    n = sum(counts.values())
    total = math.ceil(share * n)
    quota = {c: math.floor(share * k) for c, k in counts.items()}
    rest = total - sum(quota.values())
    order = sorted(counts, key=lambda c: (-(share * counts[c] - quota[c]), -counts[c], str(c)))
    for c in order:
        if rest <= 0:
            break
        if quota[c] < counts[c]:
            quota[c] += 1
            rest -= 1
    return quota


def stratified_split(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR",
                     test_size: float = 0.2, calibration_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Adds `split` in ('test', 'calibration', 'train') keeping each class's share."""
    counts = class_counts(df, label)
    test = allocate(counts, test_size)
    rest = {c: counts[c] - test[c] for c in counts}
    cal = allocate(rest, calibration_size) if calibration_size > 0 else {c: 0 for c in counts}
    ranked = hash_rank(df, [label], key, seed)
    q_test = map_lookup({k: v for k, v in test.items() if k is not None}, F.col(label), 0)
    q_cal = map_lookup({k: v for k, v in cal.items() if k is not None}, F.col(label), 0)
    split = (F.when(F.col("_rank") < q_test, "test")
             .when(F.col("_rank") < q_test + q_cal, "calibration").otherwise("train"))
    return ranked.withColumn("split", split).drop("_rank")


def stratified_kfold(df: DataFrame, k: int = 5, label: str = "TARGET", key: str = "SK_ID_CURR",
                     seed: int = 42) -> DataFrame:
    """Adds `fold` in 0..k-1; within each class fold sizes differ by at most one."""
    ranked = hash_rank(df, [label], key, seed)
    return ranked.withColumn("fold", F.pmod(F.col("_rank"), F.lit(k)).cast("int")).drop("_rank")


def sample_keys(keys: DataFrame, n: int, key: str = "SK_ID_CURR", seed: int = 42) -> DataFrame:
    """Exactly min(n, distinct keys) distinct keys, each equally likely, repeatable per seed."""
    distinct = keys.select(key).where(F.col(key).isNotNull()).distinct()
    return (distinct.withColumn("_h", seeded_hash(F.col(key), seed))
            .orderBy("_h", key).limit(n).drop("_h"))


WEIGHT_SCHEMES = ["positive10", "balanced", "positive11_5"]


def class_weights(df: DataFrame, label: str = "TARGET", key: str = "SK_ID_CURR") -> DataFrame:
    """One row per (row, scheme) with the row's training weight under that scheme."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    balanced = {c: n / (2.0 * k) for c, k in counts.items() if c is not None}
    joined = df.withColumn("_bal", map_lookup(balanced, F.col(label)))
    y = F.col(label)
    schemes = F.explode(F.array(
        F.struct(F.lit("positive10").alias("scheme"),
                 F.when(y == 1, F.lit(10.0)).otherwise(F.lit(1.0)).alias("weight")),
        F.struct(F.lit("balanced").alias("scheme"),
                 F.col("_bal").alias("weight")),
        F.struct(F.lit("positive11_5").alias("scheme"),
                 F.when(y == 1, F.lit(11.5)).otherwise(F.lit(1.0)).alias("weight")),
    )).alias("_s")
    return joined.select(key, label, schemes).select(
        key, F.col("_s.scheme").alias("scheme"), label, F.col("_s.weight").alias("weight"))


def label_weights(scheme: str, n: int, n_pos: int) -> tuple[float, float]:
    """Weights of rows labelled 0 and 1 under a named scheme."""
    if scheme == "balanced" and n_pos not in (0, n):
        return n / (2.0 * (n - n_pos)), n / (2.0 * n_pos)
    return 1.0, {"positive10": 10.0, "positive11_5": 11.5}.get(scheme, 1.0)


def weight_column(label: Column, scheme: str, n: int | None = None, n_pos: int | None = None) -> Column:
    """Weight expression for model fitting under a named scheme."""
    zero, one = label_weights(scheme, n or 0, n_pos or 0)
    return F.when(label == 1, F.lit(one)).otherwise(F.lit(zero))

import math

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import split as sp


def _labelled(spark, n=1003, parts=8):
    rows = [(i, 1 if i % 11 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, TARGET int").repartition(parts)


def test_split_quotas_and_partition_invariance(spark):
    df = _labelled(spark)
    a = {r["SK_ID_CURR"]: r["split"] for r in sp.stratified_split(df).collect()}
    b = {r["SK_ID_CURR"]: r["split"] for r in sp.stratified_split(_labelled(spark, parts=3)).collect()}
    assert a == b and len(a) == 1003
    n_test = sum(1 for v in a.values() if v == "test")
    assert n_test == math.ceil(0.2 * 1003)
    pos = [k for k in a if k % 11 == 0]
    assert sum(1 for k in pos if a[k] == "test") in (math.floor(0.2 * len(pos)), math.ceil(0.2 * len(pos)))
    m = 1003 - n_test
    assert sum(1 for v in a.values() if v == "calibration") == math.ceil(0.2 * m)
    other = {r["SK_ID_CURR"]: r["split"] for r in sp.stratified_split(df, seed=7).collect()}
    assert other != a


def test_kfold_balanced_per_class(spark):
    folds = sp.stratified_kfold(_labelled(spark), k=5).collect()
    for cls in (0, 1):
        sizes = [sum(1 for r in folds if r["TARGET"] == cls and r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1


def test_sample_is_exact_and_repeatable(spark):
    keys = _labelled(spark).select("SK_ID_CURR").unionByName(_labelled(spark).select("SK_ID_CURR"))
    a = sorted(r[0] for r in sp.sample_keys(keys, 50, seed=1).collect())
    b = sorted(r[0] for r in sp.sample_keys(keys.repartition(2), 50, seed=1).collect())
    assert a == b and len(set(a)) == 50
    assert len(sp.sample_keys(keys, 5000).collect()) == 1003


def test_balanced_weights_sum_to_half_per_class(spark):
    w = sp.class_weights(_labelled(spark)).where(F.col("scheme") == "balanced")
    for r in w.groupBy("TARGET").agg(F.sum("weight").alias("s")).collect():
        assert r["s"] == pytest.approx(1003 / 2)

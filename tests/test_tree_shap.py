"""Tree attributions against the definition: every subset of the features, on small fitted models."""

from itertools import combinations
from math import factorial

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanrisk.operators import training as tr
from loanrisk.operators import tree_shap

PLAYERS = [0, 1, 2, 3, 0]  # the last entry is a flag of the first feature


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 5)).round(1)
    x[:, 3], x[:, 4] = 1.0, rng.random(300) < 0.2
    y = (x[:, 0] * x[:, 1] + x[:, 4] + 0.3 * rng.normal(size=300) > 0.4).astype(float)
    rows = spark.createDataFrame([(int(i), float(y[i]), x[i].tolist()) for i in range(300)], "SK_ID_CURR long, label double, v array<double>")
    return rows.withColumn("vec", array_to_vector("v")).repartition(2).cache()


@pytest.mark.parametrize("family", ["gbt", "forest"])
def test_attributions_equal_enumeration_of_all_subsets(spark, data, family):
    size = dict(maxIter=6, stepSize=0.5, maxDepth=4) if family == "gbt" else dict(numTrees=5, maxDepth=5)
    model = tr.fit_family(data, family, **size)
    background, clients = data.where("SK_ID_CURR < 9"), data.where("SK_ID_CURR between 100 and 111")
    got = {(r.SK_ID_CURR, r.feature): r for r in tree_shap.explain(clients, tree_shap.leaves_of(model, PLAYERS), background, list("abcd")).collect()}
    assert len(got) == 12 * 4

    sample, own = (np.array([r.v for r in part.orderBy("SK_ID_CURR").collect()]) for part in (background, clients))
    subsets = [s for n in range(5) for s in combinations(range(4), n)]
    mixed = [(c, i, np.where(np.isin(PLAYERS, s), own[c], b).tolist()) for c in range(12) for i, s in enumerate(subsets) for b in sample]
    scored = tr.default_probability(model, spark.createDataFrame(mixed, "c int, s int, v array<double>").withColumn("vec", array_to_vector("v")))
    p = F.col("probability_raw")
    worth = {(r.c, subsets[r.s]): r.v for r in scored.groupBy("c", "s").agg(F.avg(F.ln(p / (1 - p)) if family == "gbt" else p).alias("v")).collect()}
    for c in range(12):
        for j, name in enumerate("abcd"):
            value = sum(factorial(len(s)) * factorial(3 - len(s)) / 24 * (worth[c, tuple(sorted((*s, j)))] - worth[c, s]) for s in subsets if j not in s)
            r = got[100 + c, name]
            assert r.attribution == pytest.approx(value, abs=1e-9)
            assert (r.output, r.base_value) == pytest.approx((worth[c, (0, 1, 2, 3)], worth[c, ()]), abs=1e-9)
        assert got[100 + c, "d"].attribution == 0


def test_patterns_of_values_at_and_between_limits():
    inf = np.inf
    leaves = tree_shap.Leaves(column=np.array([[0, 1], [0, 0]]), low=np.array([[-inf, 2.0], [1.0, -inf]]), high=np.array([[1.0, 5.0], [3.0, inf]]),
                              slot=np.array([[0, 1], [0, 0]]), player=np.array([[0, 1], [0, 0]]), value=np.array([1.0, 2.0]))
    x = np.array([[0.0, 2.0], [1.0, 2.5], [1.5, 5.0], [3.0, 5.5], [4.0, 3.0]])
    cuts = leaves.cuts(2)
    places = np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    # bit 0: first leaf x0 <= 1, second 1 < x0 <= 3; bit 1: first leaf 2 < x1 <= 5, second has no such condition
    assert leaves.met(places, leaves.failing(cuts, slice(0, 2))).tolist() == [[1, 2], [3, 2], [2, 3], [0, 3], [2, 2]]


def test_forest_keeps_the_nodes_of_rows_between_levels(data):
    kept, found_again = tr.fit_random_forest(data, numTrees=5), tr.fit_random_forest(data, numTrees=5, cacheNodeIds=False)
    assert kept.getCacheNodeIds()
    assert kept.toDebugString.split("\n")[1:] == found_again.toDebugString.split("\n")[1:]

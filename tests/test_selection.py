"""Feature ranking, the sweep over feature counts and the search of settings, on a small made-up table."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from loanrisk.operators import metrics as mt
from loanrisk.operators import ordered as od

NAMES = ["signal", "weak", "noise", "constant"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(700, 4))
    x[:, 3] = 2
    y = (x[:, 0] + 0.4 * x[:, 1] + rng.normal(size=700) * 0.4 > 1).astype(float)
    rows = spark.createDataFrame([(int(i), float(y[i]), x[i].tolist()) for i in range(700)], "SK_ID_CURR long, label double, v array<double>")
    return rows.select("SK_ID_CURR", "label", array_to_vector("v").alias("vec")).cache()


def test_measures_by_group_equal_those_of_each_group(spark):
    rng = np.random.default_rng(2)
    rows = [(int(i % 3), float(rng.random() < 0.3 or i < 9), float(np.round(rng.random(), 2))) for i in range(600)]
    scores = spark.createDataFrame(rows + [(3, 1.0, 0.5)], "model int, label double, probability double")
    for measure in (mt.optimal_threshold, od.roc_auc):
        together = {r.model: r[1:] for r in measure(scores, by=["model"]).collect()}
        assert together == {m: tuple(measure(scores.where(F.col("model") == m)).first()) for m in range(4)}

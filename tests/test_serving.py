"""Stored bundles and what is built on them, on small made-up clients."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import training as tr
from loanrisk.operators.model_store import ModelStore
from loanrisk.plans import features as fx

N = len(fx.SERVING_FEATURES)


@pytest.fixture(scope="module")
def matrix(spark):
    rng = np.random.default_rng(12)
    x = rng.normal(size=(400, N)).round(1)
    missing = rng.random((400, N)) < 0.1
    x[missing] = 0.0
    y = (x[:, 0] - x[:, 5] + missing[:, 2] > 0.8).astype(float)
    rows = [(int(i), "reference" if i < 320 else "current", float(y[i]) if i < 320 else None, x[i].tolist(), missing[i].tolist()) for i in range(400)]
    return spark.createDataFrame(rows, "SK_ID_CURR long, population string, label double, features array<double>, missing array<boolean>").repartition(3).cache()


@pytest.fixture(scope="module")
def bundles(matrix):
    train = tr.with_vector(matrix.where("label is not null"))
    make = lambda family, **size: tr.ModelBundle(tr.fit_family(train, family, **size), family, list(fx.SERVING_FEATURES), dict.fromkeys(fx.SERVING_FEATURES, 0.0), 0.5)
    return {"logistic": make("logistic"), "gbt": make("gbt", maxIter=5, stepSize=0.5)}


def test_the_last_published_bundle_is_the_current_one(spark, bundles, matrix, tmp_path):
    store = ModelStore(spark, str(tmp_path / "models"))
    assert store.current() is None
    frame = matrix.select("SK_ID_CURR", *[F.col("features")[i].alias(f) for i, f in enumerate(fx.SERVING_FEATURES)])
    for family, bundle in bundles.items():
        bundle.threshold = 0.25 if family == "gbt" else 0.5
        store.publish(bundle)
        found = ModelStore(spark, store.path).current()
        assert (found.family, found.threshold, found.features) == (family, bundle.threshold, bundle.features)
        assert sorted(found.probabilities(frame).collect()) == sorted(bundle.probabilities(frame).collect())

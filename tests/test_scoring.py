import random

import pytest
from pyspark.sql import functions as F

from loanrisk.operators import training as tr
from loanrisk.plans import model_jobs as ml


def _frame(spark, n=300, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rng.random(), rng.random()
        y = 1 if rng.random() < 0.1 + 0.6 * (1 - a) else 0
        rows.append((i, "reference" if i < 250 else "current", float(y) if i < 250 else None,
                     a if i % 7 else None, b))
    return spark.createDataFrame(rows, "SK_ID_CURR long, population string, TARGET double, A double, B double")


def test_matrix_fills_with_reference_mean(spark):
    df = _frame(spark)
    m = tr.model_matrix(df, ["A", "B"]).collect()
    ref_a = [r["A"] for r in df.where("population = 'reference' AND A IS NOT NULL").collect()]
    fill = sum(ref_a) / len(ref_a)
    r0 = next(r for r in m if r["SK_ID_CURR"] == 0)
    assert r0["missing"] == [True, False] and r0["features"][0] == pytest.approx(fill)
    assert all((r["label"] is None) == (r["population"] == "current") for r in m)


def test_bundle_round_trip_and_decision(spark, tmp_path):
    m = tr.with_vector(tr.model_matrix(_frame(spark), ["A", "B"]))
    model = tr.fit_logistic(m.where("label IS NOT NULL"))
    bundle = tr.ModelBundle(model, "logistic", ["A", "B"], {"A": 0.5, "B": 0.5}, 0.093705)
    bundle.save(spark, str(tmp_path / "b"))
    again = tr.ModelBundle.load(spark.newSession(), str(tmp_path / "b"))
    assert again.features == ["A", "B"] and again.threshold == 0.093705
    df = _frame(spark)
    p1 = {r[0]: r[1] for r in bundle.probabilities(df).collect()}
    p2 = {r[0]: r[1] for r in again.probabilities(df).collect()}
    assert p1 == p2
    probe = spark.createDataFrame([(0.09371,), (0.093705,), (0.0937,)], "p double")
    labels = [r[0] for r in probe.select(bundle.decide(F.col("p"))).collect()]
    assert labels == [tr.LIKELY, tr.LIKELY, tr.NOT_LIKELY]
    assert probe.select(F.round("p", 4)).first()[0] == 0.0937


def test_what_if_laws(spark):
    df = _frame(spark)
    m = tr.with_vector(tr.model_matrix(df, ["A", "B"]))
    model = tr.fit_logistic(m.where("label IS NOT NULL"))
    bundle = tr.ModelBundle(model, "logistic", ["A", "B"], {"A": 0.5, "B": 0.5}, 0.3)
    stored = df.select("SK_ID_CURR", "A", "B")
    overrides = spark.createDataFrame([(3, 0.95), (4, None), (99999, 0.1)], "SK_ID_CURR long, A double")
    import loanrisk.plans.features as fx
    saved = fx.SERVING_FEATURES
    fx.SERVING_FEATURES = ["A", "B"]
    try:
        out = {r["SK_ID_CURR"]: r for r in ml.what_if(bundle, stored, overrides).collect()}
    finally:
        fx.SERVING_FEATURES = saved
    assert out[99999]["found"] is False and out[99999]["probability_before"] is None
    assert out[4]["probability_before"] == out[4]["probability_after"]
    coef = model.coefficients[0]
    assert (out[3]["probability_after"] <= out[3]["probability_before"]) == (coef <= 0)


def test_baseline_draw_rate(spark):
    rows = [(i, 1.0 if i % 10 == 0 else 0.0) for i in range(20000)]
    m = spark.createDataFrame(rows, "SK_ID_CURR long, label double")
    share = tr.baseline_scores(m, 7).agg(F.avg("probability")).first()[0]
    assert abs(share - 0.1) < 4 * (0.1 * 0.9 / 20000) ** 0.5


def test_best_round_looks_past_a_plateau():
    from loanrisk.operators.training import best_round

    losses = [1.0, 0.9] + [0.95] * 30 + [0.8] + [0.85] * 60 + [0.1]
    assert best_round(losses, patience=50) == 33
    assert best_round(losses, patience=20) == 2

"""Many boosted models at once: equal trees however they are grown, and a gain over chance."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanrisk.operators import boosting as bt
from loanrisk.operators import metrics as mt
from loanrisk.operators import ordered as od
from loanrisk.operators import training as tr
from loanrisk.plans import model_jobs as ml


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(1500, 7)).round(2)
    x[:, 5] = 1.0
    x[rng.random(1500) < 0.3, 2] = -1e15
    y = (x[:, 0] + (x[:, 1] > 0.3) * (x[:, 3] < 0) + rng.normal(size=1500) * 0.5 > 0.9).astype(float)
    table = [(int(i), float(y[i]), x[i].tolist(), int(i % 5 == 0)) for i in range(1500)]
    return spark.createDataFrame(table, "SK_ID_CURR long, label double, values array<double>, part int").repartition(3).cache()


def _blocks(spark, rows, folder):
    edges = bt.bin_edges(rows, "SK_ID_CURR", "values")
    assert max(map(len, edges)) < bt.BINS and len(edges[5]) == 0
    bt.binned_blocks(rows, edges, "SK_ID_CURR", "label", "values", ["part"]).write.parquet(folder)
    return spark.read.parquet(folder)


def test_a_model_is_the_same_alone_in_company_and_over_many_blocks(spark, rows, tmp_path, monkeypatch):
    settings = [bt.Setting(seed=1, rounds=4, step=0.3), bt.Setting(seed=2, rounds=3, depth=2, min_rows=20, parts=(0, 1)), bt.Setting(rounds=2, features=(1, 6))]
    one = _blocks(spark, rows, str(tmp_path / "one"))
    monkeypatch.setattr(bt, "BLOCK_ROWS", 400)
    many = _blocks(spark, rows, str(tmp_path / "many"))
    assert one.count() == 1 and many.count() > 2
    together, copied = bt.grow(one, settings, 7), bt.grow(many, settings, 7)
    monkeypatch.setattr(bt, "OWN_BYTES", 0)
    spread = bt.grow(many, settings, 7)
    for i, setting in enumerate(settings):
        alone = bt.grow(one, [setting], 7)[0]
        assert len(alone.features) == setting.rounds + 1
        for other in (together[i], copied[i], spread[i]):
            assert all((getattr(alone, c) == getattr(other, c)).all() for c in ("features", "bins", "values"))
    assert set(np.unique(together[2].features)) <= {-1, 1, 6}


def test_more_rounds_start_no_more_jobs(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(bt, "BLOCK_ROWS", 400)
    many = _blocks(spark, rows, str(tmp_path / "many"))
    assert many.count() > 2
    spark.sparkContext.setJobGroup("few-jobs", "a table of several blocks")
    bt.grow(many, [bt.Setting(rounds=6), bt.Setting(rounds=2)], 7)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("few-jobs")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 6


def test_of_two_sibling_nodes_the_smaller_is_counted(spark, rows, tmp_path, monkeypatch):
    block = bt.Block.read(_blocks(spark, rows, str(tmp_path / "one")).first().asDict())
    counted, sums = [], bt._sums
    monkeypatch.setattr(bt, "_sums", lambda bins, node, *a: counted.append(len(node)) or sums(bins, node, *a))
    bt._grow_alone(block, bt.Setting(rounds=1, depth=3, row_share=1.1, parts=(0, 1)))
    assert counted[:2] == [1500, 1500] and max(counted[2:]) <= 800


def test_models_are_scored_in_tasks_of_their_own(spark, rows, tmp_path):
    one = _blocks(spark, rows, str(tmp_path / "one"))
    settings = [bt.Setting(rounds=2, seed=s) for s in range(3)]
    scores = bt.score_blocks(one, bt.grow(one, settings, 7), settings)
    tasks = scores.select("model", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == 3 == len({r.task for r in tasks})


def test_features_missing_together_are_counted_over_the_other_rows(monkeypatch):
    rng = np.random.default_rng(4)
    bins = rng.integers(1, 90, (20, 3000)).astype(np.uint8)
    bins[5:17, rng.random(3000) < 0.7] = 0
    block = bt.Block(np.arange(3000), (rng.random(3000) < 0.2).astype(float), bins, np.zeros((1, 3000), np.int16))
    counted, sums = [], bt._sums
    monkeypatch.setattr(bt, "_sums", lambda bins, *a: counted.append(bins.size) or sums(bins, *a))
    model = bt._Open(bt.Setting(min_rows=2, feature_share=1, weights=(1.0, 1000.0)), 20)
    rows, groups, weights = model.draw(block, rng.normal(size=3000))
    found = model.histogram(block, rows, groups, weights)
    assert sum(counted) < 0.65 * bins.size
    for own, weight in zip(found, weights):
        assert all((own[0, f] == np.bincount(bins[f], weight, bt.BINS + 1)).all() for f in range(20))


def test_first_split_is_the_best_of_all(spark, rows, tmp_path):
    one = _blocks(spark, rows, str(tmp_path / "one"))
    setting = bt.Setting(rounds=1, depth=1, row_share=1.1, feature_share=1, min_rows=30, parts=(0, 1))
    tree = bt.grow(one, [setting], 7)[0]
    block = bt.Block.read(one.first().asDict())
    y = block.labels
    start = (0.5 - y.mean()) / -0.25
    p = 1 / (1 + np.exp(-start))
    assert tree.values[0][0] == pytest.approx(start, abs=1e-4)
    best = (0, None)
    for f in range(7):
        for cut in range(bt.BINS):
            left = block.bins[f] <= cut
            if min(left.sum(), (~left).sum()) >= 30:
                score = lambda m: (p - y[m]).sum() ** 2 / (p * (1 - p) * m.sum() + 1)
                best = max(best, (score(left) + score(~left) - score(left | True), (f, cut, left)), key=lambda b: b[0])
    f, cut, left = best[1]
    assert (tree.features[1][0], tree.bins[1][0]) == (f, cut)
    want = [-0.04 * (p - y[m]).sum() / (p * (1 - p) * m.sum() + 1) for m in (left, ~left)]
    assert tree.values[1] == pytest.approx(want, abs=1e-5)


def test_held_out_rows_are_ranked_well(spark, rows, tmp_path):
    one = _blocks(spark, rows, str(tmp_path / "one"))
    settings = [bt.Setting(rounds=60, step=0.1), bt.Setting(rounds=60, step=0.1, features=(4, 5))]
    models = bt.grow(one, settings, 7)
    scores = bt.score_blocks(one, models, settings).where("part = 1").cache()
    good, poor = (od.roc_auc(scores.where(f"model = {i}")).first()["roc_auc"] for i in (0, 1))
    assert good > 0.9 and poor < 0.65
    importance = models[0].importance(7)
    assert importance.argmax() == 0 and importance[5] == 0 and importance.sum() == pytest.approx(1)


def test_a_model_stops_when_held_out_rows_gain_nothing(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(bt, "BLOCK_ROWS", 400)
    many = _blocks(spark, rows, str(tmp_path / "many"))
    setting = bt.Setting(rounds=60, step=0.9, depth=3, weights=(1.0, 3.0), held=(1,), patience=3)
    model = bt.grow(many, [setting], 7)[0]
    assert 2 < len(model.features) < 50
    block = bt.Block.joined([bt.Block.read(r.asDict()) for r in many.collect()])
    longer = bt.grow(many, [bt.Setting(rounds=len(model.features) + 2, step=0.9, depth=3, weights=(1.0, 3.0))], 7)[0]
    held = block.parts[0] == 1
    y, trees = block.labels[held], list(zip(longer.features, longer.bins, longer.gains, longer.values))
    loss = lambda n: (np.where(y == 1, 3, 1) * np.logaddexp(0, np.where(y == 1, -1, 1) * bt.margins(block.bins[:, held], trees[:n], 3))).sum()
    losses = [loss(n) for n in range(2, len(trees) + 1)]
    assert int(np.argmin(losses)) + 2 == len(model.features) and (model.values == longer.values[:len(model.values)]).all()
    monkeypatch.setattr(bt, "OWN_BYTES", 0)
    assert (bt.grow(many, [setting], 7)[0].values == model.values).all()


def test_presets_start_no_job_for_each_round(spark, rows):
    train = rows.withColumn("vec", array_to_vector("values"))
    spark.sparkContext.setJobGroup("preset", "a model of many rounds")
    model = tr.fit_boosted_trees(train, "early_stop", maxIter=40)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("preset")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 20
    scores = tr.default_probability(model, train).withColumnRenamed("probability_raw", "probability")
    assert od.roc_auc(scores).first()["roc_auc"] > 0.9


def test_each_fold_is_scored_once(spark, rows, monkeypatch):
    seen, found = [], mt.optimal_threshold
    monkeypatch.setattr(mt, "optimal_threshold", lambda s: seen.append(s.inputFiles()) or found(s))
    folds = {r.fold: r for r in ml.cross_validate(spark, rows.withColumn("vec", array_to_vector("values")), k=2, maxIter=30, stepSize=0.2).collect()}
    assert set(folds) == {0, 1, -1, -2} and folds[-1].roc_auc == pytest.approx((folds[0].roc_auc + folds[1].roc_auc) / 2) and folds[-1].roc_auc > 0.85
    assert len(seen) == 2 and all(files and all("/scores-" in f for f in files) for files in seen)

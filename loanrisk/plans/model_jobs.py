"""Training, evaluation, explanation and scoring jobs; each takes (spark, root).

The model matrix is written once per job to the shared folder and re-read,
so repeated fits start from a short lineage that survives executor loss.
Independent fits (folds, seeds, presets, subset sizes) run concurrently as
separate Spark jobs from a small thread pool, the way Spark ML's own tuning
runs parallel fits.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanrisk.operators import metrics as mt
from loanrisk.operators import ordered as od
from loanrisk.operators import split as sp
from loanrisk.operators import training as tr
from loanrisk.operators import tree_shap
from loanrisk.plans import features as fx
from loanrisk.session import lasting_dir, shared_dir
from loanrisk.sources.tables import read_tables

KEY = fx.KEY
PARALLEL_FITS = 4


def parallel(tasks: Sequence[Callable[[], object]], workers: int = PARALLEL_FITS) -> list:
    """Run independent Spark jobs concurrently; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


# ---------------------------------------------------------------- matrix

def stored_matrix(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """model_matrix of the serving populations, written to the shared folder and re-read."""
    frame = fx.serving_frame(read_tables(spark, root))
    matrix = tr.model_matrix(frame, fx.SERVING_FEATURES)
    path = f"{folder or shared_dir(spark, 'model_matrix')}/matrix"
    matrix.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def run_model_matrix(spark: SparkSession, root: str) -> DataFrame:
    frame = fx.serving_frame(read_tables(spark, root))
    return tr.model_matrix(frame, fx.SERVING_FEATURES)


def _vectors(matrix: DataFrame) -> DataFrame:
    return tr.with_vector(matrix)


def _fills(matrix: DataFrame, features: Sequence[str] = fx.SERVING_FEATURES) -> dict[str, float]:
    """The reference means used to fill the matrix, recovered from its unflagged entries."""
    frame = matrix.where(F.col("label").isNotNull())
    row = frame.agg(*[F.avg(F.when(~F.col("missing")[i], F.col("features")[i])).alias(f)
                      for i, f in enumerate(features)]).first()
    return {f: float(row[f]) if row[f] is not None else 0.0 for f in features}


def top_feature_matrix(spark: SparkSession, root: str, n: int) -> tuple[DataFrame, list[str]]:
    """Model matrix of the n features that the ranking puts first, stored, and their names."""
    from loanrisk.plans import selection_jobs as sj

    table = sj.run_select_top_features(spark, root, n)
    names = [c.replace(".", "__") for c in table.columns[2:]]  # a share's name holds a point
    frame = table.toDF(*table.columns[:2], *names).withColumn("population", F.when(F.col("TARGET").isNotNull(), "reference").otherwise("current"))
    path = f"{shared_dir(spark, 'model_matrix')}/top"
    tr.model_matrix(frame, names).write.parquet(path)
    return spark.read.parquet(path), names


def scored(model, data: DataFrame) -> DataFrame:
    """(SK_ID_CURR, label, probability) for the rows of `data` (which carry `vec`)."""
    return tr.default_probability(model, data).select(KEY, "label", F.col("probability_raw").alias("probability"))


# ---------------------------------------------------------------- single fits

def run_train_boosted_trees(spark: SparkSession, root: str, seed: int = 42,
                            presets: Sequence[str] = ("shallow", "weighted", "early_stop")) -> DataFrame:
    data = _vectors(stored_matrix(spark, root))
    train = data.where(F.col("label").isNotNull())
    models = parallel([lambda p=p: tr.fit_boosted_trees(train, p, seed) for p in presets])
    parts = [scored(m, data).select(KEY, F.lit(p).alias("preset"), "probability")
             for p, m in zip(presets, models)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_train_random_forest(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    data = _vectors(stored_matrix(spark, root))
    model = tr.fit_random_forest(data.where(F.col("label").isNotNull()), seed)
    return scored(model, data).select(KEY, "probability")


def run_train_logistic(spark: SparkSession, root: str) -> DataFrame:
    data = _vectors(stored_matrix(spark, root))
    model = tr.fit_logistic(data.where(F.col("label").isNotNull()))
    return scored(model, data).select(KEY, "probability")


def run_train_baseline(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    return tr.baseline_scores(stored_matrix(spark, root), seed)


# ---------------------------------------------------------------- run table

def append_run_records(spark: SparkSession, records: DataFrame, table: str | None = None) -> str:
    """Append (run_id, split, metric, value) records to the run table, which keeps earlier runs; returns its path."""
    path = table or lasting_dir(spark, "runs")
    records.write.mode("append").parquet(f"{path}/metrics")
    return path


def record_tags(spark: SparkSession, run_id: str, tags: dict[str, str], table: str) -> None:
    rows = [(run_id, k, v) for k, v in tags.items()]
    spark.createDataFrame(rows, "run_id string, tag string, value string").write.mode("append") \
        .parquet(f"{table}/tags")


# ---------------------------------------------------------------- cross-validation

def _written(frame: DataFrame, name: str) -> DataFrame:
    path = shared_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def fold_metrics(model, holdout: DataFrame) -> dict:
    s = _written(scored(model, holdout), "scores")  # each metric reads them several times
    best = mt.optimal_threshold(s).first()
    auc = od.roc_auc(s).first()["roc_auc"]
    return {"roc_auc": auc, "threshold": best["threshold"], "business_cost": best["business_cost"]}


def cross_validate(spark: SparkSession, data: DataFrame, family: str = "gbt", k: int = 5, seed: int = 42,
                   **fit_params) -> DataFrame:
    """Per fold: fit on the others, tune the threshold on the fold, report AUC and cost."""
    labelled = data.where(F.col("label").isNotNull())
    folded = _written(sp.stratified_kfold(labelled, k=k, label="label", key=KEY, seed=seed), "folds")

    def one(f: int) -> dict:
        model = tr.fit_family(folded.where(F.col("fold") != f), family, seed, **fit_params)
        return {"fold": f} | fold_metrics(model, folded.where(F.col("fold") == f))

    rows = parallel([lambda f=f: one(f) for f in range(k)])
    per = spark.createDataFrame([(r["fold"], r["roc_auc"], r["threshold"], r["business_cost"]) for r in rows],
                                "fold int, roc_auc double, threshold double, business_cost double")
    mean = per.agg(F.lit(-1).alias("fold"), F.avg("roc_auc").alias("roc_auc"),
                   F.lit(None).cast("double").alias("threshold"), F.avg("business_cost").alias("business_cost"))
    std = per.agg(F.lit(-2).alias("fold"), F.stddev_pop("roc_auc").alias("roc_auc"),
                  F.lit(None).cast("double").alias("threshold"),
                  F.stddev_pop("business_cost").alias("business_cost"))
    return per.unionByName(mean).unionByName(std)


def run_cross_validate(spark: SparkSession, root: str, family: str = "gbt",
                       rounds: int | None = None) -> DataFrame:
    data = _vectors(stored_matrix(spark, root))
    params = {"maxIter": rounds} if rounds and family == "gbt" else {}
    cv = cross_validate(spark, data, family, **params)
    run_id = uuid.uuid4().hex
    records = cv.select(F.lit(run_id).alias("run_id"), F.concat(F.lit("fold_"), F.col("fold").cast("string"))
                        .alias("split"),
                        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"))
                                            for m in ("roc_auc", "threshold", "business_cost")])).alias("_m"))
    append_run_records(spark, records.select("run_id", "split", "_m.metric", "_m.value"))
    return cv


# ---------------------------------------------------------------- experiment

def run_experiment(spark: SparkSession, root: str, family: str = "gbt", seed: int = 42,
                   top_n: int | None = None, table: str | None = None, **fit_params) -> DataFrame:
    """Split 64/16/20, fit on train, pick the threshold on calibration, report metrics per split.

    top_n: fit on that many of the best-ranked features of the wide table instead of the serving features.
    """
    matrix, features = top_feature_matrix(spark, root, top_n) if top_n else (stored_matrix(spark, root), fx.SERVING_FEATURES)
    data = _vectors(matrix)
    labelled = sp.stratified_split(data.where(F.col("label").isNotNull()), "label", KEY, seed=seed).cache()
    model = tr.fit_family(labelled.where(F.col("split") == "train"), family, seed, **fit_params)
    threshold = mt.best_threshold_value(scored(model, labelled.where(F.col("split") == "calibration")))
    run_id = uuid.uuid4().hex
    parts = []
    for split in ("train", "calibration", "test"):
        s = scored(model, labelled.where(F.col("split") == split))
        parts.append(mt.classification_metrics(s, threshold).select(
            F.lit(run_id).alias("run_id"), F.lit(split).alias("split"), "metric", "value"))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    path = append_run_records(spark, out, table)
    record_tags(spark, run_id, {"data_loading": "serving_populations", "ft_engineering": "client_features",
                                "family": family, "seed": str(seed), "features": json.dumps(features)}, path)
    bundle = tr.ModelBundle(model, tr.family_of(model), list(features), _fills(matrix, features), threshold,
                            version=f"{family}-{run_id[:8]}")
    bundle.save(spark, f"{path}/bundles/{run_id}")
    labelled.unpersist()
    return spark.read.parquet(f"{path}/metrics").where(F.col("run_id") == run_id)


# ---------------------------------------------------------------- bundles and scoring

def serving_bundle(spark: SparkSession, matrix: DataFrame, family: str = "logistic", seed: int = 42,
                   **fit_params) -> tr.ModelBundle:
    """Fit on the train split of the labelled rows, choose the threshold on calibration."""
    data = _vectors(matrix)
    labelled = sp.stratified_split(data.where(F.col("label").isNotNull()), "label", KEY, seed=seed)
    model = tr.fit_family(labelled.where(F.col("split") == "train"), family, seed, **fit_params)
    threshold = mt.best_threshold_value(scored(model, labelled.where(F.col("split") == "calibration")))
    return tr.ModelBundle(model, family, list(fx.SERVING_FEATURES), _fills(matrix), threshold,
                          version=f"{family}_v1")


def _unpack(matrix: DataFrame) -> DataFrame:
    """Matrix rows back to named feature columns, NULL where flagged missing."""
    return matrix.select(KEY, "population", *[
        F.when(~F.col("missing")[i], F.col("features")[i]).alias(f) for i, f in enumerate(fx.SERVING_FEATURES)])


def label_rows(bundle: tr.ModelBundle, probs: DataFrame) -> DataFrame:
    return probs.select(KEY, F.round("probability", 4).alias("probability"),
                        bundle.decide(F.col("probability")).alias("prediction"))


def run_model_bundle(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Save a bundle, reload it in a fresh session and score every row with both."""
    folder = folder or shared_dir(spark, "bundle")
    matrix = stored_matrix(spark, root, folder)
    bundle = serving_bundle(spark, matrix)
    bundle.save(spark, f"{folder}/bundle")
    fresh = spark.newSession()
    again = tr.ModelBundle.load(fresh, f"{folder}/bundle")
    if again.features != bundle.features or again.threshold != bundle.threshold:
        raise AssertionError("reloaded bundle differs in feature order or threshold")
    again.probabilities(_unpack(fresh.read.parquet(f"{folder}/matrix"))) \
        .write.mode("overwrite").parquet(f"{folder}/after")
    before = bundle.probabilities(_unpack(matrix)).select(KEY, F.col("probability").alias("probability_before"))
    after = spark.read.parquet(f"{folder}/after").select(KEY, F.col("probability").alias("probability_after"))
    return before.join(after, KEY).select(
        KEY, "probability_before", "probability_after",
        bundle.decide(F.col("probability_before")).alias("label_before"),
        again.decide(F.col("probability_after")).alias("label_after"))


def run_submission_export(spark: SparkSession, root: str, family: str = "gbt", folder: str | None = None,
                          **fit_params) -> DataFrame:
    """Fit on all labelled rows, write (SK_ID_CURR, TARGET) probabilities of current clients as CSV."""
    data = _vectors(stored_matrix(spark, root))
    model = tr.fit_family(data.where(F.col("label").isNotNull()), family, **fit_params)
    out = scored(model, data.where(F.col("population") == "current")).select(
        KEY, F.col("probability").alias("TARGET"))
    path = f"{folder or shared_dir(spark, 'submission')}/submission.csv"
    out.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema("SK_ID_CURR bigint, TARGET double").option("header", True).csv(path)


def what_if(bundle: tr.ModelBundle, stored: DataFrame, overrides: DataFrame) -> DataFrame:
    """Score stored clients before and after applying per-client field overrides.

    `overrides` holds SK_ID_CURR and any of the model features; a NULL there
    keeps the stored value.  Unknown ids come back with found = false.
    """
    fields = [c for c in overrides.columns if c != KEY]
    base = stored.select(KEY, *fx.SERVING_FEATURES).withColumn("_found", F.lit(True))
    j = overrides.select(KEY, *[F.col(c).alias(f"_o_{c}") for c in fields]).join(base, KEY, "left")
    changed = j.select(KEY, *[F.coalesce(F.col(f"_o_{c}"), F.col(c)).alias(c) if c in fields else F.col(c)
                              for c in fx.SERVING_FEATURES])
    before = bundle.probabilities(j.where(F.col("_found")).select(KEY, *fx.SERVING_FEATURES))
    after = bundle.probabilities(changed.join(base.select(KEY), KEY, "left_semi"))
    res = (j.select(KEY, F.coalesce(F.col("_found"), F.lit(False)).alias("found"))
           .join(before.withColumnRenamed("probability", "_pb"), KEY, "left")
           .join(after.withColumnRenamed("probability", "_pa"), KEY, "left"))
    return res.select(KEY, "found", F.round("_pb", 4).alias("probability_before"),
                      F.round("_pa", 4).alias("probability_after"),
                      F.when(F.col("_pb").isNotNull(), bundle.decide(F.col("_pb"))).alias("prediction_before"),
                      F.when(F.col("_pa").isNotNull(), bundle.decide(F.col("_pa"))).alias("prediction_after"))


# ---------------------------------------------------------------- importance and explanation

def importance_table(names: Sequence[str], values: Sequence[float], top: int = 25) -> list[tuple]:
    rows = sorted(zip(names, values), key=lambda r: (-abs(r[1]), r[0]))[:top]
    return [(n, float(v), i + 1) for i, (n, v) in enumerate(rows)]


def model_importances(model) -> list[float] | None:
    if hasattr(model, "coefficients"):
        return [float(x) for x in model.coefficients.toArray()]
    if hasattr(model, "featureImportances"):
        return [float(x) for x in model.featureImportances.toArray()]
    return None


def run_feature_importance(spark: SparkSession, root: str, family: str = "logistic") -> DataFrame:
    data = _vectors(stored_matrix(spark, root))
    model = tr.fit_family(data.where(F.col("label").isNotNull()), family)
    values = model_importances(model)
    rows = importance_table(tr.vector_names(fx.SERVING_FEATURES), values) if values else []
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def linear_attributions(matrix: DataFrame, coefficients: Sequence[float], names: Sequence[str],
                        background: DataFrame) -> DataFrame:
    """Interventional Shapley values of a linear margin: coef * (x - background mean), per feature."""
    vec = F.concat(F.col("features"), F.transform("missing", lambda b: b.cast("double")))
    # One mean per feature: a bounded summary that travels to the tasks as literals.
    means = background.select(vec.alias("_v")).agg(*[F.avg(F.col("_v")[i]).alias(f"_m{i}")
                                                     for i in range(len(names))]).first()
    j = matrix.select(KEY, vec.alias("_v"))
    entries = F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"),
                 (F.lit(float(c)) * (F.col("_v")[i] - F.lit(float(means[f"_m{i}"] or 0.0)))).alias("attribution"))
        for i, (n, c) in enumerate(zip(names, coefficients))])).alias("_a")
    return j.select(KEY, entries).select(KEY, "_a.feature", "_a.attribution")


def shap_frame(spark: SparkSession, root: str, seed: int = 42, background_rows: int = 100) -> DataFrame:
    matrix = stored_matrix(spark, root)
    data = _vectors(matrix)
    model = tr.fit_logistic(data.where(F.col("label").isNotNull()))
    labelled = matrix.where(F.col("label").isNotNull())
    keys = sp.sample_keys(labelled.select(KEY), background_rows, KEY, seed)
    background = labelled.join(keys, KEY, "left_semi")
    return linear_attributions(matrix, model_importances(model), tr.vector_names(fx.SERVING_FEATURES), background)


def background_sample(matrix: DataFrame, seed: int = 42, rows: int = 100) -> DataFrame:
    """The reference rows that attributions are measured against, drawn by seed."""
    labelled = matrix.where(F.col("population") == "reference")
    return labelled.join(F.broadcast(sp.sample_keys(labelled.select(KEY), rows, KEY, seed)), KEY, "left_semi")  # at most `rows` keys


def model_attributions(model, data: DataFrame, background: DataFrame) -> DataFrame:
    """Shapley values of the 20 serving features for a tree model; a missing flag moves with its feature."""
    features = fx.SERVING_FEATURES
    return tree_shap.explain(data, tree_shap.leaves_of(model, [*range(len(features))] * 2), background, features, KEY)


def bundle_attributions(bundle: tr.ModelBundle, data: DataFrame, background: DataFrame) -> DataFrame:
    """(SK_ID_CURR, feature, attribution): Shapley values of a bundle's output, in log-odds or a forest's probability."""
    if bundle.family != "logistic":
        return model_attributions(bundle.model, data, background).select(KEY, "feature", "attribution")
    single = linear_attributions(data, model_importances(bundle.model), tr.vector_names(fx.SERVING_FEATURES), background)
    # a linear model's value and missing flag add up
    return single.groupBy(KEY, F.regexp_replace("feature", "_MISSING$", "").alias("feature")).agg(F.sum("attribution").alias("attribution"))


def run_tree_shap_values(spark: SparkSession, root: str, seed: int = 42, **fit_params) -> DataFrame:
    """What each feature adds to every client's risk, by a boosted model (in log-odds) and a forest (in probability)."""
    data = _vectors(stored_matrix(spark, root))
    train, background = data.where(F.col("label").isNotNull()), background_sample(data, seed)
    boosted, forest = parallel([lambda: tr.fit_boosted_trees(train, "shallow", seed, **fit_params), lambda: tr.fit_random_forest(train, seed)])
    parts = [model_attributions(m, data, background).select(KEY, F.lit(name).alias("model"), "feature", "attribution", "output", "base_value")
             for name, m in (("boosted", boosted), ("forest", forest))]
    return parts[0].unionByName(parts[1])


def run_shap_values(spark: SparkSession, root: str) -> DataFrame:
    return shap_frame(spark, root)


def shap_importance(attributions: DataFrame, top: int = 25) -> DataFrame:
    """Mean absolute attribution per feature, ranked, top 25."""
    per = attributions.groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
    # One row per feature: the ranking window runs over a table bounded by the feature count.
    ranked = per.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("mean_abs_attribution"), "feature")))
    return ranked.where(F.col("rank") <= top).select("feature", "mean_abs_attribution",
                                                     F.col("rank").cast("int"))


def run_shap_importance(spark: SparkSession, root: str) -> DataFrame:
    return shap_importance(shap_frame(spark, root))

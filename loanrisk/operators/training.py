"""Model matrix, classifier presets and the model bundle.

Logistic models and forests are fitted by Spark ML, distributed over the partitions
of the assembled matrix, and boosted trees by the library's own grower.  Missing values are filled with the reference mean and
flagged, because Spark's tree and linear learners reject NULL and NaN.  A
bundle stores the fitted model with its feature order, fill values and
decision threshold, and scores any frame that carries those features.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import (
    GBTClassificationModel, LogisticRegression, LogisticRegressionModel,
    RandomForestClassificationModel, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.boosting import BoostedModel, Setting, best_round, fit
from loanrisk.operators.split import label_weights, seeded_hash, weight_column

LIKELY, NOT_LIKELY = "Likely to default", "Not likely to default"

# Boosted-tree presets: rounds, step, depth, row subsample, features per tree, weights.
GBT_PRESETS: dict[str, dict] = {
    "shallow": dict(maxIter=300, stepSize=0.04, maxDepth=4, subsamplingRate=0.7, featureShare=0.8, weights=None),
    "weighted": dict(maxIter=100, stepSize=0.08, maxDepth=6, weights="positive11_5"),
    "early_stop": dict(maxIter=1000, stepSize=0.05, maxDepth=6, weights="balanced",
                       validation_share=0.2, patience=50),
}
_SETTINGS = {"maxIter": "rounds", "stepSize": "step", "maxDepth": "depth", "subsamplingRate": "row_share", "featureShare": "feature_share",
             "minInstancesPerNode": "min_rows"}
# The node that each row has reached is kept between levels: finding it again in every tree takes over half of the time.
FOREST_PARAMS = dict(numTrees=300, maxDepth=8, minInstancesPerNode=10, featureSubsetStrategy="sqrt",
                     subsamplingRate=0.7, impurity="gini", cacheNodeIds=True)
LOGISTIC_PARAMS = dict(maxIter=150, tol=1e-3, elasticNetParam=0.0, standardization=False)


# ---------------------------------------------------------------- matrix

def fill_values(frame: DataFrame, features: Sequence[str], fit_rows: Column) -> dict[str, float]:
    """Mean of each feature's non-NULL values over the fitting rows (0 when none)."""
    row = frame.where(fit_rows).agg(*[F.avg(F.col(f)).alias(f) for f in features]).first()
    return {f: (float(row[f]) if row is not None and row[f] is not None else 0.0) for f in features}


def matrix_columns(features: Sequence[str], fills: dict[str, float]) -> tuple[Column, Column]:
    """(features array with NULLs filled, missing-flag array) in the given order."""
    values = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(fills[f])) for f in features])
    missing = F.array(*[F.col(f).isNull() for f in features])
    return values, missing


def model_matrix(frame: DataFrame, features: Sequence[str], key: str = "SK_ID_CURR",
                 label: str = "TARGET", group: str = "population", reference: str = "reference",
                 fills: dict[str, float] | None = None) -> DataFrame:
    """SK_ID_CURR, population, label (reference rows only), features and missing arrays."""
    fills = fills or fill_values(frame, features, F.col(group) == reference)
    values, missing = matrix_columns(features, fills)
    lab = F.when(F.col(group) == reference, F.col(label).cast("double"))
    return frame.select(key, group, lab.alias("label"), values.alias("features"), missing.alias("missing"))


def with_vector(matrix: DataFrame, use_flags: bool = True, out: str = "vec") -> DataFrame:
    """Adds the ML vector: feature values, then missing flags as 0/1."""
    arr = F.col("features")
    if use_flags:
        arr = F.concat(arr, F.transform("missing", lambda b: b.cast("double")))
    return matrix.withColumn(out, array_to_vector(arr))


def vector_names(features: Sequence[str], use_flags: bool = True) -> list[str]:
    return list(features) + ([f"{f}_MISSING" for f in features] if use_flags else [])


# ---------------------------------------------------------------- estimators

def class_balance(train: DataFrame, label: str = "label") -> tuple[int, int]:
    row = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("p")).first()
    return int(row["n"]), int(row["p"])


def _weighted(train: DataFrame, scheme: str | None, label: str = "label") -> tuple[DataFrame, str | None]:
    if not scheme:
        return train, None
    n, p = class_balance(train, label)
    return train.withColumn("_w", weight_column(F.col(label), scheme, n, p)), "_w"


def fit_boosted_trees(train: DataFrame, preset: str = "shallow", seed: int = 42, features_col: str = "vec",
                      label: str = "label", key: str = "SK_ID_CURR", **overrides) -> BoostedModel:
    """Gradient-boosted trees under a named preset; `overrides` replace preset parameters."""
    params = dict(GBT_PRESETS[preset]) | overrides
    scheme, share, patience = params.pop("weights", None), params.pop("validation_share", None), params.pop("patience", 0)
    setting = Setting(seed=seed, **({"row_share": 1.0, "feature_share": 1.0} | {_SETTINGS[p]: v for p, v in params.items()}))
    if scheme:
        setting = replace(setting, weights=label_weights(scheme, *class_balance(train, label)))
    if share:
        setting = replace(setting, held=(1,), patience=patience)
    held_out = (seeded_hash(F.col(key), seed + 1) % 1000) < int((share or 0) * 1000)
    rows = train.select(key, label, vector_to_array(features_col).alias("_values"), F.coalesce(held_out, F.lit(False)).cast("int").alias("_part"))
    return fit(rows, setting, key, label, "_values", "_part")


def fit_random_forest(train: DataFrame, seed: int = 42, features_col: str = "vec", label: str = "label",
                      **overrides) -> RandomForestClassificationModel:
    """Class-balanced random forest."""
    data, wcol = _weighted(train, "balanced", label)
    rf = RandomForestClassifier(featuresCol=features_col, labelCol=label, seed=seed, weightCol=wcol,
                                **(FOREST_PARAMS | overrides))
    return rf.fit(data)


def fit_logistic(train: DataFrame, c: float = 1.0, features_col: str = "vec", label: str = "label",
                 **overrides) -> LogisticRegressionModel:
    """Class-balanced L2 logistic regression with inverse strength C on the summed loss."""
    data, wcol = _weighted(train, "balanced", label)
    n, _ = class_balance(train, label)
    reg = 1.0 / (c * n) if n else 0.0
    lr = LogisticRegression(featuresCol=features_col, labelCol=label, weightCol=wcol, regParam=reg,
                            **(LOGISTIC_PARAMS | overrides))
    return lr.fit(data)


def default_probability(model, frame: DataFrame, features_col: str = "vec") -> DataFrame:
    """Adds `probability_raw`: the model's probability of class 1."""
    keep = [c for c in frame.columns if c not in ("probability", "rawPrediction", "prediction")]
    if isinstance(model, BoostedModel):
        return frame.select(*keep, model.probability(F.col(features_col)).alias("probability_raw"))
    scored = model.transform(frame.select(*keep))
    return scored.select(*keep, vector_to_array(F.col("probability"))[1].alias("probability_raw"))


def baseline_scores(matrix: DataFrame, seed: int = 42, key: str = "SK_ID_CURR") -> DataFrame:
    """No-skill draws: 1 with the reference default rate as chance, independently per row."""
    prior = matrix.where(F.col("label").isNotNull()).agg(F.avg("label")).first()[0] or 0.0
    u = seeded_hash(F.col(key), seed).cast("double") / F.lit(float(2 ** 60))
    return matrix.select(key, F.when(u < F.lit(float(prior)), F.lit(1.0)).otherwise(F.lit(0.0)).alias("probability"))


# ---------------------------------------------------------------- bundle

_MODEL_TYPES = {
    "gbt": GBTClassificationModel,
    "forest": RandomForestClassificationModel,
    "logistic": LogisticRegressionModel,
}


@dataclass
class ModelBundle:
    """A fitted model with its ordered features, fill values and decision threshold."""

    model: object
    family: str
    features: list[str]
    fills: dict[str, float]
    threshold: float
    use_flags: bool = True
    version: str = "model_v1"
    extra: dict = field(default_factory=dict)

    def matrix(self, frame: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
        values, missing = matrix_columns(self.features, self.fills)
        m = frame.select(key, values.alias("features"), missing.alias("missing"))
        return with_vector(m, self.use_flags)

    def probabilities(self, frame: DataFrame, key: str = "SK_ID_CURR") -> DataFrame:
        """key and the unrounded probability of default."""
        scored = default_probability(self.model, self.matrix(frame, key))
        return scored.select(key, F.col("probability_raw").alias("probability"))

    def decide(self, p: Column) -> Column:
        return F.when(p >= F.lit(self.threshold), F.lit(LIKELY)).otherwise(F.lit(NOT_LIKELY))

    def save(self, spark: SparkSession, path: str) -> None:
        grown = isinstance(self.model, BoostedModel)
        if grown:
            self.model.save(spark, f"{path}/model")
        else:
            self.model.write().overwrite().save(f"{path}/model")
        meta = {"family": self.family, "features": self.features, "fills": self.fills,
                "threshold": self.threshold, "use_flags": self.use_flags, "version": self.version,
                "extra": self.extra, "grown": grown}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ModelBundle:
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        # boosted models of earlier bundles are Spark ML's
        model = BoostedModel.load(spark, f"{path}/model") if meta.get("grown") else _MODEL_TYPES[meta["family"]].load(f"{path}/model")
        return cls(model=model, family=meta["family"], features=meta["features"], fills=meta["fills"],
                   threshold=meta["threshold"], use_flags=meta["use_flags"], version=meta["version"],
                   extra=meta.get("extra", {}))


def family_of(model) -> str:
    if isinstance(model, BoostedModel):
        return "gbt"
    for name, t in _MODEL_TYPES.items():
        if isinstance(model, t):
            return name
    raise TypeError(f"unsupported model {type(model).__name__}")


def fit_family(train: DataFrame, family: str, seed: int = 42, preset: str = "shallow", **overrides):
    if family == "gbt":
        return fit_boosted_trees(train, preset, seed, **overrides)
    if family == "forest":
        return fit_random_forest(train, seed, **overrides)
    if family == "logistic":
        return fit_logistic(train, **overrides)
    raise ValueError(f"unknown model family {family!r}; use gbt, forest or logistic")

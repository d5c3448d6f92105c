"""Distribution drift between a reference and a current population.

Numeric features use the first Wasserstein distance scaled by the reference
population's standard deviation; categorical features use the population
stability index over category shares.  Both take one long table of
(feature, population, value) rows, so all features are measured in one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.ordered import counted_wasserstein, wasserstein_1
from loanrisk.operators.profile import unpivot

REFERENCE, CURRENT = "reference", "current"
WASSERSTEIN_THRESHOLD = 0.1
PSI_THRESHOLD = 0.2
DATASET_THRESHOLD = 0.5
MIN_SCALE = 0.001
EMPTY_SHARE = 0.0001
DATASET_ROW = "__dataset__"


def wasserstein_drift(df: DataFrame, features: Sequence[str], group: str = "population",
                      threshold: float = WASSERSTEIN_THRESHOLD) -> DataFrame:
    """Per numeric feature: w1, w1 / max(reference population std, 0.001), and drifted."""
    long = unpivot(df, [group], features).where(F.col("x").isNotNull())
    w = wasserstein_1(long, ["feature"], group, "x", REFERENCE, CURRENT)
    scale = (long.where(F.col(group) == REFERENCE).groupBy("feature")
             .agg(F.stddev_pop("x").alias("_sd")))
    return _distance_verdicts(w.join(scale, "feature", "left"), features, threshold)


def counted_drift(counts: DataFrame, features: Sequence[str], threshold: float = WASSERSTEIN_THRESHOLD) -> DataFrame:
    """`wasserstein_drift` of features whose values are counted already: a stored table (feature, x, _r, _c), see `counted_wasserstein`."""
    w = counted_wasserstein(counts, ["feature"]).select("feature", "w1", F.col("ref_std").alias("_sd"))
    return _distance_verdicts(w, features, threshold)


def _distance_verdicts(distances: DataFrame, features: Sequence[str], threshold: float) -> DataFrame:
    names = distances.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(distances, "feature", "left")
    score = F.col("w1") / F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(MIN_SCALE))
    return out.select("feature", "w1", score.alias("score"),
                      F.coalesce(score >= threshold, F.lit(False)).alias("drifted"))


def psi_drift(df: DataFrame, features: Sequence[str], group: str = "population",
              threshold: float = PSI_THRESHOLD) -> DataFrame:
    """Per categorical feature: the population stability index over category shares."""
    long = unpivot(df, [group], features, cast="string").where(F.col("x").isNotNull())
    counts = long.groupBy("feature", "x").agg(
        F.count_if(F.col(group) == REFERENCE).alias("_r"), F.count_if(F.col(group) == CURRENT).alias("_c"))
    totals = counts.groupBy("feature").agg(F.sum("_r").alias("_nr"), F.sum("_c").alias("_nc"))
    j = counts.join(totals, "feature")
    r = F.when(F.col("_r") > 0, F.col("_r") / F.col("_nr")).otherwise(F.lit(EMPTY_SHARE))
    c = F.when(F.col("_c") > 0, F.col("_c") / F.col("_nc")).otherwise(F.lit(EMPTY_SHARE))
    res = j.groupBy("feature").agg(F.sum((r - c) * F.log(r / c)).alias("_psi"),
                                   F.first("_nr").alias("_nr"), F.first("_nc").alias("_nc"))
    psi = F.when((F.col("_nr") > 0) & (F.col("_nc") > 0), F.col("_psi"))
    # A feature with no value on either side still gets its row.
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(res, "feature", "left")
    return out.select("feature", psi.alias("psi"), F.coalesce(psi >= threshold, F.lit(False)).alias("drifted"))


def drift_report(df: DataFrame, numeric: Sequence[str], categorical: Sequence[str],
                 group: str = "population") -> DataFrame:
    """Drift verdict per feature and for the whole dataset (drifted when half the features drift)."""
    overlap = sorted(set(numeric) & set(categorical))
    if overlap:
        raise ValueError(f"features declared both numeric and categorical: {overlap}")
    w = wasserstein_drift(df, numeric, group).select(
        "feature", F.lit("wasserstein").alias("method"), "score",
        F.lit(WASSERSTEIN_THRESHOLD).alias("threshold"), "drifted")
    p = psi_drift(df, categorical, group).select(
        "feature", F.lit("psi").alias("method"), F.col("psi").alias("score"),
        F.lit(PSI_THRESHOLD).alias("threshold"), "drifted")
    per = w.unionByName(p)
    total = len(numeric) + len(categorical)
    share = per.agg((F.count_if("drifted") / F.lit(float(total))).alias("score"))
    dataset = share.select(F.lit(DATASET_ROW).alias("feature"), F.lit("share").alias("method"), "score",
                           F.lit(DATASET_THRESHOLD).alias("threshold"),
                           (F.col("score") >= DATASET_THRESHOLD).alias("drifted"))
    return per.unionByName(dataset)

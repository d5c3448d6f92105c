"""Drift of many periods against one reference population that is worked out once.

For a numeric feature the first Wasserstein distance is the area between two
quantile functions.  The stored reference curve holds, for every distinct value,
the share of values up to it and the running integral of the quantile function
up to that share.  A period's distance then follows from lookups of its own
values and shares in that curve: the work grows with the period's rows, and the
reference is not read again value by value for each period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.operators.drift import EMPTY_SHARE, MIN_SCALE, PSI_THRESHOLD, WASSERSTEIN_THRESHOLD
from loanrisk.operators.ordered import last_known, running_sums, value_counts, with_group_totals
from loanrisk.operators.profile import unpivot
from loanrisk.session import shared_dir


def _stored(df: DataFrame, name: str) -> DataFrame:
    folder = shared_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def store_reference(reference: DataFrame, numeric: Sequence[str], categorical: Sequence[str], folder: str) -> None:
    """Write the reference's curves, scales and label shares below a new folder."""
    spark = reference.sparkSession
    values = unpivot(reference, [], numeric).where(F.col("x").isNotNull())
    (values.groupBy("feature").agg(F.stddev_pop("x").alias("sd"), F.avg("x").alias("centre"))
     .coalesce(1).write.parquet(f"{folder}/scales"))  # one row a feature
    # Values are taken from the reference's mean, which keeps the integrals small and exact.
    scales = F.broadcast(spark.read.parquet(f"{folder}/scales"))
    counts = value_counts(values, ["feature"], "x").join(scales, "feature").select(
        "feature", (F.col("x") - F.col("centre")).alias("x"), "_n")
    counts = _stored(counts.groupBy("feature", "x").agg(F.sum("_n").alias("_n")), "reference-values").withColumn("_nx", F.col("_n") * F.col("x"))
    sums = with_group_totals(running_sums(counts, ["feature"], "x", ["_n", "_nx"]), ["feature"], {"_total": "_n"}, counts)
    sums.select("feature", "x", (F.col("cum__n") / F.col("_total")).alias("share"),
                (F.col("cum__nx") / F.col("_total")).alias("integral")).write.parquet(f"{folder}/curves")

    labels = value_counts(unpivot(reference, [], categorical, cast="string"), ["feature"], "x")
    with_group_totals(labels, ["feature"], {"_total": "_n"}).select(
        "feature", "x", (F.col("_n") / F.col("_total")).alias("share")).write.parquet(f"{folder}/labels")


def wasserstein_by_period(rows: DataFrame, period: str, numeric: Sequence[str], folder: str) -> DataFrame:
    """(period, feature, w1, score, drifted) of every period and numeric feature with values on both sides."""
    spark = rows.sparkSession
    curve = spark.read.parquet(f"{folder}/curves")
    scales = F.broadcast(spark.read.parquet(f"{folder}/scales"))
    seen = value_counts(unpivot(rows, [period], numeric), [period, "feature"], "x").join(scales, "feature").select(
        period, "feature", (F.col("x") - F.col("centre")).alias("x"), "_n")
    # Lookups read their input more than once, so what goes into them is stored.
    seen = _stored(seen.groupBy(period, "feature", "x").agg(F.sum("_n").alias("_n")), "period-values")
    g = [period, "feature"]
    steps = with_group_totals(running_sums(seen, g, "x", ["_n"]), g, {"_total": "_n"}, seen).select(
        *g, "x", ((F.col("cum__n") - F.col("_n")) / F.col("_total")).alias("begin"),
        (F.col("cum__n") / F.col("_total")).alias("end"))
    # Value x fills the shares from begin to end.  There the reference's quantiles lie below x up to the share of
    # reference values that are at most x, and above it from then on.
    placed = last_known(_stored(steps, "period-steps"), curve, ["feature"], "x", ["share", "integral"])
    share = F.coalesce("share", F.lit(0.0))
    turn = F.greatest("begin", F.least("end", share))
    within = (share > F.col("begin")) & (share < F.col("end"))
    area = F.col("x") * (2 * turn - F.col("begin") - F.col("end")) - F.when(within, 2 * F.col("integral")).otherwise(0.0)
    # What is left are integrals up to begin and end, each with a whole weight.
    weights = F.array(
        F.struct(F.col("begin").alias("at"), F.when(share <= F.col("begin"), -1).otherwise(1).alias("weight")),
        F.struct(F.col("end").alias("at"), F.when(share >= F.col("end"), -1).otherwise(1).alias("weight")))
    parts = placed.select(*g, area.alias("area"), F.explode(weights).alias("w"), F.col("begin").alias("_begin"))
    ends = parts.groupBy(*g, F.col("w.at").alias("at")).agg(
        F.sum("w.weight").alias("weight"), F.sum(F.when(F.col("w.at") == F.col("_begin"), F.col("area"))).alias("area"))
    # The first reference share that reaches `at`, found in descending order.
    falling = curve.select("feature", (-F.col("share")).alias("key"), "x", "share", "integral")
    reached = last_known(_stored(ends.withColumn("key", -F.col("at")), "period-shares"), falling, ["feature"], "key", ["x", "share", "integral"])
    upto = F.col("integral") - F.col("x") * (F.col("share") - F.col("at"))
    w1 = reached.groupBy(*g).agg(F.greatest(F.sum(F.coalesce("area", F.lit(0.0)) + F.col("weight") * upto), F.lit(0.0)).alias("w1"))
    score = F.col("w1") / F.greatest("sd", F.lit(MIN_SCALE))
    return w1.join(scales, "feature").select(*g, "w1", score.alias("score"), (score >= WASSERSTEIN_THRESHOLD).alias("drifted"))


def psi_by_period(rows: DataFrame, period: str, categorical: Sequence[str], folder: str) -> DataFrame:
    """(period, feature, psi, drifted) of every period and categorical feature with values on both sides."""
    def term(r, c):
        return (r - c) * F.log(r / c)

    empty = F.lit(EMPTY_SHARE)
    labels = rows.sparkSession.read.parquet(f"{folder}/labels").withColumnRenamed("share", "_r")
    # A label that a period lacks adds a fixed term: all such terms are added first, those of labels seen taken off.
    unseen = labels.groupBy("feature").agg(F.sum(term(F.col("_r"), empty)).alias("_unseen"))
    g = [period, "feature"]
    seen = value_counts(unpivot(rows, [period], categorical, cast="string"), g, "x")
    shares = with_group_totals(seen, g, {"_total": "_n"}).join(labels, ["feature", "x"], "left")
    c = F.col("_n") / F.col("_total")
    found = term(F.coalesce("_r", empty), c) - F.coalesce(term(F.col("_r"), empty), F.lit(0.0))
    psi = F.col("_seen") + F.col("_unseen")
    return (shares.groupBy(*g).agg(F.sum(found).alias("_seen")).join(unseen, "feature")
            .select(*g, psi.alias("psi"), (psi >= PSI_THRESHOLD).alias("drifted")))

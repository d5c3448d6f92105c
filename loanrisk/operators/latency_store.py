"""Latency history: one small mergeable summary per measure, series and day.

A summary holds the exact number and sum of the values and a quantile sketch of
bounded size.  Summaries of days merge into those of weeks, months or the whole
time, so the logs are read once, when they are folded in.

A fold writes new versions of the days that it touches and then lists them in the
manifest, in one step: readers see all of a fold or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.functions.columns import utc_day
from loanrisk.operators.logs import monitored_calls, successful

#: Size of a quantile sketch. Ranks are off by about 0.04 % of the values (99 % of the time), half the
#: size by twice that; up to this many values are kept as they are. A full sketch takes some 400 KB.
SKETCH_SIZE = 16_384
QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_KEYS = ["measure", "series", "day"]
_MANIFEST = "number long, day date, folder string, batch string"
_SUMMARY = "measure string, series string, day date, n long, total double, sketch binary"


def latency_values(calls: DataFrame, predictions: DataFrame) -> DataFrame:
    """(measure, series, day, value): latencies per monitored route and inference times per model version."""
    latency = monitored_calls(calls).select(F.lit("latency").alias("measure"), F.col("route").alias("series"),
                                            utc_day(F.col("timestamp")).alias("day"), F.col("latency_ms").alias("value"))
    inference = successful(predictions).select(F.lit("inference").alias("measure"), F.col("model_version").alias("series"),
                                               utc_day(F.col("timestamp")).alias("day"), F.col("inference_ms").alias("value"))
    return latency.unionByName(inference).where("value is not null and day is not null")


def _merged(summaries: DataFrame, keys: list[str]) -> DataFrame:
    return summaries.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("total").alias("total"),
                                        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))


class LatencyStore:
    """Day summaries under one folder of the cluster's shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST).parquet(f"{self.path}/manifest")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], _MANIFEST)

    def summaries(self, days: set | None = None) -> DataFrame:
        """(measure, series, day, n, total, sketch): the current summaries of all or of the given days."""
        latest = self._manifest().where("day is not null").groupBy("day").agg(F.max_by("folder", "number").alias("folder"))
        folders = [f"{r.folder}/of={r.day}" for r in latest.collect() if days is None or r.day in days]  # one row a day
        if not folders:
            return self.spark.createDataFrame([], _SUMMARY)
        return self.spark.read.schema(_SUMMARY).parquet(*folders)

    def fold(self, calls: DataFrame, predictions: DataFrame, batch: str) -> None:
        """Add logs to the summaries of their own days, however late they arrive; a batch of the same name goes in once."""
        manifest = self._manifest()
        if manifest.where(F.col("batch") == batch).first():
            return
        number = (manifest.agg(F.max("number")).first()[0] or 0) + 1
        folder = f"{self.path}/{uuid.uuid4().hex}"
        arrived = latency_values(calls, predictions).groupBy(*_KEYS).agg(
            F.count("value").alias("n"), F.sum("value").alias("total"),
            F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"))
        arrived.write.parquet(f"{folder}/arrived")
        arrived = self.spark.read.schema(_SUMMARY).parquet(f"{folder}/arrived")
        days = {r.day for r in arrived.select("day").distinct().collect()}
        merged = _merged(self.summaries(days).unionByName(arrived), _KEYS)
        merged.withColumn("of", F.col("day")).repartition("day").write.partitionBy("of").parquet(f"{folder}/days")
        entries = [(number, day, f"{folder}/days", batch) for day in sorted(days)] or [(number, None, None, batch)]
        self.spark.createDataFrame(entries, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def percentiles(self) -> DataFrame:
        """Number, mean and percentiles of every day, week from Monday, month and of the whole time, from the summaries alone."""
        day = F.col("day")
        starts = {"day": day, "week": F.trunc(day, "week"), "month": F.trunc(day, "month"), "all": F.lit(None).cast("date")}
        periods = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), s.alias("period_start")) for p, s in starts.items()]))
        rows = self.summaries().select("*", periods.alias("p")).select("measure", "series", "p.*", "n", "total", "sketch")
        keys = ["measure", "series", "period", "period_start"]
        return _merged(rows, keys).select(*keys, "n", (F.col("total") / F.col("n")).alias("mean_ms"), *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()])

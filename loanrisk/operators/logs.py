"""Analytics of the scoring service's access and prediction logs.

Per-route and per-model-version series are numbered with the bucketed
`positions` helper, and the moving average runs in fixed-size chunks of the
sequence with the previous n-1 rows copied in as context, so neither a busy
route nor a dominant model version is processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanrisk.functions.columns import is_monitored, normalize_route
from loanrisk.operators.ordered import exact_quantiles, positions


def normalize_routes(calls: DataFrame) -> DataFrame:
    """Every call with its route template and whether the route is monitored."""
    route = normalize_route(F.col("path"))
    return calls.select("request_id", "path", route.alias("route"), is_monitored(route).alias("monitored"))


def monitored_calls(calls: DataFrame) -> DataFrame:
    route = normalize_route(F.col("path"))
    return calls.withColumn("route", route).where(is_monitored(F.col("route")))


def route_summary(calls: DataFrame) -> DataFrame:
    """Per monitored route: mean latency, error responses (status >= 400) and call volume."""
    return monitored_calls(calls).groupBy("route").agg(
        F.avg("latency_ms").alias("mean_latency_ms"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count("request_id").alias("volume"))


def route_latency_series(calls: DataFrame) -> DataFrame:
    """Per monitored route, (seq, timestamp, latency_ms) points in time order."""
    rows = monitored_calls(calls).select("route", "timestamp", "latency_ms", "request_id")
    numbered = positions(rows, ["route"], ["timestamp", "latency_ms", "request_id"])
    return numbered.select("route", "seq", "timestamp", "latency_ms", "request_id")


def successful(predictions: DataFrame) -> DataFrame:
    """Prediction rows with success true; a NULL success counts as failed."""
    return predictions.where(F.coalesce(F.col("success"), F.lit(False)))


def prediction_runtime_series(predictions: DataFrame) -> DataFrame:
    """Inference time and host readings of successful predictions, in time order."""
    return (successful(predictions)
            .select("request_id", "timestamp", "model_version", "inference_ms", "cpu_percent", "memory_mb",
                    F.col("inference_ms").isNotNull().alias("in_inference_series"),
                    (F.col("cpu_percent").isNotNull() & F.col("memory_mb").isNotNull())
                    .alias("in_resource_series"))
            .orderBy("timestamp", "request_id"))


def _timed(predictions: DataFrame) -> DataFrame:
    return successful(predictions).where(F.col("inference_ms").isNotNull())


def _with_baseline(stats: DataFrame, rows: DataFrame, baseline: str) -> DataFrame:
    base = rows.where(F.col("model_version") == baseline).agg(F.avg("inference_ms")).first()[0]
    return stats.withColumn("_base_ms", F.lit(base).cast("double"))


def latency_percentiles(predictions: DataFrame, baseline: str = "model_v1") -> DataFrame:
    """Per model version: n, mean, exact P95 and P99, throughput and speed-up over the baseline."""
    rows = _timed(predictions)
    q = exact_quantiles(rows, ["model_version"], "inference_ms", {"p95_ms": 0.95, "p99_ms": 0.99})
    means = rows.groupBy("model_version").agg(F.avg("inference_ms").alias("mean_ms"))
    stats = q.join(means, "model_version")
    out = _with_baseline(stats, rows, baseline)
    return out.select("model_version", F.col("n").cast("long").alias("n"), "mean_ms", "p95_ms", "p99_ms",
                      (F.lit(1000.0) / F.col("mean_ms")).alias("per_second"),
                      (F.col("_base_ms") / F.col("mean_ms")).alias("speedup"))


def approx_latency_percentiles(predictions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per model version: exact n and mean, P95 and P99 within a rank error of n/accuracy."""
    rows = _timed(predictions)
    return rows.groupBy("model_version").agg(
        F.count(F.lit(1)).alias("n"), F.avg("inference_ms").alias("mean_ms"),
        F.percentile_approx("inference_ms", 0.95, accuracy).alias("p95_ms"),
        F.percentile_approx("inference_ms", 0.99, accuracy).alias("p99_ms"))


def trailing_mean(df: DataFrame, group_cols: list[str], seq_col: str, value_col: str, n: int,
                  out: str, chunk: int = 100_000) -> DataFrame:
    """Mean of `value_col` over each row and the n-1 rows before it in `seq_col` order.

    Rows are cut into chunks of consecutive positions; the last n-1 rows of
    every chunk are copied into the next one as context, so each window is
    complete inside its own (group, chunk).
    """
    if n - 1 > chunk:
        raise ValueError("the window must fit in one chunk")
    chunked = df.withColumn("_chunk", F.floor((F.col(seq_col) - 1) / chunk))
    context = (chunked.where(F.pmod(F.col(seq_col) - 1, F.lit(chunk)) >= chunk - (n - 1))
               .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_ctx", F.lit(True)))
    both = chunked.withColumn("_ctx", F.lit(False)).unionByName(context)
    w = Window.partitionBy(*group_cols, "_chunk").orderBy(seq_col).rowsBetween(-(n - 1), 0)
    return (both.withColumn(out, F.avg(value_col).over(w))
            .where(~F.col("_ctx")).drop("_chunk", "_ctx"))


def runtime_moving_average(predictions: DataFrame, n: int = 20) -> DataFrame:
    """Per model version, a trailing mean of inference time over the last n predictions."""
    rows = _timed(predictions).select("model_version", "timestamp", "request_id", "inference_ms")
    numbered = positions(rows, ["model_version"], ["timestamp", "request_id"])
    smoothed = trailing_mean(numbered, ["model_version"], "seq", "inference_ms", n, "moving_avg_ms")
    return smoothed.select("model_version", "seq", "timestamp", "request_id", "inference_ms", "moving_avg_ms")


def request_correlation(calls: DataFrame, predictions: DataFrame) -> DataFrame:
    """Each distinct logged call joined to the distinct predictions with its request id."""
    c = calls.distinct().select("request_id", "timestamp", "path", "status_code", "latency_ms")
    p = predictions.distinct().select(
        "request_id", F.col("timestamp").alias("prediction_timestamp"), "success", "probability",
        "model_version", F.lit(True).alias("_hit"))
    return c.join(p, "request_id", "left").select(
        "request_id", "timestamp", "path", "status_code", "latency_ms", "prediction_timestamp", "success",
        "probability", "model_version", F.coalesce(F.col("_hit"), F.lit(False)).alias("matched"))

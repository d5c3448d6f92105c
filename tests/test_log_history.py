import datetime
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanrisk.operators import drift as dr
from loanrisk.operators import logs as lg
from loanrisk.operators import period_drift as pd
from loanrisk.operators.latency_store import LatencyStore, latency_values
from loanrisk.plans import features as fx
from loanrisk.plans import monitoring_jobs as mj
from loanrisk.session import shared_dir
from loanrisk.sources.tables import read_table


def test_drift_of_each_period_equals_a_comparison_of_that_period_alone(spark):
    rng = random.Random(3)
    reference = [(rng.gauss(1e6, 5), float(rng.randint(0, 6)), rng.choice("aab")) for _ in range(400)]
    reference += [(None, None, None)]
    periods = {
        1: reference,                                                         # the same rows: no distance
        2: [(rng.gauss(1e6 + 3, 2), float(rng.randint(3, 9)), rng.choice("bc")) for _ in range(150)],
        3: [(2e6, -5.0, "z")],                                                # all above, all below, an unknown label
        4: [(None, 3.0, None)],
        5: [(1e6, None, "a"), (1e6, None, "b"), (0.0, None, "a")],
    }
    schema = "X double, Y double, C string"
    ref = spark.createDataFrame(reference, schema)
    rows = spark.createDataFrame([(p, *r) for p, found in periods.items() for r in found], f"period int, {schema}")
    folder = shared_dir(spark, "reference")
    pd.store_reference(ref, ["X", "Y"], ["C"], folder)
    w = {(r["period"], r["feature"]): r for r in pd.wasserstein_by_period(rows, "period", ["X", "Y"], folder).collect()}
    p = {r["period"]: r for r in pd.psi_by_period(rows, "period", ["C"], folder).collect()}
    for period, found in periods.items():
        both = ref.withColumn("population", F.lit("reference")).unionByName(
            spark.createDataFrame(found, schema).withColumn("population", F.lit("current")))
        for alone in dr.wasserstein_drift(both, ["X", "Y"]).collect():
            got = w.get((period, alone["feature"]))
            if alone["score"] is None:
                assert got is None
            else:
                assert got["w1"] == pytest.approx(alone["w1"], rel=1e-9, abs=1e-9)
                assert got["score"] == pytest.approx(alone["score"], rel=1e-9, abs=1e-9)
        alone = dr.psi_drift(both, ["C"]).first()
        if alone["psi"] is None:
            assert period not in p
        else:
            assert p[period]["psi"] == pytest.approx(alone["psi"], rel=1e-9, abs=1e-9)
            assert p[period]["drifted"] == alone["drifted"]


def test_weekly_monitoring_equals_each_week_alone(spark, sf01):
    calls, predictions = (read_table(spark, sf01, t) for t in ("api_calls", "predictions"))
    reference = mj.labelled_reference(spark, sf01)
    weeks = {r["week"]: r for r in mj.weekly_monitoring(calls, predictions, reference).collect()}
    latency, scored = {}, {}
    monday = lambda t: t.date() - datetime.timedelta(days=t.weekday())
    for r in lg.monitored_calls(calls.distinct()).collect():
        latency.setdefault(monday(r["timestamp"]), []).append((r["latency_ms"], r["status_code"] >= 400))
    for r in lg.successful(predictions).distinct().collect():
        scored.setdefault(monday(r["timestamp"]), []).append((r["prediction_label"], r["inference_ms"]))
    assert set(weeks) == set(latency) | set(scored)
    for week, row in weeks.items():
        served, made = latency.get(week, []), scored.get(week, [])
        assert (row["calls"], row["predictions"]) == (len(served), len(made))
        if served:
            assert row["error_rate"] == pytest.approx(sum(e for _, e in served) / len(served))
            assert row["p95_latency_ms"] == pytest.approx(np.quantile([x for x, _ in served], 0.95))
        labels, times = [x for x, _ in made if x is not None], [t for _, t in made if t is not None]
        assert row["refused_rate"] == (pytest.approx(sum(x == "Likely to default" for x in labels) / len(labels)) if labels else None)
        assert row["mean_inference_ms"] == (pytest.approx(sum(times) / len(times)) if times else None)
        assert row["dataset_drifted"] == (row["drifted_features"] >= 10)
    # The drift of one week, measured as if its predictions were the whole log.
    week = max(scored, key=lambda w: len(scored[w]))
    begin = F.lit(week.isoformat()).cast("timestamp")
    inputs = mj.logged_inputs(predictions.where((F.col("timestamp") >= begin) & (F.col("timestamp") < begin + F.expr("interval 7 days"))))
    spell = lambda rows: rows.select("population", *[F.col(c).cast("string" if c in fx.CATEGORICAL_SERVING else "double").alias(c)
                                                     for c in fx.SERVING_FEATURES])
    alone = dr.drift_report(spell(reference).unionByName(spell(inputs)), fx.NUMERIC_SERVING, fx.CATEGORICAL_SERVING)
    assert weeks[week]["drifted_features"] == alone.where("drifted and feature != '__dataset__'").count()


def test_latency_history_folds_late_rows_and_keeps_ranks(spark, sf01):
    calls, predictions = (read_table(spark, sf01, t) for t in ("api_calls", "predictions"))
    store = LatencyStore(spark, shared_dir(spark, "latency"))
    assert store.percentiles().count() == 0
    odd = F.pmod(F.xxhash64("request_id"), F.lit(2)) == 1
    for batch in (1, 2, 2):  # days arrive in two parts; the second is sent twice
        part = odd if batch == 1 else ~odd
        store.fold(calls.where(part), predictions.where(part), f"batch {batch}")
    store.fold(calls.limit(0), predictions.limit(0), "nothing")
    values = {}
    for r in latency_values(calls, predictions).collect():
        day = r["day"]
        for period in (("day", day), ("week", day - datetime.timedelta(days=day.weekday())), ("month", day.replace(day=1)), ("all", None)):
            values.setdefault((r["measure"], r["series"], *period), []).append(r["value"])
    got = {tuple(r)[:4]: r for r in store.percentiles().collect()}
    assert set(got) == set(values)
    for key, row in got.items():
        assert row["n"] == len(values[key]) and row["mean_ms"] == pytest.approx(np.mean(values[key]))
        _ranks_hold(row, sorted(values[key]))


def _ranks_hold(row, xs):
    allowed = max(1, 0.001 * len(xs))
    for name, q in (("p50_ms", 0.5), ("p95_ms", 0.95), ("p99_ms", 0.99)):
        first, last = np.searchsorted(xs, row[name], "left") + 1, np.searchsorted(xs, row[name], "right")
        assert first <= last and first - allowed <= q * len(xs) <= last + allowed
    assert row["p50_ms"] <= row["p95_ms"] <= row["p99_ms"]


def test_latency_sketches_of_many_values_merge_within_the_rank_bound(spark, sf01):
    n = 400_000
    calls = spark.range(n).select(
        F.lit("/predict").alias("path"), F.timestamp_seconds(F.lit(1.77e9) + F.col("id") % 5 * 86_400).alias("timestamp"),
        F.round(F.exp(F.randn(4)) * 50, 4).alias("latency_ms"))
    calls.write.parquet(folder := shared_dir(spark, "calls"))
    calls = spark.read.parquet(folder)
    store = LatencyStore(spark, shared_dir(spark, "latency"))
    store.fold(calls, read_table(spark, sf01, "predictions").limit(0), "all")
    row = store.percentiles().where("period = 'all'").first()
    assert row["n"] == n and math.isfinite(row["mean_ms"])
    _ranks_hold(row, sorted(r[0] for r in calls.select("latency_ms").collect()))

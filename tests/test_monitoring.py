import pytest
from pyspark.sql import functions as F

from helpers import assert_rows_equal
from loanrisk.operators import drift as dr
from loanrisk.operators import logs as lg
from loanrisk.plans import monitoring_jobs as mj


@pytest.mark.parametrize("job, sql", [
    (mj.run_normalize_routes, mj.NORMALIZE_ROUTES_SQL),
    (mj.run_route_summary, mj.ROUTE_SUMMARY_SQL),
    (mj.run_latency_percentiles, mj.LATENCY_PERCENTILES_SQL),
    (mj.run_request_correlation, mj.REQUEST_CORRELATION_SQL),
    (mj.run_runtime_moving_average, mj.RUNTIME_MOVING_AVERAGE_SQL),
    (mj.run_data_summary_report, mj.DATA_SUMMARY_REPORT_SQL),
])
def test_jobs_match_reference_sql(spark, sf01, duck, job, sql):
    assert_rows_equal(job(spark, sf01).collect(), duck.execute(sql).fetchall())


@pytest.mark.parametrize("path, route, monitored", [
    ("/predict//", "/predict", True), ("/lookup/7/", "/lookup/{sk_id}", True), ("/lookup/", "/lookup", False),
    ("/Predict", "/Predict", False), ("/", "/", False), ("///", "/", False), ("/model-info", "/model-info", True),
])
def test_route_templates(spark, path, route, monitored):
    df = spark.createDataFrame([("r", path)], "request_id string, path string")
    r = lg.normalize_routes(df).first()
    assert (r["route"], r["monitored"]) == (route, monitored)


def _population_frame(spark, ref, cur):
    rows = [("reference", a, b) for a, b in ref] + [("current", a, b) for a, b in cur]
    return spark.createDataFrame(rows, "population string, X double, C double")


def test_self_drift_is_zero_and_overlap_is_refused(spark):
    rows = [(float(i % 17), float(i % 3)) for i in range(300)]
    df = _population_frame(spark, rows, rows)
    rep = {r["feature"]: r for r in dr.drift_report(df, ["X"], ["C"]).collect()}
    assert rep["X"]["score"] == 0.0 and rep["C"]["score"] == 0.0 and not rep["__dataset__"]["drifted"]
    with pytest.raises(ValueError):
        dr.drift_report(df, ["X", "C"], ["C"])


def test_psi_uses_floor_for_empty_shares(spark):
    df = _population_frame(spark, [(0.0, 1.0)] * 3 + [(0.0, 2.0)], [(0.0, 1.0)] * 4)
    psi = dr.psi_drift(df, ["C"]).first()["psi"]
    import math
    expected = (0.75 - 1.0) * math.log(0.75 / 1.0) + (0.25 - 0.0001) * math.log(0.25 / 0.0001)
    assert psi == pytest.approx(expected)


def test_wasserstein_empty_side_is_null_not_drifted(spark):
    df = _population_frame(spark, [(1.0, 1.0), (2.0, 1.0)], [(None, 1.0)])
    r = dr.wasserstein_drift(df, ["X"]).first()
    assert r["w1"] is None and r["drifted"] is False


def test_profile_of_applications(spark, sf01):
    prof = {r["feature"]: r for r in mj.run_data_quality_profile(spark, sf01).collect()}
    assert prof["CODE_GENDER"]["is_categorical"] and prof["CODE_GENDER"]["pct_zeros"] is None
    assert prof["TARGET"]["dtype"] == "int" and prof["TARGET"]["examples"] == ["0", "1"]
    assert prof["AMT_CREDIT"]["cardinality"] is None and prof["AMT_CREDIT"]["pct_outliers"] is not None
    assert prof["SK_ID_CURR"]["description"] is not None


def test_density_integrates_to_about_one(spark, sf01):
    dens = mj.run_feature_density(spark, sf01).where(F.col("feature") == "EXT_SOURCE_2")
    for pop in ("reference", "current"):
        pts = sorted((r["x"], r["density"]) for r in dens.where(F.col("population") == pop).collect())
        assert len(pts) == 200
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(pts, pts[1:]))
        assert 0.5 < area < 1.01


def test_density_matches_brute_force_kernel_sum(spark):
    import math
    import random

    import numpy as np

    from loanrisk.operators import profile as pf

    rng = random.Random(8)
    rows = [("reference", rng.gauss(0, 1) if i % 9 else 40.0) for i in range(300)]
    rows += [("current", float(i % 7)) for i in range(50)] + [("current", None)]
    df = spark.createDataFrame(rows, "population string, X double")
    got = {(r["population"], r["point_index"]): r["density"] for r in pf.feature_density(df, ["X"]).collect()}
    for pop in ("reference", "current"):
        xs = np.array([x for p, x in rows if p == pop and x is not None])
        h = xs.std(ddof=1) * len(xs) ** -0.2
        grid = np.linspace(xs.min(), xs.max(), 200)
        dens = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(1) / (len(xs) * h * math.sqrt(2 * math.pi))
        for j in range(200):
            assert got[(pop, j)] == pytest.approx(dens[j], rel=1e-9, abs=0)


def test_feature_table_drift_covers_every_feature(spark, data_root):
    import os

    root = os.path.join(data_root, "sf0.001")
    rows = mj.run_feature_table_drift(spark, root).collect()
    names = [r["feature"] for r in rows]
    assert len(names) == len(set(names)) and "INSTAL_COUNT" in names and "PAYMENT_RATE" in names
    maps = {n.split(".")[0] for n in names if "." in n}
    assert maps == {"POS_STATUS_SHARES", "CC_STATUS_SHARES", "BURO_CATEGORY_SHARES", "BURO_STATUS_SHARES", "PREV_CATEGORY_SHARES"}
    for r in rows:
        if r["score"] is None:
            assert r["drifted"] is False
        else:
            assert r["score"] >= 0 and r["drifted"] == (r["score"] >= dr.WASSERSTEIN_THRESHOLD)

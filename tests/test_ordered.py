import random

import numpy as np
import pandas as pd
import pytest

from loanrisk.operators import logs as lg
from loanrisk.operators import ordered as od


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_exact_quantiles_match_numpy(spark, buckets):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(0, 40))) for g in ("a", "b") for _ in range(rng.randint(1, 300))]
    rows += [("c", 7.0)] + [("a", None)]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r for r in od.exact_quantiles(df, ["g"], "x", {"q1": 0.25, "p95": 0.95}, buckets).collect()}
    for g in ("a", "b", "c"):
        xs = np.array([x for h, x in rows if h == g and x is not None])
        assert got[g]["n"] == len(xs)
        assert got[g]["q1"] == np.quantile(xs, 0.25)
        assert got[g]["p95"] == np.quantile(xs, 0.95)


def test_positions_follow_sort_order_with_repeats(spark):
    rng = random.Random(9)
    rows = [(rng.choice("xy"), float(rng.randint(0, 20)), f"r{rng.randint(0, 5)}") for _ in range(500)]
    df = spark.createDataFrame(rows, "g string, t double, k string")
    got = od.positions(df, ["g"], ["t", "k"], n_buckets=5).collect()
    for g in "xy":
        seqs = sorted((r["seq"], r["t"], r["k"]) for r in got if r["g"] == g)
        assert [s for s, _, _ in seqs] == list(range(1, len(seqs) + 1))
        assert [(t, k) for _, t, k in seqs] == sorted((t, k) for h, t, k in rows if h == g)


def _brute_w1(a, b):
    xs = sorted(set(a) | set(b))
    total = 0.0
    for x, nxt in zip(xs, xs[1:]):
        fa = sum(1 for v in a if v <= x) / len(a)
        fb = sum(1 for v in b if v <= x) / len(b)
        total += abs(fa - fb) * (nxt - x)
    return total


def test_wasserstein_matches_definition_and_shift_law(spark):
    rng = random.Random(2)
    ref = [rng.gauss(0, 1) for _ in range(200)]
    cur = [rng.gauss(0.3, 1.2) for _ in range(150)]
    rows = [("f", "reference", v) for v in ref] + [("f", "current", v) for v in cur]
    rows += [("g", "reference", v) for v in ref] + [("g", "current", v + 2.5) for v in ref]
    df = spark.createDataFrame(rows, "feature string, side string, x double")
    got = {r["feature"]: r["w1"] for r in od.wasserstein_1(df, ["feature"], "side", "x", "reference",
                                                           "current", n_buckets=7).collect()}
    assert got["f"] == pytest.approx(_brute_w1(ref, cur), rel=1e-9)
    assert got["g"] == pytest.approx(2.5, rel=1e-9)


def test_trailing_mean_matches_pandas_rolling_across_chunks(spark):
    rng = random.Random(4)
    rows = [("v1", i + 1, float(rng.randint(1, 50))) for i in range(230)] + [("v2", 1, 3.0)]
    df = spark.createDataFrame(rows, "g string, seq long, x double")
    got = {(r["g"], r["seq"]): r["m"] for r in lg.trailing_mean(df, ["g"], "seq", "x", 20, "m", chunk=50).collect()}
    expect = pd.Series([x for g, _, x in rows if g == "v1"]).rolling(20, min_periods=1).mean()
    for i, v in enumerate(expect):
        assert got[("v1", i + 1)] == pytest.approx(v)
    assert got[("v2", 1)] == 3.0 and len(got) == len(rows)


def test_no_rows_are_shuffled_by_their_group_alone(spark):
    df = spark.range(3000).selectExpr("id % 2 as g", "cast(id % 701 as double) as x", "id as k")
    for found in (od.positions(df, ["g"], ["x", "k"], n_buckets=16), od.exact_quantiles(df, ["g"], "x", {"q": 0.3}, 16)):
        plan = found._jdf.queryExecution().executedPlan().toString()
        joins = [line for line in plan.splitlines() if "Join [g#" in line and "_bucket" not in line]
        assert joins and all("BroadcastHashJoin" in line for line in joins)


def test_groups_beyond_the_broadcast_size_are_joined_by_key(spark, monkeypatch):
    rows = [(g, float(x)) for g in range(6) for x in range(g * 7 + 1)] + [(None, 1.0)]
    df = spark.createDataFrame(rows, "g int, x double")
    want = sorted(map(tuple, od.exact_quantiles(df, ["g"], "x", {"q": 0.4}, 5).dropna().collect()))
    monkeypatch.setattr(od, "SMALL_VALUES", 5)
    assert sorted(map(tuple, od.exact_quantiles(df, ["g"], "x", {"q": 0.4}, 5).dropna().collect())) == want
    assert [q for _, _, q in want] == pytest.approx([0.4 * g * 7 for g in range(6)])


def test_last_known_value_of_each_row(spark):
    rng = random.Random(6)
    known = {g: {float(rng.randint(0, 60)): i for i in range(25)} for g in "ab"}
    asked = [(g, float(rng.randint(-5, 70)), i) for i, g in enumerate("abc" * 40)]
    got = od.last_known(spark.createDataFrame(asked, "g string, x double, id int"),
                        spark.createDataFrame([(g, x, v) for g in known for x, v in known[g].items()], "g string, x double, v int"),
                        ["g"], "x", ["v"], n_buckets=6).collect()
    assert len(got) == len(asked)
    for r in got:
        before = [x for x in known.get(r["g"], {}) if x <= r["x"]]
        assert r["v"] == (known[r["g"]][max(before)] if before else None)

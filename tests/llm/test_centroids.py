"""Clustering with bounds against plain k-means on integers."""

import hashlib
import math

import numpy as np

from loanrisk.llm import centroids

SCHEMA = "vec_id long, embedding array<double>, cluster string, vector int"


def _plain(rows, size, k, rounds):
    kept = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted((i is None, hashlib.sha256(f"3:{i}".encode()).hexdigest(), v) for i, v in kept)[:k]
    means = [v for *_, v in first]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    for step in range(rounds + 1):
        own = [min(range(len(means)), key=lambda j: (far(v, means[j]), j)) for _, v in kept]
        if step < rounds:
            for j in set(own):
                group = [v for (_, v), o in zip(kept, own) if o == j]
                means[j] = [sum(c) // len(group) for c in zip(*group)]
    spread = {j: sum(far(v, means[j]) for (_, v), o in zip(kept, own) if o == j) for j in set(own)}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in means]
    return sorted((str(i), j, far(v, means[j]), spread[j], sum(spread.values()), digest[j]) for (i, v), j in zip(kept, own))


def _rows(size, n=600):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(11, size))
    vectors = (middles[rng.integers(0, 11, n)] + rng.normal(size=(n, size)) * 0.6).tolist()
    rows = [(i * 7, v, "x", i) for i, v in enumerate(vectors)]
    odd = [(1, None, "x", 0), (2, [], "x", 0), (3, [0.5] * (size + 1), "x", 0), (4, [None] * size, "x", 0), (5, [math.nan] + [0.0] * (size - 1), None, 0),
           (6, [math.inf] * size, "x", 0), (None, [0.25] * size, "x", None), (8, [9000.0] * size, "x", 0), (9, [0.0] * size, "x", 0), (10, [0.0] * size, "x", 0)]
    return rows + odd + rows[:5]


def test_clusters_equal_plain_k_means(spark):
    for size, k in ((64, 8), (3, 5)):
        rows = _rows(size)
        vectors = spark.createDataFrame(rows, SCHEMA).repartition(5)
        got = centroids.cluster_vectors(vectors, size=size, k=k).collect()
        assert sorted((str(r[0]), *r[1:]) for r in got) == _plain(rows, size, k, 10)


def test_few_or_no_vectors(spark):
    rows = [(4, [0.5, 1.5], "x", 0), (4, [0.5, 1.5], "x", 0), (5, [0.0, 0.0], "x", 0)]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=2).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == _plain(rows, 2, 8, 10)
    assert centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA), size=64).count() == 0


def test_lower_bounds_fall_by_enough_but_less_than_the_full_move():
    rng = np.random.default_rng(5)
    spared = 0
    for _ in range(200):
        before = rng.normal(size=(4, 3)) * 1000
        after = before + rng.normal(size=(4, 3)) * 200
        radius = rng.uniform(50, 900, 4)
        moves, falls = centroids.loosening(before, after, radius)
        for a in range(4):
            x = rng.normal(size=(300, 3))
            x = before[a] + x / np.linalg.norm(x, axis=1)[:, None] * radius[a] * rng.uniform(0, 1, (300, 1))
            others = [j for j in range(4) if j != a]
            nearer = max((np.linalg.norm(x - before[j], axis=1) - np.linalg.norm(x - after[j], axis=1)).max() for j in others)
            assert nearer <= falls[a] + 1e-6 and falls[a] <= moves[others].max() + 1e-6
            spared += falls[a] < 0.9 * moves[others].max()
    assert spared > 200


def test_most_vectors_of_settled_clusters_are_not_scanned():
    rng = np.random.default_rng(6)
    middles = (rng.normal(size=(8, 64)) * 1000).astype(np.int64)
    x = middles[rng.integers(0, 8, 4000)] + (rng.normal(size=(4000, 64)) * 200).astype(np.int64)
    cluster, upper, lower = np.zeros(4000, np.int32), np.full(4000, np.inf), np.zeros(4000)
    assert centroids._nearest(x, middles, cluster, upper, lower) == 4000
    after = middles + 20
    rises, falls = centroids.loosening(middles, after, np.array([upper[cluster == j].max() for j in range(8)]))
    assert centroids._nearest(x, after, cluster, upper + rises[cluster], lower - falls[cluster]) < 400
    assert (cluster == centroids.squared_distances(x, after).argmin(1)).all()

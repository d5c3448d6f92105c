"""Centroid clustering of embedding vectors that measures only the vectors whose nearest centroid is in doubt.

Every vector keeps an upper bound of the distance to its own centroid and a
lower bound of the distance to all others.  When centroids move, the bounds are
loosened.  Plainly, the lower bound would fall by the largest move of any other
centroid.  But the vectors of a cluster lie in a sphere, and only those straight
ahead of a moving centroid come nearer by its full move.  In the plane of the
sphere's centre and the centroid's two positions, the tangents from the midpoint
of the move bound the angle under which any vector of the cluster can see it, and
the move's share at that angle is all that the bound has to give up.  Vectors
whose bounds still part need no measuring; the others are scanned exactly.

All arithmetic that decides is on integers, so the result does not depend on how
the rows are dealt out.  A pass reads one stored table and writes the next.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanrisk.llm.tables import discard
from loanrisk.session import shared_dir

#: Integer steps in a component of 1.
SCALE = 1024
#: Components are kept below this size, so that every squared distance of up to 64 of them fits 64 bits.
LARGEST = 1 << 26
_EXACT_IN_FLOATS = 1 << 22
_SLACK = 1e-6

_STATE = "vec_id long, vector binary, cluster int, upper double, lower double, n long, radius double, sums array<long>"


def pack(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """(vec_id, vector): components times SCALE, rounded down, as little-endian integers of 2 or 4 bytes.

    Vectors of another length, and those with a null, non-finite or overlarge component (LARGEST), are left out.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), size), False)
            ids, lists = batch["vec_id"].filter(whole), batch["vector"].filter(whole)
            flat = lists.flatten()
            x = np.floor(flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size) * SCALE)
            kept = (np.abs(x) < LARGEST).all(1)  # false for nulls, which are NaN by now, too
            x, ids = x[kept].astype(np.int32), ids.filter(pa.array(kept))
            small = (np.abs(x) < 1 << 15).all(1)
            yield pa.record_batch([ids, pa.array([(v.astype(np.int16) if s else v).tobytes() for v, s in zip(x, small)], pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")).mapInArrow(convert, "vec_id long, vector binary")


def _unpack(packed: pa.Array, size: int) -> np.ndarray:
    """Rows of integers again."""
    widths = pc.binary_length(packed).to_numpy(zero_copy_only=False) // size
    out = np.zeros((len(packed), size), np.int64)
    for width, kind in ((2, np.int16), (4, np.int32)):
        rows = np.flatnonzero(widths == width)
        if len(rows):
            out[rows] = np.frombuffer(b"".join(packed.take(pa.array(rows)).to_pylist()), kind).reshape(-1, size)
    return out


def squared_distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows of x to all centroids."""
    if max(np.abs(x).max(initial=0), np.abs(centroids).max(initial=0)) < _EXACT_IN_FLOATS:  # then floating point is exact, and faster
        a, c = x.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((x - c) ** 2).sum(1) for c in centroids], 1)


def loosening(before: np.ndarray, after: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each cluster's upper bounds rise and its lower bounds fall when the centroids move.

    radius: of the sphere around each old centroid that holds the cluster's vectors.
    """
    before, after = before.astype(np.float64), after.astype(np.float64)
    moves = np.linalg.norm(after - before, axis=1)
    k = len(before)
    falls = np.zeros((k, k))
    for j in np.flatnonzero(moves):
        towards = before - (before[j] + after[j]) / 2  # from the midpoint of the move to each sphere's centre
        away = np.linalg.norm(towards, axis=1)
        outside = away > radius
        away[~outside] = 1
        angle = np.arccos(np.clip(towards @ (after[j] - before[j]) / moves[j] / away, -1, 1)) - np.arcsin(np.clip(radius / away, 0, 1))
        falls[:, j] = moves[j] * np.where(outside, np.clip(np.cos(np.clip(angle, 0, np.pi)), 0, 1), 1)
    np.fill_diagonal(falls, 0)
    return moves, falls.max(1, initial=0)


def _nearest(x: np.ndarray, centroids: np.ndarray, cluster: np.ndarray, upper: np.ndarray, lower: np.ndarray) -> int:
    """Assign rows in place; returns how many were scanned. Bounds that part the centroids are believed, all else is measured."""
    doubt = np.flatnonzero(upper + _SLACK + 1e-9 * upper >= lower)
    own = x[doubt] - centroids[cluster[doubt]]
    upper[doubt] = np.sqrt((own * own).sum(1))
    doubt = doubt[upper[doubt] + _SLACK + 1e-9 * upper[doubt] >= lower[doubt]]
    if len(doubt):
        squares = squared_distances(x[doubt], centroids)
        cluster[doubt] = squares.argmin(1)  # the smallest number among equals
        ordered = np.sqrt(np.partition(squares, 1, 1)[:, :2]) if len(centroids) > 1 else np.c_[np.sqrt(squares), np.full(len(doubt), np.inf)]
        upper[doubt], lower[doubt] = ordered.T
    return len(doubt)


def _assign(state: DataFrame, centroids: np.ndarray, rises: np.ndarray, falls: np.ndarray) -> DataFrame:
    """The state after one assignment, and per task and cluster a row with the count, radius and sums of its vectors."""
    k, size = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, radius, sums = np.zeros(k, np.int64), np.zeros(k), np.zeros((k, size), np.int64)
        names = ["vec_id", "vector", "cluster", "upper", "lower", "n", "radius", "sums"]
        for batch in batches:
            x = _unpack(batch["vector"], size)
            cluster, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            upper += rises[cluster]
            lower -= falls[cluster]
            _nearest(x, centroids, cluster, upper, lower)
            for j in np.unique(cluster):
                own = cluster == j
                n[j] += own.sum()
                radius[j] = max(radius[j], upper[own].max())
                sums[j] += x[own].sum(0)
            rest = [pa.nulls(len(x), t) for t in (pa.int64(), pa.float64(), pa.list_(pa.int64()))]
            yield pa.record_batch([batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(upper), pa.array(lower), *rest], names)
        held = np.flatnonzero(n)
        yield pa.record_batch([pa.nulls(len(held), pa.int64()), pa.nulls(len(held), pa.binary()), pa.array(held.astype(np.int32)), pa.nulls(len(held), pa.float64()),
                               pa.nulls(len(held), pa.float64()), pa.array(n[held]), pa.array(radius[held]), pa.array(list(sums[held]), pa.list_(pa.int64()))], names)

    return state.mapInArrow(assign, _STATE)


def _final(state: DataFrame, centroids: np.ndarray, rises: np.ndarray, falls: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) with exact squared distances."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _unpack(batch["vector"], centroids.shape[1])
            cluster, upper, lower = (batch[c].to_numpy(zero_copy_only=False).copy() for c in ("cluster", "upper", "lower"))
            _nearest(x, centroids, cluster, upper + rises[cluster], lower - falls[cluster])
            yield pa.record_batch([batch["vec_id"], pa.array(cluster), pa.array(((x - centroids[cluster]) ** 2).sum(1))], ["vec_id", "cluster", "distance"])

    return state.mapInArrow(measure, "vec_id long, cluster int, distance long")


def _moved(summary: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids at the rounded-down means of their vectors, and the old spheres' radii. Reads one number per centroid and component."""
    radius, after = np.zeros(len(centroids)), centroids.copy()
    counts = {r.cluster: r for r in summary.groupBy("cluster").agg(F.sum("n").alias("n"), F.max("radius").alias("radius")).collect()}
    for r in summary.select("cluster", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(20,0)")).alias("sum")).collect():
        after[r.cluster, r.pos] = int(r["sum"]) // counts[r.cluster].n
    for j, r in counts.items():
        radius[j] = r.radius
    return after, radius


def cluster_vectors(vectors: DataFrame, column: str = "embedding", size: int = 64, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector.

    The k vectors whose 'seed:vec_id' has the smallest SHA-256 are the first
    centroids; fewer vectors give fewer.  Each round assigns every vector to its
    nearest centroid, the smaller number among equals, and moves the centroids to
    the means, rounded down; a centroid without vectors stays.  One more
    assignment follows.  distance is squared, in steps of 1 / SCALE; inertia sums
    it, and is null where the sum passes 64 bits.  Rows that `pack` leaves out
    have no row in the result.  Repeated rows count each time; rows without an id
    are clustered but never start a centroid before others.
    """
    spark = vectors.sparkSession

    def written(df: DataFrame, name: str) -> tuple[DataFrame, str]:
        path = shared_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path), path

    packed, path = written(pack(vectors, column, size), "packed-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = packed.select("vector", order.alias("order")).orderBy(F.asc_nulls_last("order"), "vector").limit(k).collect()
    if not first:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = _unpack(pa.array([bytes(r.vector) for r in first], pa.binary()), size)
    state = packed.select("*", F.lit(0).alias("cluster"), F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"))
    rises = falls = np.zeros(len(centroids))
    for _ in range(rounds):
        following, its_path = written(_assign(state, centroids, rises, falls), "vector-bounds")
        discard(spark, path)
        path, state = its_path, following.where("vector is not null").select("vec_id", "vector", "cluster", "upper", "lower")
        after, radius = _moved(following.where("n is not null"), centroids)
        (rises, falls), centroids, still = loosening(centroids, after, radius), after, (after == centroids).all()
        if still:  # further rounds would change nothing
            break
    result, _ = written(_final(state, centroids, rises, falls), "clustered-vectors")
    discard(spark, path)

    inertia = {r.cluster: int(r.inertia) for r in result.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    fits = lambda n: n if n < 2**63 else None
    facts = [(j, fits(n), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest()) for j, n in inertia.items()]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")  # facts: one row a centroid

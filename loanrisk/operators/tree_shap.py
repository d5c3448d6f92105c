"""Exact Shapley values of tree models against a background sample.

A tree gives a row the value of the one leaf whose conditions it meets.  Mixing a
client's features with those of a background row can only reach a leaf if each
condition is met by one of the two, so a leaf's share in the Shapley values
depends on which of its features the client meets, and which the background rows
meet.  There are at most 2^depth such patterns.  Each leaf's background patterns
are counted once, and sums over their supersets give the values of every client
pattern: the work for a client grows with the leaves, not with the background.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.boosting import BoostedModel
from loanrisk.session import shared_dir

#: Leaves, by the size of their table of shares, and rows that are handled at once: few enough for a processor's cache.
_TABLE_BYTES, _ROWS = 1 << 20, 500
#: Clients for whom a table of shares is worked out once.
_CLIENTS = 50_000


@dataclass
class Leaves:
    """The leaves of all trees. Conditions are low < x[column] <= high; `slot` tells which of the leaf's players a condition belongs to."""

    column: np.ndarray  # leaf, condition
    low: np.ndarray
    high: np.ndarray
    slot: np.ndarray
    player: np.ndarray  # leaf, slot
    value: np.ndarray  # leaf

    def cuts(self, n_columns: int) -> list[np.ndarray]:
        """The limits of all conditions on each column, in order."""
        found = []
        for c in range(n_columns):
            limits = np.concatenate([self.low[self.column == c], self.high[self.column == c]])
            found.append(np.unique(limits[np.isfinite(limits)]))
        return found

    def failing(self, cuts: Sequence[np.ndarray], leaves: slice) -> list[tuple[int, np.ndarray]]:
        """(column, table) of each column with conditions: per place of a value among its cuts and per leaf, a bit for the player that fails."""
        column, low, high, slot = (a[leaves] for a in (self.column, self.low, self.high, self.slot))
        limited, tables = np.isfinite(low) | np.isfinite(high), []
        for c in np.unique(column[limited]):
            leaf, condition = np.nonzero(limited & (column == c))  # a leaf has one condition on a column
            place = np.arange(len(cuts[c]) + 1)[:, None]
            first, last = np.searchsorted(cuts[c], low[leaf, condition], "right"), np.searchsorted(cuts[c], high[leaf, condition], "left")
            table = np.zeros((len(place), len(column)), np.min_scalar_type((1 << self.player.shape[1]) - 1))
            table[:, leaf] = ((place < first) | (place > last)) << slot[leaf, condition]
            tables.append((int(c), table))
        return tables

    def met(self, places: np.ndarray, tables: Sequence[tuple[int, np.ndarray]]) -> np.ndarray:
        """Per row and leaf, a bit for every player whose conditions the row meets; unused slots count as met. places: of values among the cuts."""
        everything = (1 << self.player.shape[1]) - 1
        if not tables:  # a single leaf without conditions
            return np.full((places.shape[1], 1), everything)
        failed = tables[0][1].take(places[tables[0][0]], 0)
        for c, table in tables[1:]:
            failed |= table.take(places[c], 0)
        return failed ^ failed.dtype.type(everything)


def _ensemble_leaves(model) -> list[tuple[dict, float]]:
    """(limits, value) of each leaf of a fitted Spark ML tree ensemble."""
    spark = SparkSession.active()
    path = shared_dir(spark, "tree_nodes")
    model.save(path)
    boosted = isinstance(model, GBTClassificationModel)
    nodes: dict[int, dict] = {}
    for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toLocalIterator():
        nodes.setdefault(r.treeID, {})[r.id] = r
    found = []
    for tree, own in nodes.items():
        open_nodes = [(0, {})]
        while open_nodes:
            i, limits = open_nodes.pop()
            r = own[i]
            if r.leftChild < 0:
                # a boosted model's probability is 1 / (1 + exp(-2 * margin))
                value = 2 * model.treeWeights[tree] * r.prediction if boosted else r.impurityStats[1] / sum(r.impurityStats) / len(nodes)
                found.append((limits, value))
                continue
            column, cut = r.split.featureIndex, r.split.leftCategoriesOrThreshold[0]
            low, high = limits.get(column, (-np.inf, np.inf))
            open_nodes.append((r.leftChild, limits | {column: (low, min(high, cut))}))
            open_nodes.append((r.rightChild, limits | {column: (max(low, cut), high)}))
    return found


def leaves_of(model, players: Sequence[int]) -> Leaves:
    """The leaves of a fitted tree model; players names the feature that each vector entry belongs to.

    Leaf values add up to the log-odds of a boosted model, or to a forest's probability.
    """
    found = list(model.leaves()) if isinstance(model, BoostedModel) else _ensemble_leaves(model)
    depth = max([1] + [len(limits) for limits, _ in found])
    n = len(found)
    table = Leaves(np.zeros((n, depth), np.int64), np.full((n, depth), -np.inf), np.full((n, depth), np.inf), np.zeros((n, depth), np.int64),
                   np.zeros((n, depth), np.int64), np.array([v for _, v in found]))
    for i, (limits, _) in enumerate(found):
        own = sorted({players[c] for c in limits})
        table.player[i, :len(own)] = own
        for j, (column, (low, high)) in enumerate(limits.items()):
            table.column[i, j], table.low[i, j], table.high[i, j], table.slot[i, j] = column, low, high, own.index(players[column])
    return table


def _shares(leaves: Leaves, part: slice, met: np.ndarray) -> np.ndarray:
    """Shapley value of each slot for every leaf and client pattern (leaf, pattern, slot). met: patterns of the background rows."""
    k = leaves.player.shape[1]
    size, n = 1 << k, len(leaves.value[part])
    patterns = np.arange(size)
    missing = k - np.array([int(p).bit_count() for p in patterns])
    counts = np.bincount((met + np.arange(n) * size).ravel(), minlength=n * size).reshape(n, 1, size) / len(met)
    # a: features that only the client meets, s: that only the background row meets
    weight = lambda own, other: factorial(own - 1) * factorial(other) / factorial(own + other) if own else 0.0
    client = np.array([[weight(a, s) for a in range(k + 1)] for s in range(k + 1)])[:, missing]
    other = np.array([[weight(s, a) for a in range(k + 1)] for s in range(k + 1)])[:, missing]
    sums = []
    for weights in (client, other):
        total = counts * weights  # leaf, s, background pattern
        for bit in range(k):
            without = patterns[patterns >> bit & 1 == 0]
            total[:, :, without] += total[:, :, without | 1 << bit]
        sums.append(total)
    needed = size - 1 - patterns  # what the client misses, the background row has to meet
    s = missing
    out = np.empty((n, size, k))
    for bit in range(k):
        gain = sums[0][:, s, needed] - sums[0][:, s, needed | 1 << bit]
        out[:, :, bit] = np.where(patterns >> bit & 1, gain, -sums[1][:, s, needed])
    return out * leaves.value[part][:, None, None]


def attributions(leaves: Leaves, x: np.ndarray, background: np.ndarray, n_players: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Shapley values (row, player), the model's output for each row, and its mean output over the background."""
    k = leaves.player.shape[1]
    values, output, base = np.zeros((len(x), n_players)), np.zeros(len(x)), 0.0
    cuts = leaves.cuts(x.shape[1])
    places, sample = (np.stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, rows.T)]) for rows in (x, background))
    at_once = max(1, _TABLE_BYTES // (8 * k << k))
    for begin in range(0, len(leaves.value), at_once):
        part = slice(begin, begin + at_once)
        tables, own = leaves.failing(cuts, part), leaves.value[part]
        met = leaves.met(sample, tables)
        shares = _shares(leaves, part, met).reshape(-1, k)
        to_player = np.eye(n_players)[leaves.player[part].ravel()]
        base += (met == (1 << k) - 1).mean(0) @ own
        first_pattern = np.arange(len(own)) << k
        for first in range(0, len(x), _ROWS):
            rows = slice(first, first + _ROWS)
            met = leaves.met(places[:, rows], tables)
            output[rows] += (met == (1 << k) - 1) @ own
            values[rows] += shares.take(met + first_pattern, 0).reshape(len(met), -1) @ to_player
    return values, output, float(base)


def explain(data: DataFrame, leaves: Leaves, background: DataFrame, features: Sequence[str], key: str = "SK_ID_CURR", vector: str = "vec") -> DataFrame:
    """(key, feature, attribution, output, base_value) for every row of data and feature. background: a small sample of rows with the same vector."""
    sample = np.array([r[0] for r in background.select(vector_to_array(vector)).collect()])
    names = list(features)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in chain(batches, [None]):
            if batch is not None and len(batch):
                held.append((batch[key], batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)))
                size += len(batch)
            if size >= _CLIENTS or batch is None and size:
                values, output, base = attributions(leaves, np.concatenate([x for _, x in held]), sample, len(names))
                first = 0
                for keys, x in held:
                    rows, n = slice(first, first + len(x)), len(x) * len(names)
                    yield pa.record_batch([keys.take(pa.array(np.repeat(np.arange(len(x)), len(names)))), pa.array(names * len(x)), pa.array(values[rows].ravel()),
                                           pa.array(np.repeat(output[rows], len(names))), pa.array(np.full(n, base))],
                                          [key, "feature", "attribution", "output", "base_value"])
                    first += len(x)
                held, size = [], 0

    return data.select(F.col(key).cast("long"), vector_to_array(vector).alias("x")).mapInArrow(
        each, f"{key} long, feature string, attribution double, output double, base_value double")

"""Gradient-boosted trees for many settings at once: folds, seeds, feature subsets and search candidates.

Values are binned once.  A tree level is one pass: every task adds its rows'
gradients to a histogram keyed by model, node, feature and bin, Spark sums the
histograms, and the best split of each node is all that reaches the driver.  All
models grow in the same pass.  Tables of up to OWN_BYTES are copied to a task for
each model instead: the sums are complete there, so whole models are grown side by
side, and of two sibling nodes only the smaller is counted.  Gradients are whole
numbers, which makes the trees the same either way, however the rows are dealt out.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanrisk.operators.split import seeded_hash
from loanrisk.session import shared_dir

#: Bins of a feature, and rows (by a hash of their key) whose values place the bin edges.
BINS = 127
EDGE_ROWS = 10_000
#: Rows of a block.
BLOCK_ROWS = 65_536
#: A model is grown within one task if the values' bins take no more than this; it needs about twice as much memory.
OWN_BYTES = 1 << 28
#: Gradients are counted in this many steps.
_UNIT = 1 << 20
#: Values, and rows, that are put into a histogram at once: few enough for a processor's cache.
_SLOTS, _SLOT_ROWS = 1 << 16, 1 << 14
#: Features that are missing for the same rows, at least this share of all, are counted over the other rows only.
_SPARSE = 0.2
_BLOCK = "keys binary, labels binary, bins binary, parts binary"


@dataclass(frozen=True)
class Setting:
    """One model to grow. It learns from the rows whose number in part column `scheme` is among `parts`.

    With `patience`, it stops once that many trees bring no gain on the rows of the parts `held`, and keeps the best number of trees.
    `weights` are those of rows labelled 0 and 1.
    """

    seed: int = 42
    rounds: int = 300
    step: float = 0.04
    depth: int = 4
    row_share: float = 0.7
    feature_share: float = 0.8
    min_rows: int = 1
    penalty: float = 1.0
    scheme: int = 0
    parts: tuple[int, ...] = (0,)
    features: tuple[int, ...] | None = None
    weights: tuple[float, float] = (1.0, 1.0)
    held: tuple[int, ...] = ()
    patience: int = 0


@dataclass
class Trees:
    """The trees of one model, one row each; nodes in level order. A node without a split has feature -1 and sends all rows left."""

    features: np.ndarray
    bins: np.ndarray
    gains: np.ndarray
    values: np.ndarray

    def importance(self, n_features: int) -> np.ndarray:
        """Share of each feature in the gain of all splits."""
        used = self.features >= 0
        gains = np.bincount(self.features[used], self.gains[used], n_features)
        return gains / max(gains.sum(), 1e-300)


@dataclass
class Block:
    keys: np.ndarray  # row
    labels: np.ndarray  # row
    bins: np.ndarray  # feature, row
    parts: np.ndarray  # scheme, row

    @cached_property
    def sparse(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """All features in groups, each with the rows outside the lowest bin, where missing values are; None stands for every row."""
        alike: dict[bytes, list[int]] = {}
        for f, column in enumerate(self.bins):
            alike.setdefault(np.packbits(column > 0).tobytes(), []).append(f)
        groups, rest = [], []
        for own in alike.values():
            filled = self.bins[own[0]] > 0
            if len(own) > 7 and filled.mean() <= 1 - _SPARSE:
                groups.append((np.array(own), filled))
            else:
                rest += own
        return [(np.sort(np.array(rest, np.int64)), None)] * bool(rest) + groups

    @classmethod
    def joined(cls, blocks: Sequence[Block]) -> Block:
        return blocks[0] if len(blocks) == 1 else cls(*(np.concatenate([getattr(b, c) for b in blocks], -1) for c in ("keys", "labels", "bins", "parts")))

    @classmethod
    def read(cls, row: dict) -> Block:
        keys = np.frombuffer(row["keys"], np.int64)
        return cls(keys, np.frombuffer(row["labels"], np.float64), np.frombuffer(row["bins"], np.uint8).reshape(-1, len(keys)),
                   np.frombuffer(row["parts"], np.int16).reshape(-1, len(keys)))


# ---------------------------------------------------------------- binned table

def bin_edges(data: DataFrame, key: str, values: str) -> list[np.ndarray]:
    """Upper edges of each feature's bins: between neighbouring values, or at quantiles where there are too many."""
    sample = data.select(key, values).orderBy(seeded_hash(F.col(key), 0), key).limit(EDGE_ROWS).select(values).toPandas()[values]
    table = np.stack(sample.to_list()) if len(sample) else np.zeros((0, 0))
    edges = []
    for column in table.T:
        distinct = np.unique(column)
        if len(distinct) > BINS:
            distinct = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="lower"))
        edges.append((distinct[1:] + distinct[:-1]) / 2)
    return edges


def binned_blocks(data: DataFrame, edges: Sequence[np.ndarray], key: str, label: str, values: str, parts: Sequence[str]) -> DataFrame:
    """The table as blocks of up to BLOCK_ROWS rows: keys, labels, a byte per value and the rows' part numbers."""
    n_blocks = -(-data.count() // BLOCK_ROWS) or 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def release() -> pa.RecordBatch:
            keys, labels, bins, own = (np.concatenate(c, -1) for c in zip(*held))
            order = np.argsort(keys, kind="stable")
            columns = (keys[order], labels[order], np.ascontiguousarray(bins[:, order]), np.ascontiguousarray(own[:, order]))
            return pa.record_batch([pa.array([c.tobytes()], pa.binary()) for c in columns], ["keys", "labels", "bins", "parts"])

        for batch in batches:
            if len(batch):
                table = batch[values].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                bins = np.stack([np.searchsorted(e, column, "left") for e, column in zip(edges, table.T)]).astype(np.uint8)
                numbers = np.stack([batch[p].to_numpy(zero_copy_only=False) for p in parts]).astype(np.int16)
                held.append((batch[key].to_numpy(zero_copy_only=False), batch[label].to_numpy(zero_copy_only=False).astype(np.float64), bins, numbers))
                size += len(batch)
            if size >= BLOCK_ROWS:
                yield release()
                held, size = [], 0
        if held:
            yield release()

    rows = data.select(F.col(key).cast("long"), F.col(label).cast("double"), values, *parts)
    dealt = rows.coalesce(1) if n_blocks == 1 else rows.repartition(n_blocks, key)
    return dealt.mapInArrow(pack, _BLOCK)


# ---------------------------------------------------------------- growing

def _scatter(x: np.ndarray, seed: int) -> np.ndarray:
    """Uniform numbers in [0, 1) that depend on the values and the seed only."""
    x = x.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)) / 2.0**53


def _features(setting: Setting, n_features: int, number: int) -> np.ndarray:
    """The features that tree `number` may split on."""
    known = np.arange(n_features) if setting.features is None else np.array(setting.features)
    order = np.argsort(_scatter(known, setting.seed * 1_000_003 + number), kind="stable")
    return np.sort(known[order[:max(1, round(setting.feature_share * len(known)))]])


def _leaves(bins: np.ndarray, features: np.ndarray, cuts: np.ndarray, depth: int, rows: np.ndarray | None = None) -> np.ndarray:
    """Number of the node, among those of level `depth`, that each row of a block (or each of `rows`) reaches."""
    rows = np.arange(bins.shape[1]) if rows is None else rows
    node = np.zeros(len(rows), np.int64)
    for level in range(depth):
        at = node + (1 << level) - 1
        f = features[at]
        node = 2 * node + ((f >= 0) & (bins[np.maximum(f, 0), rows] > cuts[at]))
    return node


def _sums(bins: np.ndarray, node: np.ndarray, weights: Sequence[np.ndarray], nodes: int) -> np.ndarray:
    """Each weight, of whole numbers, summed by (feature, node, bin).

    Two weights are added up at once, as the high and the low part of one number.
    """
    size, n = nodes * (BINS + 1), len(node)
    sums = np.zeros((len(weights), len(bins), size))
    for pair in range(0, len(weights) if n else 0, 2):
        high, low = (w.astype(np.int64) for w in (weights[pair], weights[pair + 1] if pair + 1 < len(weights) else np.zeros(n)))
        most = _SLOT_ROWS
        while True:  # as many rows as surely leave both parts their room; the low one is never negative
            first = np.arange(0, n, most)
            shift = int(np.add.reduceat(low, first).max()).bit_length()
            if most == 1 or shift + int(np.add.reduceat(np.abs(high), first).max()).bit_length() < 64:
                break
            most //= 2
        both = (high << shift) + low
        for begin in first:
            rows = slice(begin, begin + most)
            at_once = min(len(bins), _SLOTS // len(node[rows]))
            place = np.arange(at_once)[:, None] * size + node[rows] * (BINS + 1)
            tiled = np.tile(both[rows], at_once)
            for f in range(0, len(bins), at_once):
                own = bins[f:f + at_once, rows]
                total = np.zeros(len(own) * size, np.int64)
                np.add.at(total, (place[:len(own)] + own).ravel(), tiled[:own.size])
                total = total.reshape(len(own), size)
                sums[pair, f:f + at_once] += total >> shift
                if pair + 1 < len(weights):
                    sums[pair + 1, f:f + at_once] += total & ((1 << shift) - 1)
    return sums.reshape(len(weights), len(bins), nodes, BINS + 1)


def best_round(losses: Sequence[float], patience: int) -> int:
    """The round with the least loss (from 1), looking on until `patience` rounds bring no gain."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            break
    return best + 1


class _Open:
    """A model being grown: its finished trees, and the split nodes of the open one.

    halves: keep the sums of the last level, so that one of two sibling nodes needs no counting.
    """

    def __init__(self, setting: Setting, n_features: int, halves: bool = False):
        self.setting, self.n_features, self.done, self.halves = setting, n_features, [], halves
        self.losses: list[float] = []  # after 1, 2, ... trees, on the held-out rows
        self._start()

    def _start(self) -> None:
        n = (1 << self.setting.depth) - 1
        self.features, self.cuts, self.gains = np.full(n, -1, np.int32), np.zeros(n, np.uint8), np.zeros(n)
        # the first tree has no splits: it sets the level that the others start from
        self.number, self.level, self.levels = len(self.done), 0, self.setting.depth if self.done else 1
        self.allowed = _features(self.setting, self.n_features, self.number)
        self.above, self.counted = None, None

    @property
    def finished(self) -> bool:
        patience = self.setting.patience
        if patience and len(self.losses) - best_round(self.losses, patience) >= patience:
            return True
        # the loss of a tree is known when the next one starts
        return len(self.done) > self.setting.rounds + (patience > 0)

    @property
    def checks(self) -> bool:
        """Whether the loss of the finished trees is due."""
        return self.setting.patience > 0 and self.level == 0 and self.number > 1

    def loss(self, block: Block, margin: np.ndarray) -> float:
        """Loss of the finished trees on a block's held-out rows, in whole numbers."""
        own = np.isin(block.parts[self.setting.scheme], self.setting.held)
        labels = block.labels[own]
        return float(np.rint(self._weights(labels) * np.logaddexp(0, np.where(labels == 1, -1, 1) * margin[own]) * _UNIT).sum())

    def _weights(self, labels: np.ndarray) -> np.ndarray:
        return np.where(labels == 1, self.setting.weights[1], self.setting.weights[0])

    def draw(self, block: Block, margin: np.ndarray) -> tuple[np.ndarray, list[tuple], list[np.ndarray]]:
        """The block's rows that the open tree learns from, their bins, and their gradient, curvature and number.

        The bins come in groups of allowed features, each with its features' places and which of the rows it has bins of.
        """
        s = self.setting
        own = np.isin(block.parts[s.scheme], s.parts)
        if self.number:
            own &= _scatter(block.keys, s.seed * 999_983 - self.number) < s.row_share
        rows = np.flatnonzero(own)
        p, labels = 1 / (1 + np.exp(-margin[rows])), block.labels[rows]
        unit = self._weights(labels) * _UNIT
        weights = [np.rint((p - labels) * unit), np.rint(p * (1 - p) * unit)]
        # a side without rows brings no gain, so rows are only counted for a higher limit
        groups = []
        for features, filled in block.sparse:
            places = np.flatnonzero(np.isin(self.allowed, features))
            if len(places):
                within = None if filled is None else np.flatnonzero(filled[rows])
                held = rows if within is None else rows[within]
                groups.append((places, within, np.stack([block.bins[f].take(held) for f in self.allowed[places]])))
        return rows, groups, weights + [np.ones(len(rows))] * (s.min_rows > 1)

    def histogram(self, block: Block, rows: np.ndarray, groups: list[tuple], weights: list[np.ndarray]) -> np.ndarray:
        """Sums of the drawn rows' weights by (node, allowed feature, bin); of siblings whose parent's sums are kept, one is counted."""
        node, nodes, own = _leaves(block.bins, self.features, self.cuts, self.level, rows), 1 << self.level, None
        if self.above is not None:
            own = node % 2 == self.counted[node // 2]
            node, nodes = node // 2, nodes // 2
        sums = np.empty((len(weights), nodes, len(self.allowed), BINS + 1))
        all_rows = np.arange(len(rows)) if own is None else np.flatnonzero(own)
        whole = np.stack([np.bincount(node[all_rows], w[all_rows], nodes) for w in weights])
        for places, within, bins in groups:
            held = all_rows
            if own is not None:
                chosen = all_rows if within is None else np.flatnonzero(own[within])
                held, bins = chosen if within is None else within[chosen], np.stack([b.take(chosen) for b in bins])
            elif within is not None:
                held = within
            at, values = node[held], [w[held] for w in weights]
            part = _sums(bins, at, values, nodes)
            if within is not None:  # all other rows are in the lowest bin
                part[..., 0] = whole[:, None] - part.sum(-1)
            sums[:, :, places] = part.swapaxes(1, 2)
        return sums

    def split(self, sums: np.ndarray) -> None:
        """Close a level, given its complete sums; after the last one the tree is finished."""
        if self.above is not None:
            parent, counted = np.arange(sums.shape[1]), sums
            sums = np.empty((len(sums), 2 * len(parent), *sums.shape[2:]))
            sums[:, 2 * parent + self.counted], sums[:, 2 * parent + 1 - self.counted] = counted, self.above - counted
        s, nodes = self.setting, sums.shape[1]
        whole = sums[:, :, 0].sum(-1)
        left = sums.cumsum(-1)[..., :-1]
        right = whole[:, :, None, None] - left
        score = lambda part: (part[0] / _UNIT) ** 2 / (part[1] / _UNIT + s.penalty)
        gain = score(left) + score(right) - score(whole)[:, None, None]
        if s.min_rows > 1:
            gain[(left[2] < s.min_rows) | (right[2] < s.min_rows)] = 0
        best = gain.reshape(nodes, -1).argmax(1)
        f, cut = np.divmod(best, gain.shape[-1])
        at, node = np.arange(nodes) + nodes - 1, np.arange(nodes)
        found = (gain[node, f, cut] > 1e-9) & (self.number > 0)
        self.features[at], self.cuts[at] = np.where(found, self.allowed[f], -1), cut
        self.gains[at] = np.where(found, gain[node, f, cut], 0)
        below = np.zeros((2, 2 * nodes))
        below[:, ::2] = np.where(found, left[:2, node, f, cut], whole[:2])
        below[:, 1::2] = np.where(found, right[:2, node, f, cut], 0)
        self.level += 1
        if self.halves:
            self.above, self.counted = sums, (below[1, 1::2] < below[1, ::2]).astype(np.int64)
        if self.level == self.levels:
            values = np.zeros(1 << s.depth)
            places = np.arange(2 * nodes) << (s.depth - self.level)
            values[places] = -(s.step if self.number else 1) * below[0] / (below[1] + (s.penalty if self.number else 1e-9) * _UNIT)
            self.done.append((self.features, self.cuts, self.gains, values))
            self._start()

    def trees(self) -> Trees:
        patience = self.setting.patience
        return Trees(*map(np.stack, zip(*self.done[:1 + best_round(self.losses, patience) if patience else None])))


def margins(bins: np.ndarray, trees: Sequence[tuple], depth: int) -> np.ndarray:
    """Log-odds of rows (features x rows of bins) under (features, cuts, gains, values) of each tree."""
    total = np.zeros(bins.shape[1])
    for features, cuts, _, values in trees:
        total += values[_leaves(bins, features, cuts, depth)]
    return total


def _grow_alone(block: Block, setting: Setting) -> Trees:
    model, margin = _Open(setting, len(block.bins), halves=True), np.zeros(len(block.keys))
    while not model.finished:
        if model.checks:
            model.losses.append(model.loss(block, margin))
        drawn, finished = model.draw(block, margin), len(model.done)
        while len(model.done) == finished:
            model.split(model.histogram(block, *drawn))
        margin += margins(block.bins, model.done[-1:], setting.depth)
    return model.trees()


#: Log-odds that a worker process keeps between the levels of `_grow_together`: (run, block, model) to (trees, log-odds).
_kept: dict[tuple, tuple[int, np.ndarray]] = {}
_KEPT_BYTES = 1 << 29


def _kept_margin(run: str, number: int, block: Block, i: int, model: _Open) -> np.ndarray:
    """Log-odds of a block under a model's finished trees; only the trees that this process has not yet added are worked out."""
    for old in [k for k in _kept if k[0] != run]:
        del _kept[old]
    n, known = _kept.get((run, number, i), (0, np.zeros(len(block.keys))))
    if n < len(model.done):
        known = known + margins(block.bins, model.done[n:], model.setting.depth)
        if (run, number, i) in _kept or len(_kept) * 8 * BLOCK_ROWS < _KEPT_BYTES:
            _kept[run, number, i] = len(model.done), known
    return known


def _grow_together(blocks: DataFrame, settings: Sequence[Setting], n_features: int) -> list[Trees]:
    models, run = [_Open(s, n_features) for s in settings], uuid.uuid4().hex
    blocks = blocks.withColumn("number", F.monotonically_increasing_id())
    while growing := {i: m for i, m in enumerate(models) if not m.finished}:

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, losses = {}, dict.fromkeys(growing, 0.0)
            for batch in batches:
                for row in batch.to_pylist():
                    block = Block.read(row)
                    for i, model in growing.items():
                        margin = _kept_margin(run, row["number"], block, i, model)
                        own = model.histogram(block, *model.draw(block, margin))
                        sums[i] = own if i not in sums else sums[i] + own
                        if model.checks:
                            losses[i] += model.loss(block, margin)
            yield pa.record_batch([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary()),
                                   pa.array([losses[i] for i in sums], pa.float64())], ["model", "sums", "loss"])

        def close(number: tuple[pa.Scalar, ...], parts: pa.Table) -> pa.Table:
            model = growing[number[0].as_py()]
            if model.checks:
                model.losses.append(sum(parts["loss"].to_pylist()))
            whole = sum(np.frombuffer(p.as_py(), np.float64) for p in parts["sums"])
            model.split(whole.reshape(-1, 1 << model.level, len(model.allowed), BINS + 1))
            return pa.table({"model": pa.array([number[0].as_py()], pa.int32()), "state": pa.array([pickle.dumps(model)], pa.binary())})

        # one histogram a task and model is shuffled, and each model's nodes are closed by a task of their own
        for row in blocks.mapInArrow(count, "model int, sums binary, loss double").groupBy("model").applyInArrow(close, "model int, state binary").collect():
            models[row.model] = pickle.loads(row.state)
    return [m.trees() for m in models]


def grow(blocks: DataFrame, settings: Sequence[Setting], n_features: int) -> list[Trees]:
    """The trees of every setting, in order. blocks: a stored table from `binned_blocks`."""
    if (blocks.agg(F.sum(F.length("bins"))).first()[0] or 0) > OWN_BYTES:
        return _grow_together(blocks, settings, n_features)
    settings = list(settings)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {}
        for batch in batches:
            for row in batch.to_pylist():
                own.setdefault(row["model"], []).append(Block.read(row))
        for i in sorted(own):
            trees = _grow_alone(Block.joined(own.pop(i)), settings[i])
            yield pa.record_batch([pa.array([i], pa.int32()), pa.array([pickle.dumps(trees)], pa.binary())], ["model", "trees"])

    # a task for each model, which gets every block
    each = blocks.select("*", F.explode(F.lit(list(range(len(settings))))).alias("model")).repartitionById(len(settings), F.col("model"))
    found = {r.model: pickle.loads(r.trees) for r in each.mapInArrow(fit, "model int, trees binary").collect()}
    return [found[i] for i in range(len(settings))]


def score_blocks(blocks: DataFrame, models: Sequence[Trees], settings: Sequence[Setting], key: str = "SK_ID_CURR") -> DataFrame:
    """(model, key, label, part, probability) of every row under every model; part is the row's number in the model's scheme."""
    models, settings = list(models), list(settings)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block, i = Block.read(row), row["model"]
                m, s = models[i], settings[i]
                z = margins(block.bins, list(zip(m.features, m.bins, m.gains, m.values)), s.depth)
                yield pa.record_batch([pa.array(np.full(len(z), i, np.int32)), pa.array(block.keys), pa.array(block.labels),
                                       pa.array(block.parts[s.scheme].astype(np.int32)), pa.array(1 / (1 + np.exp(-z)))], ["model", key, "label", "part", "probability"])

    # a task for each model, since there may be only one block
    each = blocks.select("*", F.explode(F.lit(list(range(len(models))))).alias("model")).repartitionById(len(models), F.col("model"))
    return each.mapInArrow(score, f"model int, {key} long, label double, part int, probability double")


# ---------------------------------------------------------------- a model by itself

@dataclass
class BoostedModel:
    """A grown model that scores vectors of plain values: a row goes right where its value is above the node's cut."""

    features: np.ndarray  # tree, node
    cuts: np.ndarray  # tree, node
    gains: np.ndarray  # tree, node
    values: np.ndarray  # tree, leaf
    n_features: int

    @classmethod
    def of(cls, trees: Trees, edges: Sequence[np.ndarray]) -> BoostedModel:
        """The model of trees that were grown over bins with these edges."""
        table = np.full((len(edges), BINS + 1), np.inf)
        for own, e in zip(table, edges):
            own[:len(e)] = e
        return cls(trees.features, table[np.maximum(trees.features, 0), trees.bins], trees.gains, trees.values, len(edges))

    @property
    def depth(self) -> int:
        return self.values.shape[1].bit_length() - 1

    @property
    def featureImportances(self) -> DenseVector:
        """Share of each feature in the gain of all splits, named as in Spark ML's models."""
        return Vectors.dense(Trees(self.features, self.cuts, self.gains, self.values).importance(self.n_features))

    def probability(self, vector: Column) -> Column:
        """Probability of label 1 for a column of vectors."""
        trees, depth = list(zip(self.features, self.cuts, self.gains, self.values)), self.depth

        @F.arrow_udf("double")
        def score(x: pa.Array) -> pa.Array:
            table = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) if len(x) else np.zeros((0, 1))
            return pa.array(1 / (1 + np.exp(-margins(np.ascontiguousarray(table.T), trees, depth))))

        return score(vector_to_array(vector))

    def leaves(self) -> Iterator[tuple[dict[int, tuple[float, float]], float]]:
        """Every leaf that rows can reach: low < value <= high for the features on its path, and what it adds to the log-odds."""
        for features, cuts, values in zip(self.features, self.cuts, self.values):
            nodes = [(0, {})]
            while nodes:
                at, limits = nodes.pop()
                if at >= len(features):
                    yield limits, float(values[at - len(features)])
                elif features[at] < 0:
                    nodes.append((2 * at + 1, limits))
                else:
                    f, cut = int(features[at]), float(cuts[at])
                    low, high = limits.get(f, (-np.inf, np.inf))
                    nodes += [(2 * at + 1, limits | {f: (low, min(high, cut))}), (2 * at + 2, limits | {f: (max(low, cut), high)})]

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, self.n_features, *(c.tolist() for c in tree)) for i, tree in enumerate(zip(self.features, self.cuts, self.gains, self.values))]
        spark.createDataFrame(rows, "tree int, n_features int, features array<int>, cuts array<double>, gains array<double>, values array<double>") \
            .coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedModel:
        rows = spark.read.parquet(path).orderBy("tree").collect()
        return cls(*(np.array([r[c] for r in rows]) for c in ("features", "cuts", "gains", "values")), rows[0].n_features)


def fit(rows: DataFrame, setting: Setting, key: str, label: str, values: str, part: str) -> BoostedModel:
    """Bin a table and grow one model on it."""
    spark, path = rows.sparkSession, shared_dir(rows.sparkSession, "binned")
    edges = bin_edges(rows, key, values)
    binned_blocks(rows, edges, key, label, values, [part]).write.parquet(path)
    return BoostedModel.of(grow(spark.read.parquet(path), [setting], len(edges))[0], edges)

"""Gradient-boosted trees for several classes, grown for all classes and all folds at once.

A fit grows one ensemble on all rows, and one per fold on the rows of the other folds.
Values of a feature are put into bins once.  For each level of the trees, gradients are
summed by ensemble, class, node, feature and bin.  Tasks also pick the splits from
these sums, so that only one row per node comes to the driver.  Rows in several partitions
take one job per level, however many classes and folds there are.  Rows in one partition
need no sums of others, so one job grows everything, with a task for each ensemble.

The loss is that of the softmax over the classes, with second-order leaf values.
The scores of rows in several partitions are stored every few rounds; in between, tasks
add the trees grown since.  A missing value goes with the largest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.session import materialize

MOST_BINS = 64
LEAF_PENALTY = 1.0
LEAST_WEIGHT = 1.0
ROUNDS_BETWEEN_TABLES = 5
_STATE = "position long, target int, fold int, bins binary, scores binary"
_TREE_ARRAYS = ("feature", "threshold", "value", "gain")
_PREDICTED_AT_ONCE = 32
# Features are looked up together if they have at most so many combinations of ranks.
_MOST_JOINED_RANKS = 512
# Trees with at most so many leaves are read by masks.
_MASK_BITS = 64


@dataclass(frozen=True)
class BoostingParams:
    """Settings of the boosted trees."""

    rounds: int = 200
    depth: int = 6
    rate: float = 0.1
    row_sample: float = 0.8
    column_sample: float = 0.8
    seed: int = 42


@dataclass
class Trees:
    """Trees as heaps: the children of node i are 2i + 1 and 2i + 2, and a node without a ``feature`` (-1) is a leaf.

    All arrays have the shape (trees, nodes).  A row goes left if its value is at most the ``threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def stumps(cls, count: int, depth: int) -> "Trees":
        shape = (count, 2 ** (depth + 1) - 1)
        return cls(np.full(shape, -1), np.zeros(shape), np.zeros(shape), np.zeros(shape))

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """Node that each row reaches in each tree, as far as the trees are grown."""
        count, size = self.feature.shape
        first, values = np.arange(count) * size, np.arange(len(rows))[:, None] * rows.shape[1]
        node = np.zeros((len(rows), count), dtype=np.int64)
        while True:
            at = first + node
            feature = self.feature.take(at)
            inner = feature >= 0
            if not inner.any():
                return node
            right = ~(rows.take(values + np.maximum(feature, 0)) <= self.threshold.take(at))
            node = np.where(inner, 2 * node + 1 + right, node)

    def scores(self, rows: np.ndarray, outputs: int) -> np.ndarray:
        """Sum of the leaf values of every ``outputs``-th tree, per row."""
        value = self.value[np.arange(len(self.feature)), self.leaves(rows)]
        return value.reshape(len(rows), -1, outputs).sum(axis=1)


def join_trees(parts: list[Trees]) -> Trees:
    return Trees(*(np.concatenate([getattr(p, name) for p in parts]) for name in _TREE_ARRAYS))


# Rows -------------------------------------------------------------------------


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Per feature, the values half-way between neighbouring ones, or between quantiles if there are many."""
    shares = np.linspace(0, 1, MOST_BINS * 4 + 1).tolist()
    edges = []
    for values in rows.approxQuantile(features, shares, 0.0):
        known = np.unique(np.array(values, dtype=float))
        if len(known) > MOST_BINS:
            known = np.unique(known[np.linspace(0, len(known) - 1, MOST_BINS).astype(int)])
        edges.append((known[1:] + known[:-1]) / 2)
    return edges


def _in_sample(position: np.ndarray, round_: int, params: BoostingParams) -> np.ndarray:
    """Whether each row takes part in a round, by a hash of its position."""
    mixed = (position.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= np.uint64((params.seed * 1_000_003 + round_) * 0x2545F4914F6CDD1D % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(11)) / 2.0**53 < params.row_sample


@dataclass(frozen=True)
class _Task:
    """What a task needs: the ensembles and classes, the bins of each feature, and the trees whose values the stored scores lack.

    With ``only``, the task grows that ensemble alone.
    """

    ensembles: int
    classes: int
    bins: np.ndarray
    params: BoostingParams
    recent: Trees | None = None
    only: int | None = None

    def own(self, by_tree: np.ndarray) -> np.ndarray:
        """Of an array with a last or only axis for all trees of a round, the part of the trees that the task grows."""
        if self.only is None:
            return by_tree
        return by_tree[..., self.only * self.classes : (self.only + 1) * self.classes]

    def read(self, batch: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        position, target = (batch.column(c).to_numpy() for c in ("position", "target"))
        fold = batch.column("fold").to_numpy()
        bins = np.frombuffer(b"".join(batch.column("bins").to_pylist()), dtype=np.uint8).reshape(len(position), -1)
        scores = np.frombuffer(b"".join(batch.column("scores").to_pylist())).reshape(len(position), -1)
        if self.recent is not None:
            scores = scores + self.recent.scores(bins, scores.shape[1])
        return position, target, fold, bins, scores

    def learns(self, position: np.ndarray, fold: np.ndarray, round_: int) -> np.ndarray:
        """Whether each tree of a round learns from each row."""
        learns = _in_sample(position, round_, self.params)[:, None] & (fold[:, None] != np.arange(-1, self.ensembles - 1))
        return self.own(np.repeat(learns, self.classes, axis=1))

    def sums(self, trees: Trees, open_nodes: np.ndarray, values: np.ndarray, learns: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Sums of both derivatives, of shape (2, open nodes, all features' bins)."""
        width = int(self.bins.sum())
        offsets = np.concatenate([[0], np.cumsum(self.bins)[:-1]])
        place = np.full(trees.feature.shape, -1)
        place[open_nodes[:, 0], open_nodes[:, 1]] = np.arange(len(open_nodes))
        at = place[np.arange(len(trees.feature)), trees.leaves(values)]
        row, tree = np.nonzero((at >= 0) & learns)
        cell = ((at[row, tree] * width)[:, None] + (offsets + values)[row]).ravel()
        weights = (np.repeat(d[row, tree], len(self.bins)) for d in derivatives)
        return np.stack([np.bincount(cell, w, len(open_nodes) * width) for w in weights]).reshape(2, len(open_nodes), width)


def _gradients(scores: np.ndarray, target: np.ndarray, classes: int) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the loss by each score."""
    by_class = scores.reshape(len(target), -1, classes)
    share = np.exp(by_class - by_class.max(axis=2, keepdims=True))
    share /= share.sum(axis=2, keepdims=True)
    slope = share - (np.arange(classes) == target[:, None])[:, None, :]
    return slope.reshape(scores.shape), np.maximum(2 * share * (1 - share), 1e-16).reshape(scores.shape)


def best_splits(sums: np.ndarray, bins: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, ...]:
    """``feature``, last ``bin`` on the left, ``gain`` and both sums on the left, for each node; a gain of 0 means no split.

    ``allowed`` says which features each node may use.  Ties go to the first feature and bin.
    """
    nodes = sums.shape[1]
    first = slice(0, int(bins[0]))
    total = sums[:, :, first].sum(axis=2)
    best = [np.full(nodes, -1), np.zeros(nodes, dtype=np.int64), np.zeros(nodes), np.zeros((2, nodes))]
    start = 0
    for f, n in enumerate(bins):
        left = np.cumsum(sums[:, :, start : start + n], axis=2)[:, :, :-1]
        start += n
        if n < 2:
            continue
        right = total[:, :, None] - left
        gain = left[0] ** 2 / (left[1] + LEAF_PENALTY) + right[0] ** 2 / (right[1] + LEAF_PENALTY)
        gain -= (total[0] ** 2 / (total[1] + LEAF_PENALTY))[:, None]
        gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT) | ~allowed[:, f : f + 1]] = 0
        at = gain.argmax(axis=1)
        most = gain[np.arange(nodes), at]
        better = most > best[2] + 1e-9
        best[0][better], best[1][better], best[2][better] = f, at[better], most[better]
        best[3][:, better] = left[:, np.arange(nodes), at][:, better]
    return tuple(best)


@dataclass(frozen=True)
class _Splits:
    """The best split of each open node, as of :func:`best_splits`, and both sums over the node."""

    feature: np.ndarray
    last: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    total: np.ndarray

    @classmethod
    def of(cls, sums: np.ndarray, bins: np.ndarray, allowed: np.ndarray) -> "_Splits":
        return cls(*best_splits(sums, bins, allowed), sums[:, :, : bins[0]].sum(axis=2))


def _shared_splits(state: DataFrame, task: _Task, round_: int, trees: Trees, open_nodes: np.ndarray, allowed: np.ndarray) -> _Splits:
    """Splits of rows in several partitions, whose sums meet by node."""
    width = int(task.bins.sum())

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(open_nodes), width))
        for batch in batches:
            position, target, fold, values, scores = task.read(batch)
            total += task.sums(trees, open_nodes, values, task.learns(position, fold, round_), _gradients(scores, target, task.classes))
        node, cell = np.nonzero(total[1])
        arrays = [pa.array(node), pa.array(cell), pa.array(total[0, node, cell]), pa.array(total[1, node, cell])]
        yield pa.RecordBatch.from_arrays(arrays, names=["node", "cell", "slope", "curve"])

    def split(found: pa.Table) -> pa.Table:
        node, sums = found["node"][0].as_py(), np.zeros((2, 1, width))
        np.add.at(sums, (slice(None), 0, found["cell"].to_numpy()), np.stack([found["slope"].to_numpy(), found["curve"].to_numpy()]))
        best = _Splits.of(sums, task.bins, allowed[node : node + 1])
        numbers = np.concatenate([best.gain, best.left[:, 0], best.total[:, 0]])
        return pa.table({"node": [node], "feature": best.feature, "last": best.last, "numbers": [numbers.tolist()]})

    sums = state.mapInArrow(summed, "node long, cell long, slope double, curve double")
    found = sums.groupBy("node").applyInArrow(split, "node long, feature long, last long, numbers array<double>").toArrow()
    node = found["node"].to_numpy()
    feature, last, numbers = np.full(len(open_nodes), -1), np.zeros(len(open_nodes), dtype=np.int64), np.zeros((5, len(open_nodes)))
    feature[node], last[node] = found["feature"].to_numpy(), found["last"].to_numpy()
    numbers[:, node] = np.array(found["numbers"].to_pylist()).reshape(-1, 5).T
    return _Splits(feature, last, numbers[0], numbers[1:3], numbers[3:])


def _grow(task: _Task, round_: int, splits: Callable[[Trees, np.ndarray, np.ndarray], _Splits]) -> Trees:
    """The trees of one round, with bins as thresholds.

    ``splits`` gets the trees so far, the tree and node of each open node, and which features each of these may use.
    """
    params = task.params
    rng = np.random.default_rng((params.seed, round_))
    chosen = max(1, round(params.column_sample * len(task.bins)))
    drawn = rng.random((task.ensembles * task.classes, len(task.bins)))
    allowed = task.own(drawn.T).T.argsort(axis=1).argsort(axis=1) < chosen
    count = len(allowed)
    trees = Trees.stumps(count, params.depth)
    open_nodes = np.stack([np.arange(count), np.zeros(count, dtype=np.int64)], axis=1)
    for level in range(params.depth):
        tree, node = open_nodes.T
        best = splits(trees, open_nodes, allowed[tree])
        if level == 0:
            trees.value[tree, node] = -params.rate * best.total[0] / (best.total[1] + LEAF_PENALTY)
        split = np.flatnonzero(best.feature >= 0)
        if not len(split):
            break
        tree, node, left, right = tree[split], node[split], best.left[:, split], (best.total - best.left)[:, split]
        trees.feature[tree, node], trees.threshold[tree, node], trees.gain[tree, node] = best.feature[split], best.last[split], best.gain[split]
        for child, part in ((2 * node + 1, left), (2 * node + 2, right)):
            trees.value[tree, child] = -params.rate * part[0] / (part[1] + LEAF_PENALTY)
        # A node lighter than two leaves cannot be split again.
        heavy = [part[1] >= 2 * LEAST_WEIGHT for part in (left, right)]
        open_nodes = np.concatenate([np.stack([tree[h], 2 * node[h] + side], axis=1) for side, h in zip((1, 2), heavy)])
        if not len(open_nodes):
            break
    return trees


def _shared_rounds(state: DataFrame, task: _Task, rounds: range) -> list[Trees]:
    """Trees of some rounds from rows in several partitions."""
    grown: list[Trees] = []
    for round_ in rounds:
        now = replace(task, recent=join_trees(grown) if grown else None)
        grown.append(_grow(now, round_, lambda *nodes: _shared_splits(state, now, round_, *nodes)))
    return grown


def _ensembles_at_once(state: DataFrame, task: _Task) -> tuple[list[Trees], dict[int, float]]:
    """Trees of the model and accuracy of each fold, from rows in one partition.

    Each ensemble has a task that reads all rows and grows all rounds next to them.
    """
    schema = "fold int, round int, accuracy double, " + ", ".join(f"{name} binary" for name in _TREE_ARRAYS)

    def grown(ensemble: int) -> DataFrame:
        single = replace(task, only=ensemble)

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            position, target, fold, values, scores = single.read(pa.Table.from_batches(batches))
            scores, found = single.own(scores), []
            for start in range(0, single.params.rounds, ROUNDS_BETWEEN_TABLES):
                # Added up in the same steps as in stored scores, so that the trees do not depend on the partitions.
                added = np.zeros_like(scores)
                for round_ in range(start, min(start + ROUNDS_BETWEEN_TABLES, single.params.rounds)):
                    learns, derivatives = single.learns(position, fold, round_), _gradients(scores + added, target, single.classes)
                    trees = _grow(single, round_, lambda so_far, nodes, allowed: _Splits.of(single.sums(so_far, nodes, values, learns, derivatives), single.bins, allowed))
                    added += trees.scores(values, single.classes)
                    if ensemble == 0:
                        found.append({"round": round_} | {name: getattr(trees, name).tobytes() for name in _TREE_ARRAYS})
                scores = scores + added
            judged = fold == ensemble - 1
            if ensemble and judged.any():
                found.append({"fold": ensemble - 1, "accuracy": float((scores.argmax(axis=1) == target)[judged].mean())})
            for row in found:
                yield pa.RecordBatch.from_pylist([row], schema=arrow)

        return state.mapInArrow(grow, schema)

    arrow = pa.schema([("fold", pa.int32()), ("round", pa.int32()), ("accuracy", pa.float64()), *((name, pa.binary()) for name in _TREE_ARRAYS)])
    found = reduce(DataFrame.unionByName, map(grown, range(task.ensembles))).toArrow().to_pylist()
    shape, kinds = Trees.stumps(task.classes, task.params.depth).feature.shape, [np.int64, float, float, float]
    rounds = sorted((r for r in found if r["fold"] is None), key=lambda r: r["round"])
    trees = [Trees(*(np.frombuffer(r[name], kind).reshape(shape).copy() for name, kind in zip(_TREE_ARRAYS, kinds))) for r in rounds]
    return trees, {r["fold"]: r["accuracy"] for r in found if r["fold"] is not None}


def _with_scores(task: _Task) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stores the values of the recent trees in the scores."""

    def stored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [s.tobytes() for s in task.read(batch)[4]]
            yield batch.set_column(4, "scores", pa.array(scores, pa.binary()))

    return stored


def _ensembles_by_level(state: DataFrame, task: _Task) -> tuple[list[Trees], dict[int, float]]:
    """As :func:`_ensembles_at_once`, from rows in several partitions."""
    grown: list[Trees] = []
    for start in range(0, task.params.rounds, ROUNDS_BETWEEN_TABLES):
        new = _shared_rounds(state, task, range(start, min(start + ROUNDS_BETWEEN_TABLES, task.params.rounds)))
        grown += [Trees(*(getattr(trees, name)[: task.classes].copy() for name in _TREE_ARRAYS)) for trees in new]
        state = materialize(state.mapInArrow(_with_scores(replace(task, recent=join_trees(new))), _STATE))

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, target, fold, _, scores = task.read(batch)
            own = scores.reshape(len(target), task.ensembles, task.classes)[np.arange(len(target)), np.maximum(fold, -1) + 1]
            yield pa.RecordBatch.from_arrays([pa.array(fold), pa.array(own.argmax(axis=1) == target)], names=["fold", "right"])

    if task.ensembles == 1:
        return grown, {}
    by_fold = state.mapInArrow(judged, "fold int, right boolean").groupBy("fold").agg(F.avg(F.col("right").cast("double")).alias("accuracy"))
    return grown, {r["fold"]: r["accuracy"] for r in by_fold.collect()}


def fit_trees(
    rows: DataFrame, features: list[str], classes: int, params: BoostingParams, folds: int = 0
) -> tuple[Trees, list[float]]:
    """Trees of the model for all ``rows``, and the accuracy of each fold's model on its fold.

    ``rows`` has ``position`` (a distinct number), ``target`` (below
    ``classes``), ``fold`` (from 0; it may be null) and ``features`` as doubles.
    """
    edges = bin_edges(rows, features)
    bins = np.array([len(e) + 1 for e in edges])
    ensembles = folds + 1
    start = np.zeros(ensembles * classes).tobytes()

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [np.searchsorted(e, batch.column(f).to_numpy(zero_copy_only=False)).astype(np.uint8) for f, e in zip(features, edges)]
            packed = [r.tobytes() for r in np.stack(columns, axis=1)]
            arrays = [batch.column("position"), batch.column("target"), batch.column("fold"), pa.array(packed, pa.binary()), pa.array([start] * len(packed), pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["position", "target", "fold", "bins", "scores"])

    fold = F.coalesce("fold", F.lit(-2)).cast("int")
    given = rows.select(F.col("position").cast("long"), F.col("target").cast("int"), fold.alias("fold"), *[F.col(f).cast("double") for f in features])
    state = materialize(given.mapInArrow(binned, _STATE))
    task = _Task(ensembles, classes, bins, params)
    grow = _ensembles_at_once if state.rdd.getNumPartitions() == 1 else _ensembles_by_level
    grown, accuracy = grow(state, task)
    for trees in grown:
        for f, e in enumerate(edges):
            at = trees.feature == f
            trees.threshold[at] = e[trees.threshold[at].astype(int)]
    return join_trees(grown), [accuracy.get(f, 0.0) for f in range(folds)]


def _leaf_masks(trees: Trees, features: int) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """Per feature, its thresholds and the leaves that values between them leave possible, as bits; and the value of each leaf.

    Leaves are numbered from left to right at the greatest depth.  A row that goes right at a
    node rules out the leaves on its left, so it ends in the first leaf that no node rules out.
    """
    count, size = trees.feature.shape
    level = np.frexp(np.arange(size) + 1)[1] - 1
    width = (size + 1) // 2 >> level
    first = (np.arange(size) + 1 - (1 << level)) * width
    left = ((np.uint64(1) << (width // 2).astype(np.uint64)) - np.uint64(1)) << first.astype(np.uint64)
    thresholds, masks = [], []
    for f in range(features):
        tree, node = np.nonzero(trees.feature == f)
        known, rank = np.unique(trees.threshold[tree, node], return_inverse=True)
        possible = np.full((len(known) + 1, count), ~np.uint64(0))
        np.bitwise_and.at(possible, (rank + 1, tree), ~left[node])
        thresholds.append(known)
        masks.append(np.bitwise_and.accumulate(possible, axis=0))
    at = np.zeros((count, (size + 1) // 2), dtype=np.int64)
    for depth in range(level[-1]):
        right = np.arange(at.shape[1]) >> (level[-1] - depth - 1) & 1
        at = np.where(np.take_along_axis(trees.feature, at, axis=1) >= 0, 2 * at + 1 + right, at)
    return thresholds, masks, np.take_along_axis(trees.value, at, axis=1)


def _looked_up_together(used: list[tuple[np.ndarray, np.ndarray]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ranks of the rows and masks by rank, with features of few ranks joined, so that each row looks up fewer masks."""
    joined: list[tuple[np.ndarray, np.ndarray]] = []
    for rank, mask in sorted(used, key=lambda u: len(u[1])):
        if joined and len(joined[-1][1]) * len(mask) <= _MOST_JOINED_RANKS:
            before, known = joined.pop()
            rank, mask = before * len(mask) + rank, (known[:, None] & mask).reshape(-1, mask.shape[1])
        joined.append((rank, mask))
    return joined


def predicted_scores(trees: Trees, rows: np.ndarray, classes: int) -> np.ndarray:
    """Score of each class for each row of feature values."""
    count, size = trees.feature.shape
    if size >= 2 * _MASK_BITS:
        parts = [trees.scores(rows[i : i + _PREDICTED_AT_ONCE], classes) for i in range(0, len(rows), _PREDICTED_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros((0, classes))
    thresholds, masks, values = _leaf_masks(trees, rows.shape[1])
    used = [(np.searchsorted(known, rows[:, f]), masks[f]) for f, known in enumerate(thresholds) if len(known)]
    used = _looked_up_together(used)
    first, out = np.arange(count) * values.shape[1], np.zeros((len(rows), classes))
    for start in range(0, len(rows), _PREDICTED_AT_ONCE):
        here = slice(start, start + _PREDICTED_AT_ONCE)
        possible = np.full((len(rows[here]), count), ~np.uint64(0))
        for rank, mask in used:
            possible &= mask.take(rank[here], axis=0)
        leaf = np.bitwise_count(~possible & (possible - np.uint64(1)))
        out[here] = values.take(first + leaf).reshape(len(leaf), -1, classes).sum(axis=1)
    return out

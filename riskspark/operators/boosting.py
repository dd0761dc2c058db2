"""Boosted trees by gradient and curvature: many fits over one table in the same passes.

Each round adds one tree that fits the log-loss to second order: a leaf is worth
-G / (H + L2), with G and H the summed gradients and curvatures of its rows.
Feature values are cut into bins once. For each level of the trees, one pass
adds up G and H by node and bin for every fit, each with its own depth, learning
rate and fold left out, and the best split of every node follows from these
sums. Features that most rows have are kept as columns of bins, so a row finds
its leaf by one look-up for each level. Of the others, only entries that are not
zero are read: what a bin lacks of its node's total has the value zero.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scoring import with_probability
from riskspark.operators.blocks import Arrays, sparse_entries, sum_over_arrays, sum_over_blocks, to_blocks, unpacked, used_values

#: Most bins of a feature, and the rows, about, whose values the bins are cut by.
MAX_BINS, BIN_ROWS = 64, 100_000
#: Weight of the squared leaf values, and the least curvature in a leaf.
L2, MIN_CURVATURE = 1.0, 1.0
#: Rounds after which the rows' scores are written. Those of the rounds between are kept by the executors.
WRITTEN_ROUNDS = 10
SEED = 42


class Boosting(NamedTuple):
    """One fit, and the fold that it leaves out (None: no fold)."""
    learning_rate: float
    max_depth: int
    rounds: int
    left_out: int | None = None


class Bins(NamedTuple):
    """Each feature's cuts one after another. A feature has one bin more than cuts; ``first`` numbers its first bin.

    ``zero`` is the bin of the value zero. ``filled`` lists the features that at least half of the rows have.
    """
    cuts: np.ndarray
    start: np.ndarray
    first: np.ndarray
    zero: np.ndarray
    filled: np.ndarray

    def of(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The bin of each value: the number of its feature's cuts that are not above it, found by halving."""
        low, high = self.start[positions], self.start[positions + 1]
        while (open_ := low < high).any():
            middle = (low + high) // 2
            above = open_ & (self.cuts[np.minimum(middle, len(self.cuts) - 1)] <= values)
            low, high = np.where(above, middle + 1, low), np.where(open_ & ~above, middle, high)
        return low - self.start[positions] + self.first[positions]


def cut_bins(positions: np.ndarray, values: np.ndarray, rows: int, features: int) -> Bins:
    """Bins with about equally many of the sample's values; a feature that never changes has one."""
    order = np.lexsort((values, positions))
    edges = np.searchsorted(positions[order], np.arange(features + 1))
    cuts = []
    for a, b in zip(edges[:-1], edges[1:]):
        own = values[order[a:b]]
        if b - a < rows:
            own = np.sort(np.append(own, np.zeros(1 if not own.size or b - a < MAX_BINS else rows - (b - a))))
        levels = np.unique(own)
        cuts.append((levels[1:] + levels[:-1]) / 2 if len(levels) <= MAX_BINS else np.unique(own[np.arange(1, MAX_BINS) * len(own) // MAX_BINS]))
    start = np.cumsum([0, *map(len, cuts)])
    bins = Bins(np.concatenate([*cuts, np.zeros(1)]), start, start + np.arange(features + 1), np.zeros(0, dtype=int), np.flatnonzero(2 * np.diff(edges) >= rows))
    return bins._replace(zero=bins.of(np.arange(features), np.zeros(features)))


class Tree:
    """A tree in heap order. A node's rows with a bin above ``cut`` go right."""

    def __init__(self, depth: int):
        n = (2 << depth) - 1
        self.feature, self.cut = np.full(n, -1), np.full(n, -1)
        self.value, self.open, self.levels = np.zeros(n), [0], 0

    def leaves(self, columns: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The node that each row ends in. ``columns`` hold the rows' bins of some features, ``place`` each feature's column."""
        n = columns.shape[1]
        node, at = np.zeros(n, dtype=np.int64), np.arange(n)
        start, split = place[self.feature] * n, self.feature >= 0
        for _ in range(self.levels):
            right = columns.ravel()[start[node] + at] > self.cut[node]
            node = np.where(split[node], 2 * node + 1 + right, node)
        return node

    def grow(self, sums: np.ndarray, bins: Bins, last: bool) -> None:
        """Split the open nodes where that lowers the loss, from their (G, H) totals and histograms; the others become leaves."""
        totals, grown = sums[:, :, -1:], []
        histogram = sums[:, :, :-1].copy()
        missing = totals - np.add.reduceat(histogram, bins.first[:-1], axis=2)
        histogram[:, :, bins.zero] += missing
        left = histogram.cumsum(axis=2)
        before = np.concatenate([np.zeros((*left.shape[:2], 1)), left[:, :, bins.first[1:-1] - 1]], axis=2)
        left -= np.repeat(before, np.diff(bins.first), axis=2)
        right = totals - left
        gain = sum(side[:, 0] ** 2 / (side[:, 1] + L2) for side in (left, right)) - totals[:, 0] ** 2 / (totals[:, 1] + L2)
        allowed = (left[:, 1] >= MIN_CURVATURE) & (right[:, 1] >= MIN_CURVATURE)
        allowed[:, bins.first[1:] - 1] = False
        gain = np.where(allowed, gain, 0)
        for i, node in enumerate(self.open):
            cut = int(gain[i].argmax())
            if gain[i, cut] <= 1e-9:
                continue
            feature = int(np.searchsorted(bins.first, cut, "right")) - 1
            self.feature[node], self.cut[node] = feature, cut
            for child, side in ((2 * node + 1, left), (2 * node + 2, right)):
                self.value[child] = -side[i, 0, cut] / (side[i, 1, cut] + L2)
                grown.append(child)
        if self.open == [0] and not grown:
            self.value[0] = -totals[0, 0, 0] / (totals[0, 1, 0] + L2)
        self.levels += bool(grown)
        self.open = [] if last else grown


def _columns(block: Arrays, bins: Bins, trees: Sequence[Tree | None]) -> tuple[np.ndarray, np.ndarray]:
    """The block's columns of bins, with one more for each other feature that a tree asks for, and the column of each feature."""
    n = len(block["label"])
    asked = np.unique(np.concatenate([np.zeros(0, dtype=int), *(t.feature[t.feature >= 0] for t in trees if t is not None)]))
    more = np.setdiff1d(asked, bins.filled).astype(int)
    place = np.zeros(len(bins.zero), dtype=np.int64)
    place[bins.filled], place[more] = np.arange(len(bins.filled)), len(bins.filled) + np.arange(len(more))
    added = np.repeat(bins.zero[more].astype(np.int32), n).reshape(len(more), n)
    for column, a, b in zip(added, *(np.searchsorted(block["bins"], bins.first[more + i]) for i in (0, 1))):
        column[block["row"][a:b]] = block["bins"][a:b]
    return np.concatenate([block["columns"], added, np.zeros((1, n), dtype=np.int32)]), place


def _histograms(fits: Sequence[Boosting], trees: list[Tree | None], bins: Bins):
    """For a block: each growing tree's G and H by open node and bin, with the node's total behind its bins."""
    n_bins = int(bins.first[-1])

    def part(block: Arrays) -> np.ndarray:
        columns, place = _columns(block, bins, trees)
        found = []
        for own, fit, tree in zip(block["scores"], fits, trees):
            if tree is None or not tree.open:
                continue
            p = 1 / (1 + np.exp(-own))
            used = 1.0 if fit.left_out is None else block["fold"] != fit.left_out
            weights = used * (p - block["label"]), used * p * (1 - p)
            # Rows in closed nodes are added up behind the open ones.
            nodes = len(tree.open)
            number = np.full(len(tree.feature), nodes)
            number[tree.open] = np.arange(nodes)
            node = number[tree.leaves(columns, place)]
            at = (node * n_bins)[block["row"]] + block["bins"]
            sums = np.empty((nodes, 2, n_bins + 1))
            for i, weight in enumerate(weights):
                sums[:, i, :-1] = np.bincount(at, weight[block["row"]], (nodes + 1) * n_bins).reshape(-1, n_bins)[:-1]
                sums[:, i, -1] = np.bincount(node, weight, nodes + 1)[:-1]
            for feature, column in zip(bins.filled, columns):
                a, b = bins.first[feature], bins.first[feature + 1]
                at = node * (b - a) + (column - a)
                for i, weight in enumerate(weights):
                    sums[:, i, a:b] = np.bincount(at, weight, (nodes + 1) * (b - a)).reshape(-1, b - a)[:-1]
            found.append(sums.ravel())
        return np.concatenate(found)

    return part


def _add_trees(fits: Sequence[Boosting], trees: list[Tree | None], bins: Bins):
    """For a block: the rows' scores with the newest tree of each fit."""
    def change(block: Arrays) -> Arrays:
        columns, place = _columns(block, bins, trees)
        scores = block["scores"].copy()
        for own, fit, tree in zip(scores, fits, trees):
            if tree is not None:
                own += fit.learning_rate * tree.value[tree.leaves(columns, place)]
        return block | {"scores": scores}

    return change


def fit_boosted(vectors: DataFrame, fits: Sequence[Boosting], features: str = "features", label: str = "label") -> list["BoostedTreesModel"]:
    """The model of each fit, all grown in the same passes over ``vectors`` (with a column ``fold`` where a fit leaves one out)."""
    d = (vectors.select(F.unwrap_udt(features).alias("v")).select(F.coalesce("v.size", F.size("v.values")).alias("d")).first() or [0])[0]
    if not d:
        raise ValueError("no rows to fit boosted trees on")
    folds = [F.col("fold").cast("double").alias("fold")] if any(f.left_out is not None for f in fits) else []
    raw = to_blocks(vectors.select(*sparse_entries(features), F.col(label).cast("double").alias("label"), *folds))
    n = int(sum_over_blocks(raw, lambda block: np.array([float(len(block["label"]))]))[0])
    sample = vectors.sample(min(1.0, BIN_ROWS / n), seed=SEED).select(*sparse_entries(features)).toPandas() if n > BIN_ROWS else (
        vectors.select(*sparse_entries(features)).toPandas())
    bins = cut_bins(np.concatenate(sample["positions"].to_list()).astype(np.int64), np.concatenate(sample["entries"].to_list()), len(sample), d)
    n_bins = int(bins.first[-1])

    def binned(block: Arrays) -> Arrays:
        n, found = len(block["label"]), bins.of(block["positions"], block["entries"])
        columns, place = np.repeat(bins.zero[bins.filled], n).reshape(len(bins.filled), n), np.full(d, -1)
        place[bins.filled] = np.arange(len(bins.filled))
        column = place[block["positions"]]
        inside = column >= 0
        columns[column[inside], block["row"][inside]] = found[inside]
        order = np.flatnonzero(~inside)
        order = order[np.argsort(found[order], kind="stable")]
        return {name: block[name] for name in ("label", "fold") if name in block} | {
            "row": block["row"][order].astype(np.int32), "bins": found[order].astype(np.int32), "columns": columns.astype(np.int32),
            "scores": np.zeros((len(fits), n))}

    blocks = unpacked(raw, binned).persist(StorageLevel.MEMORY_AND_DISK)
    grown: list[list[Tree]] = [[] for _ in fits]
    earlier = None
    for number in range(max(f.rounds for f in fits)):
        trees = [Tree(f.max_depth) if number < f.rounds else None for f in fits]
        for level in range(max(f.max_depth for f in fits)):
            growing = [(f, t) for f, t in zip(fits, trees) if t is not None and t.open]
            if not growing:
                break
            sums, at = sum_over_arrays(blocks, _histograms(fits, trees, bins)), 0
            for fit, tree in growing:
                size = len(tree.open) * 2 * (n_bins + 1)
                tree.grow(sums[at:at + size].reshape(len(tree.open), 2, -1), bins, level + 1 == fit.max_depth)
                at += size
        for own, tree in zip(grown, trees):
            own += [tree] if tree is not None else []
        # The blocks before these have been read for the last time.
        if earlier is not None:
            earlier.unpersist()
        earlier, blocks = blocks, blocks.map(_add_trees(fits, trees, bins)).persist(StorageLevel.MEMORY_AND_DISK)
        if number % WRITTEN_ROUNDS == WRITTEN_ROUNDS - 1:
            blocks.checkpoint()
    for own in (earlier, blocks):
        if own is not None:
            own.unpersist()
    return [BoostedTreesModel(featuresCol=features, trees=json.dumps([
        {"feature": t.feature.tolist(), "value": (f.learning_rate * t.value).tolist(),
         "threshold": bins.cuts[np.where(t.feature >= 0, t.cut - t.feature, 0)].tolist()} for t in own])) for f, own in zip(fits, grown)]


class BoostedTreesModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds rawPrediction, probability and prediction; values below a node's threshold go left."""

    trees = Param(Params._dummy(), "trees", "feature, threshold and value of each tree's nodes in heap order, as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, trees: str = "[]", featuresCol: str = "features"):
        super().__init__()
        self._setDefault(trees="[]", featuresCol="features")
        self._set(**self._input_kwargs)

    def first_rounds(self, rounds: int) -> "BoostedTreesModel":
        """The model that boosting gives after its first ``rounds`` rounds; later rounds don't change earlier ones."""
        return BoostedTreesModel(trees=json.dumps(json.loads(self.getOrDefault(self.trees))[:rounds]), featuresCol=self.getFeaturesCol())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = [{name: np.array(own) for name, own in tree.items()} for tree in json.loads(self.getOrDefault(self.trees))]
        used = np.unique(np.concatenate([np.zeros(0, dtype=int), *(t["feature"][t["feature"] >= 0] for t in trees)])).astype(int)
        for tree in trees:
            tree["column"] = np.searchsorted(used, tree["feature"])

        @F.pandas_udf("double")
        def log_odds(positions: pd.Series, entries: pd.Series) -> pd.Series:
            n, total = len(positions), np.zeros(len(positions))
            values = used_values(positions, entries, used)
            for tree in trees:
                node = np.zeros(n, dtype=int)
                while (split := tree["feature"][node] >= 0).any():
                    at = np.flatnonzero(split)
                    own = node[at]
                    node[at] = 2 * own + 1 + (values[at, tree["column"][own]] >= tree["threshold"][own])
                total += tree["value"][node]
            return pd.Series(total)

        return with_probability(dataset, log_odds(*sparse_entries(self.getFeaturesCol())))

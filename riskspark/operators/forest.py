"""Random forests whose trees are each grown by one task, on a sample of their own.

One pass draws the sample of every tree, with replacement and of a bounded
size, and one shuffle brings each sample together. A forest then costs two
passes however deep its trees are. A tree is grown level by level, and what it
draws depends only on its number, so a forest with fewer or shallower trees is a
part of the larger one.
"""

from __future__ import annotations

import base64
import io
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scoring import with_probability
from riskspark.operators.blocks import Arrays, read_block, sparse_entries, sum_over_blocks, to_blocks, used_values

SEED = 42
#: The arrays of a sample and of a tree, with their types.
SAMPLE = {"sizes": "<i4", "positions": "<i4", "entries": "<f8", "label": "<i1", "times": "<i4"}
TREE = {"feature": "<i4", "threshold": "<f8", "left": "<i4", "value": "<f8"}
#: Most values that scoring lays out at once.
CELLS = 4_000_000


def _packed(arrays: Arrays, types: dict[str, str], **keys: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array([key], pa.int32()) for name, key in keys.items()} | {
        name: pa.array([arrays[name].astype(kind).tobytes()], pa.binary()) for name, kind in types.items()})


def _schema(types: dict[str, str]) -> str:
    return ", ".join(["left_out int", "tree int", *(f"{name} binary" for name in types)])


def _chosen_features(draw: np.random.Generator, nodes: int, d: int) -> np.ndarray:
    """For each node about the square root of ``d`` different features, all sets being equally likely."""
    k = int(np.ceil(np.sqrt(d)))
    chosen = np.empty((nodes, k), dtype=np.int64)
    for i in range(k):
        last = d - k + i
        found = draw.integers(0, last + 1, nodes)
        chosen[:, i] = np.where((chosen[:, :i] == found[:, None]).any(axis=1), last, found)
    return chosen


def grow_tree(sample: Arrays, d: int, max_depth: int, draw: np.random.Generator) -> Arrays:
    """A tree by Gini impurity; its nodes stand in order of depth, and values from a node's threshold on go right, to ``left`` + 1."""
    label, times = sample["label"].astype(float), sample["times"].astype(float)
    row = np.repeat(np.arange(len(label)), sample["sizes"])
    filled = sample["entries"] != 0
    row, at, x = row[filled], sample["positions"][filled].astype(np.int64), sample["entries"][filled]
    values, rank = np.unique(np.append(x, 0.0), return_inverse=True)
    rank, zero = rank[:-1], rank[-1]
    tree = {"feature": np.array([-1]), "threshold": np.zeros(1), "left": np.zeros(1, dtype=int), "value": np.array([times @ label / times.sum()])}
    node, first = np.zeros(len(label), dtype=int), 0
    for _ in range(max_depth):
        size = len(tree["value"])
        opened = first + np.flatnonzero((tree["value"][first:] > 0) & (tree["value"][first:] < 1))
        if not len(opened):
            break
        place = np.full(size, -1)
        place[opened] = np.arange(len(opened))
        own = place[node]
        inside = own >= 0
        totals = np.stack([np.bincount(own[inside], weight[inside], len(opened)) for weight in (times, times * label)])

        # A slot is a node with one of its features. Rows without an entry have the value zero there.
        slots = np.sort((np.arange(len(opened))[:, None] * d + _chosen_features(draw, len(opened), d)).ravel())
        key = own[row] * d + at
        slot = np.minimum(np.searchsorted(slots, key), len(slots) - 1)
        used = inside[row] & (slots[slot] == key)
        slot, weights = slot[used], np.stack([times[row[used]], (times * label)[row[used]]])
        whole = totals[:, slots // d]
        rest = whole - np.stack([np.bincount(slot, weight, len(slots)) for weight in weights])
        lacking = np.flatnonzero(rest[0] > 0)
        code = np.concatenate([slot * len(values) + rank[used], lacking * len(values) + zero])
        order = np.argsort(code)
        code = code[order]
        slot = code // len(values)
        left = np.cumsum(np.hstack([weights, rest[:, lacking]])[:, order], axis=1) - (np.cumsum(whole, axis=1) - whole)[:, slot]
        right = whole[:, slot] - left
        between = np.append((slot[1:] == slot[:-1]) & (code[1:] != code[:-1]), False)
        purity = sum((p ** 2 + (n - p) ** 2) / np.maximum(n, 1) for n, p in (left, right))
        n, p = whole[:, slot]
        gain = np.where(between, purity - (p ** 2 + (n - p) ** 2) / n, 0)

        of = slots[slot] // d
        best = np.maximum.reduceat(gain, np.searchsorted(of, np.arange(len(opened))))
        hit = np.flatnonzero((gain == best[of]) & (gain > 1e-9))
        split, cut = np.unique(of[hit], return_index=True)
        if not len(split):
            break
        cut = hit[cut]
        below, above = values[code[cut] % len(values)], values[code[cut + 1] % len(values)]
        middle, parents = below / 2 + above / 2, opened[split]
        tree["feature"][parents] = slots[slot[cut]] % d
        tree["threshold"][parents] = np.where(middle > below, middle, above)
        tree["left"][parents] = size + 2 * np.arange(len(split))
        children = np.stack([left[1, cut] / left[0, cut], right[1, cut] / right[0, cut]], axis=1).ravel()
        for name, new in (("feature", np.full(len(children), -1)), ("threshold", np.zeros(len(children))),
                          ("left", np.zeros(len(children), dtype=int)), ("value", children)):
            tree[name] = np.append(tree[name], new)

        goes_right, feature = 0 >= tree["threshold"][node], tree["feature"][node]
        asked = feature[row] == at
        goes_right[row[asked]] = x[asked] >= tree["threshold"][node[row[asked]]]
        node, first = np.where(feature >= 0, tree["left"][node] + goes_right, node), size
        # Rows in leaves are never asked again.
        kept = node[row] >= size
        row, at, x, rank = row[kept], at[kept], x[kept], rank[kept]
    return tree


def fit_forests(vectors: DataFrame, trees: int, max_depth: int, tree_rows: int, left_out: Sequence[int | None] = (None,),
                features: str = "features", label: str = "label") -> list["ForestModel"]:
    """A forest for each fold left out (None: no fold), all grown in the same passes over ``vectors``.

    Each tree draws as many rows as there are, with replacement, or about ``tree_rows`` where there are more.
    """
    d = (vectors.select(F.unwrap_udt(features).alias("v")).select(F.coalesce("v.size", F.size("v.values")).alias("d")).first() or [0])[0]
    if not d:
        raise ValueError("no rows to grow a forest on")
    folds = [F.col("fold").cast("double").alias("fold")] if any(f is not None for f in left_out) else []
    blocks = to_blocks(vectors.select(*sparse_entries(features), F.col(label).cast("double").alias("label"), *folds))

    def seen(block: Arrays, fold: int | None) -> np.ndarray:
        return np.arange(len(block["label"])) if fold is None else np.flatnonzero(block["fold"] != fold)

    shares = np.minimum(1, tree_rows / np.maximum(sum_over_blocks(blocks, lambda block: np.array([float(len(seen(block, f))) for f in left_out])), 1))

    def draw_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (read_block(batch, i) for batch in batches for i in range(batch.num_rows)):
            sizes = np.bincount(block["row"], minlength=len(block["label"]))
            start = np.cumsum(sizes) - sizes
            for number, fold in enumerate(left_out):
                rows = seen(block, fold)
                for tree in range(trees if len(rows) else 0):
                    draw = np.random.default_rng([SEED, tree, block["block"]])
                    picked, times = np.unique(rows[draw.integers(0, len(rows), draw.poisson(shares[number] * len(rows)))], return_counts=True)
                    own = sizes[picked]
                    entries = np.repeat(start[picked] - np.cumsum(own) + own, own) + np.arange(own.sum())
                    if len(picked):
                        yield _packed({"sizes": own, "positions": block["positions"][entries], "entries": block["entries"][entries],
                                       "label": block["label"][picked], "times": times}, SAMPLE, left_out=number, tree=tree)

    def grow(table: pa.Table) -> pa.Table:
        number, tree = table["left_out"][0].as_py(), table["tree"][0].as_py()
        sample = {name: np.frombuffer(b"".join(table[name].to_pylist()), dtype=kind) for name, kind in SAMPLE.items()}
        grown = grow_tree(sample, d, max_depth, np.random.default_rng([SEED, tree]))
        return pa.Table.from_batches([_packed(grown, TREE, left_out=number, tree=tree)])

    tasks = min(len(left_out) * trees, 4 * vectors.sparkSession.sparkContext.defaultParallelism)
    samples = blocks.mapInArrow(draw_samples, _schema(SAMPLE)).repartition(tasks, "left_out", "tree")
    found = sorted(samples.groupBy("left_out", "tree").applyInArrow(grow, _schema(TREE)).collect(), key=lambda r: r.tree)
    return [ForestModel(featuresCol=features, trees=_as_text([{name: np.frombuffer(r[name], dtype=kind) for name, kind in TREE.items()}
                                                              for r in found if r.left_out == number])) for number in range(len(left_out))]


def _as_text(trees: list[Arrays]) -> str:
    """Trees as compressed arrays in text form; ``nodes`` has the number of nodes of each."""
    file = io.BytesIO()
    np.savez_compressed(file, nodes=np.array([len(t["value"]) for t in trees], dtype=int),
                        **{name: np.concatenate([np.zeros(0, dtype=kind), *(t[name] for t in trees)]) for name, kind in TREE.items()})
    return base64.b64encode(file.getvalue()).decode()


class ForestModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds rawPrediction, probability (the mean over the trees) and prediction."""

    trees = Param(Params._dummy(), "trees", "feature, threshold, left child and value of each tree's nodes, as compressed arrays", TypeConverters.toString)

    @keyword_only
    def __init__(self, trees: str = "", featuresCol: str = "features"):
        super().__init__()
        self._setDefault(trees=_as_text([]), featuresCol="features")
        self._set(**self._input_kwargs)

    def _trees(self) -> list[Arrays]:
        with np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.trees)))) as stored:
            ends = np.cumsum(stored["nodes"])[:-1]
            parts = {name: np.split(stored[name], ends) for name in TREE}
            return [dict(zip(TREE, own)) for own in zip(*parts.values())] if len(stored["nodes"]) else []

    @property
    def totalNumNodes(self) -> int:
        return sum(len(tree["value"]) for tree in self._trees())

    def part(self, trees: int, max_depth: int) -> "ForestModel":
        """The forest that the same rows give with fewer or shallower trees."""
        kept = []
        for tree in self._trees()[:trees]:
            level, size = np.zeros(1, dtype=int), 1
            for _ in range(max_depth):
                parents = level[tree["feature"][level] >= 0]
                level = np.concatenate([tree["left"][parents], tree["left"][parents] + 1])
                size += len(level)
            feature = tree["feature"][:size].copy()
            feature[level] = -1
            kept.append({name: a[:size] for name, a in tree.items()} | {"feature": feature})
        return ForestModel(trees=_as_text(kept), featuresCol=self.getFeaturesCol())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self._trees()
        used = np.unique(np.concatenate([np.zeros(0, dtype=int), *(t["feature"][t["feature"] >= 0] for t in trees)])).astype(int)
        for tree in trees:
            tree["column"] = np.searchsorted(used, tree["feature"])
        step = max(1, CELLS // (len(used) + 1))

        @F.pandas_udf("double")
        def probability(positions: pd.Series, entries: pd.Series) -> pd.Series:
            total = np.zeros(len(positions))
            for start in range(0, len(positions), step):
                values = used_values(positions[start:start + step], entries[start:start + step], used)
                for tree in trees:
                    node, at = np.zeros(len(values), dtype=int), np.arange(len(values))
                    while len(at := at[tree["feature"][node[at]] >= 0]):
                        own = node[at]
                        node[at] = tree["left"][own] + (values[at, tree["column"][own]] >= tree["threshold"][own])
                    total[start:start + step] += tree["value"][node]
            return pd.Series(total / max(len(trees), 1))

        return with_probability(dataset, probability(*sparse_entries(self.getFeaturesCol())), log_odds=False)

"""L2-regularised logistic regression on the summed log-loss: many fits over one table in the same passes.

The objective is C x (summed log-loss) + |w|^2 / 2 with a free intercept, on
unscaled features. A pass over the data tries the next point of every fit that
is still running, each with its own C and its own fold left out, and adds up
their losses and gradients. A step that doesn't lower the objective is halved,
so fits also converge where a feature separates the classes. With few features
the curvature is added up too, and steps are Newton's; with many, as for a
large vocabulary of indicators, its diagonal and the gradients of earlier steps
stand in for it, and a pass costs no more than the entries that are not zero.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.scoring import with_probability
from riskspark.operators.blocks import Arrays, sparse_entries, sum_over_blocks, to_blocks

#: Most features for which the whole curvature is added up.
NEWTON_FEATURES = 200
#: Earlier steps that stand in for the curvature of more features.
REMEMBERED_STEPS = 12


class Problem(NamedTuple):
    """One fit: the weight of the summed log-loss, and the fold that it leaves out (None: no fold)."""
    C: float
    left_out: int | None = None


class _Fit:
    """The state of one fit, in standardised coordinates with the intercept last."""

    def __init__(self, c: float, penalty: np.ndarray, tol: float):
        self.c, self.penalty, self.tol = c, penalty, tol
        self.at = self.trial = np.zeros(len(penalty))
        self.value, self.step, self.share = np.inf, np.zeros(len(penalty)), 1.0
        self.slope, self.gradient, self.done = 0.0, None, False
        self.history: list[tuple[np.ndarray, np.ndarray]] = []

    def tried(self, loss: float, gradient: np.ndarray, curvature: np.ndarray) -> None:
        """Take in what the last pass found at ``trial``, and choose the next point to try."""
        value = self.c * loss + self.penalty @ self.trial ** 2 / 2
        if value > self.value + 1e-4 * self.share * self.slope:
            # Close to the optimum, the objective can no longer tell two points apart.
            self.done = np.abs(self.share * self.step).max() < self.tol
            self.share /= 2
            self.trial = self.at + self.share * self.step
            return
        gradient, moved = self.c * gradient + self.penalty * self.trial, self.trial - self.at
        if self.gradient is not None and moved @ (gradient - self.gradient) > 0:
            self.history = [*self.history[1 - REMEMBERED_STEPS:], (moved, gradient - self.gradient)]
        self.at, self.value, self.gradient, self.share = self.trial, value, gradient, 1.0
        self.step = self._newton(self.c * curvature) if curvature.ndim == 2 else self._quasi_newton(self.c * curvature)
        self.slope = float(gradient @ self.step)
        self.done = np.abs(self.step).max() < self.tol or self.slope == 0
        self.trial = self.at + self.step

    def _newton(self, curvature: np.ndarray) -> np.ndarray:
        curvature = curvature + np.diag(self.penalty)
        scale = np.sqrt(np.maximum(np.diag(curvature), np.finfo(float).tiny))
        scaled = curvature / np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
        return -np.linalg.solve(scaled, self.gradient / scale) / scale

    def _quasi_newton(self, diagonal: np.ndarray) -> np.ndarray:
        """Limited-memory BFGS, starting from the diagonal of the curvature."""
        left, kept = self.gradient.copy(), []
        for moved, change in reversed(self.history):
            share = moved @ left / (moved @ change)
            left -= share * change
            kept.append(share)
        step = left / np.maximum(diagonal + self.penalty, np.finfo(float).tiny)
        for (moved, change), share in zip(self.history, reversed(kept)):
            step += (share - change @ step / (moved @ change)) * moved
        return -step


def _moments(block: Arrays, d: int) -> np.ndarray:
    """Per feature the sums of its values and of their squares, and at the end the number of rows."""
    return np.concatenate([
        np.bincount(block["positions"], block["entries"], d), np.bincount(block["positions"], block["entries"] ** 2, d), [len(block["label"])]])


def _sums(trials: list[tuple[np.ndarray, int | None]], mean: np.ndarray, sd: np.ndarray):
    """For a block: each trial's summed log-loss, gradient and curvature, one after another."""
    d, whole = len(mean), len(mean) <= NEWTON_FEATURES

    def part(block: Arrays) -> np.ndarray:
        rows, at, x, n = block["row"], block["positions"], block["entries"], len(block["label"])
        side, found = 2 * block["label"] - 1, []
        if whole:
            z = np.zeros((n, d))
            z[rows, at] = x
            z = np.hstack([(z - mean) / sd, np.ones((n, 1))])
        for point, left_out in trials:
            used = 1.0 if left_out is None else (block["fold"] != left_out).astype(float)
            slopes = point[:d] / sd
            margin = z @ point if whole else np.bincount(rows, x * slopes[at], n) - mean @ slopes + point[d]
            miss = np.exp(-np.logaddexp(0, side * margin))  # the probability of the other class
            loss, residual, weight = used * np.logaddexp(0, -side * margin), -used * side * miss, used * miss * (1 - miss)
            if whole:
                found += [[loss.sum()], z.T @ residual, ((z * weight[:, None]).T @ z).ravel()]
            else:
                total, heavy = residual.sum(), weight.sum()
                first, second = np.bincount(at, x * weight[rows], d), np.bincount(at, x * x * weight[rows], d)
                found += [[loss.sum()], (np.bincount(at, x * residual[rows], d) - mean * total) / sd, [total],
                          (second - 2 * mean * first + mean ** 2 * heavy) / sd ** 2, [heavy]]
        return np.concatenate(found)

    return part


def fit_logistic(vectors: DataFrame, problems: Sequence[Problem], features: str = "features", label: str = "label",
                 max_passes: int = 500, tol: float = 1e-7) -> list["SummedLossLogisticModel"]:
    """The model of each problem, all fitted in the same passes over ``vectors``.

    ``vectors`` needs a column ``fold`` where a problem leaves one out. A fit has
    converged when no standardised coefficient would move by more than ``tol``;
    one that has not after ``max_passes`` is an error.
    """
    folds = [F.col("fold").cast("double").alias("fold")] if any(p.left_out is not None for p in problems) else []
    d = (vectors.select(F.unwrap_udt(features).alias("v")).select(F.coalesce("v.size", F.size("v.values")).alias("d")).first() or [0])[0]
    blocks = to_blocks(vectors.select(*sparse_entries(features), F.col(label).cast("double").alias("label"), *folds)).persist()
    try:
        if not d:
            raise ValueError("no rows to fit a logistic regression on")
        moments = sum_over_blocks(blocks, lambda block: _moments(block, d))
        mean = moments[:d] / moments[-1]
        sd = np.sqrt(np.maximum(moments[d:2 * d] / moments[-1] - mean ** 2, 0))
        sd[sd <= 1e-9 * np.abs(mean)] = 0
        sd[sd == 0] = 1.0
        penalty = np.append(1 / sd ** 2, 0.0)
        fits = [_Fit(p.C, penalty, tol) for p in problems]
        size = d + 1
        for _ in range(max_passes):
            running = [(fit, p) for fit, p in zip(fits, problems) if not fit.done]
            if not running:
                break
            sums = sum_over_blocks(blocks, _sums([(fit.trial, p.left_out) for fit, p in running], mean, sd)).reshape(len(running), -1)
            for (fit, _), own in zip(running, sums):
                rest = own[1 + size:]
                fit.tried(own[0], own[1:1 + size], rest.reshape(size, size) if d <= NEWTON_FEATURES else rest)
        if not all(fit.done for fit in fits):
            raise RuntimeError(f"logistic regression has not converged after {max_passes} passes")
    finally:
        blocks.unpersist()
    return [SummedLossLogisticModel(coefficients=(fit.at[:d] / sd).tolist(), intercept=float(fit.at[d] - fit.at[:d] @ (mean / sd)),
                                    featuresCol=features) for fit in fits]


class SummedLossLogisticModel(Model, HasFeaturesCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds rawPrediction, probability (vectors over classes 0 and 1) and prediction (p > 0.5)."""

    coefficients = Param(Params._dummy(), "coefficients", "weight of each feature", TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "intercept", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, coefficients: list[float] | None = None, intercept: float = 0.0, featuresCol: str = "features"):
        super().__init__()
        self._setDefault(coefficients=[], intercept=0.0, featuresCol="features")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        # One literal, however many weights there are.
        weights = F.from_json(F.lit(json.dumps(self.getOrDefault(self.coefficients))), "array<double>")
        positions, entries = sparse_entries(self.getFeaturesCol())
        products = F.zip_with(positions, entries, lambda i, x: x * F.get(weights, i))
        margin = F.aggregate(products, F.lit(float(self.getOrDefault(self.intercept))), lambda total, x: total + x)
        return with_probability(dataset, margin)

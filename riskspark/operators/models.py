"""The three classifier families, their grids, and the cross-validated grid search.

Fits of all candidates and folds of a family share their passes over the
training table. Boosted candidates that differ only in their number of rounds
share one fit, and smaller forests are parts of the largest. Each model scores
its held-out fold once; all scores are then ranked in one pass by ``metrics.roc_auc``.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators import metrics
from riskspark.operators.boosting import Boosting, fit_boosted
from riskspark.operators.forest import fit_forests
from riskspark.operators.logistic import Problem, fit_logistic
from riskspark.session import FITS_AT_ONCE, new_folder

# Deepest tree of a forest; an unlimited depth in a grid is fitted at this depth.
MAX_TREE_DEPTH = 30

# Most labelled rows, about, that one tree of a forest is grown on. Trees of
# unlimited depth grow with their rows, and a model travels to every scoring task.
ROWS_PER_TREE = 20_000

# Grid of each family: parameter name -> values, in the order they are listed.
GRIDS = {
    "LogisticRegression": {"C": [0.01, 0.1, 1, 10]},
    "RandomForest": {"n_estimators": [50, 100], "max_depth": [5, 10, None]},
    "XGBoost": {"n_estimators": [50, 100], "max_depth": [3, 5], "learning_rate": [0.01, 0.1]},
}
FAMILY_ORDER = list(GRIDS)
SEED = 42


@dataclass(frozen=True)
class Candidate:
    family: str
    number: int
    params: dict

    def params_text(self) -> dict[str, str]:
        return {k: str(v) for k, v in self.params.items()}


def candidates(family: str) -> list[Candidate]:
    """Candidates numbered from 0: names in alphabetical order, the last varying fastest."""
    grid = GRIDS[family]
    names = sorted(grid)
    combos = itertools.product(*[grid[n] for n in names])
    return [Candidate(family, i, dict(zip(names, values))) for i, values in enumerate(combos)]


def _boosting(candidate: Candidate, left_out: int | None = None) -> Boosting:
    p = candidate.params
    return Boosting(float(p["learning_rate"]), int(p["max_depth"]), int(p["n_estimators"]), left_out)


def _depth(candidate: Candidate) -> int:
    return MAX_TREE_DEPTH if candidate.params["max_depth"] is None else int(candidate.params["max_depth"])


def fit(candidate: Candidate, train: DataFrame, tree_rows: int = ROWS_PER_TREE):
    """Fit a candidate; each tree of a forest draws a sample of its own from all rows, of about ``tree_rows`` where there are more."""
    if candidate.family == "LogisticRegression":
        return fit_logistic(train, [Problem(float(candidate.params["C"]))])[0]
    if candidate.family == "XGBoost":
        return fit_boosted(train, [_boosting(candidate)])[0]
    return fit_forests(train, int(candidate.params["n_estimators"]), _depth(candidate), tree_rows)[0]


def _fit_in_shared_passes(family: str, train: DataFrame, folds: list[int | None]):
    """Every candidate of a family, with each fold that its model hasn't seen (None: it has seen all rows)."""
    if family == "LogisticRegression":
        fits = [(c, f) for c in candidates(family) for f in folds]
        return [(c, f, model) for (c, f), model in zip(fits, fit_logistic(train, [Problem(float(c.params["C"]), f) for c, f in fits]))]
    longest = max(GRIDS[family]["n_estimators"])
    if family == "RandomForest":
        forests = dict(zip(folds, fit_forests(train, longest, max(map(_depth, candidates(family))), ROWS_PER_TREE, folds)))
        return [(c, f, forests[f].part(c.params["n_estimators"], _depth(c))) for c in candidates(family) for f in folds]
    fits = [(c, f) for c in candidates(family) if c.params["n_estimators"] == longest for f in folds]
    models = {_boosting(c, f)._replace(rounds=0): model for (c, f), model in zip(fits, fit_boosted(train, [_boosting(c, f) for c, f in fits]))}
    return [(c, f, models[_boosting(c, f)._replace(rounds=0)].first_rounds(c.params["n_estimators"])) for c in candidates(family) for f in folds]


def probabilities(model, rows: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns with probability, the model's probability of label 1."""
    scored = model.transform(rows)
    return scored.select(*keep, vector_to_array("probability")[1].alias("probability"))


def grid_search(train: DataFrame, families: list[str] | None = None, parallelism: int = FITS_AT_ONCE) -> tuple[DataFrame, dict[str, tuple]]:
    """Mean held-out AUC over the folds of every candidate of every family, and each family's best candidate refitted.

    ``train`` holds features, label and fold. Returns family, candidate,
    params and mean_auc, one row per candidate, and per family the best
    candidate with its model of all rows. Boosted fits take hundreds of short
    passes, which a few more fits hardly lengthen, so their refits are part of the same ones.
    """
    families = families or FAMILY_ORDER
    scores = new_folder(train.sparkSession, "grid-scores")
    folds = sorted(r.fold for r in train.select("fold").distinct().collect())

    def score(cand: Candidate, fold: int, model) -> None:
        fit_name = F.lit(f"{cand.family}|{cand.number}|{fold}").alias("_fit")
        probabilities(model, train.where(F.col("fold") == fold), ["label"]).select(fit_name, "label", "probability").write.parquet(
            f"{scores}/{cand.family}-{cand.number}-{fold}")

    refitted = {}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        # One family after another: jobs beside the hundreds of short passes of boosted fits would hold up each of them.
        for fam in families:
            fitted = _fit_in_shared_passes(fam, train, [*folds, None] if fam == "XGBoost" else folds)
            refitted |= {(fam, c.number): model for c, fold, model in fitted if fold is None}
            list(pool.map(lambda own: score(*own), (own for own in fitted if own[1] is not None)))
    written = train.sparkSession.read.parquet(*[f"{scores}/{c.family}-{c.number}-{f}" for fam in families for c in candidates(fam) for f in folds])
    per_fold = metrics.roc_auc(written, key="_fit").select(
        F.split("_fit", r"\|")[0].alias("family"), F.split("_fit", r"\|")[1].cast("int").alias("candidate"),
        "roc_auc")
    means = {(r.family, r.candidate): r.mean_auc for r in per_fold.groupBy("family", "candidate").agg(
        F.avg("roc_auc").alias("mean_auc")).collect()}
    spark = train.sparkSession
    rows = [(c.family, c.number, c.params_text(), means.get((c.family, c.number))) for fam in families
            for c in candidates(fam)]
    results = spark.createDataFrame(rows, "family string, candidate int, params map<string,string>, mean_auc double")
    return results, {fam: (best, refitted.get((fam, best.number)) or fit(best, train)) for fam, best in best_of_grid(results).items()}


def best_of_grid(results: DataFrame) -> dict[str, Candidate]:
    """Per family the candidate with the greatest mean AUC; the first candidate wins ties."""
    best: dict[str, tuple] = {}
    for r in results.collect():
        score = r.mean_auc if r.mean_auc is not None else float("-inf")
        current = best.get(r.family)
        if current is None or score > current[0] or (score == current[0] and r.candidate < current[1]):
            best[r.family] = (score, r.candidate)
    return {fam: candidates(fam)[number] for fam, (_, number) in best.items()}

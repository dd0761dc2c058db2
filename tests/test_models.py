import json

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.operators import blocks, boosting, forest, logistic, models


def newton_logistic(X, y, C):
    """Minimise C * summed log-loss + |w|^2 / 2 (intercept free) by Newton steps in standardised space."""
    mean, sd = X.mean(0), X.std(0)
    sd[sd == 0] = 1.0
    Z = np.hstack([(X - mean) / sd, np.ones((len(X), 1))])
    penalty = np.append(1.0 / sd ** 2, 0.0)
    theta = np.zeros(Z.shape[1])
    for _ in range(200):
        p = 1 / (1 + np.exp(-Z @ theta))
        grad = C * Z.T @ (p - y) + penalty * theta
        hess = C * (Z * (p * (1 - p))[:, None]).T @ Z + np.diag(penalty)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-12:
            break
    return 1 / (1 + np.exp(-Z @ theta))


@pytest.mark.parametrize("C", [0.01, 1.0])
def test_logistic_matches_summed_loss_optimum(spark, small_dir, C):
    vectors = jobs._matrix_vectors(spark, small_dir).persist()
    rows = vectors.select("CustomerId", F.col("label"), "features").collect()
    X = np.array([r.features.toArray() for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    expected = dict(zip([r.CustomerId for r in rows], newton_logistic(X, y, C)))
    model = models.fit(models.Candidate("LogisticRegression", 0, {"C": C}), vectors)
    got = {r.CustomerId: r.probability for r in models.probabilities(model, vectors, ["CustomerId"]).collect()}
    for key, p in expected.items():
        assert got[key] == pytest.approx(p, rel=0.01)


@pytest.mark.parametrize("newton_features", [200, 0])
def test_logistic_converges_where_a_feature_separates_the_classes(spark, monkeypatch, newton_features):
    """All fits of a grid in shared passes; at the optimum of each, the gradient of its objective vanishes."""
    monkeypatch.setattr(logistic, "NEWTON_FEATURES", newton_features)
    draw = np.random.default_rng(1)
    X = np.hstack([draw.normal(size=(300, 2)) * [1e4, 1] + [2e4, 5], (draw.random((300, 3)) < 0.3) * 1.0])
    y, fold = (X[:, 0] > 2e4).astype(float), np.arange(300) % 3
    table = spark.createDataFrame([(x.tolist(), float(v), int(f)) for x, v, f in zip(X, y, fold)], "x array<double>, label double, fold int")
    problems = [logistic.Problem(C, left_out) for C in (0.01, 0.1, 1, 10) for left_out in (None, 1)]
    fits = logistic.fit_logistic(table.withColumn("features", array_to_vector("x")), problems)
    for (C, left_out), model in zip(problems, fits):
        w, used = np.array(model.getOrDefault(model.coefficients)), fold != left_out
        margin = X @ w + model.getOrDefault(model.intercept)
        miss = C * np.where(used, (1 - 2 * y) * np.exp(-np.logaddexp(0, (2 * y - 1) * margin)), 0)
        scale = C * np.exp(-np.logaddexp(0, np.abs(margin)))[used].sum()
        assert abs(miss.sum()) < 1e-4 * scale and np.all(np.abs(X.T @ miss + w) < 1e-4 * scale * np.abs(X).max(0))


def test_unconverged_logistic_fit_is_an_error(spark):
    table = spark.createDataFrame([([float(i)], float(i > 5)) for i in range(10)], "x array<double>, label double")
    with pytest.raises(RuntimeError, match="converged"):
        logistic.fit_logistic(table.withColumn("features", array_to_vector("x")), [logistic.Problem(1.0)], max_passes=2)


def test_candidates_are_numbered_alphabetically_last_fastest():
    boosted = models.candidates("XGBoost")
    assert len(boosted) == 8 and len(models.candidates("RandomForest")) == 6 and len(models.candidates("LogisticRegression")) == 4
    assert boosted[0].params == {"learning_rate": 0.01, "max_depth": 3, "n_estimators": 50}
    assert boosted[1].params == {"learning_rate": 0.01, "max_depth": 3, "n_estimators": 100}
    assert models.candidates("RandomForest")[4].params == {"max_depth": None, "n_estimators": 50}
    assert models.candidates("RandomForest")[4].params_text() == {"max_depth": "None", "n_estimators": "50"}


def test_first_rounds_equal_a_shorter_boosted_fit(spark):
    rows = [(i, [float(i % 17), float(i * i % 23)], int((i % 17) * (i * i % 23) > 60)) for i in range(300)]
    table = spark.createDataFrame(rows, "id int, x array<double>, label int").select(
        "id", array_to_vector("x").alias("features"), "label").persist()
    long, short = (models.fit(models.Candidate("XGBoost", 0, {"learning_rate": 0.1, "max_depth": 3, "n_estimators": n}), table)
                   for n in (6, 3))
    expected = {r.id: r.probability for r in models.probabilities(short, table, ["id"]).collect()}
    got = {r.id: r.probability for r in models.probabilities(long.first_rounds(3), table, ["id"]).collect()}
    whole = {r.id: r.probability for r in models.probabilities(long, table, ["id"]).collect()}
    assert got == expected and got != whole


def test_forests_stay_as_small_on_more_rows(spark):
    """Labels that follow no feature, so that trees grow with the rows that they see."""
    candidate, nodes = models.Candidate("RandomForest", 0, {"n_estimators": 3, "max_depth": None}), {}
    for n in (2_000, 20_000):
        rows = spark.range(n).select(F.array(*map(F.rand, range(6))).alias("x"), (F.rand(9) > 0.5).cast("int").alias("label"))
        table = rows.select(array_to_vector("x").alias("features"), "label").checkpoint()
        nodes[n] = [models.fit(candidate, table, tree_rows=most).totalNumNodes for most in (400, n)]
    assert nodes[20_000][0] < 1.2 * nodes[2_000][0]
    assert nodes[20_000][1] > 5 * nodes[20_000][0]


def test_a_forest_takes_as_many_jobs_however_deep(spark):
    rows = [(i, [float(i % 17), float(i * i % 23), float(i % 2)], int(i * i * i % 7 > 3)) for i in range(500)]
    table = spark.createDataFrame(rows, "id int, x array<double>, label int").select("id", array_to_vector("x").alias("features"), "label").checkpoint()
    tracker, jobs_run, fits = spark.sparkContext.statusTracker(), {}, {}
    for depth in (1, None):
        spark.sparkContext.setJobGroup(f"forest-{depth}", "a forest")
        fits[depth] = models.fit(models.Candidate("RandomForest", 0, {"n_estimators": 8, "max_depth": depth}), table)
        jobs_run[depth] = len(tracker.getJobIdsForGroup(f"forest-{depth}"))
    spark.sparkContext.setJobGroup("", "")
    assert jobs_run[1] == jobs_run[None] > 0 and fits[None].totalNumNodes > 3 * fits[1].totalNumNodes


def test_smaller_forests_are_parts_of_larger_ones(spark):
    rows = [(i, [float(i % 17), float(i * i % 23), float(i % 2)], int((i % 17) * (i * i % 23) > 60), i % 3) for i in range(400)]
    table = spark.createDataFrame(rows, "id int, x array<double>, label int, fold int").select(
        "id", array_to_vector("x").alias("features"), "label", "fold").checkpoint()

    def scores(model):
        return {r.id: r.probability for r in models.probabilities(model, table, ["id"]).collect()}

    whole, left_out = forest.fit_forests(table, 9, 30, 10_000, [None, 1])
    small = scores(forest.fit_forests(table, 4, 2, 10_000, [None, 1])[0])
    large = scores(whole)
    assert scores(whole.part(4, 2)) == small != large
    assert np.mean([(large[i] > 0.5) == y for i, _, y, _ in rows]) > 0.95
    assert scores(left_out) != large


def test_boosted_refits_share_the_passes_of_the_search(spark, monkeypatch):
    monkeypatch.setattr(models, "GRIDS", {"LogisticRegression": {"C": [0.1, 1]}, "RandomForest": {"n_estimators": [2, 4], "max_depth": [2, None]},
                                          "XGBoost": {"n_estimators": [2, 4], "max_depth": [2], "learning_rate": [0.3]}})
    rows = [(i, [float(i % 17), float(i * i % 23)], int((i % 17) * (i * i % 23) > 60), i // 3 % 3) for i in range(300)]
    table = spark.createDataFrame(rows, "id int, x array<double>, label int, fold int").select(
        "id", array_to_vector("x").alias("features"), "label", "fold").checkpoint()
    calls, shared = [], models.fit_boosted
    monkeypatch.setattr(models, "fit_boosted", lambda *given: calls.append(given) or shared(*given))
    results, best = models.grid_search(table)
    assert len(calls) == 1 and results.count() == 8 and list(best) == models.FAMILY_ORDER
    assert {family: candidate for family, (candidate, _) in best.items()} == models.best_of_grid(results)
    for candidate, model in best.values():
        alone, got = ([r.probability for r in models.probabilities(m, table, ["id"]).orderBy("id").collect()] for m in (models.fit(candidate, table), model))
        assert np.allclose(got, alone, atol=1e-6)


def test_trees_split_where_impurity_falls_most():
    """One feature in every set, so that each split has to be the best of all; zeros are left out of the sample's entries."""
    draw = np.random.default_rng(3)
    x, times = draw.integers(-4, 5, 60).astype(float), draw.integers(1, 4, 60)
    y = (draw.random(60) < np.where(x > 1, 0.8, 0.3)).astype(int)
    filled = x != 0
    sample = {"sizes": filled.astype(int), "positions": np.zeros(filled.sum(), dtype=int), "entries": x[filled], "label": y, "times": times}
    tree = forest.grow_tree(sample, 1, 1, draw)

    def impurity(rows):
        p = np.average(y[rows], weights=times[rows])
        return times[rows].sum() * p * (1 - p)

    levels = np.unique(x)
    cuts = {cut: impurity(x < cut) + impurity(x >= cut) for cut in (levels[1:] + levels[:-1]) / 2}
    assert cuts[tree["threshold"][0]] == pytest.approx(min(cuts.values()))
    right = x >= tree["threshold"][0]
    assert tree["value"][1:] == pytest.approx([np.average(y[side], weights=times[side]) for side in (~right, right)])


def plain_boosting(X, y, rate, depth, rounds):
    """Second-order boosting on single rows, with every value a possible split."""
    score = np.zeros(len(y))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-score))
        g, h, value = p - y, p * (1 - p), np.zeros(len(y))

        def grow(rows, level):
            G, H = g[rows].sum(), h[rows].sum()
            value[rows] = -G / (H + 1)
            best = (1e-9, None)
            for f in range(X.shape[1] if level < depth else 0):
                levels = np.unique(X[:, f])
                for cut in (levels[1:] + levels[:-1]) / 2:
                    left = X[rows, f] < cut
                    GL, HL = g[rows][left].sum(), h[rows][left].sum()
                    if min(HL, H - HL) >= 1:
                        gain = GL ** 2 / (HL + 1) + (G - GL) ** 2 / (H - HL + 1) - G ** 2 / (H + 1)
                        best = max(best, (gain, rows[left], rows[~left]), key=lambda b: b[0])
            if best[1] is not None:
                grow(best[1], level + 1)
                grow(best[2], level + 1)

        grow(np.arange(len(y)), 0)
        score = score + rate * value
    return 1 / (1 + np.exp(-score))


def test_boosted_trees_equal_plain_ones(spark):
    """Fits with different settings and folds share their passes; values below 0, zeros and indicators occur."""
    draw = np.random.default_rng(8)
    X = np.column_stack([draw.integers(-9, 9, 240), draw.integers(0, 30, 240) * 0.5, draw.random(240) < 0.3, draw.random(240) < 0.05, np.zeros(240)]).astype(float)
    y, fold = ((X[:, 0] * X[:, 1] + 20 * X[:, 2] + 9 * draw.normal(size=240)) > 5).astype(float), np.arange(240) % 3
    table = spark.createDataFrame([(i, x.tolist(), float(v), int(f)) for i, (x, v, f) in enumerate(zip(X, y, fold))],
                                  "id int, x array<double>, label double, fold int").withColumn("features", array_to_vector("x"))
    fits = [boosting.Boosting(0.1, 3, 6), boosting.Boosting(0.3, 2, 5, 1), boosting.Boosting(0.3, 4, 3)]
    for setting, model in zip(fits, boosting.fit_boosted(table, fits)):
        used = fold != setting.left_out
        got = {r.id: r.probability for r in models.probabilities(model, table, ["id"]).collect()}
        expected = plain_boosting(X[used], y[used], setting.learning_rate, setting.max_depth, setting.rounds)
        assert np.allclose([got[i] for i in np.flatnonzero(used)], expected, atol=1e-9)


def test_boosted_trees_read_rare_features_as_entries(spark):
    """Sparse vectors: one feature that all rows have, and indicators that few have and trees split on."""
    draw = np.random.default_rng(5)
    X = np.column_stack([draw.integers(1, 20, 300), *(draw.random((3, 300)) < 0.3)]).astype(float)
    y = ((X[:, 0] + 12 * X[:, 1] - 9 * X[:, 3] + 3 * draw.normal(size=300)) > 12).astype(float)
    table = spark.createDataFrame([(i, Vectors.sparse(4, {int(f): float(x[f]) for f in np.flatnonzero(x)}), float(v)) for i, (x, v) in enumerate(zip(X, y))],
                                  ["id", "features", "label"])
    model = boosting.fit_boosted(table, [boosting.Boosting(0.3, 3, 5)])[0]
    assert {1, 3} <= {f for tree in json.loads(model.getOrDefault(model.trees)) for f in tree["feature"]}
    got = {r.id: r.probability for r in models.probabilities(model, table, ["id"]).collect()}
    assert np.allclose([got[i] for i in range(300)], plain_boosting(X, y, 0.3, 3, 5), atol=1e-9)


@pytest.mark.parametrize("direct", [0, 100])
def test_blocks_are_summed_in_one_step_or_several(spark, monkeypatch, direct):
    monkeypatch.setattr(blocks, "DIRECT_SUMS", direct)
    parts = spark.sparkContext.parallelize(range(20), 40).map(lambda i: {"x": np.array([i, 1.0])})
    assert blocks.sum_over_arrays(parts, lambda block: block["x"]).tolist() == [190, 20]


def test_more_boosting_rounds_plan_no_more_queries(spark, monkeypatch):
    rows = [(i, [float(i % 17), float(i * i % 23)], int((i % 17) * (i * i % 23) > 60)) for i in range(300)]
    table = spark.createDataFrame(rows, "id int, x array<double>, label int").select(array_to_vector("x").alias("features"), "label").checkpoint()
    planned, kind = [], type(table)
    plain = kind.mapInArrow
    monkeypatch.setattr(kind, "mapInArrow", lambda self, *args, **named: planned.append(1) or plain(self, *args, **named))
    counts = []
    for rounds in (1, 12):
        planned.clear()
        boosting.fit_boosted(table, [boosting.Boosting(0.1, 2, rounds)])
        counts.append(len(planned))
    assert counts[0] == counts[1] > 0


def test_bins_hold_about_equally_many_values():
    draw = np.random.default_rng(6)
    values = draw.lognormal(size=5000)
    bins = boosting.cut_bins(np.zeros(5000, dtype=int), values, 5000, 2)
    found = np.bincount(bins.of(np.zeros(5000, dtype=int), values))
    assert len(found) == boosting.MAX_BINS and found.max() - found.min() <= 1 and bins.first.tolist() == [0, 64, 65]

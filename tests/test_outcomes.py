import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.operators import calibration, migration
from riskspark.sql_text import statement
from tests.compare import assert_same
from tests.test_rfm import transactions


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segment_migration_matches_sql(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(jobs.segment_migration(spark, path), path, statement("segment_migration"))


def test_quiet_months_keep_their_customers(spark):
    raw = transactions(spark, [("1", 5.0, "2025-01-31 23:59:59", "A", "w"), ("2", None, "2025-04-01 00:00:00", "A", "w"),
                               (None, 9.0, "2025-07-01 00:00:00", "A", "w")])
    months = {(r.month, r.CustomerId): (r.Monetary, r.Frequency, r.Recency) for r in migration.monthly_rfm(raw).collect()}
    assert months == {
        (dt.date(2025, 1, 1), "1"): (5.0, 1, 0), (dt.date(2025, 2, 1), "1"): (5.0, 1, 28), (dt.date(2025, 3, 1), "1"): (5.0, 1, 59),
        (dt.date(2025, 4, 1), "1"): (5.0, 1, 89), (dt.date(2025, 4, 1), "2"): (0.0, 1, 30)}


def test_explanations_add_up_to_the_fitted_score(spark, small_dir):
    rows = jobs.score_explanations(spark, small_dir).collect()
    fitted = {r.CustomerId: r.probability for r in jobs.fit_logistic(spark, small_dir).collect()}
    contributions = np.array([r.contributions for r in rows])
    assert len({r.baseline for r in rows}) == 1 and len(rows) == len(fitted)
    assert np.allclose(contributions.sum(axis=1) + rows[0].baseline, [r.log_odds for r in rows])
    assert np.allclose(contributions.mean(axis=0), 0, atol=1e-6)
    assert np.allclose([1 / (1 + np.exp(-r.log_odds)) for r in rows], [fitted[r.CustomerId] for r in rows], rtol=0.01)


def test_backtest_judges_later_months_only(spark, small_dir):
    as_of = dt.date(2025, 2, 1)
    rows = jobs.proxy_backtest(spark, small_dir, as_of).collect()
    outcomes = spark.read.parquet(f"{small_dir}/loan_outcomes.parquet").where(F.col("defaulted").isNotNull())
    assert rows and min(r.period for r in rows) >= as_of
    most = {r.period: r["count"] for r in outcomes.select("CustomerId", "period").distinct().groupBy("period").count().collect()}
    assert all(r.n_defaulted <= r.n_observed <= most[r.period] for r in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", [jobs.score_cutoffs, jobs.default_training_table])
def test_outcome_jobs_match_sql(spark, job, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    assert_same(job(spark, folder), folder, statement(job.__name__))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_calibration_is_the_isotonic_fit(spark, name):
    """Against the fit's plain formula: the greatest of all least averages of neighbours."""
    runs = {}
    for r in jobs.score_calibration(spark, os.path.join(os.environ["TEST_DATA_DIR"], name)).collect():
        runs.setdefault(r.run_id, []).append(r[1:])
    assert runs
    for rows in runs.values():
        _, n, hits, fitted = map(np.array, zip(*sorted(rows)))
        n, hits = np.append(0, n.cumsum()), np.append(0, hits.cumsum())
        for i in range(len(fitted)):
            least = [((hits[i + 1:] - hits[a]) / (n[i + 1:] - n[a])).min() for a in range(i + 1)]
            assert fitted[i] == pytest.approx(max(least))


def test_scores_pooled_by_range_are_pooled_again(spark):
    """Invented counts in an order that no single range could settle alone."""
    draw = np.random.default_rng(3)
    rows = [("r", i / 5_000, 2, int(draw.integers(0, 3))) for i in range(5_000)]
    counts = spark.createDataFrame(rows, "run_id string, probability double, n_rows bigint, n_defaulted bigint")
    got = [r.calibrated for r in calibration.calibrate(counts).orderBy("probability").collect()]
    first = calibration.pool(np.full(5_000, 2), np.array([r[3] for r in rows]))
    own = np.array([r[3] for r in rows])
    assert got == pytest.approx([own[first == f].mean() / 2 for f in first]) and got == sorted(got)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_bias_against_counts_by_hand(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    flagged = {r.CustomerId: r.is_high_risk for r in jobs.high_risk_flag(spark, folder).collect()}
    outcome = {}
    for r in spark.read.parquet(f"{folder}/loan_outcomes.parquet").collect():
        if r.defaulted is not None and r.CustomerId in flagged:
            outcome[r.CustomerId] = max(r.defaulted, outcome.get(r.CustomerId, 0))
    groups = {}
    for r in jobs.modal_categories(spark, folder).collect():
        if r.CustomerId in outcome:
            for key in (("category", r.modal_category), ("channel", r.modal_channel)):
                groups.setdefault(key, {0: [], 1: []})[outcome[r.CustomerId]].append(flagged[r.CustomerId])
    share = lambda hits, flag: sum(h == flag for h in hits) / len(hits) if hits else None
    expected = {key: (len(own[0]), len(own[1]), share(own[0], 1), share(own[1], 0)) for key, own in groups.items()}
    got = {(r.attribute, r.value): tuple(r)[2:] for r in jobs.proxy_bias(spark, folder).collect()}
    assert got.keys() == expected.keys() and all(got[key] == pytest.approx(expected[key]) for key in got)

import math

import pytest
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.functions.scoring import credit_score
from riskspark.operators import metrics
from riskspark.sources.tables import MODEL_RUN_SCHEMA, SCORED_HOLDOUT_SCHEMA, read_table


def scored(spark, rows):
    return spark.createDataFrame([("r1", f"CU-{i}", l, p, None if p is None or p != p else int(p > 0.5))
                                  for i, (l, p) in enumerate(rows)], SCORED_HOLDOUT_SCHEMA)


def brute_auc(pairs):
    pos = [p for l, p in pairs if l == 1 and p is not None and p == p]
    neg = [p for l, p in pairs if l == 0 and p is not None and p == p]
    if not pos or not neg:
        return None
    return sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))


def test_metric_fixture(spark):
    df = scored(spark, [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.4), (0, 0.2)])
    m = metrics.classification_metrics(metrics.confusion_counts(df)).first()
    assert m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)
    assert metrics.roc_auc(df).first().roc_auc == pytest.approx(0.75)


def test_auc_against_brute_force_with_odd_rows(spark):
    import random
    rng = random.Random(7)
    rows = [(rng.randint(0, 1), rng.choice([0.1, 0.5, 0.5000001, 0.9, rng.random(), -0.2, 1.5]))
            for _ in range(300)] + [(1, None), (0, float("nan"))]
    df = scored(spark, rows)
    exact = metrics.roc_auc(df).first()
    assert exact.roc_auc == pytest.approx(brute_auc(rows), abs=1e-12)
    assert (exact.n_pos, exact.n_neg) == (sum(1 for l, p in rows[:300] if l == 1), sum(1 for l, p in rows[:300] if l == 0))
    few = metrics.roc_auc(df, buckets=4).first().roc_auc
    assert few == pytest.approx(brute_auc(rows), abs=1e-12)
    approx = metrics.roc_auc_approx(df).first().roc_auc
    assert abs(approx - brute_auc(rows)) <= 0.01 * brute_auc(rows)


@pytest.mark.parametrize("width", [1e-5, 1e-9, 1.0])
def test_approximate_auc_where_scores_crowd(spark, width):
    rows = [(int(i % 7 + i / 500 > 5), 0.5 + width * i / 5_000) for i in range(5_000)]
    want = metrics.roc_auc(scored(spark, rows)).first().roc_auc
    assert metrics.roc_auc_approx(scored(spark, rows)).first().roc_auc == pytest.approx(want, rel=0.01)


def test_hold_out_metrics_of_runs_without_scores_or_classes(spark):
    rows = [("a", "1", 1, 0.9, None), ("a", "2", 0, 0.1, None), ("b", "1", 1, None, 1), ("b", "2", 0, float("nan"), 1), ("c", "1", None, 0.5, 1)]
    found = {r.run_id: tuple(r)[1:] for r in metrics.hold_out_metrics(spark.createDataFrame(
        rows, "run_id string, CustomerId string, label int, probability double, predicted int")).collect()}
    assert found == {"a": (0, None, None, None, None, 1.0), "b": (2, 0.5, 0.5, 1.0, 2 / 3, None), "c": (0, None, None, None, None, None)}


def test_auc_null_for_one_class(spark):
    assert metrics.roc_auc(scored(spark, [(1, 0.3), (1, 0.4)])).first().roc_auc is None


def test_credit_score_fixture(spark):
    probs = [-0.1, 0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0, 1.2, None, float("nan")]
    df = spark.createDataFrame([(p,) for p in probs], "p double")
    got = [r.s for r in df.select(credit_score(F.col("p")).alias("s")).collect()]
    assert got == [850, 850, 849, 712, 575, 437, 300, 300, 300, None, None]


def test_roc_auc_approx_close(spark, medium_dir):
    exact = {r.run_id: r for r in jobs.roc_auc(spark, medium_dir).collect()}
    approx = {r.run_id: r for r in jobs.roc_auc_approx(spark, medium_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        assert (a.n_pos, a.n_neg) == (e.n_pos, e.n_neg)
        assert (a.roc_auc is None) == (e.roc_auc is None)
        if e.roc_auc is not None:
            assert abs(a.roc_auc - e.roc_auc) <= 0.01 * e.roc_auc


def test_every_request_is_parsed_or_rejected(spark, medium_dir):
    parsed = {r.request_id for r in jobs.parse_feature_records(spark, medium_dir).select("request_id").collect()}
    rejected = {r.request_id for r in jobs.rejected_records(spark, medium_dir).collect()}
    ids = {r.request_id for r in read_table(spark, medium_dir, "feature_requests").select("request_id").distinct().collect()}
    assert parsed.isdisjoint(rejected) and parsed | rejected == ids
    reasons = {r.reason for r in jobs.rejected_records(spark, medium_dir).collect()}
    assert reasons <= {"malformed", "missing feature", "not numeric", "not finite"}


def test_auc_of_scores_crowded_near_zero(spark):
    from riskspark.operators import metrics
    rows = [("r", label, p) for i in range(1, 200) for label, p in ((0, i * 1e-12), (1, i * 1e-9))]
    scored = spark.createDataFrame(rows, "run_id string, label int, probability double")
    want = sum((p > q) + (p == q) / 2 for _, a, p in rows if a for _, b, q in rows if not b) / 199 ** 2
    assert abs(metrics.roc_auc(scored).first().roc_auc - want) < 1e-12
    assert abs(metrics.roc_auc_approx(scored).first().roc_auc - want) < 0.01


def test_drift_counts_requests_outside_the_baseline_range(spark):
    import datetime as dt
    from riskspark.operators.drift import feature_drift
    rows = [(dt.datetime(2025, m, 1), float(i % 50) + 1000 * (m - 1) * (i % 2)) for m in (1, 2) for i in range(400)]
    found = {r.period: r for r in feature_drift(spark.createDataFrame(rows, "received_at timestamp, x double"), ["x"]).collect()}
    assert found["2025-01"].n_requests == found["2025-02"].n_requests == 400 and found["2025-02"].drift == "significant"

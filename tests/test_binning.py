import pytest
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.operators import drift


def test_drift_is_zero_for_baseline_and_flags_shift(spark):
    import datetime as dt
    rows = [(dt.datetime(2025, 1, 1 + i % 28), float(i % 50)) for i in range(500)]
    rows += [(dt.datetime(2025, 2, 1 + i % 28), float(i % 50) + 40.0) for i in range(500)]
    df = spark.createDataFrame(rows, "received_at timestamp, v double")
    out = {r.period: r for r in drift.feature_drift(df, ["v"], buckets=5).collect()}
    assert out["2025-01"].psi == pytest.approx(0.0, abs=1e-9)
    assert out["2025-02"].drift == "significant"


def test_scorecard_points_per_bin(spark, small_dir):
    rows = jobs.scorecard(spark, small_dir).collect()
    assert rows and all(r.points is not None and r.coefficient is not None for r in rows)
    assert {r.feature for r in rows} >= {"Amount_sum", "modal_category"}

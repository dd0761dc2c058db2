import pytest
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.operators import rfm, segments
from riskspark.plans import training_data
from tests.test_rfm import transactions

THREE_CUSTOMERS = [
    ("1", 100.0, "2025-01-01 00:00:00", "A", "w"), ("1", 200.0, "2025-01-02 00:00:00", "A", "w"),
    ("2", 50.0, "2025-01-03 00:00:00", "A", "w"), ("2", 50.0, "2025-01-04 00:00:00", "A", "w"),
    ("3", 10.0, "2025-01-05 00:00:00", "A", "w"), ("3", 10.0, "2025-01-06 00:00:00", "A", "w"),
]


def test_scaling_and_flag_on_unscaled_means(spark):
    raw = transactions(spark, THREE_CUSTOMERS)
    table = rfm.rfm_table(raw, "2025-01-10 00:00:00")
    scaled = {r.CustomerId: r for r in segments.rfm_scaled(table).collect()}
    assert scaled["1"].Monetary_scaled == 1 and scaled["3"].Monetary_scaled == 0
    assert scaled["2"].Monetary_scaled == pytest.approx(80 / 280)
    assert all(r.Frequency_scaled == 0 for r in scaled.values())
    members = segments.kmeans_segments(segments.scale_rfm(table), starts=3)
    flagged = {r.CustomerId: (r.Cluster, r.is_high_risk) for r in segments.flag_riskiest(members).collect()}
    assert len({c for c, _ in flagged.values()}) == 3
    assert [c for c, (_, f) in flagged.items() if f == 1] == ["3"]


def test_kmeans_fewer_distinct_points_than_k(spark):
    rows = THREE_CUSTOMERS[:4]
    table = rfm.rfm_table(transactions(spark, rows), "2025-01-10 00:00:00")
    members = segments.flag_riskiest(segments.kmeans_segments(segments.scale_rfm(table), starts=2)).collect()
    assert sorted(r.Cluster for r in members) == [0, 1]
    assert {r.CustomerId: r.is_high_risk for r in members} == {"1": 0, "2": 1}


def test_kmeans_recovers_planted_groups(spark):
    rows = []
    for g, (amount, days) in enumerate([(10.0, 1), (5000.0, 30), (200.0, 300)]):
        for c in range(20):
            for t in range(1 + g * 3):
                rows.append((f"C{g}-{c}", amount + c, f"2024-{1 + (days + t) // 31:02d}-{1 + (days + t) % 28:02d} 00:00:00", "A", "w"))
    table = rfm.rfm_table(transactions(spark, rows))
    members = segments.kmeans_segments(segments.scale_rfm(table), starts=4).collect()
    by_group = {}
    for r in members:
        by_group.setdefault(r.CustomerId.split("-")[0], set()).add(r.Cluster)
    assert all(len(v) == 1 for v in by_group.values())
    assert len({next(iter(v)) for v in by_group.values()}) == 3
    centres = sorted({(r.Cluster, r.centre_monetary, r.centre_frequency, r.centre_recency) for r in members})
    assert [c[1:] for c in centres] == sorted(c[1:] for c in centres)


def test_proxy_target_properties(spark, small_dir):
    df = jobs.proxy_target(spark, small_dir).collect()
    flagged = {r.Cluster for r in df if r.is_high_risk == 1}
    assert len(flagged) == 1
    assert all(r.is_high_risk == (1 if r.Cluster in flagged else 0) for r in df)
    assert len({r.CustomerId for r in df}) == len(df)


def test_model_matrix_layout(spark, small_dir):
    df = jobs.model_matrix(spark, small_dir)
    rows = df.collect()
    lengths = {len(r.features) for r in rows}
    assert len(lengths) == 1 and lengths.pop() > 9
    assert all(x == x for r in rows for x in r.features)


def test_proxy_target_job_takes_reference_date_and_clusters(spark, tmp_path):
    transactions(spark, THREE_CUSTOMERS).write.parquet(str(tmp_path / "transactions.parquet"))
    rows = jobs.proxy_target(spark, str(tmp_path), ref="2025-01-10 00:00:00", clusters=2).collect()
    assert {r.is_high_risk for r in rows} == {0, 1} and {r.Cluster for r in rows} == {0, 1}
    later = jobs.proxy_target(spark, str(tmp_path), ref="2025-01-20 00:00:00", clusters=2).collect()
    assert {r.CustomerId: r.Recency + 10 for r in rows} == {r.CustomerId: r.Recency for r in later}

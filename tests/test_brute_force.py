"""Jobs without SQL checked against direct Python versions of the same rule."""

import datetime as dt
import hashlib
import math

import numpy as np
import pytest

from riskspark import jobs
from riskspark.sources.tables import read_table
from tests.test_rfm import transactions


def kmeans_pp_cost(points, k, starts, seed):
    rng = np.random.default_rng(seed)
    best = math.inf
    for _ in range(starts):
        centres = [points[rng.integers(len(points))]]
        while len(centres) < k:
            d = np.min(((points[:, None, :] - np.array(centres)[None]) ** 2).sum(-1), axis=1)
            if d.sum() == 0:
                break
            centres.append(points[rng.choice(len(points), p=d / d.sum())])
        c = np.array(centres)
        for _ in range(300):
            assign = np.argmin(((points[:, None, :] - c[None]) ** 2).sum(-1), axis=1)
            new = np.array([points[assign == j].mean(0) if (assign == j).any() else c[j] for j in range(len(c))])
            if np.allclose(new, c, atol=1e-12):
                break
            c = new
        best = min(best, ((points - c[assign]) ** 2).sum())
    return best


def test_kmeans_cost_and_centres(spark, medium_dir):
    scaled = {r.CustomerId: (r.Monetary_scaled, r.Frequency_scaled, r.Recency_scaled)
              for r in jobs.rfm_scaled(spark, medium_dir).collect()}
    seg = jobs.kmeans_segments(spark, medium_dir).collect()
    points = np.array([scaled[r.CustomerId] for r in seg])
    centres = np.array([(r.centre_monetary, r.centre_frequency, r.centre_recency) for r in seg])
    cost = ((points - centres) ** 2).sum()
    assert cost <= 1.01 * kmeans_pp_cost(points, 3, 10, 0)
    clusters = sorted({(r.Cluster, r.centre_monetary, r.centre_frequency, r.centre_recency) for r in seg})
    assert [c[0] for c in clusters] == list(range(len(clusters)))
    assert [c[1:] for c in clusters] == sorted(c[1:] for c in clusters)
    table = np.array([c[1:] for c in clusters])
    nearest = np.argmin(((points[:, None, :] - table[None]) ** 2).sum(-1), axis=1)
    assert list(nearest) == [r.Cluster for r in seg]
    for number, centre in enumerate(table):
        assert np.allclose(points[nearest == number].mean(0), centre, atol=1e-6)


def test_ingest_round_trip_keeps_every_row(spark, medium_dir):
    raw = read_table(spark, medium_dir, "transactions")
    typed = jobs.ingest_transactions(spark, medium_dir)
    assert typed.count() == raw.count()
    assert typed.where("CustomerId IS NULL").count() == raw.where("CustomerId IS NULL").count()
    assert typed.where("isnan(Amount)").count() == 0
    assert typed.where("Amount IS NULL").count() == raw.where("Amount IS NULL OR isnan(Amount)").count()
    assert dict(typed.dtypes)["TransactionStartTime"] == "timestamp"


def test_offset_time_parts(spark):
    from pyspark.sql import functions as F
    from riskspark.functions.timestamps import parse_start_time, time_parts
    df = spark.createDataFrame([("2025-03-01T01:30:00+03:00",)], "t string")
    parts = time_parts(parse_start_time(F.col("t")))
    row = df.select(*[c.alias(n) for n, c in parts.items()]).first()
    assert (row.Hour, row.Day, row.Month) == (22, 28, 2)


def test_ingest_fails_on_bad_text(spark, tmp_path):
    from riskspark.sources.transactions import ingest_transactions
    raw = transactions(spark, [("CU-1", 1.0, "01/02/2025 10:00", "A", "w")])
    with pytest.raises(Exception, match="unparseable start time"):
        ingest_transactions(spark, raw, str(tmp_path / "t"))

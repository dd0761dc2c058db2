import datetime as dt

import pytest

from riskspark import jobs
from riskspark.operators import rfm
from riskspark.sql_text import statement
from riskspark.sources.tables import TRANSACTION_SCHEMA
from tests.compare import assert_same


def transactions(spark, rows):
    """Rows of (CustomerId, Amount, TransactionStartTime, ProductCategory, ChannelId); the rest filled in."""
    full = []
    for i, (cust, amount, ts, cat, ch) in enumerate(rows):
        full.append((f"TX-{i}", "BT-1", "AC-1", "SB-1", cust, "XCU", 311, "PV-1", "PR-1", cat, ch,
                     amount, None if amount is None else abs(int(amount)) if amount == amount else None,
                     ts, 2, 0))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


EDGE_ROWS = [
    ("CU-1", -40.0, "2025-01-01T23:00:00Z", "A", "web"),
    ("CU-2", None, "2025-01-01 00:00:00", None, None),
    ("CU-3", float("nan"), "2025-01-01T03:30:00+03:00", None, "app"),
    ("CU-3", 10.0, "2025-01-01T00:45:00.250Z", "B", "app"),
    (None, 99.0, "2025-01-02T01:00:00Z", "Z", "web"),
]


def test_rfm_edge_rows(spark):
    df = rfm.rfm_table(transactions(spark, EDGE_ROWS))
    got = {r.CustomerId: (r.Monetary, r.Frequency, r.Recency) for r in df.collect()}
    assert got == {"CU-1": (-40.0, 1, 0), "CU-2": (0.0, 1, 1), "CU-3": (10.0, 2, 1)}


def test_recency_with_given_date_floors_negative(spark):
    df = rfm.recency_days(transactions(spark, EDGE_ROWS), dt.datetime(2025, 1, 1, 22, 0, 0))
    got = {r.CustomerId: r.Recency for r in df.collect()}
    assert got["CU-1"] == -1
    assert got["CU-2"] == 0


def test_recency_boundaries(spark):
    rows = [("CU-1", 1.0, "2025-01-01T00:00:00Z", "A", "w"), ("CU-2", 1.0, "2025-01-01T00:01:00Z", "A", "w"),
            ("CU-3", 1.0, "2025-01-02T00:00:00Z", "A", "w")]
    got = {r.CustomerId: r.Recency for r in rfm.recency_days(transactions(spark, rows)).collect()}
    assert got == {"CU-1": 1, "CU-2": 0, "CU-3": 0}


def test_reference_date_counts_null_customers(spark):
    row = rfm.reference_date(transactions(spark, EDGE_ROWS)).first()
    assert row.reference_date == dt.datetime(2025, 1, 2, 1, 0, 0)


def test_bad_start_time_fails(spark):
    rows = [("CU-1", 1.0, "2025-01-01 00:00", "A", "w")]
    with pytest.raises(Exception, match="unparseable start time"):
        rfm.rfm_table(transactions(spark, rows)).collect()


def test_rfm_table_matches_sql(spark, medium_dir):
    assert_same(jobs.rfm_table(spark, medium_dir), medium_dir, statement("rfm_table"))

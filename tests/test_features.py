import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel

from riskspark.operators import features, vocabulary
from tests.test_rfm import transactions

FIXTURE_ROWS = [
    ("1", 100.0, "2025-01-01", "A", "web"),
    ("1", 200.0, "2025-01-02", "B", "app"),
    ("2", 50.0, "2025-01-01", "A", "web"),
    ("2", 150.0, "2025-01-03", "A", "web"),
]


def with_midnight(rows):
    return [(c, a, f"{t} 00:00:00", p, ch) for c, a, t, p, ch in rows]


def test_feature_values(spark):
    df = features.customer_features(transactions(spark, with_midnight(FIXTURE_ROWS)))
    got = {r.CustomerId: r.asDict() for r in df.collect()}
    assert got["1"]["Amount_sum"] == 300 and got["1"]["Amount_mean"] == 150
    assert got["1"]["Amount_std"] == pytest.approx(70.710678, rel=1e-6)
    assert got["2"]["Day_mean"] == 2 and got["1"]["Day_mean"] == 1.5
    assert got["1"]["Hour_std"] == 0
    assert (got["1"]["modal_category"], got["1"]["modal_channel"]) == ("A", "app")
    assert (got["2"]["modal_category"], got["2"]["modal_channel"]) == ("A", "web")


def test_edge_features_fill_zero_and_unknown(spark):
    from tests.test_rfm import EDGE_ROWS
    df = features.customer_features(transactions(spark, EDGE_ROWS))
    got = {r.CustomerId: r for r in df.collect()}
    assert set(got) == {"CU-1", "CU-2", "CU-3"}
    assert got["CU-2"].Amount_mean == 0 and got["CU-2"].modal_category == "Unknown"
    assert got["CU-3"].Amount_std == 0 and got["CU-3"].modal_category == "B"
    raw_stats = {r.CustomerId: r for r in features.amount_stats(transactions(spark, EDGE_ROWS)).collect()}
    assert raw_stats["CU-2"].Amount_mean is None and raw_stats["CU-2"].Amount_sum == 0
    assert raw_stats["CU-3"].Amount_std is None


def test_exact_text_modes(spark):
    rows = [("1", 1.0, "2025-01-01 00:00:00", "bill_payment ", "CH-1"),
            ("1", 1.0, "2025-01-01 00:00:00", "Bill_payment", "CH-2"),
            ("1", 1.0, "2025-01-01 00:00:00", "bill_payment", "CH-2")]
    row = features.modal_categories(transactions(spark, rows)).first()
    assert row.modal_category == "Bill_payment" and row.modal_channel == "CH-2"


def test_vocabulary_saves_and_loads(spark, tmp_path):
    modes = features.modal_categories(transactions(spark, with_midnight(FIXTURE_ROWS)))
    vocabulary.fit_vocabulary(modes).write().save(str(tmp_path / "vocab"))
    loaded = CountVectorizerModel.load(str(tmp_path / "vocab"))
    assert loaded.vocabulary == ["Cat_A", "Channel_app", "Channel_web"]
    encoded = PipelineModel(stages=vocabulary.indicator_stages(loaded)).transform(modes)
    assert {r.CustomerId: r.indicators.toArray().tolist() for r in encoded.collect()} == {"1": [1, 1, 0], "2": [1, 0, 1]}


def test_time_parts_ignore_the_session_zone(spark):
    from riskspark.functions.timestamps import parse_start_time, time_parts
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-03-09T02:30:00Z",), ("1969-12-31T23:59:59Z",)], "t string")
        rows = df.select(*[c.alias(n) for n, c in time_parts(parse_start_time(df.t)).items()]).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(2, 9, 3), (23, 31, 12)]

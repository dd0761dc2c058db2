"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("transactions", "feature_requests", "model_runs", "cv_scores", "scored_holdout", "loan_outcomes")


def duckdb_result(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        try:
            return _norm(value.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    if hasattr(value, "tolist"):
        return tuple(_norm(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        if value and isinstance(value[0], tuple) and len(value[0]) == 2:
            return tuple(sorted(value))
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records: list[tuple]) -> list[tuple]:
    out = []
    for record in records:
        out.append(tuple(_norm(v) for v in record))
    return sorted(out, key=repr)


def spark_rows(df) -> list[tuple]:
    result = []
    for row in df.collect():
        result.append(tuple(_norm(v) for v in row))
    return sorted(result, key=repr)


def assert_same(spark_df, folder: str, sql: str) -> None:
    columns, records = duckdb_result(folder, sql)
    assert columns == spark_df.columns
    got = spark_rows(spark_df)
    want = rows_of(records)
    assert len(got) == len(want)
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]

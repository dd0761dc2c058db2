"""Recency, frequency and monetary value per customer.

All three come from one grouping of the transaction rows by customer. The
default reference date is a scalar subquery over the start-time column only,
so no table-wide value passes through the driver and no cross join is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.timestamps import parse_start_time, whole_days_between
from riskspark.sources.transactions import customer_rows

ReferenceDate = dt.datetime | str | Column | None


def reference_date(raw: DataFrame) -> DataFrame:
    """One row: the latest start time over all rows, null customers included."""
    return raw.select(parse_start_time(F.col("TransactionStartTime")).alias("t")).agg(
        F.max("t").alias("reference_date"))


def reference_date_column(raw: DataFrame, given: ReferenceDate = None) -> Column:
    """The reference date as a column: the given value, else the table-wide latest start time."""
    if given is None:
        return reference_date(raw).scalar()
    if isinstance(given, Column):
        return given
    if isinstance(given, str):
        return parse_start_time(F.lit(given))
    if given.tzinfo is None:
        given = given.replace(tzinfo=dt.timezone.utc)
    return F.lit(given)


def _customer_aggregates(raw: DataFrame) -> DataFrame:
    return customer_rows(raw, ["Amount", "start_time"]).groupBy("CustomerId").agg(
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("Monetary"),
        F.count(F.lit(1)).alias("Frequency"),
        F.max("start_time").alias("last_time"),
        F.max(F.col("CustomerId").isNotNull()).alias("known"),
    )


def recency_days(raw: DataFrame, ref: ReferenceDate = None) -> DataFrame:
    """Per customer: the last start time and whole days from it to the reference date."""
    ref_col = reference_date_column(raw, ref)
    rows = customer_rows(raw, ["start_time"]).where(F.col("CustomerId").isNotNull())
    last = rows.groupBy("CustomerId").agg(F.max("start_time").alias("last_time"))
    return last.select("CustomerId", "last_time", whole_days_between(F.col("last_time"), ref_col).alias("Recency"))


def rfm_with_last_time(raw: DataFrame, ref: ReferenceDate = None) -> DataFrame:
    """The RFM table with each customer's last start time.

    Rows without a customer are one more group. The default reference date is the
    latest time of all groups; it is taken with all their columns and before that
    group is left out, so that both uses share one scan and one shuffle.
    """
    agg = _customer_aggregates(raw)
    latest = agg.agg(F.max(F.struct("last_time", *[c for c in agg.columns if c != "last_time"]))["last_time"])
    ref_col = latest.scalar() if ref is None else reference_date_column(raw, ref)
    return agg.where("known").select("CustomerId", "Monetary", "Frequency", "last_time",
                      whole_days_between(F.col("last_time"), ref_col).alias("Recency"))


def rfm_table(raw: DataFrame, ref: ReferenceDate = None) -> DataFrame:
    """Per customer: Monetary (signed sum, 0 when no amount), Frequency (all rows) and Recency.

    Rows with a null customer are left out but still count towards the
    default reference date.
    """
    return rfm_with_last_time(raw, ref).select("CustomerId", "Monetary", "Frequency", "Recency")

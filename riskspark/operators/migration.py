"""Movement of customers between behavioural segments from month to month.

Transactions are added up once per customer and month. A customer's values at
a month's end are running totals over these few rows, and they hold for every
following month without transactions, so no transaction is read again for
later months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.timestamps import whole_days_between
from riskspark.operators import segments
from riskspark.sources.transactions import customer_rows

#: Squared distances that differ by no more than this count as equal, so running totals don't decide ties.
TIE = 1e-9


def month_of(ts: Column) -> Column:
    """The first day of an instant's calendar month, in UTC."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86_400).cast("int")), "month")


def monthly_rfm(raw: DataFrame) -> DataFrame:
    """Per month and customer seen by its end: Monetary, Frequency and Recency as of the next month's first instant."""
    rows = customer_rows(raw, ["Amount", "start_time"]).where(F.col("CustomerId").isNotNull())
    monthly = rows.groupBy("CustomerId", month_of(F.col("start_time")).alias("month")).agg(
        F.sum("Amount").alias("amount"), F.count(F.lit(1)).alias("n"), F.max("start_time").alias("last_time"))
    by_month = Window.partitionBy("CustomerId").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_month = monthly.agg(F.max("month")).scalar()
    known = monthly.select(
        "CustomerId", "month", "last_time",
        F.coalesce(F.sum("amount").over(so_far), F.lit(0.0)).alias("Monetary"),
        F.sum("n").over(so_far).alias("Frequency"),
        F.add_months(F.lead("month").over(by_month), -1).alias("until"))
    every_month = F.explode(F.sequence("month", F.coalesce("until", last_month), F.expr("interval 1 month")))
    dense = known.select(every_month.alias("month"), "CustomerId", "Monetary", "Frequency", "last_time")
    month_end = F.timestamp_seconds(F.unix_date(F.add_months("month", 1)).cast("bigint") * 86_400)
    return dense.select("month", "CustomerId", "Monetary", "Frequency",
                        whole_days_between(F.col("last_time"), month_end).alias("Recency"))


def segment_migration(monthly: DataFrame) -> DataFrame:
    """Customers by month, segment of the month before (-1: none) and segment of this month.

    ``monthly`` comes from ``monthly_rfm``. Values are scaled among each month's customers.
    """
    members = segments.assign_segments(segments.scale_rfm_within(monthly, "month"), tie=TIE)
    before = F.lag("Cluster").over(Window.partitionBy("CustomerId").orderBy("month"))
    moves = members.select("month", F.coalesce(before, F.lit(-1)).alias("from_cluster"), F.col("Cluster").alias("to_cluster"))
    return moves.groupBy("month", "from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("n_customers"))

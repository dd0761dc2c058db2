"""Per-customer behavioural features.

One grouping by customer computes every statistic, the RFM values and the
modal category and channel: one scan and one shuffle. The grouping
aggregates partially on the map side, so a customer holding a large share
of the rows costs one buffer per map task in the shuffle, not its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.timestamps import parse_start_time, time_parts, whole_days_between
from riskspark.operators.rfm import ReferenceDate, reference_date_column

AMOUNT_FEATURES = ["Amount_sum", "Amount_mean", "Amount_std", "Amount_min", "Amount_max"]
TIME_FEATURES = ["Hour_mean", "Hour_std", "Day_mean", "Month_mean"]
NUMERIC_FEATURES = AMOUNT_FEATURES + TIME_FEATURES
MODE_COLUMNS = {"modal_category": "ProductCategory", "modal_channel": "ChannelId"}
UNKNOWN = "Unknown"


def typed_rows(raw: DataFrame) -> DataFrame:
    """The transactions of known customers with what the statistics are taken from."""
    start = parse_start_time(F.col("TransactionStartTime"))
    parts = time_parts(F.col("start_time"))
    return (
        raw.where(F.col("CustomerId").isNotNull())
        .select("CustomerId", F.nanvl(F.col("Amount"), F.lit(None).cast("double")).alias("Amount"),
                start.alias("start_time"), "ProductCategory", "ChannelId")
        .select("CustomerId", "Amount", "start_time", "ProductCategory", "ChannelId",
                *[c.alias(n) for n, c in parts.items()])
    )


def customer_statistics(raw: DataFrame) -> DataFrame:
    """Every per-customer number in one aggregation; callers select what they need."""
    return statistics_by(typed_rows(raw), "CustomerId")


def statistics_by(rows: DataFrame, *keys: str) -> DataFrame:
    """The statistics of each group of ``typed_rows``.

    Unused aggregates are pruned by the optimizer, so a caller selecting two
    columns computes and shuffles only those.
    """
    return rows.groupBy(*keys).agg(
        F.coalesce(F.mode("ProductCategory", True), F.lit(UNKNOWN)).alias("modal_category"),
        F.coalesce(F.mode("ChannelId", True), F.lit(UNKNOWN)).alias("modal_channel"),
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("Amount_sum"),
        F.avg("Amount").alias("Amount_mean"),
        F.stddev_samp("Amount").alias("Amount_std"),
        F.min("Amount").alias("Amount_min"),
        F.max("Amount").alias("Amount_max"),
        F.avg("Hour").cast("double").alias("Hour_mean"),
        F.stddev_samp("Hour").alias("Hour_std"),
        F.avg("Day").cast("double").alias("Day_mean"),
        F.avg("Month").cast("double").alias("Month_mean"),
        F.count(F.lit(1)).alias("Frequency"),
        F.max("start_time").alias("last_time"),
    )


def amount_stats(raw: DataFrame) -> DataFrame:
    """Sum (0 when no amount), mean, sample deviation, minimum and maximum of amounts per customer."""
    return customer_statistics(raw).select("CustomerId", *AMOUNT_FEATURES)


def time_stats(raw: DataFrame) -> DataFrame:
    """Mean and sample deviation of the hour, mean day of month and mean month per customer (UTC)."""
    return customer_statistics(raw).select("CustomerId", *TIME_FEATURES)


def modal_categories(raw: DataFrame) -> DataFrame:
    """Most frequent category and channel per customer; ties go to the smallest text, none gives 'Unknown'."""
    return customer_statistics(raw).select("CustomerId", *MODE_COLUMNS)


def customer_features(raw: DataFrame) -> DataFrame:
    """The feature table: amount and time statistics with nulls as 0, and the two modal values."""
    return customer_statistics(raw).select("CustomerId", *feature_values())


def feature_values() -> list[Column]:
    """The features among the statistics, with nulls as 0."""
    return [*(F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES), *map(F.col, MODE_COLUMNS)]


def customer_rfm_features(raw: DataFrame, ref: ReferenceDate = None) -> DataFrame:
    """RFM values and behavioural features of every customer from one grouping."""
    ref_col = reference_date_column(raw, ref)
    stats = customer_statistics(raw).select(
        "CustomerId",
        F.col("Amount_sum").alias("Monetary"),
        "Frequency",
        whole_days_between(F.col("last_time"), ref_col).alias("Recency"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in NUMERIC_FEATURES],
        *MODE_COLUMNS,
    )
    return stats

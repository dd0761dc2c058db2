"""Drift of scoring features between a baseline period and later periods.

Bins are the baseline's quantiles per feature; every period's share of
requests per bin is compared with the baseline's by the population
stability index PSI = sum((actual - expected) x ln(actual / expected)).
The comparison is one aggregation by (feature, period, bin) over a long
layout, then windows over that small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.binning import _bin_of, quantile_edges

# Customary PSI reading: below 0.1 stable, 0.1-0.25 moderate shift, above 0.25 significant shift.
PSI_MODERATE, PSI_SIGNIFICANT = 0.1, 0.25


def feature_drift(records: DataFrame, features: list[str], time_col: str = "received_at", buckets: int = 10,
                  baseline_months: int = 1) -> DataFrame:
    """Per feature and month: requests, PSI against the first ``baseline_months`` months, and a drift level."""
    dated = records.withColumn("period", F.date_format(F.col(time_col), "yyyy-MM"))
    first = dated.agg(F.min("period")).scalar()
    baseline_end = F.date_format(F.add_months(F.to_date(F.concat(first, F.lit("-01"))), baseline_months), "yyyy-MM")
    dated = dated.withColumn("is_baseline", F.col("period") < baseline_end)
    edges = quantile_edges(dated.where("is_baseline"), features, buckets)
    items = F.array(*[F.struct(F.lit(c).alias("feature"), _bin_of(F.col(c), e).alias("bin")) for c, e in edges.items()])
    long = dated.select("period", "is_baseline", F.explode(items).alias("b")).select(
        "period", "is_baseline", "b.feature", "b.bin")
    counts = long.groupBy("feature", "period", "bin").agg(F.count(F.lit(1)).alias("n"))
    base = long.where("is_baseline").groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n_base"))
    totals = counts.groupBy("feature", "period").agg(F.sum("n").alias("n_period"))
    grid = totals.join(counts.select("feature", "bin").distinct(), "feature")
    joined = grid.join(counts, ["feature", "period", "bin"], "left").join(base, ["feature", "bin"], "left")
    n_baseline = F.sum("n_base").over(Window.partitionBy("feature", "period"))
    # An empty bin counts half a request, so that the index stays finite.
    joined = joined.withColumn("expected", F.coalesce("n_base", F.lit(0.5)) / n_baseline).withColumn(
        "actual", F.coalesce("n", F.lit(0.5)) / F.col("n_period"))
    e, a = F.col("expected"), F.col("actual")
    psi = joined.groupBy("feature", "period").agg(
        F.sum((a - e) * F.log(a / e)).alias("psi"), F.sum(F.coalesce(F.col("n"), F.lit(0))).alias("n_requests"))
    level = (F.when(F.col("psi") >= PSI_SIGNIFICANT, F.lit("significant"))
             .when(F.col("psi") >= PSI_MODERATE, F.lit("moderate")).otherwise(F.lit("stable")))
    return psi.select("feature", "period", F.col("n_requests").cast("bigint").alias("n_requests"), "psi",
                      level.alias("drift"))

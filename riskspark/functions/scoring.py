"""Probability of high risk to credit score."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCORE_MIN, SCORE_MAX, SCORE_SPAN = 300, 850, 550


def credit_score(p: Column) -> Column:
    """max(300, min(850, floor(850 - 550 p))); null for a null or NaN probability."""
    raw = F.floor(F.lit(float(SCORE_MAX)) - p * F.lit(float(SCORE_SPAN)))
    clamped = F.greatest(F.lit(SCORE_MIN), F.least(F.lit(SCORE_MAX), raw))
    return F.when(p.isNull() | F.isnan(p), F.lit(None).cast("int")).otherwise(clamped.cast("int"))


def with_probability(rows: DataFrame, found: Column, log_odds: bool = True) -> DataFrame:
    """``rows`` with the columns of a binary classifier: rawPrediction, probability (vectors over classes 0 and 1) and prediction (p > 0.5).

    ``found`` holds the log-odds of class 1, or its probability where ``log_odds`` is false.
    """
    m = F.col("_found")
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-m)) if log_odds else m
    return rows.select("*", found.alias("_found")).select(
        *(F.col(f"`{c}`") for c in rows.columns),
        array_to_vector(F.array(-m if log_odds else F.lit(1.0) - m, m)).alias("rawPrediction"),
        array_to_vector(F.array(F.lit(1.0) - p, p)).alias("probability"),
        (p > 0.5).cast("double").alias("prediction"))

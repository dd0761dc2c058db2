"""How far each feature moves a customer's risk score from that of the average customer."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators.logistic import SummedLossLogisticModel


def explain_scores(vectors: DataFrame, model: SummedLossLogisticModel) -> DataFrame:
    """Per customer: the average customer's log-odds of high risk, each feature's contribution, and the log-odds.

    A contribution is the feature's weight times its distance from the mean
    over all customers. The baseline and the contributions add up to the log-odds.
    """
    weights = np.array(model.getOrDefault(model.coefficients))
    intercept = model.getOrDefault(model.intercept)
    means = vectors.select(Summarizer.metrics("mean").summary(F.col("features")).alias("s")).first().s.mean.toArray()
    weight_array, mean_array = (F.array(*[F.lit(float(v)) for v in values]) for values in (weights, means))
    x = F.col("x")
    moved = F.zip_with(F.zip_with(x, mean_array, lambda a, m: a - m), weight_array, lambda d, w: d * w)
    log_odds = F.aggregate(F.zip_with(x, weight_array, lambda a, w: a * w), F.lit(float(intercept)), lambda total, v: total + v)
    return vectors.select("CustomerId", vector_to_array("features").alias("x")).select(
        "CustomerId", F.lit(float(intercept + weights @ means)).alias("baseline"), moved.alias("contributions"),
        log_odds.alias("log_odds"))

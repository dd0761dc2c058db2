"""A points scorecard that mimics the boosted model.

Customers' features are replaced by the weight of evidence of their bin, and
a linear regression on those values is fitted to the boosted model's log-odds.
Each bin's points follow from its coefficient and weight of evidence on the
usual scale: 600 points at good:bad odds of 50:1, and 20 more points for
each doubling of the odds.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators import binning, models
from riskspark.operators.features import NUMERIC_FEATURES
from riskspark.plans import training_data

BASE_SCORE, BASE_ODDS, POINTS_TO_DOUBLE = 600.0, 50.0, 20.0
BOOSTED = models.Candidate("XGBoost", 7, {"learning_rate": 0.1, "max_depth": 5, "n_estimators": 100})
CATEGORICAL = ["modal_category", "modal_channel"]


def boosted_probabilities(labelled: DataFrame, candidate: models.Candidate = BOOSTED) -> DataFrame:
    vocab = training_data.fit_vocabulary(labelled)
    vectors = training_data.feature_vectors(labelled, vocab)
    model = models.fit(candidate, vectors)
    return models.probabilities(model, vectors, ["CustomerId"])


def scorecard(labelled: DataFrame, boosted: DataFrame, buckets: int = 10) -> DataFrame:
    """Per feature and bin: bin edges, weight of evidence, coefficient and points.

    ``labelled`` holds the customer features and is_high_risk; ``boosted``
    holds CustomerId and the boosted model's probability.
    """
    edges = binning.quantile_edges(labelled, NUMERIC_FEATURES, buckets)
    long = binning.long_bins(labelled, edges, CATEGORICAL)
    table = binning.woe_table(long).persist()
    woe = binning.woe_encoder(table)
    features = [*NUMERIC_FEATURES, *CATEGORICAL]
    encoded = long.select("CustomerId", "feature", "bin").groupBy("CustomerId").pivot("feature", features).agg(
        F.first("bin"))
    woe_cols = []
    for f in features:
        lookup = F.create_map(*[x for b, w in woe[f].items() for x in (F.lit(b), F.lit(w))])
        woe_cols.append(F.coalesce(lookup[F.col(f)], F.lit(0.0)).alias(f"woe_{f}"))
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-6)), F.lit(1 - 1e-6))
    rows = encoded.select("CustomerId", *woe_cols).join(boosted, "CustomerId").select(
        "*", F.log(p / (1 - p)).alias("logit"))
    assembled = VectorAssembler(inputCols=[f"woe_{f}" for f in features], outputCol="x").transform(rows)
    fit = LinearRegression(featuresCol="x", labelCol="logit", regParam=0.0, standardization=False).fit(assembled)
    factor = POINTS_TO_DOUBLE / math.log(2)
    offset = BASE_SCORE - factor * math.log(BASE_ODDS)
    share = (offset - factor * fit.intercept) / len(features)
    coefficient = F.create_map(*[x for f, c in zip(features, fit.coefficients) for x in (F.lit(f), F.lit(float(c)))])
    beta = coefficient[F.col("feature")]
    return table.select(
        "feature", "bin", "lower", "upper", "n_customers", "woe", beta.alias("coefficient"),
        F.round(F.lit(share) - F.lit(factor) * beta * F.col("woe"), 2).alias("points"),
        F.lit(float(fit.summary.r2)).alias("fidelity_r2"))

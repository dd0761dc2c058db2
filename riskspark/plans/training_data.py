"""Labelled customer tables for model fitting.

Features and RFM values come from one grouping of the transactions, so the
label and the features of a customer are computed from the same rows in the
same pass; the join of features to labels is a projection of that table.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.operators import segments
from riskspark.session import cut_lineage
from riskspark.operators.features import NUMERIC_FEATURES, customer_rfm_features
from riskspark.operators.rfm import ReferenceDate
from riskspark.operators.vocabulary import INDICATORS, fit_vocabulary, indicator_stages

FEATURE_COLUMNS = ["CustomerId", *NUMERIC_FEATURES, "modal_category", "modal_channel"]


def labelled_with_default_centres(raw: DataFrame, ref: ReferenceDate = None) -> DataFrame:
    """Customer table with RFM, features, Cluster (fixed centres) and is_high_risk."""
    customers = customer_rfm_features(raw, ref).persist(StorageLevel.MEMORY_AND_DISK)
    members = segments.assign_segments(segments.scale_rfm(customers))
    return segments.flag_riskiest(members)


def labelled_with_kmeans(raw: DataFrame, ref: ReferenceDate = None, k: int = 3, seed: int = 42,
                         starts: int = 10) -> DataFrame:
    """Customer table with RFM, features, the k-means Cluster and is_high_risk."""
    customers = cut_lineage(customer_rfm_features(raw, ref))
    members = segments.kmeans_segments(segments.scale_rfm(customers), k=k, starts=starts, seed=seed)
    return segments.flag_riskiest(members)


def features_join_target(labelled: DataFrame) -> DataFrame:
    return labelled.select(*FEATURE_COLUMNS, "is_high_risk")


def feature_stages(vocabulary: CountVectorizerModel) -> list[Transformer]:
    """Pipeline stages from a customer's feature row to ``features``: numeric features in fixed order, then the indicators."""
    return [*indicator_stages(vocabulary), VectorAssembler(inputCols=[*NUMERIC_FEATURES, INDICATORS], outputCol="features", handleInvalid="error")]


def feature_vectors(labelled: DataFrame, vocabulary: CountVectorizerModel) -> DataFrame:
    """CustomerId, features (vector), label: the layout every classifier is fitted on."""
    assembled = PipelineModel(stages=feature_stages(vocabulary)).transform(labelled)
    return assembled.select("CustomerId", "features", F.col("is_high_risk").cast("int").alias("label"))


def model_matrix(labelled: DataFrame, model: CountVectorizerModel | None = None) -> DataFrame:
    """CustomerId, features as an array of doubles, label."""
    model = model or fit_vocabulary(labelled)
    vectors = feature_vectors(labelled, model)
    return vectors.select("CustomerId", vector_to_array("features").alias("features"), "label")


def training_table(labelled: DataFrame, model: CountVectorizerModel | None = None, keep_key: bool = False) -> DataFrame:
    """The modelling table with the k-means proxy label; the key is dropped unless asked for."""
    matrix = model_matrix(labelled, model).withColumnRenamed("label", "is_high_risk")
    return matrix if keep_key else matrix.drop("CustomerId")

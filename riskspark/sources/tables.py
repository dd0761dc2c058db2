"""Schemas of the input tables and readers that apply them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TRANSACTION_SCHEMA = T.StructType([
    T.StructField("TransactionId", T.StringType()),
    T.StructField("BatchId", T.StringType()),
    T.StructField("AccountId", T.StringType()),
    T.StructField("SubscriptionId", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("CurrencyCode", T.StringType()),
    T.StructField("CountryCode", T.IntegerType()),
    T.StructField("ProviderId", T.StringType()),
    T.StructField("ProductId", T.StringType()),
    T.StructField("ProductCategory", T.StringType()),
    T.StructField("ChannelId", T.StringType()),
    T.StructField("Amount", T.DoubleType()),
    T.StructField("Value", T.LongType()),
    T.StructField("TransactionStartTime", T.StringType()),
    T.StructField("PricingStrategy", T.IntegerType()),
    T.StructField("FraudResult", T.IntegerType()),
])

FEATURE_REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

_PARAMS = T.MapType(T.StringType(), T.StringType())

MODEL_RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("run_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("start_time", T.TimestampType()),
    T.StructField("end_time", T.TimestampType()),
    T.StructField("params", _PARAMS),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("roc_auc", T.DoubleType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("registered_name", T.StringType()),
    T.StructField("registered_version", T.IntegerType()),
])

CV_SCORE_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("candidate", T.IntegerType()),
    T.StructField("params", _PARAMS),
    T.StructField("fold", T.IntegerType()),
    T.StructField("auc", T.DoubleType()),
])

SCORED_HOLDOUT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("CustomerId", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("predicted", T.IntegerType()),
])

LOAN_OUTCOME_SCHEMA = T.StructType([
    T.StructField("CustomerId", T.StringType()),
    T.StructField("period", T.DateType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("defaulted", T.IntegerType()),
])

SCHEMAS = {
    "transactions": TRANSACTION_SCHEMA,
    "feature_requests": FEATURE_REQUEST_SCHEMA,
    "model_runs": MODEL_RUN_SCHEMA,
    "cv_scores": CV_SCORE_SCHEMA,
    "scored_holdout": SCORED_HOLDOUT_SCHEMA,
    "loan_outcomes": LOAN_OUTCOME_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the input tables from a folder of Parquet tables under its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))

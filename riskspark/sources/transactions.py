"""The transaction feed: declared schema, typed table, CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.timestamps import parse_start_time
from riskspark.sources.tables import TRANSACTION_SCHEMA

TRANSACTION_COLUMNS = [field.name for field in TRANSACTION_SCHEMA.fields]


def typed_transactions(raw: DataFrame) -> DataFrame:
    """Raw feed rows as typed rows: the start time as a UTC timestamp, NaN amounts as null.

    Every row stays, repeated records and null customers included. Text
    columns are kept exactly as delivered.
    """
    return raw.select(*[
        parse_start_time(F.col(c)).alias(c) if c == "TransactionStartTime"
        else F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c == "Amount"
        else F.col(c)
        for c in TRANSACTION_COLUMNS
    ])


def customer_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The typed columns a per-customer job needs, with start_time parsed once.

    Projecting before parsing lets the Parquet scan read only these columns.
    """
    select = [F.col("CustomerId")]
    for c in columns:
        if c == "start_time":
            select.append(parse_start_time(F.col("TransactionStartTime")).alias("start_time"))
        elif c == "Amount":
            select.append(F.nanvl(F.col("Amount"), F.lit(None).cast("double")).alias("Amount"))
        else:
            select.append(F.col(c))
    return raw.select(*select)


def write_transaction_table(typed: DataFrame, path: str) -> None:
    """Write the typed transaction table as Parquet."""
    typed.write.mode("errorifexists").parquet(path)


def read_transactions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read transaction CSV files with a header row under the declared 16-column schema.

    Empty fields are null and the text NaN is a NaN amount; nothing is trimmed
    and no type is inferred.
    """
    return (
        spark.read.schema(TRANSACTION_SCHEMA)
        .option("header", "true")
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .option("nanValue", "NaN")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("enforceSchema", "false")
        .csv(path)
    )


def ingest_transactions(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Type the raw feed, write it as the transaction table at ``path`` and read it back.

    The job fails on start-time text that fits no accepted form, so a bad
    record stops the load instead of vanishing from later counts.
    """
    write_transaction_table(typed_transactions(raw), path)
    return spark.read.schema(typed_transactions(raw).schema).parquet(path)

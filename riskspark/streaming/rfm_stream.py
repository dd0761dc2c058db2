"""Recency, frequency and monetary value maintained over a transaction stream.

A streaming aggregation keeps, per customer (null customers included, for
the reference date), the signed amount sum, the row count and the latest
start time in the state store; the checkpoint makes every record count
exactly once across restarts. Each micro-batch's changed rows go to the sink
under their batch id; a replayed batch adds the same rows again, which changes
nothing. Every few batches the sink gets a snapshot with one row for each
customer, so reading it takes one snapshot and the batches after it, however
long the stream has run. What an earlier snapshot covers is removed.
Recency is computed on reading, from the latest start time seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.timestamps import parse_start_time, whole_days_between
from riskspark.session import matching_paths, path_exists, remove_folder
from riskspark.sources.tables import TRANSACTION_SCHEMA

#: Batches from one snapshot of the sink to the next.
SNAPSHOT_EVERY = 20
STATE_SCHEMA = "CustomerId string, amount_sum double, Frequency bigint, last_time timestamp, batch_id bigint"


def rfm_state_updates(stream: DataFrame) -> DataFrame:
    rows = stream.select(
        "CustomerId",
        F.nanvl(F.col("Amount"), F.lit(None).cast("double")).alias("Amount"),
        parse_start_time(F.col("TransactionStartTime")).alias("start_time"))
    return rows.groupBy("CustomerId").agg(
        F.sum("Amount").alias("amount_sum"),
        F.count(F.lit(1)).alias("Frequency"),
        F.max("start_time").alias("last_time"))


def start_rfm_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, max_files_per_trigger: int | None = None,
                     available_now: bool = True):
    """Start the stream from Parquet files under ``source``; returns the StreamingQuery."""
    reader = spark.readStream.schema(TRANSACTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    updates = rfm_state_updates(reader.parquet(source))

    made: list[tuple[str, int, str]] = []  # kind, last batch and path of each folder that this run has made

    def write(rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{sink}/{kind}_id={batch_id}"
        if not path_exists(spark, path):
            made.append((kind, batch_id, path))
        rows.write.mode("append").parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), "batch", batch_id)
        if (batch_id + 1) % SNAPSHOT_EVERY == 0:
            previous = max(_written(spark, sink, "snapshot"), default=-1)
            write(_latest_state(batch.sparkSession, sink), "snapshot", batch_id)
            # The previous snapshot and the batches after it stay for those who are reading them.
            for covered in [folder for folder in made if folder[1] < previous + (folder[0] == "batch")]:
                remove_folder(spark, covered[2])
                made.remove(covered)

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _written(spark: SparkSession, sink: str, kind: str) -> dict[int, str]:
    """The completely written snapshots or batches of the sink, by batch id."""
    folders = [path.rsplit("/", 1)[0] for path in matching_paths(spark, f"{sink}/{kind}_id=*/_SUCCESS")]
    return {int(folder.rsplit("=", 1)[1]): folder for folder in folders}


def _latest_state(spark: SparkSession, sink: str) -> DataFrame:
    """Each customer's latest row: from the last snapshot, or a batch after it."""
    snapshots = _written(spark, sink, "snapshot")
    last = max(snapshots, default=-1)
    paths = [*([snapshots[last]] if snapshots else []), *(path for n, path in _written(spark, sink, "batch").items() if n > last)]
    rows = spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)
    values = F.struct("amount_sum", "Frequency", "last_time", "batch_id")
    return rows.groupBy("CustomerId").agg(F.max_by(values, "batch_id").alias("s")).select("CustomerId", "s.*")


def current_rfm(spark: SparkSession, sink: str) -> DataFrame:
    """The current RFM table from the sink: each customer's latest state and recency to the latest start time."""
    state = _latest_state(spark, sink)
    ref = state.agg(F.max("last_time")).scalar()
    return state.where(F.col("CustomerId").isNotNull()).select(
        "CustomerId",
        F.coalesce(F.col("amount_sum"), F.lit(0.0)).alias("Monetary"),
        F.col("Frequency").cast("bigint").alias("Frequency"),
        whole_days_between(F.col("last_time"), ref).alias("Recency"))

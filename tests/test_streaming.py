import os

import pytest
from pyspark.sql import functions as F

from riskspark import jobs
from riskspark.operators import rfm
from riskspark.sources.tables import read_table
from riskspark.streaming import rfm_stream
from tests.compare import spark_rows


def split_into_files(spark, df, folder, parts):
    """Writes the rows as ``parts`` Parquet files, in arrival order, each in its own step."""
    tagged = df.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}")
        tagged.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_rfm_stream_equals_batch_across_restart(spark, small_dir, tmp_path):
    raw = read_table(spark, small_dir, "transactions")
    staging = tmp_path / "staging"
    parts = split_into_files(spark, raw, str(staging), 4)
    source = tmp_path / "source"
    source.mkdir()
    sink, checkpoint = str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    for i, part in enumerate(parts[:2]):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), source / f"{i}-{name}")
    rfm_stream.start_rfm_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), source / f"{i}-{name}")
    rfm_stream.start_rfm_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    rfm_stream.start_rfm_stream(spark, str(source), sink, checkpoint).awaitTermination()
    streamed = rfm_stream.current_rfm(spark, sink)
    assert spark_rows(streamed) == spark_rows(rfm.rfm_table(raw))


def test_stream_job_goes_on_in_its_folder(spark, small_dir, tmp_path):
    """A second run over the same files finds them processed, and counts nothing twice."""
    first = spark_rows(jobs.rfm_stream(spark, small_dir, str(tmp_path / "stream")))
    assert spark_rows(jobs.rfm_stream(spark, small_dir, str(tmp_path / "stream"))) == first
    assert [name for name in os.listdir(tmp_path / "stream" / "sink") if name.startswith("batch_id=")] == ["batch_id=0"]


def test_snapshots_keep_the_sink_small(spark, small_dir, tmp_path, monkeypatch):
    """Stopped between two snapshots and started again, the stream loses nothing and keeps few folders."""
    monkeypatch.setattr(rfm_stream, "SNAPSHOT_EVERY", 2)
    raw = read_table(spark, small_dir, "transactions")
    source, sink, checkpoint = tmp_path / "source", str(tmp_path / "sink"), str(tmp_path / "checkpoint")
    source.mkdir()
    files = [next(os.path.join(part, name) for name in os.listdir(part) if name.endswith(".parquet"))
             for part in split_into_files(spark, raw, str(tmp_path / "staging"), 10)]
    for start, stop in ((0, 3), (3, 10)):
        for i in range(start, stop):
            os.link(files[i], source / f"{i}.parquet")
        rfm_stream.start_rfm_stream(spark, str(source), sink, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert spark_rows(rfm_stream.current_rfm(spark, sink)) == spark_rows(rfm.rfm_table(raw))
    # Batches 0 to 2 and the snapshot of 1 are from the first run, which has ended; the second removed its own.
    assert sorted(os.listdir(sink)) == ["batch_id=0", "batch_id=1", "batch_id=2", "batch_id=8", "batch_id=9", "snapshot_id=1", "snapshot_id=7", "snapshot_id=9"]

"""Session settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Model fits that run at once, unless a job is told otherwise.
FITS_AT_ONCE = 6


def build_session(master: str = "local[*]", app_name: str = "riskspark", shuffle_partitions: int | None = None,
                  driver_memory: str = "16g", extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Times are read and written in UTC, adaptive execution re-plans joins and
    shuffles at run time, and the web UI is off. ``driver_memory`` applies
    only when this call starts the JVM (in local mode the driver runs every task).
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The folder that driver and executors share, the same for every session with these settings.

    This is ``spark.checkpoint.dir``, or the warehouse folder where that is not set.
    """
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_dir(spark: SparkSession) -> str:
    """This session's own part of the shared folder, for written tables and stream checkpoints."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_dir(spark)}/work")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The files and folders that match a glob pattern, on any Hadoop-compatible file system."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(hadoop_path)
    return [status.getPath().toString() for status in found or []]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made in this run."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def cut_lineage(df):
    """A reliable checkpoint of ``df`` in the work folder: later plans start from the written rows.

    Iterative jobs (k-means starts, grid searches) read the checkpoint
    instead of replaying the whole lineage, and a lost executor costs a
    re-read, not a recomputation.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)

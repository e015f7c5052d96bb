"""Session helpers: a configured session for local runs and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "laborlens", max_partition_bytes: str | None = None,
                  advisory_partition_bytes: str | None = None,
                  checkpoint_folder: str | None = None) -> SparkSession:
    """A session set up the way the jobs expect: UTC time, adaptive execution on,
    stream state in RocksDB.

    On a cluster, pass the cluster's master, a shared ``checkpoint_folder`` (tables,
    checkpoints and stream state go there) and size the partitions to the data:
    ``shuffle_partitions`` is the upper bound that adaptive execution coalesces
    down to ``advisory_partition_bytes`` per task, and ``max_partition_bytes``
    is the size of one file split of a scan (both keep Spark's defaults when
    not given). Skewed join partitions are split at run time.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Stream de-duplication keeps state per posting key; RocksDB holds
               # it off the JVM heap, so large state does not stress executors.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if max_partition_bytes:
        builder = builder.config("spark.sql.files.maxPartitionBytes", max_partition_bytes)
    if advisory_partition_bytes:
        builder = builder.config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
    if checkpoint_folder:
        builder = builder.config("spark.checkpoint.dir", checkpoint_folder)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Calendar fields (year, month, day) of the jobs are UTC ones."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, registered with the context.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    dir). Only when the session names none and runs in local mode, as in tests,
    is one created under the system temporary folder; on a cluster a missing
    setting is an error.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor shares; "
                               "tables, checkpoints and stream state are written there")
        base = tempfile.mkdtemp(prefix="laborlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def full_uri(spark: SparkSession, path: str) -> str:
    """``path`` with the file system that Spark finds it on, for readers and writers other
    than Spark's: these would take a path without one for a local path."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(place).toUri().toString()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder for one run's tables and stream checkpoints, under the
    shared checkpoint folder (see ``checkpoint_dir``)."""
    return f"{checkpoint_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A stable folder for ``purpose`` under the shared checkpoint folder; reruns
    reuse it (and overwrite what they write there)."""
    return f"{checkpoint_dir(spark)}/{purpose}"

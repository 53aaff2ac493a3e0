"""Spark session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def build_session(master: str | None = None, app_name: str = "cropbook",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so that joins against small catalogues become broadcast joins
    after a runtime size check and skewed shuffle partitions are split.  The UI
    is off: batch jobs need no web server.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; without
    it this raises an error, because a folder on the driver's disk would hide
    rows from the executors.  A session with a local master gets a fresh local
    folder, which becomes the context's checkpoint folder, so later calls agree.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="cropbook-checkpoints-"))
        root = context.getCheckpointDir()
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run's output."""
    path = f"{checkpoint_root(spark).rstrip('/')}/cropbook-{purpose}-{uuid.uuid4().hex}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def store_rows(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to a new folder that all executors share and read them back.

    This cuts the lineage: later steps reread the files instead of repeating
    the work, also after an executor is lost.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_keyed(df: DataFrame, purpose: str) -> DataFrame:
    """Store rows as ``(row, document)``: a number that no other row has, and the row's columns.

    The number is stored, so it stays the same however often the rows are read.
    It tells rows apart whose own ids are repeated or null.
    """
    return store_rows(df.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), purpose)

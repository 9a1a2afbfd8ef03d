"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings that suit every job in this library. Shuffle width is left to the caller: on a
# cluster it should be sized to the data, and adaptive execution coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tessera", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Tables written by jobs and reliable checkpoints both go below it, so every executor
    can read them and they outlive a lost executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        # One machine: the session's warehouse will do.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write below the shared folder if nothing else set it."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark) + "/rdd")


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Where a job writes table ``name`` derived from the input folder ``folder``.

    Outputs from different input folders stay apart, and rerunning a job replaces its own
    output rather than adding to it.
    """
    normalized = os.path.normpath(folder)
    digest = hashlib.sha1(normalized.encode("utf-8")).hexdigest()[:10]
    source = f"{os.path.basename(normalized) or 'input'}-{digest}"
    return f"{checkpoint_root(spark)}/tessera/{source}/{name}"


def file_system(spark: SparkSession, path: str) -> tuple:
    """The file system that holds ``path``, and ``path`` in its terms."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system that holds it."""
    fs, hadoop_path = file_system(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    fs, hadoop_path = file_system(spark, path)
    return fs.exists(hadoop_path)

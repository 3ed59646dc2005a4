"""Spark session settings and the shared work folder.

Jobs run on whatever session the caller supplies. ``build_session`` is a
convenience for local runs and tests; on a cluster the same settings belong
in the cluster's defaults.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    # Re-plan joins and partition counts from runtime sizes; split skewed
    # partitions of sort-merge joins (one borrower can hold a tenth of rows).
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "riskloom",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the pipeline's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Work tables, stream checkpoints and lineage cuts go there, so every
    executor sees them and they survive the loss of an executor. Only a local
    session without the setting gets a fresh temporary folder of its own; a
    cluster session without it is an error, because a machine-local folder
    is not visible to other nodes.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="riskloom-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root}/riskloom-work/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what a folder holds; none if it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(entry.getPath().getName() for entry in store.listStatus(folder)) if store.exists(folder) else []


def cut_lineage(df):
    """Reliable checkpoint of ``df`` into the shared checkpoint folder (eager).

    Used where one intermediate result feeds several branches of a plan:
    the branches then read the checkpoint instead of recomputing (and
    rescanning) everything below it, and a lost executor does not force a
    recomputation from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

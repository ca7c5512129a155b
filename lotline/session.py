"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def build_session(app_name: str = "lotline", master: str | None = None,
                  shuffle_partitions: int | None = None, split_bytes: str = "256m") -> SparkSession:
    """Return a SparkSession with the settings the jobs are designed for.

    Adaptive query execution stays on so that skewed join partitions are
    split and shuffle partitions are coalesced toward ``split_bytes``; scans
    read splits of ``split_bytes`` so a 100 TB input is a few hundred
    thousand tasks, each well inside executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", split_bytes)
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.files.maxPartitionBytes", split_bytes)
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream progress.

    The cluster names it in ``spark.checkpoint.dir``. Only when that is unset
    (a local session) is a folder under the warehouse used instead.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_lotline_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short stable name for a dataset folder, used to keep outputs apart."""
    import hashlib

    norm = os.path.normpath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    base = os.path.basename(norm) or "data"
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{hashlib.sha1(norm.encode('utf-8')).hexdigest()[:8]}"

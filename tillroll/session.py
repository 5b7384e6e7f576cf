"""Spark session defaults and the shared work folder for written tables.

Jobs that write tables (facts, ledgers, order packs, synced stores) put them
under the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors, so a lost executor never takes written data with it. Only a
local session without that setting gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app: str = "tillroll", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session with AQE, UTC and no web UI; a cluster passes its own settings instead."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder; a local session without one gets a temporary folder."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str, fresh: bool = False) -> str:
    """A folder for written tables under the shared checkpoint folder.

    ``fresh=True`` appends a unique run id, so a run never sees another run's files.
    """
    path = "/".join([checkpoint_root(spark), "tillroll", *parts])
    if fresh:
        path = f"{path}/run-{uuid.uuid4().hex[:12]}"
    return path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")

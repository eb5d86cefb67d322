"""Session construction and the shared folders a job writes to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: zoneless times are handled as timestamp_ntz,
# but the session zone is pinned so that broker timestamps render the same
# everywhere; AQE re-plans joins (broadcast when a side is small at run time,
# skew splitting otherwise) and coalesces small shuffle partitions.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "wattline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    On a cluster, pass no master and let spark-submit decide; size
    ``shuffle_partitions`` to the data (AQE coalesces them when they are
    small).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as the cluster names it.

    The value comes from ``spark.checkpoint.dir``.  A local run may do without:
    then a folder under the warehouse is used.  On a cluster, where executors
    would not share such a folder, a missing setting is a ValueError.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = os.path.join(warehouse_dir(spark), "_checkpoints")
    spark.sparkContext.setCheckpointDir(configured)
    return configured


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for the analytics tables: ``spark.sql.warehouse.dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root.rstrip("/")


def new_run_id() -> str:
    """A unique id for one job run, used to name the folders it creates."""
    return uuid.uuid4().hex[:12]

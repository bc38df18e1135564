"""Spark session settings the jobs rely on, and where jobs keep what they write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution (runtime coalescing, skew-join
# splitting, broadcast conversion from real sizes), UTC session time, Arrow
# transfer for the few pandas steps, and no web UI.
SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Session setting naming the folder where jobs write their output tables. When
# unset, a subfolder of the cluster's shared checkpoint folder is used.
WAREHOUSE_CONF = "aqicast.warehouse.dir"


def build_session(master: str | None = None, app_name: str = "aqicast", **conf: str) -> SparkSession:
    """A session with :data:`SESSION_DEFAULTS` plus any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Is this a local-mode session, whose tasks all see the same disk?"""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    On a cluster an unset folder is an error. A local-mode session runs on one
    machine, whose own disk is then the shared folder: it gets a fresh one.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a shared folder (for example on HDFS or S3)"
            )
        path = tempfile.mkdtemp(prefix="aqicast-checkpoints-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables that jobs write: the session setting, else under the checkpoint folder."""
    path = spark.conf.get(WAREHOUSE_CONF, None)
    if path:
        return path
    return os.path.join(checkpoint_dir(spark).rstrip("/"), "aqicast-warehouse")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of a job named ``name``."""
    return os.path.join(warehouse_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")

"""Session settings the library relies on, and its scratch-folder convention."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Settings for a session created by this library's command line or tests. On a cluster,
# the session comes from the platform and these are applied only where still unset.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "campaign-warehouse",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                  driver_memory: str | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not checkpoint_root(spark, required=False):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError("spark.checkpoint.dir is not set; the library keeps its working "
                           "tables in that shared folder")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def run_together(spark: SparkSession, *jobs: Callable[[], Any]) -> list:
    """Run independent Spark jobs at the same time, so that small ones don't wait for each other."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [running.result() for running in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]

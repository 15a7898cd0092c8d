"""What jobs with Python workers share: working tables, and this package's code."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

import campaign_warehouse
from campaign_warehouse.session import scratch_path

_shipped: dict[str, tempfile.TemporaryDirectory] = {}


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write a result once and go on from the written copy.

    The copy outlives lost executors and cuts the lineage. It stays in the checkpoint
    folder, whose clean-up is the cluster's, because the returned table is read lazily.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_code(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Workers then find it even where it isn't installed. Executors fetch the archive from
    the driver, which keeps it until the program ends.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(campaign_warehouse.__file__))
        folder = tempfile.TemporaryDirectory()
        context.addPyFile(shutil.make_archive(os.path.join(folder.name, "campaign_warehouse_code"), "zip",
                                              os.path.dirname(package), os.path.basename(package)))
        _shipped[context.applicationId] = folder

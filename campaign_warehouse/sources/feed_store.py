"""The report feed stored by file, so that loading a file reads that file's rows and no others.

Layout::

    report_files.parquet/  advertiser_list.parquet/
    delivery_rows.parquet/name_date=<date in the name>/file=<digest of the name>/

The folder of a file follows from its name, so its rows are found without listing the store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.functions.names import name_date_text
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.schema import REPORT_ROW_COLUMNS
from campaign_warehouse.sources.storage import list_folders

_ROWS = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in REPORT_ROW_COLUMNS)


def _day(name: str) -> Column:
    return F.coalesce(F.nullif(name_date_text(name), F.lit("")), F.lit("none"))


class StoredFeed(Feed):
    """A feed whose rows are stored by file. Jobs take it wherever they take a ``Feed``."""

    @classmethod
    def create(cls, spark: SparkSession, path: str, source: Feed) -> StoredFeed:
        """Store a feed's listing, rows and advertisers in a new folder."""
        source.advertiser_list.write.parquet(f"{path}/advertiser_list.parquet")
        stored = cls(spark, path)
        stored.add(source.report_files, source.delivery_rows)
        return cls(spark, path)

    @property
    def _rows_path(self) -> str:
        return f"{self.data_dir.rstrip('/')}/delivery_rows.parquet"

    def add(self, report_files: DataFrame, delivery_rows: DataFrame) -> None:
        """Add files that the store doesn't hold yet. Their rows come first, so a file is listed
        only once it is complete; adding it again after a stop writes the same rows."""
        rows = delivery_rows.join(report_files.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
        placed = rows.select(*REPORT_ROW_COLUMNS, _day("source_file").alias("name_date"),
                             F.sha2("source_file", 256).alias("file"))
        # Rows come file by file, so each task writes to few folders without a shuffle before.
        placed.write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("name_date", "file").parquet(self._rows_path)
        report_files.write.mode("append").parquet(f"{self.data_dir.rstrip('/')}/report_files.parquet")

    @property
    def delivery_rows(self) -> DataFrame:
        return self.spark.read.schema(_ROWS).parquet(self._rows_path).select(*REPORT_ROW_COLUMNS)

    def rows_of(self, files: list[str]) -> DataFrame:
        dates = self.spark.createDataFrame([(f,) for f in files], "name string").select(
            "name", _day("name").alias("day")).collect() if files else []
        by_day: dict[str, list[str]] = {}
        for name, day in dates:
            by_day.setdefault(f"{self._rows_path}/name_date={day}", []).append(f"file={hashlib.sha256(name.encode()).hexdigest()}")
        # A file without rows has no folder.
        paths = [f"{day}/{folder}" for day, folders in by_day.items() for folder in set(folders) & set(list_folders(self.spark, day))]
        if not paths:
            return self.spark.createDataFrame([], _ROWS)
        return self.spark.read.schema(_ROWS).parquet(*paths)

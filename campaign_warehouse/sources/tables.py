"""Parquet inputs: the drop-folder listing, report rows, advertiser list, stored warehouse.

Every reader is lazy; Catalyst prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Input table holding each warehouse table's stored rows.
STORED_TABLES = {
    "campaign": "stored_campaigns",
    "ad_order": "stored_ad_orders",
    "creative": "stored_creatives",
    "campaign_daily": "stored_campaign_days",
    "order_daily": "stored_order_days",
    "creative_daily": "stored_creative_days",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class FeedTables:
    """The report feed of one data folder: listing, rows and advertiser list."""

    spark: SparkSession
    data_dir: str

    def report_files(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "report_files")

    def delivery_rows(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "delivery_rows")

    def advertiser_list(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "advertiser_list")

    def stored(self, table: str) -> DataFrame:
        """A stored warehouse table by its warehouse name ('campaign', 'order_daily', ...)."""
        return read_table(self.spark, self.data_dir, STORED_TABLES[table])


def stored_warehouse(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The six stored warehouse tables, keyed by warehouse table name."""
    return {name: read_table(spark, data_dir, src) for name, src in STORED_TABLES.items()}

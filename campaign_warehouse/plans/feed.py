"""The report feed of a data folder, prepared once and shared by the feed jobs.

``Feed`` holds lazy DataFrames; nothing runs until a job asks for a result.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.operators import prepare
from campaign_warehouse.sources.files import load_order, scan_dated_files
from campaign_warehouse.sources.tables import FeedTables, stored_warehouse


class Feed:
    """Report files, rows and advertiser list of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = FeedTables(spark, data_dir)

    @cached_property
    def report_files(self) -> DataFrame:
        return self.tables.report_files()

    @cached_property
    def delivery_rows(self) -> DataFrame:
        return self.tables.delivery_rows()

    @cached_property
    def advertiser_list(self) -> DataFrame:
        return self.tables.advertiser_list()

    @cached_property
    def dated_files(self) -> DataFrame:
        return scan_dated_files(self.report_files)

    @cached_property
    def eligible_rows(self) -> DataFrame:
        """Rows of the files eligible for loading."""
        return prepare.eligible_rows(self.delivery_rows, self.dated_files)

    @cached_property
    def kept(self) -> DataFrame:
        """Kept rows (listed advertisers) of eligible files."""
        return prepare.filter_advertisers(self.eligible_rows, self.advertiser_list)

    @cached_property
    def parsed(self) -> DataFrame:
        """Kept rows of eligible files with parsed fields and the advertiser's name."""
        return prepare.parse_fields(prepare.attach_advertiser(self.kept, self.advertiser_list))

    @cached_property
    def valid(self) -> DataFrame:
        return prepare.valid_rows(self.parsed)

    def stored(self) -> dict[str, DataFrame]:
        return stored_warehouse(self.spark, self.data_dir)

    def rows_of(self, files: list[str]) -> DataFrame:
        """Report rows of some files. The names stand in the filter itself, so the scan passes
        over whatever doesn't hold them: row groups, or folders where rows are stored by file."""
        return self.delivery_rows.where(F.col("source_file").isin(files))

    # -- single-file helpers ---------------------------------------------------------

    def file_kept(self, file_name: str) -> DataFrame:
        """Parsed kept rows of one file (any file of the folder)."""
        rows = self.delivery_rows.filter(F.col("source_file") == F.lit(file_name))
        kept = prepare.filter_advertisers(rows, self.advertiser_list)
        return prepare.parse_fields(prepare.attach_advertiser(kept, self.advertiser_list))

    def first_file(self) -> str | None:
        """The first eligible file in load order (name date as text, then name)."""
        row = load_order(self.dated_files.select("file_name")).filter(F.col("load_rank") == 1).first()
        return row["file_name"] if row else None

    def name_date_span(self) -> tuple:
        row = self.dated_files.agg(F.min("name_date").alias("lo"), F.max("name_date").alias("hi")).first()
        return row["lo"], row["hi"]

"""Selecting report files from the drop-folder listing by name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.functions.names import (
    file_extension,
    is_dated_csv,
    is_month_file,
    name_date,
    name_date_text,
)


def scan_month_files(report_files: DataFrame, year: int, month: int) -> DataFrame:
    """Files of one month by name: 'YYYY-MM-DD' of that month followed by a final '.csv'."""
    return report_files.filter(is_month_file("file_name", year, month)).select("file_name", "modified_at")


def scan_dated_files(report_files: DataFrame) -> DataFrame:
    """Files eligible for loading: extension exactly 'csv' and a YYYY-MM-DD in the name.

    ``name_date`` is the first date group as a calendar date (null when not a real date).
    """
    return report_files.filter(is_dated_csv("file_name")).select(
        "file_name", "modified_at", "header", name_date("file_name").alias("name_date")
    )


def match_file_names(report_files: DataFrame, year: int, month: int) -> DataFrame:
    """Classify every listed name by the month rule and the dated-CSV rule."""
    return report_files.select(
        "file_name",
        is_month_file("file_name", year, month).alias("in_month"),
        is_dated_csv("file_name").alias("dated_csv"),
        file_extension("file_name").alias("extension"),
        name_date("file_name").alias("name_date"),
    )


def load_order(files: DataFrame) -> DataFrame:
    """Add ``load_rank`` (1, 2, ...): order by the first YYYY-MM-DD of the name as text,
    then by the name in binary order. The listing is one row per file, so this window
    over the whole listing is bounded by the number of files, not by data volume."""
    from pyspark.sql import Window

    w = Window.orderBy(name_date_text("file_name"), F.col("file_name").cast("binary"))
    return files.withColumn("load_rank", F.row_number().over(w))

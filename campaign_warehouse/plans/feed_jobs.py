"""Jobs over the report feed: file selection, parsing, filtering, checks and rollups.

Every job takes ``(spark, data_dir)`` plus optional parameters and returns a lazy
DataFrame over the whole feed of that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.operators import checks, facts, prepare
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.session import scratch_path
from campaign_warehouse.sources import advertisers, files, key_maps


def _month(feed: Feed, year: int | None, month: int | None) -> tuple[int, int]:
    """The requested month, or else the month of the earliest dated report name."""
    if year is not None and month is not None:
        return int(year), int(month)
    lo, _ = feed.name_date_span()
    if lo is None:
        raise ValueError("no dated report files to choose a month from")
    return lo.year, lo.month


def scan_month_files(spark: SparkSession, data_dir: str, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    """One month's report files by name (default: the first month of the feed)."""
    feed = Feed(spark, data_dir)
    y, m = _month(feed, year, month)
    return files.scan_month_files(feed.report_files, y, m)


def scan_dated_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Feed(spark, data_dir).dated_files


def match_file_names(spark: SparkSession, data_dir: str, year: int | None = None,
                     month: int | None = None) -> DataFrame:
    feed = Feed(spark, data_dir)
    y, m = _month(feed, year, month)
    return files.match_file_names(feed.report_files, y, m)


def scan_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    return advertisers.scan_advertisers(Feed(spark, data_dir).advertiser_list)


def dedupe_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    return advertisers.dedupe_advertisers(Feed(spark, data_dir).advertiser_list)


def scan_key_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    return key_maps.scan_key_maps(Feed(spark, data_dir).stored())


def parse_log_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.parse_log_dates(Feed(spark, data_dir).delivery_rows)


def parse_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.parse_integers(Feed(spark, data_dir).delivery_rows)


def filter_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return prepare.filter_advertisers(feed.delivery_rows, feed.advertiser_list)


def attach_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    kept = prepare.filter_advertisers(feed.delivery_rows, feed.advertiser_list)
    return prepare.attach_advertiser(kept, feed.advertiser_list).select(
        "source_file", "line_no", "advertiser_ref", "advertiser_name")


def project_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return prepare.project_metrics(prepare.filter_advertisers(feed.delivery_rows, feed.advertiser_list))


def project_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return prepare.project_entities(prepare.filter_advertisers(feed.delivery_rows, feed.advertiser_list))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Kept rows of eligible files that cannot be loaded, with reasons, written as their own
    Parquet table and read back. Without ``target`` it lies in the shared checkpoint folder."""
    bad = prepare.quarantine_bad_rows(Feed(spark, data_dir).parsed)
    target = target or scratch_path(spark, "quarantine")
    bad.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def first_kept_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.first_kept_date(Feed(spark, data_dir).parsed)


def entity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Feed(spark, data_dir)
    return checks.entity_counts(feed.dated_files, feed.parsed)


def check_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_cardinality(entity_counts(spark, data_dir))


def validate_report_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.validate_report_headers(Feed(spark, data_dir).dated_files)


def campaign_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.campaign_daily(Feed(spark, data_dir).valid)


def order_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.order_daily(Feed(spark, data_dir).valid)


def creative_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.creative_daily(Feed(spark, data_dir).valid)


def eligible_kept_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rows of eligible files, parsed (a building block for custom reports)."""
    return Feed(spark, data_dir).parsed.select(*prepare.REPORT_ROW_COLUMNS, "log_date",
                                               F.col("advertiser_name"))

"""The advertiser list: read by position, then one name per advertiser ID text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scan_advertisers(advertiser_list: DataFrame) -> DataFrame:
    """Records after the first (the first holds header words), as ID text and name.
    Nothing is trimmed or converted; repeated records stay."""
    return advertiser_list.filter(F.col("line_no") > 1).select(
        "line_no",
        F.col("advertiser_ref").alias("advertiser_id"),
        "advertiser_name",
    )


def dedupe_advertisers(advertiser_list: DataFrame) -> DataFrame:
    """One row per advertiser ID text; the name of the latest record (largest line_no)
    wins, even when that name is null. This is the load's allowlist: matching is exact
    text, so '0412', ' 412' and '412' are three different IDs."""
    return (
        scan_advertisers(advertiser_list)
        .filter(F.col("advertiser_id").isNotNull())
        .groupBy("advertiser_id")
        .agg(F.max_by(F.struct("advertiser_name"), "line_no").alias("latest"))
        .select("advertiser_id", F.col("latest.advertiser_name").alias("advertiser_name"))
    )

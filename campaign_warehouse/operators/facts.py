"""Daily rollups of a file's rows and the fact-table maintenance rules.

Campaign and order facts are additive: a reload of a key adds to it, and a load first
clears one day. Creative facts replace: a new row for a key overwrites the stored one,
and creative facts are never cleared by day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.schema import COUNTERS

def _sums():
    return [F.sum(c).alias(c) for c in COUNTERS]


def campaign_daily(valid: DataFrame) -> DataFrame:
    """Per file, campaign and day: sums of the six counters over valid kept rows; the
    row's own campaign ID counts. Sums are partial-aggregated before the shuffle, so a
    hot campaign costs no more than a cold one. ANSI arithmetic makes overflow an error."""
    return valid.groupBy("source_file", "external_campaign_id", "log_date").agg(*_sums())


def order_daily(valid: DataFrame) -> DataFrame:
    return valid.groupBy("source_file", "external_order_id", "log_date").agg(*_sums())


def of_last_row(*columns: str) -> list[Column]:
    """Aggregates that take each column from the row with the largest line_no. One for each
    number, unlike one over a struct of them, lets Spark aggregate by hashing instead of sorting."""
    return [F.max_by(c, "line_no").alias(c) for c in columns]


def creative_daily(valid: DataFrame) -> DataFrame:
    """Per file, creative and day: the counters of the row with the largest line_no."""
    return valid.groupBy("source_file", "external_creative_id", "log_date").agg(
        F.max("line_no").alias("last_line_no"), *of_last_row(*COUNTERS))


def clear_day(facts: DataFrame, log_date: int | None) -> DataFrame:
    """Facts without the rows whose log_date equals the given epoch seconds exactly.
    Another hour of the same calendar day stays, and so does a row without a log_date;
    None clears nothing."""
    if log_date is None:
        return facts
    return facts.filter(~F.col("log_date").eqNullSafe(F.lit(int(log_date))))


def upsert_additive(stored: DataFrame, contribution: DataFrame, key: str) -> DataFrame:
    """Matching (key, log_date) rows add up; new keys are inserted."""
    cols = [key, "log_date", *COUNTERS]
    return stored.select(*cols).unionByName(contribution.select(*cols)).groupBy(key, "log_date").agg(*_sums())


def replace_rows(stored: DataFrame, contribution: DataFrame, key: str) -> DataFrame:
    """A contributed (key, log_date) replaces the stored row; other stored rows stay."""
    cols = [key, "log_date", *COUNTERS]
    kept = stored.select(*cols).join(contribution.select(key, "log_date"), [key, "log_date"], "left_anti")
    return kept.unionByName(contribution.select(*cols))

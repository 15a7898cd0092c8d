"""From raw report rows to kept, parsed rows.

The advertiser filter runs first and on the raw ID text: a dropped row is never parsed,
validated or counted. Parsing uses ``parse_integer``/``parse_log_date``, which return null
instead of failing, so Catalyst may reorder them freely around the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.functions.parsing import integer_text_invalid, parse_integer, parse_log_date
from campaign_warehouse.schema import COUNTERS, RAW_COUNTERS, REPORT_ROW_COLUMNS
from campaign_warehouse.sources.advertisers import dedupe_advertisers

_ID_COLUMNS = [
    ("campaign_ref", "external_campaign_id"),
    ("order_ref", "external_order_id"),
    ("creative_ref", "external_creative_id"),
]


def eligible_rows(delivery_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Report rows of the given files (a frame with a ``file_name`` column)."""
    names = files.select(F.col("file_name").alias("source_file"))
    return delivery_rows.join(names, "source_file", "left_semi")


def filter_advertisers(rows: DataFrame, advertiser_list: DataFrame) -> DataFrame:
    """Rows whose advertiser ID text is exactly an ID of the deduplicated advertiser
    list. Null never matches and '01' is not '1'. Nothing else is looked at.

    The allowlist is a small lookup; Catalyst broadcasts it when its size statistics are
    under the broadcast threshold and falls back to a shuffle join otherwise.
    """
    allow = dedupe_advertisers(advertiser_list).select(F.col("advertiser_id").alias("advertiser_ref"))
    return rows.join(allow, "advertiser_ref", "left_semi").select(*rows.columns)


def attach_advertiser(kept: DataFrame, advertiser_list: DataFrame) -> DataFrame:
    """Each kept row with its advertiser's name from the list (never from the report).
    The list is unique per ID text, so every kept row gets exactly one row."""
    names = dedupe_advertisers(advertiser_list).withColumnRenamed("advertiser_id", "advertiser_ref")
    return kept.join(names, "advertiser_ref", "inner")


def parse_fields(rows: DataFrame) -> DataFrame:
    """Add parsed columns: log_date, advertiser_id, the three external IDs, six counters."""
    out = rows.withColumn("log_date", parse_log_date("day_text")).withColumn(
        "advertiser_id", parse_integer("advertiser_ref")
    )
    for raw, name in _ID_COLUMNS:
        out = out.withColumn(name, parse_integer(raw))
    for raw, name in zip(RAW_COUNTERS, COUNTERS):
        out = out.withColumn(name, parse_integer(raw))
    return out


def problem_reasons() -> Column:
    """Reasons a parsed kept row cannot be loaded, in a fixed order; empty when none."""
    checks = [
        (F.col("log_date").isNull(), "bad_date"),
        (F.col("external_campaign_id").isNull(), "bad_campaign_id"),
        (F.col("external_order_id").isNull(), "bad_order_id"),
        (F.col("external_creative_id").isNull(), "bad_creative_id"),
        (F.greatest(*[F.col(c).isNull() for c in COUNTERS]), "bad_counter"),
    ]
    flags = F.array(*[F.when(cond, F.lit(label)) for cond, label in checks])
    return F.filter(flags, lambda x: x.isNotNull())


def loadable() -> Column:
    """True when a parsed kept row has a date, three IDs and six counters. A plain
    conjunction of null checks, so it stays inside whole-stage code generation."""
    needed = ["log_date", "external_campaign_id", "external_order_id", "external_creative_id", *COUNTERS]
    cond = F.col(needed[0]).isNotNull()
    for c in needed[1:]:
        cond = cond & F.col(c).isNotNull()
    return cond


def with_problems(parsed: DataFrame) -> DataFrame:
    """Add ``problem``: true when the row cannot be loaded."""
    return parsed.withColumn("problem", ~loadable())


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Parsed kept rows with no problem (the rows a load would accept)."""
    return parsed.filter(loadable())


def quarantine_bad_rows(parsed: DataFrame) -> DataFrame:
    """Kept rows that cannot be loaded, each with its reasons and the raw texts. The
    reasons array is built only for the (few) rows that fail the plain check."""
    return (
        parsed.filter(~loadable())
        .withColumn("reasons", problem_reasons())
        .select("source_file", "line_no", "reasons", "day_text", "campaign_ref", "order_ref",
                "creative_ref", "impressions")
    )


def parse_integers(rows: DataFrame) -> DataFrame:
    """IDs and counters of every row as 64-bit integers, plus ``bad_fields``: how many of
    the nine inputs are present but not a valid whole number."""
    raw_inputs = [raw for raw, _ in _ID_COLUMNS] + RAW_COUNTERS
    bad = sum((F.when(integer_text_invalid(c), 1).otherwise(0) for c in raw_inputs), F.lit(0))
    return rows.select(
        "source_file",
        "line_no",
        parse_integer("campaign_ref").alias("campaign_id"),
        parse_integer("order_ref").alias("order_id"),
        parse_integer("creative_ref").alias("creative_id"),
        *[parse_integer(raw).alias(name) for raw, name in zip(RAW_COUNTERS, COUNTERS)],
        bad.cast("int").alias("bad_fields"),
    )


def parse_log_dates(rows: DataFrame) -> DataFrame:
    return rows.select("source_file", "line_no", "day_text", parse_log_date("day_text").alias("log_date"))


def project_metrics(kept: DataFrame) -> DataFrame:
    """Parsed date and six counters of each kept row; nothing dropped or defaulted."""
    return kept.select(
        "source_file",
        "line_no",
        parse_log_date("day_text").alias("log_date"),
        *[parse_integer(raw).alias(name) for raw, name in zip(RAW_COUNTERS, COUNTERS)],
    )


def project_entities(kept: DataFrame) -> DataFrame:
    """Advertiser, campaign, order and creative attributes of each kept row. IDs are
    parsed (null when invalid); names and URL are kept as given, null becoming ''."""
    return kept.select(
        "source_file",
        "line_no",
        parse_integer("advertiser_ref").alias("advertiser_id"),
        parse_integer("campaign_ref").alias("external_campaign_id"),
        F.coalesce("campaign_name", F.lit("")).alias("campaign_name"),
        parse_integer("order_ref").alias("external_order_id"),
        F.coalesce("order_name", F.lit("")).alias("order_name"),
        parse_integer("creative_ref").alias("external_creative_id"),
        F.coalesce("creative_name", F.lit("")).alias("creative_name"),
        F.coalesce("preview_url", F.lit("")).alias("preview_url"),
    )


def raw_row(df: DataFrame) -> DataFrame:
    return df.select(*REPORT_ROW_COLUMNS)

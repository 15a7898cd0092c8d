"""Data checks: header, entity counts, first kept date and cross-level reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.schema import COUNTERS, REQUIRED_HEADERS


def validate_report_headers(files: DataFrame) -> DataFrame:
    """Header check per file from its raw first line (``header``; null for an empty file).

    Fields are the comma-separated parts. A required name is present when a field equals
    it exactly (case, spaces and a byte-order mark count). ``missing`` lists absent
    required names in the required order, ``extra`` other fields in header order once
    each, ``repeated`` required names present more than once.
    """
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    fields = F.split(F.col("header"), ",", -1)
    missing = F.filter(required, lambda r: ~F.array_contains(fields, r))
    extra = F.array_distinct(F.filter(fields, lambda f: ~F.array_contains(required, f)))
    repeated = F.filter(required, lambda r: F.size(F.filter(fields, lambda f: f == r)) > 1)
    has = F.col("header").isNotNull()
    return files.select(
        "file_name",
        (has & (F.size(missing) == 0)).alias("header_ok"),
        F.when(has, missing).alias("missing"),
        F.when(has, extra).alias("extra"),
        F.when(has, repeated).alias("repeated"),
    )


def entity_counts(files: DataFrame, parsed_kept: DataFrame) -> DataFrame:
    """Per file: kept rows (repeats included) and exact distinct non-null campaign,
    order and creative IDs among them. Files without kept rows give zeros."""
    per_file = parsed_kept.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_distinct("external_campaign_id").alias("campaigns"),
        F.count_distinct("external_order_id").alias("orders"),
        F.count_distinct("external_creative_id").alias("creatives"),
    )
    return (
        files.select(F.col("file_name").alias("source_file"))
        .join(per_file, "source_file", "left")
        .select(
            "source_file",
            *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ["kept_rows", "campaigns", "orders", "creatives"]],
        )
    )


def check_cardinality(counts: DataFrame) -> DataFrame:
    """Pass only when campaigns < orders < creatives, strictly."""
    return counts.select(
        "source_file", "campaigns", "orders", "creatives",
        ((F.col("campaigns") < F.col("orders")) & (F.col("orders") < F.col("creatives"))).alias("passed"),
    )


def first_kept_date(parsed_kept: DataFrame) -> DataFrame:
    """Per file with kept rows: the smallest kept line_no and that row's parsed date,
    the one day whose campaign and order facts a load clears."""
    return parsed_kept.groupBy("source_file").agg(
        F.min(F.struct("line_no", "log_date")).alias("first")
    ).select("source_file", F.col("first.line_no").alias("first_line_no"), F.col("first.log_date").alias("log_date"))


# ---------------------------------------------------------------------------------------
# Cross-level joins and totals over warehouse tables.


def orders_to_campaigns(order_daily: DataFrame, ad_order: DataFrame, campaign: DataFrame) -> DataFrame:
    """Order facts with their stored parent campaign; facts whose order or campaign is
    missing are dropped (inner joins)."""
    orders = ad_order.select("order_id", "campaign_id")
    campaigns = campaign.select("campaign_id").distinct()
    return (
        order_daily.join(orders, "order_id", "inner")
        .join(campaigns, "campaign_id", "inner")
        .select("order_id", "campaign_id", "log_date", *COUNTERS)
    )


def creatives_to_campaigns(
    creative_daily: DataFrame, creative: DataFrame, ad_order: DataFrame, campaign: DataFrame
) -> DataFrame:
    """Creative facts with their stored order and that order's campaign."""
    creatives = creative.select("creative_id", "order_id")
    orders = ad_order.select("order_id", "campaign_id")
    campaigns = campaign.select("campaign_id").distinct()
    return (
        creative_daily.join(creatives, "creative_id", "inner")
        .join(orders, "order_id", "inner")
        .join(campaigns, "campaign_id", "inner")
        .select("creative_id", "order_id", "campaign_id", "log_date", *COUNTERS)
    )


def _sums(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in COUNTERS])


def totals_from_campaigns(campaign_daily: DataFrame) -> DataFrame:
    return _sums(campaign_daily, ["campaign_id"])


def totals_from_orders(order_daily: DataFrame, ad_order: DataFrame, campaign: DataFrame) -> DataFrame:
    return _sums(orders_to_campaigns(order_daily, ad_order, campaign), ["campaign_id"])


def totals_from_creatives(
    creative_daily: DataFrame, creative: DataFrame, ad_order: DataFrame, campaign: DataFrame
) -> DataFrame:
    return _sums(creatives_to_campaigns(creative_daily, creative, ad_order, campaign), ["campaign_id"])


def _three_level_compare(c: DataFrame, o: DataFrame, k: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of three per-key sum tables, comparing by key (never by position).
    Absence is never read as zero: a key missing at one level disagrees."""
    def tag(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(*keys, F.lit(True).alias(f"in_{prefix}"),
                         F.struct(*COUNTERS).alias(f"{prefix}_sums"))

    joined = tag(c, "campaigns").join(tag(o, "orders"), keys, "full_outer").join(tag(k, "creatives"), keys, "full_outer")
    present = [F.coalesce(F.col(f"in_{p}"), F.lit(False)).alias(f"in_{p}") for p in ("campaigns", "orders", "creatives")]
    agree = (
        F.col("in_campaigns").isNotNull() & F.col("in_orders").isNotNull() & F.col("in_creatives").isNotNull()
        & F.col("campaigns_sums").eqNullSafe(F.col("orders_sums"))
        & F.col("orders_sums").eqNullSafe(F.col("creatives_sums"))
    )
    return joined.select(*keys, *present, F.coalesce(agree, F.lit(False)).alias("agree"),
                         "campaigns_sums", "orders_sums", "creatives_sums")


def reconcile_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Verdict per campaign: present at each level, and all six all-time sums equal."""
    c = totals_from_campaigns(tables["campaign_daily"])
    o = totals_from_orders(tables["order_daily"], tables["ad_order"], tables["campaign"])
    k = totals_from_creatives(tables["creative_daily"], tables["creative"], tables["ad_order"], tables["campaign"])
    return _three_level_compare(c, o, k, ["campaign_id"]).select(
        "campaign_id", "in_campaigns", "in_orders", "in_creatives", "agree"
    )


def reconcile_by_campaign_day(tables: dict[str, DataFrame]) -> DataFrame:
    """Campaign days on which the three levels disagree (absent levels count as
    disagreement), with each level's impression sum."""
    keys = ["campaign_id", "log_date"]
    c = _sums(tables["campaign_daily"], keys)
    o = _sums(orders_to_campaigns(tables["order_daily"], tables["ad_order"], tables["campaign"]), keys)
    k = _sums(creatives_to_campaigns(tables["creative_daily"], tables["creative"], tables["ad_order"],
                                     tables["campaign"]), keys)
    return _three_level_compare(c, o, k, keys).filter(~F.col("agree")).select(
        *keys,
        F.col("campaigns_sums.impression_count").alias("campaign_impressions"),
        F.col("orders_sums.impression_count").alias("order_impressions"),
        F.col("creatives_sums.impression_count").alias("creative_impressions"),
        F.col("agree").alias("counters_agree"),
    )

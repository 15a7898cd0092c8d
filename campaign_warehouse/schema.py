"""Names, level descriptions and schemas shared by the whole library."""

from __future__ import annotations

from dataclasses import dataclass

# The six daily counters, as stored in every fact table.
COUNTERS = [
    "impression_count",
    "click_count",
    "viewed_25_count",
    "viewed_50_count",
    "viewed_75_count",
    "viewed_100_count",
]

# Raw text columns of a report row that hold the six counters, in the same order.
RAW_COUNTERS = ["impressions", "clicks", "viewed_25", "viewed_50", "viewed_75", "viewed_100"]

# Report header names a file must carry, in this order, and the text column each binds to.
REQUIRED_HEADERS = [
    "Date",
    "Advertiser ID",
    "Campaign ID",
    "Campaign Name",
    "Order ID",
    "Order Name",
    "Creative ID",
    "Creative Name",
    "Creative Preview URL",
    "Impressions",
    "Clicks",
    "25% Viewed",
    "50% Viewed",
    "75% Viewed",
    "100% Viewed",
]
RAW_COLUMNS = [
    "day_text",
    "advertiser_ref",
    "campaign_ref",
    "campaign_name",
    "order_ref",
    "order_name",
    "creative_ref",
    "creative_name",
    "preview_url",
    "impressions",
    "clicks",
    "viewed_25",
    "viewed_50",
    "viewed_75",
    "viewed_100",
]
HEADER_TO_COLUMN = dict(zip(REQUIRED_HEADERS, RAW_COLUMNS))

# Columns of one report row as read from a report file (file, position in it, the fields).
REPORT_ROW_COLUMNS = ["source_file", "line_no"] + RAW_COLUMNS


@dataclass(frozen=True)
class Level:
    """One level of the advertiser -> campaign -> order -> creative hierarchy."""

    name: str  # 'campaign', 'order' or 'creative'
    dim_table: str  # warehouse dimension table
    fact_table: str  # warehouse daily fact table
    key: str  # surrogate key column
    external: str  # external (report) ID column
    ref: str  # raw report text column holding the external ID
    parent_key: str | None  # surrogate key of the parent level, None for campaigns
    additive: bool  # facts add up on reload of a key (True) or replace it (False)
    dim_columns: tuple[str, ...]


CAMPAIGN = Level(
    "campaign", "campaign", "campaign_daily", "campaign_id", "external_campaign_id",
    "campaign_ref", None, True,
    ("campaign_id", "external_campaign_id", "name", "advertiser_id", "advertiser_name"),
)
ORDER = Level(
    "order", "ad_order", "order_daily", "order_id", "external_order_id",
    "order_ref", "campaign_id", True,
    ("order_id", "external_order_id", "name", "campaign_id"),
)
CREATIVE = Level(
    "creative", "creative", "creative_daily", "creative_id", "external_creative_id",
    "creative_ref", "order_id", False,
    ("creative_id", "external_creative_id", "name", "preview_url", "order_id"),
)
LEVELS = (CAMPAIGN, ORDER, CREATIVE)
LEVEL_BY_NAME = {lv.name: lv for lv in LEVELS}

WAREHOUSE_TABLES = ["campaign", "ad_order", "creative", "campaign_daily", "order_daily", "creative_daily"]
DIM_TABLES = ["campaign", "ad_order", "creative"]
FACT_TABLES = ["campaign_daily", "order_daily", "creative_daily"]


def fact_columns(level: Level) -> list[str]:
    return [level.key, "log_date", *COUNTERS]


# Load verdicts, in the order they are tested.
STATUSES = ["rejected_header", "rejected_values", "rejected_counts", "rejected_sums", "committed"]

REPORT_COLUMNS = ["source_file", "status", "kept_rows", "campaigns", "orders", "creatives"]

"""Dimension maintenance: unseen entities, surrogate keys, key resolution and inserts.

Dimensions are insert-only and first-wins: the first kept row (by line_no) of a new
entity sets its attributes and parent for good; stored rows are never updated. Entities
are identified by their numeric external ID alone, so '007' finds a stored 7.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.operators.sequence import number_rows
from campaign_warehouse.schema import CAMPAIGN, CREATIVE, LEVELS, ORDER, Level
from campaign_warehouse.sources.key_maps import key_map


def first_rows(parsed_kept: DataFrame, level: Level, attrs: list[str]) -> DataFrame:
    """Per external ID of a level: the smallest line_no and the attributes of that row."""
    first = F.min(F.struct("line_no", *attrs)).alias("first")
    return (
        parsed_kept.filter(F.col(level.external).isNotNull())
        .groupBy(F.col(level.external).alias("external_id"))
        .agg(first)
        .select("external_id", F.col("first.line_no").alias("first_line_no"),
                *[F.col(f"first.{a}").alias(a) for a in attrs])
    )


def new_entities(parsed_kept: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(level, external_id, first_line_no) of each entity the dimensions don't hold."""
    parts = []
    for lv in LEVELS:
        seen = first_rows(parsed_kept, lv, [])
        stored = key_map(dims[lv.dim_table], lv).select("external_id")
        parts.append(seen.join(stored, "external_id", "left_anti").select(
            F.lit(lv.name).alias("level"), "external_id", "first_line_no"))
    return reduce(DataFrame.unionByName, parts)


def max_surrogates(dims: dict[str, DataFrame]) -> DataFrame:
    """(level, max_id): the largest stored surrogate ID per level, 0 when empty."""
    parts = [
        dims[lv.dim_table].agg(F.coalesce(F.max(lv.key), F.lit(0)).cast("bigint").alias("max_id"))
        .select(F.lit(lv.name).alias("level"), "max_id")
        for lv in LEVELS
    ]
    return reduce(DataFrame.unionByName, parts)


def assign_surrogate_keys(new: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """New entities get max+1, max+2, ... per level in order of first appearance.
    Gap-free, above every stored ID, identical whatever the partitioning."""
    numbered = number_rows(new, "first_line_no", ["external_id"], ["level"], out="rank")
    return numbered.join(max_surrogates(dims), "level", "inner").select(
        "level", "external_id", (F.col("max_id") + F.col("rank")).alias("surrogate_id")
    )


def id_maps(dims: dict[str, DataFrame], assigned: DataFrame) -> DataFrame:
    """(level, external_id, surrogate_id) for stored and newly assigned entities."""
    stored = [key_map(dims[lv.dim_table], lv).select(F.lit(lv.name).alias("level"), "external_id",
                                                     "surrogate_id") for lv in LEVELS]
    return reduce(DataFrame.unionByName, stored + [assigned.select("level", "external_id", "surrogate_id")])


def _level_ids(ids: DataFrame, level: Level) -> DataFrame:
    return ids.filter(F.col("level") == level.name).select(
        F.col("external_id").alias(level.external), F.col("surrogate_id").alias(level.key)
    )


def resolve_keys(parsed_kept: DataFrame, ids: DataFrame) -> DataFrame:
    """Each kept row whose three IDs parse, with warehouse surrogate IDs in place of the
    external ones. The row's own IDs are used, whatever parent a stored entity has."""
    rows = parsed_kept.filter(
        F.col("external_campaign_id").isNotNull() & F.col("external_order_id").isNotNull()
        & F.col("external_creative_id").isNotNull()
    )
    for lv in LEVELS:
        rows = rows.join(_level_ids(ids, lv), lv.external, "inner")
    return rows


def new_dimension_rows(parsed_kept: DataFrame, assigned: DataFrame, ids: DataFrame, level: Level) -> DataFrame:
    """Rows to insert into a level's dimension for its newly assigned entities."""
    new_ids = assigned.filter(F.col("level") == level.name).select("external_id", "surrogate_id")
    if level is CAMPAIGN:
        first = first_rows(parsed_kept, level, ["campaign_name", "advertiser_id", "advertiser_name"])
        return first.join(new_ids, "external_id", "inner").select(
            F.col("surrogate_id").alias("campaign_id"),
            F.col("external_id").alias("external_campaign_id"),
            F.coalesce("campaign_name", F.lit("")).alias("name"),
            F.col("advertiser_id").cast("bigint").alias("advertiser_id"),
            F.coalesce("advertiser_name", F.lit("")).alias("advertiser_name"),
        )
    parent = CAMPAIGN if level is ORDER else ORDER
    name_col = "order_name" if level is ORDER else "creative_name"
    attrs = [name_col, parent.external] + (["preview_url"] if level is CREATIVE else [])
    first = first_rows(parsed_kept, level, attrs)
    out = first.join(new_ids, "external_id", "inner").join(_level_ids(ids, parent), parent.external, "left")
    cols = [
        F.col("surrogate_id").alias(level.key),
        F.col("external_id").alias(level.external),
        F.coalesce(name_col, F.lit("")).alias("name"),
    ]
    if level is CREATIVE:
        cols.append(F.coalesce("preview_url", F.lit("")).alias("preview_url"))
    cols.append(F.col(parent.key))
    return out.select(*cols)

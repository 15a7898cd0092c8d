"""External-to-surrogate ID maps read from the warehouse dimensions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.schema import LEVELS, Level


def key_map(dim: DataFrame, level: Level) -> DataFrame:
    """(external_id, surrogate_id, copies) for one level. An external ID stored more than
    once maps to its largest surrogate ID, the latest insert."""
    return dim.groupBy(F.col(level.external).alias("external_id")).agg(
        F.max(level.key).alias("surrogate_id"), F.count(F.lit(1)).alias("copies")
    )


def scan_key_maps(dims: dict[str, DataFrame]) -> DataFrame:
    """Key maps of all three levels: level, external_id, surrogate_id, copies."""
    parts = [
        key_map(dims[lv.dim_table], lv).select(F.lit(lv.name).alias("level"), "*") for lv in LEVELS
    ]
    return reduce(DataFrame.unionByName, parts)

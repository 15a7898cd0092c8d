"""Gap-free numbering of rows in a total order without funnelling a group into one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group to
one task. Here rows are cut into buckets of at most ``bucket_width`` consecutive order
values (the order column is an integer position such as a line number), numbered within
each bucket, and shifted by the row count of all earlier buckets (a table with one row
per bucket). The result depends only on the order, never on partitioning or bucketing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(df: DataFrame, position: str, tie_break: list[str] | None = None,
                group_by: list[str] | None = None, out: str = "seq",
                bucket_width: int = 1_000_000, section: str | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each ``group_by`` group, ordered by the integer
    column ``position`` and then ``tie_break``; the order must be unique per group. With
    ``section`` (such as a file's place in a run), that column comes first in the order."""
    group_by = group_by or []
    bucket = [section, "_bucket"] if section else ["_bucket"]
    tie_break = tie_break or []
    bucketed = df.withColumn("_bucket", F.floor(F.col(position) / F.lit(bucket_width)))
    local = bucketed.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*group_by, *bucket).orderBy(position, *tie_break))
    )
    counts = bucketed.groupBy(*group_by, *bucket).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_by).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return local.join(offsets, [*group_by, *bucket], "inner").withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_bucket", "_local", "_offset")

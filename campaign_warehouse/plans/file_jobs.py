"""Single-file steps of a load, computed against the stored warehouse of a data folder.

Each takes ``file_name`` (default: the first eligible file in load order, the next file
a load would take). Steps that change a table take ``warehouse``, the folder of the
warehouse to change, and return the changed table as read back from it. Without one, they
change a new copy of the stored table in the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.operators import checks, dimensions, facts, prepare
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.warehouse import Warehouse, written
from campaign_warehouse.schema import CAMPAIGN, COUNTERS, CREATIVE, DIM_TABLES, ORDER, Level
from campaign_warehouse.session import scratch_path


def _open(spark: SparkSession, path: str | None, name: str, stored: DataFrame) -> Warehouse:
    """The warehouse at ``path``, or a new one that holds a copy of one stored table."""
    if path is not None:
        return Warehouse(spark, path)
    copy = Warehouse(spark, scratch_path(spark, "warehouse"))
    (copy.append_dimension_rows if name in DIM_TABLES else copy.write_fact_days)(name, stored)
    return copy


class FileStep:
    """The candidate changes one file would make to a warehouse state."""

    def __init__(self, feed: Feed, file_name: str, warehouse: str | None = None):
        self.feed = feed
        self.warehouse = warehouse
        self.file_name = file_name
        self.tables = Warehouse(feed.spark, warehouse).tables() if warehouse else feed.stored()
        self.kept = feed.file_kept(file_name)

    @property
    def dims(self) -> dict[str, DataFrame]:
        return {k: self.tables[k] for k in ("campaign", "ad_order", "creative")}

    def new_entities(self) -> DataFrame:
        return dimensions.new_entities(self.kept, self.dims)

    def assigned(self) -> DataFrame:
        return dimensions.assign_surrogate_keys(self.new_entities(), self.dims)

    def ids(self) -> DataFrame:
        return dimensions.id_maps(self.dims, self.assigned())

    def resolved(self) -> DataFrame:
        return dimensions.resolve_keys(self.kept, self.ids())

    def insert(self, level: Level) -> DataFrame:
        """Append the file's new entities to their dimension."""
        new_rows = written(dimensions.new_dimension_rows(self.kept, self.assigned(), self.ids(), level), "new-rows")
        target = _open(self.feed.spark, self.warehouse, level.dim_table, self.tables[level.dim_table])
        target.append_dimension_rows(level.dim_table, new_rows)
        return target.table(level.dim_table)

    def first_date(self) -> int | None:
        row = checks.first_kept_date(self.kept).first()
        return None if row is None else row["log_date"]

    def valid_resolved(self) -> DataFrame:
        return prepare.valid_rows(self.resolved())

    def contribution(self, level) -> DataFrame:
        valid = self.valid_resolved()
        if level.additive:
            return valid.groupBy(level.key, "log_date").agg(*[F.sum(c).alias(c) for c in COUNTERS])
        last = F.max(F.struct("line_no", *COUNTERS)).alias("last")
        return valid.groupBy(level.key, "log_date").agg(last).select(
            level.key, "log_date", *[F.col(f"last.{c}").alias(c) for c in COUNTERS])

    def merge(self, level: Level) -> DataFrame:
        """Merge the file's facts into their table, rewriting only the days they touch."""
        stored, new = self.tables[level.fact_table], written(self.contribution(level), "contribution")
        days = new.select("log_date").distinct()
        cleared = self.first_date() if level.additive else None
        if cleared is not None:
            days = days.unionByName(self.feed.spark.range(1).select(F.lit(cleared).cast("bigint").alias("log_date"))).distinct()
        touched = stored.join(days, "log_date", "left_semi")
        merged = (facts.upsert_additive(facts.clear_day(touched, cleared), new, level.key) if level.additive
                  else facts.replace_rows(touched, new, level.key))
        merged = written(merged, "merged")
        target = _open(self.feed.spark, self.warehouse, level.fact_table, stored)
        target.write_fact_days(level.fact_table, merged, days)
        return target.table(level.fact_table)


def _step(spark: SparkSession, data_dir: str, file_name: str | None, warehouse: str | None = None) -> FileStep:
    feed = Feed(spark, data_dir)
    name = file_name or feed.first_file()
    if name is None:
        raise ValueError("no eligible report file")
    return FileStep(feed, name, warehouse)


def new_entities(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name).new_entities()


def assign_surrogate_keys(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name).assigned()


def resolve_keys(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name).resolved().select(
        "source_file", "line_no", "campaign_id", "order_id", "creative_id")


def insert_campaigns(spark: SparkSession, data_dir: str, file_name: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).insert(CAMPAIGN)


def insert_orders(spark: SparkSession, data_dir: str, file_name: str | None = None,
                  warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).insert(ORDER)


def insert_creatives(spark: SparkSession, data_dir: str, file_name: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).insert(CREATIVE)


def upsert_campaign_daily(spark: SparkSession, data_dir: str, file_name: str | None = None,
                          warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).merge(CAMPAIGN)


def upsert_order_daily(spark: SparkSession, data_dir: str, file_name: str | None = None,
                       warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).merge(ORDER)


def replace_creative_daily(spark: SparkSession, data_dir: str, file_name: str | None = None,
                           warehouse: str | None = None) -> DataFrame:
    return _step(spark, data_dir, file_name, warehouse).merge(CREATIVE)


def stale_creative_rows(spark: SparkSession, data_dir: str, file_name: str | None = None) -> DataFrame:
    """Stored non-zero creative facts of the file's cleared day that the file omits:
    they would stay behind while campaign and order facts of that day are replaced."""
    step = _step(spark, data_dir, file_name)
    day = step.first_date()
    stored = step.tables["creative_daily"]
    if day is None:
        return stored.limit(0).select("creative_id", F.lit(None).cast("bigint").alias("external_creative_id"),
                                      "log_date", "impression_count")
    covered = step.resolved().filter(F.col("log_date") == F.lit(day)).select("creative_id").distinct()
    nonzero = F.greatest(*[F.col(c) != 0 for c in COUNTERS])
    return (
        stored.filter((F.col("log_date") == F.lit(day)) & nonzero)
        .join(covered, "creative_id", "left_anti")
        .join(step.tables["creative"].select("creative_id", "external_creative_id"), "creative_id", "left")
        .select("creative_id", "external_creative_id", "log_date", "impression_count")
    )


# Stands for the latest stored day; None is a day that nothing was stored on.
LATEST = "latest"


def _latest_day(df: DataFrame) -> int | None:
    return df.agg(F.max("log_date").alias("d")).first()["d"]


def _clear(spark: SparkSession, data_dir: str, level: Level, log_date: int | str | None, warehouse: str | None) -> DataFrame:
    name = level.fact_table
    stored = Warehouse(spark, warehouse).table(name) if warehouse else Feed(spark, data_dir).stored()[name]
    day = _latest_day(stored) if log_date == LATEST else log_date
    target = _open(spark, warehouse, name, stored)
    if day is not None:
        target.write_fact_days(name, stored.limit(0), spark.range(1).select(F.lit(int(day)).cast("bigint").alias("log_date")))
    return target.table(name)


def clear_campaign_day(spark: SparkSession, data_dir: str, log_date: int | str | None = LATEST,
                       warehouse: str | None = None) -> DataFrame:
    """Drop one day from the campaign facts (default: the latest stored day; None clears nothing)."""
    return _clear(spark, data_dir, CAMPAIGN, log_date, warehouse)


def clear_order_day(spark: SparkSession, data_dir: str, log_date: int | str | None = LATEST,
                    warehouse: str | None = None) -> DataFrame:
    """Drop one day from the order facts (default: the latest stored day; None clears nothing)."""
    return _clear(spark, data_dir, ORDER, log_date, warehouse)

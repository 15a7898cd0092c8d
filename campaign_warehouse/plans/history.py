"""What the reports said over time, and facts rebuilt from the finest level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.functions.parsing import epoch_day
from campaign_warehouse.operators import checks
from campaign_warehouse.operators.facts import of_last_row
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.warehouse import Warehouse, written
from campaign_warehouse.schema import CAMPAIGN, COUNTERS, LEVELS, ORDER
from campaign_warehouse.session import scratch_path
from campaign_warehouse.sources.key_maps import key_map


def delivery_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure reported for a creative and day, with the time from and to which it was
    the latest one. An equal re-send adds nothing. To see the figures as reported at some
    moment, take the rows with ``known_from`` at or before it and ``known_to`` after it or null."""
    feed = Feed(spark, data_dir)
    figures = ["external_campaign_id", *COUNTERS]
    reported = feed.valid.groupBy("source_file", "external_creative_id", "log_date").agg(*of_last_row(*figures))
    arrived = reported.join(feed.dated_files.select(F.col("file_name").alias("source_file"), "modified_at"), "source_file") \
        .withColumn("figures", F.struct(*figures)).drop(*figures)
    in_order = Window.partitionBy("external_creative_id", "log_date").orderBy("modified_at", "source_file")
    changes = arrived.withColumn("_before", F.lag("figures").over(in_order)).where(~F.col("figures").eqNullSafe(F.col("_before")))
    return changes.select(
        "external_creative_id", "log_date", F.row_number().over(in_order).alias("revision"), "source_file",
        F.col("modified_at").alias("known_from"), F.lead("modified_at").over(in_order).alias("known_to"), "figures.*")


def entity_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each campaign, order and creative went by one name, beside the
    name the warehouse stores. A day's name is that of its last row in order of arrival."""
    feed = Feed(spark, data_dir)
    names = {"campaign": "campaign_name", "order": "order_name", "creative": "creative_name"}
    # A file's place in order of arrival stands for its time and name, which keeps the rows short.
    arrivals = feed.dated_files.select(F.col("file_name").alias("source_file"), F.row_number().over(
        Window.orderBy("modified_at", "file_name")).alias("arrival"))
    rows = feed.valid.join(F.broadcast(arrivals), "source_file")
    # Each level is summed up by itself, so that no task sorts the rows of all three at once.
    daily = reduce(DataFrame.unionByName, [
        rows.where(F.col(names[lv.name]).isNotNull()).groupBy(F.col(lv.external).alias("external_id"), epoch_day("log_date").alias("day")).agg(
            F.max(F.struct("arrival", "line_no", F.col(names[lv.name]).alias("name"))).getField("name").alias("name"))
        .select(F.lit(lv.name).alias("level"), "external_id", "day", "name") for lv in LEVELS])
    entity = Window.partitionBy("level", "external_id")
    by_day = entity.orderBy("day")
    starts = daily.select("*", F.lag("name").over(by_day).alias("_name"), F.lag("day").over(by_day).alias("_day"),
                          F.max("day").over(entity).alias("_latest")).where("name is distinct from _name")
    periods = starts.select("level", "external_id", F.col("day").alias("first_day"),
                            F.coalesce(F.lead("_day").over(by_day), "_latest").alias("last_day"), "name",
                            F.lead("day").over(by_day).isNull().alias("is_current"))
    dims = feed.stored()
    stored = reduce(DataFrame.unionByName, [
        key_map(dims[lv.dim_table], lv).join(dims[lv.dim_table].select(F.col(lv.key).alias("surrogate_id"), "name"), "surrogate_id")
        .select(F.lit(lv.name).alias("level"), "external_id", F.col("name").alias("stored_name")) for lv in LEVELS])
    return periods.join(stored, ["level", "external_id"], "left").select(*periods.columns, "stored_name")


def rebuild_rollups(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Replace all campaign and order facts by sums of the creative facts, so that the three
    levels agree again. Both tables are worked out before either is replaced.

    ``warehouse`` is the folder of the warehouse to mend; without it, the two tables are
    written to a new folder in the shared checkpoint folder, from the stored tables."""
    tables = Warehouse(spark, warehouse).tables() if warehouse else Feed(spark, data_dir).stored()
    rows = checks.creatives_to_campaigns(*[tables[t] for t in ("creative_daily", "creative", "ad_order", "campaign")])
    sums = {lv: written(rows.groupBy(lv.key, "log_date").agg(*[F.sum(c).alias(c) for c in COUNTERS]), "rollup")
            for lv in (ORDER, CAMPAIGN)}
    days = {lv: written(tables[lv.fact_table].select("log_date").union(new.select("log_date")).distinct(), "days")
            for lv, new in sums.items()}
    target = Warehouse(spark, warehouse or scratch_path(spark, "warehouse"))
    change = target.begin()
    for lv, new in sums.items():
        change.replace_days(lv.fact_table, new, days[lv])
    change.publish()
    return reduce(DataFrame.unionByName, [target.table(lv.fact_table).select(
        F.lit(lv.name).alias("level"), F.col(lv.key).alias("entity_id"), "log_date", *COUNTERS) for lv in sums])

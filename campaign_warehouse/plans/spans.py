"""Exact numbers of different entities over any trailing span of days."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.functions.parsing import epoch_day
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.warehouse import written
from campaign_warehouse.schema import LEVELS

_COUNTS = {"campaign": "campaigns", "order": "orders", "creative": "creatives"}


def daily_entities(valid: DataFrame) -> DataFrame:
    """Which campaigns, orders and creatives each advertiser ran on each day: ``advertiser_ref``,
    ``level``, ``external_id`` and ``day``, once each. Stored, this summary answers any span."""
    return reduce(DataFrame.unionByName, [
        valid.select("advertiser_ref", F.lit(lv.name).alias("level"), F.col(lv.external).alias("external_id"), epoch_day("log_date").alias("day"))
        for lv in LEVELS]).distinct()


def distinct_by_span(summary: DataFrame, spans: list[int]) -> DataFrame:
    """For every day of an advertiser and each span, the different entities on the span's days.

    An entity counts from the day it was seen until the span has passed or it is seen again, so
    each sighting is one step up and one step down, and the counts are running sums of the steps.
    Nothing is repeated for the days of a span, however long it is.
    """
    entity = Window.partitionBy("advertiser_ref", "level", "external_id").orderBy("day")
    seen = summary.withColumn("_next", F.lead("day").over(entity)).withColumn("span_days", F.explode(F.array(*map(F.lit, spans))))
    # The earlier of both; a missing next day is passed over.
    until = F.least(F.date_add("day", F.col("span_days")), F.col("_next"))
    steps = seen.select("advertiser_ref", "span_days", "level", F.inline(F.array(
        F.struct("day", F.lit(1).alias("step")), F.struct(until.alias("day"), F.lit(-1).alias("step")))))
    steps = steps.groupBy("advertiser_ref", "span_days", "day").agg(
        *[F.sum(F.when(F.col("level") == level, F.col("step")).otherwise(0)).alias(name) for level, name in _COUNTS.items()])
    days = summary.groupBy("advertiser_ref").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day")) \
        .withColumn("span_days", F.explode(F.array(*map(F.lit, spans))))
    upto = Window.partitionBy("advertiser_ref", "span_days").orderBy("day")
    return days.join(steps, ["advertiser_ref", "span_days", "day"], "left").select(
        "advertiser_ref", "day", "span_days", *[F.coalesce(F.sum(name).over(upto), F.lit(0)).alias(name) for name in _COUNTS.values()])


def distinct_entities_by_span(spark: SparkSession, data_dir: str, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """How many campaigns, orders and creatives each advertiser ran over trailing days, weeks and months."""
    return distinct_by_span(written(daily_entities(Feed(spark, data_dir).valid), "daily-entities"), list(spans))

"""Diagnostics of the report feed before and around loading.

They describe problems a load would meet (repeated rows, dates that disagree with the
file name, ID spellings, unlisted advertisers, funnel violations, conflicting parents)
without changing anything. Every group below is bounded by a file, an ID, or a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.functions.parsing import epoch_day, parse_integer, parse_log_date
from campaign_warehouse.operators import checks, prepare
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.schema import COUNTERS, RAW_COLUMNS
from campaign_warehouse.sources.advertisers import dedupe_advertisers, scan_advertisers


def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _digest():
    """SHA-256 of a report row's texts. As JSON, they can't run into each other, and null isn't ''."""
    return F.unhex(F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256))


def approx_distinct_creatives(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """Distinct creatives per advertiser text and UTC day, over valid kept rows of eligible files.

    The sketches (HyperLogLog with 2^``precision`` registers, a standard error below 1 %) list
    their first values one by one, so small groups are counted exactly."""
    valid = Feed(spark, data_dir).valid
    sketch = F.hll_sketch_agg("external_creative_id", precision)
    return valid.groupBy("advertiser_ref", epoch_day("log_date").alias("day")).agg(
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_creatives"))


def sample_rows_for_audit(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A reproducible Bernoulli sample of report rows of eligible files.

    A row is chosen when a 64-bit hash of (seed, source_file, line_no), scaled to [0, 1),
    is below ``fraction``, so the choice never depends on partitioning. A file with rows
    but no chosen row contributes its first row (smallest line_no).
    """
    rows = Feed(spark, data_dir).eligible_rows.select(*prepare.REPORT_ROW_COLUMNS)
    h = F.xxhash64(F.lit(int(seed)), F.col("source_file"), F.col("line_no"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    chosen = rows.filter(u < F.lit(float(fraction)))
    firsts = rows.groupBy("source_file").agg(F.min("line_no").alias("line_no"))
    missing = firsts.join(chosen.select("source_file").distinct(), "source_file", "left_anti")
    fallback = rows.join(missing, ["source_file", "line_no"], "left_semi")
    return chosen.unionByName(fallback).dropDuplicates()


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per eligible file: rows, kept, dropped, invalid and repeated rows, and dates."""
    feed = Feed(spark, data_dir)
    files = feed.dated_files
    parsed = prepare.with_problems(feed.parsed)
    rows = feed.eligible_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows"))
    # A kept row is repeated when an earlier line of the same file has the same texts.
    # Only digests of the texts are shuffled, once for both steps.
    same = parsed.select("source_file", _digest().alias("texts"), "line_no").repartition("source_file", "texts") \
        .groupBy("source_file", "texts", "line_no").agg(F.count(F.lit(1)).alias("n"))
    repeated = same.groupBy("source_file", "texts").agg(
        F.sum("n").alias("total"), F.min_by("n", "line_no").alias("at_first")
    ).groupBy("source_file").agg(F.sum(F.col("total") - F.col("at_first")).alias("repeated_rows"))
    named = files.select(F.col("file_name").alias("source_file"), "name_date")
    kept = parsed.join(named, "source_file").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.sum(F.when(F.col("problem"), 1).otherwise(0)).alias("invalid_rows"),
        F.count_distinct(epoch_day("log_date")).alias("distinct_days"),
        F.sum(F.when(F.col("log_date").isNotNull()
                     & (F.col("name_date").isNull() | (epoch_day("log_date") != F.col("name_date"))), 1)
              .otherwise(0)).alias("other_day_rows"),
    )
    headers = checks.validate_report_headers(files).select(F.col("file_name").alias("source_file"), "header_ok")
    out = named.select("source_file").join(rows, "source_file", "left").join(kept, "source_file", "left").join(
        repeated, "source_file", "left").join(headers, "source_file", "left")
    z = _zero
    return out.select(
        "source_file", z("rows").alias("rows"), z("kept_rows").alias("kept_rows"),
        (z("rows") - z("kept_rows")).alias("dropped_rows"), z("invalid_rows").alias("invalid_rows"),
        z("repeated_rows").alias("repeated_rows"), z("distinct_days").alias("distinct_days"),
        z("other_day_rows").alias("other_day_rows"), "header_ok")


def duplicate_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creatives reported two or more times for one day within one file."""
    keys = ["source_file", "external_creative_id", "log_date"]
    rows = Feed(spark, data_dir).valid.select(*keys, "line_no", "impression_count", _digest().alias("texts"))
    # Most creatives have one row; lists are only built for the others.
    repeated = rows.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys))).where("_rows >= 2")
    return (
        repeated.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.min("texts") == F.max("texts")).alias("exact_copies"),
            F.array_sort(F.collect_list("line_no")).alias("line_nos"),
            F.max(F.struct("line_no", "impression_count")).getField("impression_count").alias("kept_impressions"),
        )
    )


def report_date_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (any advertiser) dated on another day than their file's name date."""
    feed = Feed(spark, data_dir)
    named = feed.dated_files.filter(F.col("name_date").isNotNull()).select(
        F.col("file_name").alias("source_file"), "name_date")
    rows = feed.delivery_rows.join(named, "source_file", "inner").withColumn("log_date", parse_log_date("day_text"))
    rows = rows.filter(F.col("log_date").isNotNull()).withColumn("row_date", epoch_day("log_date"))
    return rows.filter(F.col("row_date") != F.col("name_date")).select(
        "source_file", "line_no", "name_date", "row_date",
        F.datediff("name_date", "row_date").alias("days_late"))


def external_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity IDs written in more than one text form ('007' and '7') in eligible files."""
    rows = Feed(spark, data_dir).eligible_rows
    parts = []
    for level, ref in (("campaign", "campaign_ref"), ("order", "order_ref"), ("creative", "creative_ref")):
        parts.append(rows.select(F.lit(level).alias("level"), parse_integer(ref).alias("external_id"),
                                 F.col(ref).alias("text")))
    from functools import reduce

    ids = reduce(DataFrame.unionByName, parts).filter(F.col("external_id").isNotNull())
    return ids.groupBy("level", "external_id").agg(
        F.array_sort(F.collect_set("text")).alias("forms"), F.count(F.lit(1)).alias("rows")
    ).filter(F.size("forms") >= 2)


def _strip(c):
    return F.regexp_replace(F.trim(c), r"^0+", "")


def unlisted_advertiser_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume of eligible-file rows dropped because their advertiser text isn't listed."""
    feed = Feed(spark, data_dir)
    allow = dedupe_advertisers(feed.advertiser_list)
    dropped = feed.eligible_rows.join(allow.select(F.col("advertiser_id").alias("advertiser_ref")),
                                      "advertiser_ref", "left_anti")
    near = allow.select(_strip("advertiser_id").alias("_norm")).distinct().withColumn("_near", F.lit(True))
    per = dropped.withColumn("_imp", parse_integer("impressions")).groupBy("advertiser_ref").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"),
        F.coalesce(F.sum("_imp"), F.lit(0)).alias("impressions"),
        F.sum(F.when(F.col("_imp").isNull(), 1).otherwise(0)).cast("bigint").alias("bad_impressions"))
    return per.withColumn("_norm", _strip("advertiser_ref")).join(near, "_norm", "left").select(
        "advertiser_ref", "rows", "files", "impressions", "bad_impressions",
        F.coalesce("_near", F.lit(False)).alias("near_match"))


def advertiser_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advertiser IDs listed under two or more names (null counts as a name)."""
    adv = scan_advertisers(Feed(spark, data_dir).advertiser_list).filter(F.col("advertiser_id").isNotNull())
    per_name = adv.groupBy("advertiser_id", "advertiser_name").agg(
        F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("n"))
    per_id = per_name.groupBy("advertiser_id").agg(
        F.array_sort(F.collect_list(F.struct("first_line", "advertiser_name"))).alias("named"),
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("distinct_names"))
    chosen = dedupe_advertisers(Feed(spark, data_dir).advertiser_list).withColumnRenamed("advertiser_name", "chosen")
    return per_id.filter(F.col("distinct_names") >= 2).join(chosen, "advertiser_id", "left").select(
        "advertiser_id", F.transform("named", lambda s: s["advertiser_name"]).alias("names"),
        F.col("records").cast("bigint").alias("records"), "chosen")


def metric_consistency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid kept rows whose counters break the viewing funnel."""
    valid = Feed(spark, data_dir).valid
    c = F.col
    rules = [
        (c("click_count") > c("impression_count"), "clicks_over_impressions"),
        (c("viewed_25_count") > c("impression_count"), "views_over_impressions"),
        (c("viewed_50_count") > c("viewed_25_count"), "q50_over_q25"),
        (c("viewed_75_count") > c("viewed_50_count"), "q75_over_q50"),
        (c("viewed_100_count") > c("viewed_75_count"), "q100_over_q75"),
        (F.least(*[c(x) for x in COUNTERS]) < 0, "negative"),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(label)) for cond, label in rules]), lambda x: x.isNotNull())
    return valid.select("source_file", "line_no", broken.alias("rules"), "impression_count").filter(
        F.size("rules") > 0)


def day_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days named by two or more eligible files, in arrival order."""
    files = Feed(spark, data_dir).dated_files.filter(F.col("name_date").isNotNull())
    per = files.groupBy("name_date").agg(
        F.array_sort(F.collect_list(F.struct("modified_at", "file_name"))).alias("arrivals"),
        F.sum(F.when(F.col("header").isNull(), 1).otherwise(0)).cast("bigint").alias("zero_byte"),
    ).filter(F.size("arrivals") >= 2)
    return per.select("name_date", F.transform("arrivals", lambda s: s["file_name"]).alias("files"),
                      F.element_at("arrivals", -1)["file_name"].alias("latest_file"), "zero_byte")


def file_coverage_calendar(spark: SparkSession, data_dir: str, from_day: dt.date | str | None = None,
                           to_day: dt.date | str | None = None) -> DataFrame:
    """Per calendar day of a range (default: the span of report name dates): files named
    for it, files and valid kept rows dated on it, and whether it is missing."""
    feed = Feed(spark, data_dir)
    if from_day is None or to_day is None:
        lo, hi = feed.name_date_span()
        from_day, to_day = from_day or lo, to_day or hi
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(str(from_day)).cast("date"),
                                                     F.lit(str(to_day)).cast("date"))).alias("day"))
    named = feed.dated_files.groupBy(F.col("name_date").alias("day")).agg(F.count(F.lit(1)).alias("named_files"))
    rows = feed.valid.groupBy(epoch_day("log_date").alias("day")).agg(
        F.count_distinct("source_file").alias("row_files"), F.count(F.lit(1)).alias("kept_rows"))
    out = cal.join(named, "day", "left").join(rows, "day", "left")
    z = _zero
    return out.select("day", z("named_files").alias("named_files"), z("row_files").alias("row_files"),
                      z("kept_rows").alias("kept_rows"),
                      ((z("named_files") == 0) & (z("row_files") == 0)).alias("missing"))


def entity_parent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders under more than one campaign and creatives under more than one order,
    counting the reports' parents and the stored parent (as external IDs)."""
    feed = Feed(spark, data_dir)
    valid = feed.valid
    t = feed.stored()
    camp = t["campaign"].select("campaign_id", F.col("external_campaign_id").alias("parent"))
    latest_orders = t["ad_order"].groupBy("external_order_id").agg(
        F.max(F.struct("order_id", "campaign_id")).alias("o")).select(
        F.col("external_order_id").alias("external_id"), F.col("o.campaign_id").alias("campaign_id"))
    order_ext = t["ad_order"].select("order_id", F.col("external_order_id").alias("parent"))
    latest_creatives = t["creative"].groupBy("external_creative_id").agg(
        F.max(F.struct("creative_id", "order_id")).alias("c")).select(
        F.col("external_creative_id").alias("external_id"), F.col("c.order_id").alias("order_id"))
    stored = {
        "order": latest_orders.join(camp, "campaign_id", "left").select("external_id", F.col("parent").alias("stored_parent")),
        "creative": latest_creatives.join(order_ext, "order_id", "left").select(
            "external_id", F.col("parent").alias("stored_parent")),
    }
    from functools import reduce

    parts = []
    for level, own, parent in (("order", "external_order_id", "external_campaign_id"),
                               ("creative", "external_creative_id", "external_order_id")):
        # Counting each parent first leaves few rows to build lists from.
        pairs = valid.groupBy(F.col(own).alias("external_id"), parent).agg(F.count(F.lit(1)).alias("n"))
        reported = pairs.groupBy("external_id").agg(F.collect_list(parent).alias("seen"), F.sum("n").alias("rows"))
        merged = reported.join(stored[level], "external_id", "left").select(
            F.lit(level).alias("level"), "external_id",
            F.array_sort(F.array_distinct(F.concat(
                "seen", F.when(F.col("stored_parent").isNotNull(), F.array("stored_parent"))
                .otherwise(F.array().cast("array<bigint>"))))).alias("parents"),
            "stored_parent", "rows")
        parts.append(merged.filter(F.size("parents") >= 2))
    return reduce(DataFrame.unionByName, parts)

"""Structured Streaming jobs over report files as they land.

The drop folder is modelled by two landing folders of Parquet files that grow as
reports arrive: the listing (file_name, modified_at, header) and the report rows
(the delivery-row columns). Spark's file source picks up new files oldest first and
records what it has read in the query's checkpoint, so a restarted query neither loses
nor repeats a landed file. Each job runs until the landed files are processed
(``availableNow``) and returns its result read back from its sink.
"""

from __future__ import annotations

import hashlib

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.functions.names import is_dated_csv, name_date
from campaign_warehouse.operators import checks, prepare
from campaign_warehouse.schema import COUNTERS

LISTING_SCHEMA = "file_name string, modified_at timestamp, header string"
ROWS_SCHEMA = (
    "source_file string, line_no bigint, day_text string, advertiser_ref string, campaign_ref string, "
    "campaign_name string, order_ref string, order_name string, creative_ref string, creative_name string, "
    "preview_url string, impressions string, clicks string, viewed_25 string, viewed_50 string, "
    "viewed_75 string, viewed_100 string"
)


def listing_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LISTING_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def rows_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ROWS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- running campaign-day totals ---------------------------------------------------------


def stream_campaign_day_totals(spark: SparkSession, rows_landing: str, report_files: DataFrame,
                               advertiser_list: DataFrame, sink: str, checkpoint: str,
                               files_per_trigger: int | None = None) -> DataFrame:
    """Campaign-day totals of valid kept rows of eligible files, kept current as rows land.

    The streaming aggregation keeps running sums per (campaign, log_date, source_file)
    in Spark's state store, so totals survive restarts and late files for old days simply
    add to their day; no watermark drops anything. Each micro-batch's updated keys are
    merged into the sink by rewriting only the touched log_date partitions. The result
    sums the sink per (campaign, log_date) and counts the contributing files.
    """
    eligible = report_files.filter(is_dated_csv("file_name")).select(F.col("file_name").alias("source_file"))
    rows = rows_stream(spark, rows_landing, files_per_trigger).join(eligible, "source_file", "left_semi")
    kept = prepare.filter_advertisers(rows, advertiser_list)
    valid = prepare.valid_rows(prepare.parse_fields(kept))
    running = valid.groupBy("external_campaign_id", "log_date", "source_file").agg(
        *[F.sum(c).alias(c) for c in COUNTERS])

    def merge(batch: DataFrame, batch_id: int) -> None:
        keys = ["external_campaign_id", "log_date", "source_file"]
        staging = f"{checkpoint.rstrip('/')}/merge/{batch_id}-{uuid.uuid4().hex}"
        # Each use of a micro-batch reads its rows and updates the sums anew, so it is used once.
        batch.select(*keys, *COUNTERS).write.parquet(f"{staging}/updates")
        updates = spark.read.schema(batch.select(*keys, *COUNTERS).schema).parquet(f"{staging}/updates")
        days = [r["log_date"] for r in updates.select("log_date").distinct().collect()]
        if not days:
            return
        try:
            current = spark.read.parquet(sink).filter(F.col("log_date").isin(days)).select(*keys, *COUNTERS)
            merged = current.join(updates.select(*keys), keys, "left_anti").unionByName(updates)
        except AnalysisException:
            merged = updates
        # The touched days are staged first: a partition cannot be read and overwritten
        # by the same job.
        merged.write.parquet(f"{staging}/days")
        (spark.read.parquet(f"{staging}/days").repartitionByRange("log_date", "external_campaign_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("log_date").parquet(sink))

    q = (running.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(merge).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(sink).groupBy("external_campaign_id", "log_date").agg(
        *[F.sum(c).alias(c) for c in COUNTERS], F.count(F.lit(1)).alias("files"))


# -- pre-load verdicts per landed file -------------------------------------------------------


def file_verdicts(files: DataFrame, delivery_rows: DataFrame, advertiser_list: DataFrame) -> DataFrame:
    """Header, value and entity-count checks of eligible files, without loading them."""
    eligible = files.filter(is_dated_csv("file_name"))
    # The names stand in the filter itself, so rows of other files are passed over before they are parsed.
    delivery_rows = delivery_rows.where(F.col("source_file").isin([r["file_name"] for r in eligible.select("file_name").collect()]))
    headers = checks.validate_report_headers(eligible).select(
        F.col("file_name").alias("source_file"), "header_ok")
    rows = prepare.eligible_rows(delivery_rows, eligible)
    parsed = prepare.parse_fields(prepare.filter_advertisers(rows, advertiser_list))
    invalid = prepare.quarantine_bad_rows(parsed).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("invalid_rows"))
    counts = checks.check_cardinality(checks.entity_counts(eligible, parsed)).select(
        "source_file", F.col("passed").alias("counts_ok"))
    out = (eligible.select(F.col("file_name").alias("source_file"), "modified_at")
           .join(headers, "source_file", "left").join(invalid, "source_file", "left")
           .join(counts, "source_file", "left")
           .withColumn("invalid_rows", F.coalesce("invalid_rows", F.lit(0)).cast("bigint")))
    status = (F.when(~F.col("header_ok"), "bad_header").when(F.col("invalid_rows") > 0, "bad_values")
              .when(~F.col("counts_ok"), "bad_counts").otherwise("ready"))
    return out.select("source_file", "modified_at", "header_ok", "invalid_rows", "counts_ok",
                      status.alias("status"))


def stream_file_verdicts(spark: SparkSession, listing_landing: str, delivery_rows: DataFrame,
                         advertiser_list: DataFrame, sink: str, checkpoint: str,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Emit each landed file's pre-load verdict. A micro-batch writes its verdicts into
    its own sink partition, so a replayed batch overwrites rather than duplicates."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        (file_verdicts(batch, delivery_rows, advertiser_list).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(sink))

    q = (listing_stream(spark, listing_landing, files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(emit).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(sink).drop("batch_id")


# -- late files -----------------------------------------------------------------------------------


def late_files(files: DataFrame, allowed_hours: int = 48) -> DataFrame:
    """Eligible files that landed more than ``allowed_hours`` after the end (next
    midnight UTC) of the day in their name; hours_late counts whole hours after it."""
    nd = name_date("file_name")
    end = F.timestamp_seconds((F.unix_date(F.date_add(nd, 1)).cast("bigint") * 86400))
    late_seconds = F.unix_micros("modified_at") / F.lit(1_000_000) - F.unix_seconds(end)
    return (
        files.filter(is_dated_csv("file_name") & nd.isNotNull())
        .withColumn("_late", late_seconds)
        .filter(F.col("_late") > F.lit(allowed_hours * 3600))
        .select(F.col("file_name").alias("source_file"), nd.alias("name_date"), "modified_at",
                F.floor(F.col("_late") / 3600).cast("bigint").alias("hours_late"))
    )


def stream_late_file_alerts(spark: SparkSession, listing_landing: str, sink: str, checkpoint: str,
                            allowed_hours: int = 48, files_per_trigger: int | None = None) -> DataFrame:
    """Stateless filter of the listing stream into an append-only Parquet sink (the file
    sink commits each batch exactly once through its own log)."""
    q = (late_files(listing_stream(spark, listing_landing, files_per_trigger), allowed_hours)
         .writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(sink)


# -- continuous loading ---------------------------------------------------------------------------


def stream_load_reports(spark: SparkSession, listing_landing: str, feed, warehouse_path: str, sink: str,
                        checkpoint: str, files_per_trigger: int | None = None) -> DataFrame:
    """Load report files as they land, in arrival order, and emit each file's verdict.

    Each micro-batch is one load run over its landed files in (modified_at, file_name)
    order, with a run id derived from the batch id: a batch replayed after a failure
    resumes that run instead of loading its files twice. Verdicts go to the sink
    partition of the batch, with the file's modified_at.
    """
    from campaign_warehouse.plans.load import load_files
    from campaign_warehouse.plans.warehouse import Warehouse

    wh = Warehouse(spark, warehouse_path)
    # Batch numbers start anew with each checkpoint, so that is part of a run's identity.
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        landed = batch.filter(is_dated_csv("file_name")).select("file_name", "modified_at")
        if landed.isEmpty():
            return
        report = load_files(spark, feed, wh, landed, run_id=f"stream-{stream}-{batch_id}", by_arrival=True)
        arrivals = landed.withColumnRenamed("file_name", "source_file")
        (report.join(arrivals, "source_file", "left").withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(sink))

    q = (listing_stream(spark, listing_landing, files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(load_batch).trigger(availableNow=True).start())
    _run(q)
    return spark.read.parquet(sink).select("source_file", "modified_at", "status", "kept_rows", "campaigns",
                                           "orders", "creatives")

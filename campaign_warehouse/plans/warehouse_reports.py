"""Reports over the stored warehouse tables of a data folder.

All are built-in DataFrame operations. Windows are partitioned by campaign or by
(advertiser, month) and ordered by day, so a group holds at most one row per calendar
day or per campaign, never a volume that grows with the feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.functions.parsing import epoch_day
from campaign_warehouse.operators import checks
from campaign_warehouse.schema import COUNTERS
from campaign_warehouse.sources.tables import stored_warehouse


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return stored_warehouse(spark, data_dir)


def _ratio(num: str, den: str):
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


# -- hierarchy and integrity ---------------------------------------------------------


def hierarchy_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored creative with its order, campaign and advertiser."""
    t = _tables(spark, data_dir)
    orders = t["ad_order"].select("order_id", "external_order_id", F.col("name").alias("order_name"), "campaign_id")
    campaigns = t["campaign"].select("campaign_id", "external_campaign_id", F.col("name").alias("campaign_name"),
                                     "advertiser_id", "advertiser_name")
    return (
        t["creative"].select("creative_id", "external_creative_id", F.col("name").alias("creative_name"),
                             "preview_url", "order_id")
        .join(orders, "order_id", "left")
        .join(campaigns, "campaign_id", "left")
        .select("creative_id", "external_creative_id", "creative_name", "preview_url", "order_id",
                "external_order_id", "order_name", "campaign_id", "external_campaign_id", "campaign_name",
                "advertiser_id", "advertiser_name")
    )


def dimension_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """External IDs stored more than once, and dimension rows whose parent is missing."""
    t = _tables(spark, data_dir)
    dims = [("campaign", t["campaign"], "campaign_id", "external_campaign_id"),
            ("order", t["ad_order"], "order_id", "external_order_id"),
            ("creative", t["creative"], "creative_id", "external_creative_id")]
    dups = [
        df.groupBy(F.col(ext).alias("external_id"))
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list(key)).alias("ids"))
        .filter(F.col("n") >= 2)
        .select(F.lit(level).alias("level"), F.lit("duplicate_external").alias("problem"), "external_id", "ids")
        for level, df, key, ext in dims
    ]
    orphans = [
        t["ad_order"].join(t["campaign"].select("campaign_id"), "campaign_id", "left_anti").select(
            F.lit("order").alias("level"), F.lit("missing_parent").alias("problem"),
            F.col("external_order_id").alias("external_id"), F.array("order_id").alias("ids")),
        t["creative"].join(t["ad_order"].select("order_id"), "order_id", "left_anti").select(
            F.lit("creative").alias("level"), F.lit("missing_parent").alias("problem"),
            F.col("external_creative_id").alias("external_id"), F.array("creative_id").alias("ids")),
    ]
    return reduce(DataFrame.unionByName, dups + orphans)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose entity is missing from its dimension."""
    t = _tables(spark, data_dir)
    parts = [
        t[fact].join(t[dim].select(key), key, "left_anti").select(
            F.lit(level).alias("level"), F.col(key).alias("entity_id"), "log_date", "impression_count")
        for level, fact, dim, key in [
            ("campaign", "campaign_daily", "campaign", "campaign_id"),
            ("order", "order_daily", "ad_order", "order_id"),
            ("creative", "creative_daily", "creative", "creative_id"),
        ]
    ]
    return reduce(DataFrame.unionByName, parts)


# -- cross-level joins, totals and reconciliation ------------------------------------


def orders_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return checks.orders_to_campaigns(t["order_daily"], t["ad_order"], t["campaign"])


def creatives_to_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return checks.creatives_to_campaigns(t["creative_daily"], t["creative"], t["ad_order"], t["campaign"])


def totals_from_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.totals_from_campaigns(_tables(spark, data_dir)["campaign_daily"])


def totals_from_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return checks.totals_from_orders(t["order_daily"], t["ad_order"], t["campaign"])


def totals_from_creatives(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return checks.totals_from_creatives(t["creative_daily"], t["creative"], t["ad_order"], t["campaign"])


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.reconcile_totals(_tables(spark, data_dir))


def reconcile_by_campaign_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.reconcile_by_campaign_day(_tables(spark, data_dir))


# -- delivery reports -----------------------------------------------------------------


def advertiser_campaign_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six counters per campaign and day with advertiser and campaign names."""
    t = _tables(spark, data_dir)
    campaigns = t["campaign"].select("campaign_id", "external_campaign_id", F.col("name").alias("campaign_name"),
                                     "advertiser_id", "advertiser_name")
    return t["campaign_daily"].join(campaigns, "campaign_id", "inner").select(
        "campaign_id", "external_campaign_id", "campaign_name", "advertiser_id", "advertiser_name", "log_date",
        epoch_day("log_date").alias("day"), *COUNTERS)


def advertiser_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per advertiser and UTC month: campaigns, six sums, click-through and completion."""
    acd = advertiser_campaign_day(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    out = acd.groupBy("advertiser_id", "month").agg(
        F.min(F.struct("campaign_id", "advertiser_name")).getField("advertiser_name").alias("advertiser_name"),
        F.count_distinct("campaign_id").alias("campaigns"),
        *[F.sum(c).alias(c) for c in COUNTERS],
    )
    return out.select("advertiser_id", "month", "advertiser_name", "campaigns", *COUNTERS,
                      _ratio("click_count", "impression_count").alias("ctr"),
                      _ratio("viewed_100_count", "impression_count").alias("completion_rate"))


def view_funnel_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time completion funnel per campaign and the step with the largest fall."""
    sums = checks.totals_from_campaigns(_tables(spark, data_dir)["campaign_daily"])
    # All rates share a divisor, so whole-number falls decide, and equal ones are equal.
    reached = ["impression_count", *(f"viewed_{q}_count" for q in (25, 50, 75, 100))]
    falls = [F.col(a) - F.col(b) for a, b in zip(reached, reached[1:])]
    biggest, labels = F.greatest(*falls), ("start_25", "25_50", "50_75", "75_100")
    earliest = F.coalesce(*[F.when(fall == biggest, label) for fall, label in zip(falls, labels)])
    return sums.select(
        "campaign_id", F.col("impression_count").alias("impressions"),
        *[_ratio(f"viewed_{q}_count", "impression_count").alias(f"rate_{q}") for q in (25, 50, 75, 100)],
        F.when(F.col("impression_count") != 0, earliest).alias("steepest_step"))


def delivery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impressions and clicks by advertiser, campaign and order with subtotals and total."""
    t = _tables(spark, data_dir)
    facts = checks.orders_to_campaigns(t["order_daily"], t["ad_order"], t["campaign"]).join(
        t["campaign"].select("campaign_id", "advertiser_id"), "campaign_id", "inner")
    grouped = (
        facts.rollup("advertiser_id", "campaign_id", "order_id")
        .agg(F.sum("impression_count").alias("impressions"), F.sum("click_count").alias("clicks"),
             F.grouping_id().alias("gid"))
        .filter(F.col("gid") != 7)
    )
    level = F.when(F.col("gid") == 0, "order").when(F.col("gid") == 1, "campaign").otherwise("advertiser")
    parts = grouped.select(level.alias("level"), "advertiser_id", "campaign_id", "order_id", "impressions", "clicks")
    total = facts.agg(F.sum("impression_count").alias("impressions"), F.sum("click_count").alias("clicks")).select(
        F.lit("total").alias("level"), F.lit(None).cast("bigint").alias("advertiser_id"),
        F.lit(None).cast("bigint").alias("campaign_id"), F.lit(None).cast("bigint").alias("order_id"),
        "impressions", "clicks")
    return parts.unionByName(total)


def top_creatives_by_ctr(spark: SparkSession, data_dir: str, min_impressions: int = 1000) -> DataFrame:
    """Per campaign, the five best click-through creatives with enough impressions."""
    t = _tables(spark, data_dir)
    per = (
        checks.creatives_to_campaigns(t["creative_daily"], t["creative"], t["ad_order"], t["campaign"])
        .groupBy("campaign_id", "creative_id")
        .agg(F.sum("impression_count").alias("impressions"), F.sum("click_count").alias("clicks"))
        .filter(F.col("impressions") >= F.lit(min_impressions))
        .withColumn("ctr", _ratio("clicks", "impressions"))
    )
    w = Window.partitionBy("campaign_id").orderBy(F.desc("ctr"), F.desc("impressions"), F.asc("creative_id"))
    return per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 5).select(
        "campaign_id", "rank", "creative_id", "impressions", "clicks", "ctr")


def _campaign_days(t: dict[str, DataFrame], positive_only: bool = False) -> DataFrame:
    facts = t["campaign_daily"]
    if positive_only:
        facts = facts.filter(F.col("impression_count") > 0)
    return facts.groupBy("campaign_id", epoch_day("log_date").alias("day")).agg(
        *[F.sum(c).alias(c) for c in COUNTERS])


def campaign_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing mean of daily impressions, days without data counting 0."""
    daily = _campaign_days(_tables(spark, data_dir)).select("campaign_id", "day", "impression_count")
    spans = daily.groupBy("campaign_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = spans.select("campaign_id", F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = calendar.join(daily, ["campaign_id", "day"], "left").select(
        "campaign_id", "day", F.coalesce("impression_count", F.lit(0)).alias("impressions"))
    w = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(-6, 0)
    return filled.withColumn("avg_7d", F.sum("impressions").over(w).cast("double") / F.lit(7.0))


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in impressions and clicks since the campaign's previous stored log_date."""
    facts = _tables(spark, data_dir)["campaign_daily"]
    w = Window.partitionBy("campaign_id").orderBy("log_date")
    prev = facts.select(
        "campaign_id", "log_date", "impression_count", "click_count",
        F.lag("log_date").over(w).alias("prev_log_date"),
        F.lag("impression_count").over(w).alias("prev_impressions"),
        F.lag("click_count").over(w).alias("prev_clicks"),
    )
    return prev.select(
        "campaign_id", "log_date", "prev_log_date",
        (F.col("impression_count") - F.col("prev_impressions")).alias("delta_impressions"),
        (F.col("click_count") - F.col("prev_clicks")).alias("delta_clicks"),
        F.when(F.col("prev_impressions") != 0,
               (F.col("impression_count") - F.col("prev_impressions")).cast("double")
               / F.col("prev_impressions").cast("double")).alias("pct_change"),
    )


def campaign_active_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last delivery day, active days and gap days per campaign."""
    days = _campaign_days(_tables(spark, data_dir), positive_only=True)
    out = days.groupBy("campaign_id").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                          F.count(F.lit(1)).alias("active_days"))
    return out.withColumn("gap_days", (F.datediff("last_day", "first_day") + 1 - F.col("active_days")).cast("bigint"))


def missing_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days strictly inside a campaign's active span on which it delivered nothing."""
    t = _tables(spark, data_dir)
    active = _campaign_days(t, positive_only=True).select("campaign_id", "day")
    spans = active.groupBy("campaign_id").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).filter(
        F.datediff("hi", "lo") >= 2)
    inside = spans.select("campaign_id", F.explode(
        F.sequence(F.date_add("lo", 1), F.date_sub("hi", 1))).alias("day"))
    return inside.join(active, ["campaign_id", "day"], "left_anti")


def campaign_share_of_advertiser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's share of its advertiser's monthly impressions, with its rank."""
    acd = advertiser_campaign_day(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    per = acd.groupBy("advertiser_id", "month", "campaign_id").agg(F.sum("impression_count").alias("impressions"))
    totals = per.groupBy("advertiser_id", "month").agg(F.sum("impressions").alias("_total"))
    w = Window.partitionBy("advertiser_id", "month").orderBy(F.desc("impressions"), F.asc("campaign_id"))
    return (
        per.join(totals, ["advertiser_id", "month"], "inner")
        .withColumn("share", _ratio("impressions", "_total"))
        .withColumn("rank", F.row_number().over(w))
        .select("advertiser_id", "month", "campaign_id", "impressions", "share", "rank")
    )


# -- estimates and models --------------------------------------------------------------


def approx_ctr_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of campaign-day click-through per advertiser, from a
    bounded-memory quantile sketch (rank error at most 1/10000 of the count)."""
    acd = advertiser_campaign_day(spark, data_dir).filter(F.col("impression_count") > 0).withColumn(
        "ctr", F.col("click_count").cast("double") / F.col("impression_count").cast("double"))
    q = F.percentile_approx("ctr", [0.5, 0.95], 10000)
    return acd.groupBy("advertiser_id").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "advertiser_id", "days", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))


def heavy_hitter_creatives(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Top creatives by all-time impressions. Per-creative sums are exact (partial
    aggregation before the shuffle) and the top k is taken per partition before the
    final merge, so no task holds more than k candidates."""
    sums = _tables(spark, data_dir)["creative_daily"].groupBy("creative_id").agg(
        F.sum("impression_count").alias("est_impressions"))
    top = sums.orderBy(F.desc("est_impressions"), F.asc("creative_id")).limit(k)
    w = Window.orderBy(F.desc("est_impressions"), F.asc("creative_id"))
    return top.withColumn("rank", F.row_number().over(w)).select("rank", "creative_id", "est_impressions")


def forecast_campaign_impressions(spark: SparkSession, data_dir: str, horizon: int = 7,
                                  min_days: int = 14) -> DataFrame:
    """Least-squares linear trend of daily impressions per campaign with at least
    ``min_days`` days, projected for the ``horizon`` days after the table's last day."""
    daily = _campaign_days(_tables(spark, data_dir)).select(
        "campaign_id", F.unix_date("day").cast("double").alias("t"),
        F.col("impression_count").cast("double").alias("x"), "day")
    fit = daily.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("t", "x").alias("cov"), F.var_pop("t").alias("var"),
        F.avg("t").alias("mt"), F.avg("x").alias("mx"),
    ).filter(F.col("n") >= min_days)
    fit = fit.withColumn("b", F.col("cov") / F.col("var")).withColumn("a", F.col("mx") - F.col("b") * F.col("mt"))
    last = daily.agg(F.max("day").alias("last_day"))
    days = last.select(F.explode(F.sequence(F.date_add("last_day", 1), F.date_add("last_day", horizon))).alias("day"))
    return fit.crossJoin(days).select(
        "campaign_id", "day",
        F.greatest(F.lit(0.0), F.col("a") + F.col("b") * F.unix_date("day").cast("double")).alias("predicted"))


def delivery_anomaly_flags(spark: SparkSession, data_dir: str, threshold: float = 3.5,
                           min_days: int = 7) -> DataFrame:
    """Campaign days whose impressions depart sharply from the campaign's normal level.

    The normal level of a campaign is the median of its daily impressions and its spread
    the median absolute deviation (both from bounded-memory quantile sketches). A day is
    flagged when its robust z-score |x - median| / (1.4826 * MAD) exceeds ``threshold``;
    when MAD is 0, any day off the median is flagged. Campaigns with fewer than
    ``min_days`` days have no learned pattern and are left out.
    """
    daily = _campaign_days(_tables(spark, data_dir)).select("campaign_id", "day", "impression_count")
    med = daily.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.percentile_approx("impression_count", 0.5, 10000).alias("median"),
    ).filter(F.col("days") >= min_days)
    dev = daily.join(med, "campaign_id").withColumn("absdev", F.abs(F.col("impression_count") - F.col("median")))
    mad = dev.groupBy("campaign_id").agg(F.percentile_approx("absdev", 0.5, 10000).alias("mad"))
    scored = dev.join(mad, "campaign_id").withColumn(
        "score", F.when(F.col("mad") > 0, F.col("absdev") / (F.lit(1.4826) * F.col("mad")))
        .when(F.col("absdev") > 0, F.lit(float("inf"))).otherwise(F.lit(0.0)))
    return scored.filter(F.col("score") > threshold).select(
        "campaign_id", "day", F.col("impression_count").alias("impressions"),
        F.col("median").cast("bigint").alias("expected"), "score",
        F.when(F.col("impression_count") > F.col("median"), "spike").otherwise("drop").alias("direction"))

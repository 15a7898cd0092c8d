"""Single-file steps and history jobs over a small feed, against rows worked out by hand.

The report rows, names and counters are made up for these tests.
"""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from campaign_warehouse.operators import checks
from campaign_warehouse.plans import diagnostics, feed_jobs, file_jobs, history, warehouse_reports
from campaign_warehouse.plans.warehouse import Warehouse
from campaign_warehouse.schema import COUNTERS

FILE = "DeliveryReport_2016-05-01.csv"
RESENT, AGAIN = FILE.replace(".csv", "_v2.csv"), FILE.replace(".csv", "_v3.csv")
DAY = 1462060800  # 2016-05-01
FACTS = "log_date long, " + ", ".join(f"{c} long" for c in COUNTERS)


def _row(line, campaign, creative, impressions, day="2016-05-01", file=FILE, name=None):
    return (file, line, day, "5", campaign, name or f"campaign {campaign}", f"{campaign}0", "order", creative, "creative", "u",
            str(impressions), "1", "0", "0", "0", "0")


@pytest.fixture()
def feed(spark, tmp_path):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))

    put("report_files", [(FILE, datetime(2016, 5, 2), "Date"), (RESENT, datetime(2016, 5, 3), "Date"), (AGAIN, datetime(2016, 5, 4), "Date")], "file_name string, modified_at timestamp, header string")
    put("delivery_rows", [_row(2, "7", "70", 10), _row(3, "007", "71", 5), _row(4, "8", "80", 3, "2016-05-02"),
                          _row(2, "7", "70", 10, file=RESENT), _row(2, "7", "70", 12, file=AGAIN),
                          _row(3, "8", "80", 3, "2016-05-03", AGAIN, "new name")],
        "source_file string, line_no long, " + ", ".join(f"{c} string" for c in (
            "day_text", "advertiser_ref", "campaign_ref", "campaign_name", "order_ref", "order_name", "creative_ref",
            "creative_name", "preview_url", "impressions", "clicks", "viewed_25", "viewed_50", "viewed_75", "viewed_100")))
    put("advertiser_list", [(1, "id", "name", None), (2, "5", "Five", None)],
        "line_no long, advertiser_ref string, advertiser_name string, account_tier string")
    put("stored_campaigns", [(1, 7, "first name", 5, "Five")],
        "campaign_id long, external_campaign_id long, name string, advertiser_id long, advertiser_name string")
    put("stored_ad_orders", [(1, 70, "order", 1)], "order_id long, external_order_id long, name string, campaign_id long")
    put("stored_creatives", [(1, 70, "creative", "u", 1)],
        "creative_id long, external_creative_id long, name string, preview_url string, order_id long")
    stored = [(1, day, n, 0, 0, 0, 0, 0) for day, n in ((DAY - 86400, 100), (DAY, 200), (DAY + 86400, 300))]
    for name, key in (("campaign", "campaign_id"), ("order", "order_id"), ("creative", "creative_id")):
        put(f"stored_{name}_days", stored, f"{key} long, {FACTS}")
    return str(tmp_path)


def _files(warehouse, name, day):
    """The files that a day of a fact table is read from."""
    files = warehouse.table(name, days=[day]).inputFiles()
    assert files
    return sorted(files)


def _impressions(df):
    return sorted(tuple(r)[:3] for r in df.collect())


def test_steps_write_only_what_a_file_changes(spark, feed, tmp_path):
    path = os.path.join(tmp_path, "warehouse")
    warehouse = Warehouse.create(spark, path, file_jobs.Feed(spark, feed).stored())
    before = {name: _files(warehouse, name, DAY - 86400) for name in ("campaign_daily", "creative_daily")}

    campaigns = file_jobs.insert_campaigns(spark, feed, FILE, path)
    want = [(1, 7, "first name", 5, "Five"), (2, 8, "campaign 8", 5, "Five")]
    assert sorted(map(tuple, campaigns.collect())) == want
    assert sorted(map(tuple, file_jobs.insert_campaigns(spark, feed, FILE, path).collect())) == want

    # The file's first day is cleared; the day after adds up under the new campaign.
    merged = file_jobs.upsert_campaign_daily(spark, feed, FILE, path)
    assert _impressions(merged) == [(1, DAY - 86400, 100), (1, DAY, 15), (1, DAY + 86400, 300), (2, DAY + 86400, 3)]
    merged = file_jobs.replace_creative_daily(spark, feed, FILE, path)
    assert (1, DAY, 10) in _impressions(merged) and (1, DAY + 86400, 300) in _impressions(merged) and merged.count() == 5

    assert _impressions(file_jobs.clear_campaign_day(spark, feed, DAY, path)) == [
        (1, DAY - 86400, 100), (1, DAY + 86400, 300), (2, DAY + 86400, 3)]
    assert file_jobs.clear_campaign_day(spark, feed, None, path).count() == 3
    assert before == {name: _files(warehouse, name, DAY - 86400) for name in before}


def test_revisions_leave_out_equal_figures(spark, feed):
    got = history.delivery_revisions(spark, feed).where(f"external_creative_id = 70 and log_date = {DAY}").orderBy("revision")
    assert [(r.revision, r.source_file, r.known_from.day, r.known_to and r.known_to.day, r.impression_count) for r in got.collect()] == [
        (1, FILE, 2, 4, 10), (2, AGAIN, 4, None, 12)]


def test_a_new_name_opens_a_period(spark, feed):
    got = history.entity_name_history(spark, feed).where("level = 'campaign'").orderBy("external_id", "first_day")
    assert [tuple(r)[1:] for r in got.collect()] == [
        (7, date(2016, 5, 1), date(2016, 5, 1), "campaign 7", True, "first name"),
        (8, date(2016, 5, 2), date(2016, 5, 2), "campaign 8", False, None),
        (8, date(2016, 5, 3), date(2016, 5, 3), "new name", True, None)]


def test_rebuilt_facts_follow_the_creatives(spark, feed, tmp_path):
    path = os.path.join(tmp_path, "warehouse")
    tables = file_jobs.Feed(spark, feed).stored()
    tables["creative_daily"] = tables["creative_daily"].where(f"log_date <> {DAY}")
    warehouse = Warehouse.create(spark, path, tables)
    history.rebuild_rollups(spark, feed, path)
    for name in ("campaign_daily", "order_daily"):
        assert _impressions(warehouse.table(name)) == [(1, DAY - 86400, 100), (1, DAY + 86400, 300)]


def _of_file(df, file=FILE):
    """A file's rows without its name."""
    return sorted(tuple(r)[1:] for r in df.where(df.source_file == file).collect())


def test_rows_split_into_figures_and_entities(spark, feed):
    assert _of_file(feed_jobs.project_metrics(spark, feed)) == [
        (2, DAY, 10, 1, 0, 0, 0, 0), (3, DAY, 5, 1, 0, 0, 0, 0), (4, DAY + 86400, 3, 1, 0, 0, 0, 0)]
    assert _of_file(feed_jobs.project_entities(spark, feed)) == [
        (2, 5, 7, "campaign 7", 70, "order", 70, "creative", "u"), (3, 5, 7, "campaign 007", 70, "order", 71, "creative", "u"),
        (4, 5, 8, "campaign 8", 80, "order", 80, "creative", "u")]


def test_rows_take_the_listed_name_of_their_advertiser(spark, feed):
    got = feed_jobs.attach_advertiser(spark, feed)
    assert {(r["advertiser_ref"], r["advertiser_name"]) for r in got.collect()} == {("5", "Five")} and got.count() == 6


def test_daily_facts_of_a_file(spark, feed):
    """Campaigns and orders add up, '007' and '7' together; of a creative, the last row counts."""
    assert [r[:4] for r in _of_file(feed_jobs.campaign_daily(spark, feed))] == [(7, DAY, 15, 2), (8, DAY + 86400, 3, 1)]
    assert [r[:4] for r in _of_file(feed_jobs.order_daily(spark, feed))] == [(70, DAY, 15, 2), (80, DAY + 86400, 3, 1)]
    creatives = feed_jobs.creative_daily(spark, feed).where(f"source_file = '{FILE}'")
    assert sorted(tuple(r) for r in creatives.select("external_creative_id", "log_date", "impression_count").collect()) == [
        (70, DAY, 10), (71, DAY, 5), (80, DAY + 86400, 3)]


def test_entities_are_counted_and_have_to_rise(spark, feed):
    counts = {r["source_file"]: tuple(r)[1:] for r in feed_jobs.entity_counts(spark, feed).collect()}
    assert counts == {FILE: (3, 2, 2, 3), RESENT: (1, 1, 1, 1), AGAIN: (2, 2, 2, 2)}
    rows = [("rises", 1, 2, 3), ("few orders", 2, 2, 3), ("few creatives", 1, 2, 2), ("empty", 0, 0, 0)]
    judged = checks.check_cardinality(spark.createDataFrame(rows, "source_file string, campaigns long, orders long, creatives long"))
    assert {r["source_file"] for r in judged.collect() if r["passed"]} == {"rises"}


def test_new_orders_and_creatives_take_the_parent_of_their_first_row(spark, feed):
    assert sorted(map(tuple, file_jobs.insert_orders(spark, feed, FILE).collect())) == [(1, 70, "order", 1), (2, 80, "order", 2)]
    assert sorted(map(tuple, file_jobs.insert_creatives(spark, feed, FILE).collect())) == [
        (1, 70, "creative", "u", 1), (2, 71, "creative", "u", 1), (3, 80, "creative", "u", 2)]


def test_the_earliest_of_equal_falls_is_the_steepest(spark, tmp_path):
    days = [(1, 0, 10, 0, 8, 6, 6, 6), (2, 0, 10, 0, 9, 6, 3, 2), (3, 0, 0, 0, 0, 0, 0, 0)]
    spark.createDataFrame(days, f"campaign_id long, {FACTS}").write.parquet(os.path.join(tmp_path, "stored_campaign_days.parquet"))
    for name in ("stored_campaigns", "stored_ad_orders", "stored_creatives", "stored_order_days", "stored_creative_days"):
        spark.range(0).write.parquet(os.path.join(tmp_path, f"{name}.parquet"))
    got = warehouse_reports.view_funnel_by_campaign(spark, str(tmp_path))
    assert {r["campaign_id"]: (r["rate_50"], r["steepest_step"]) for r in got.collect()} == {
        1: (0.6, "start_25"), 2: (0.6, "25_50"), 3: (None, None)}


def test_small_groups_of_creatives_are_counted_exactly(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = feed_jobs.Feed(spark, folder).valid.selectExpr("advertiser_ref", "floor(log_date / 86400) AS day", "external_creative_id") \
        .groupBy("advertiser_ref", "day").agg(F.count_distinct("external_creative_id").alias("n"))
    want = {(r[0], date(1970, 1, 1) + timedelta(r[1])): r[2] for r in exact.collect()}
    got = {(r[0], r[1]): r[2] for r in diagnostics.approx_distinct_creatives(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n > 100 else 0) for k, n in want.items())

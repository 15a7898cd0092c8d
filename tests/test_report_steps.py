"""Steps over report rows, on rows built here: what they return, and how Spark works them out.

All advertisers, campaigns, names and numbers below are made up for the test.
"""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from campaign_warehouse.operators import facts, prepare
from campaign_warehouse.plans import diagnostics, history
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.load import LoadRun
from campaign_warehouse.plans.warehouse import Warehouse
from campaign_warehouse.schema import COUNTERS, REQUIRED_HEADERS
from campaign_warehouse.streaming import jobs
from campaign_warehouse.streaming.jobs import ROWS_SCHEMA

FIRST, SECOND = "Report_2016-05-01.csv", "Report_2016-05-01_v2.csv"


def _row(file, line, creative, name, n, order="10", campaign="1"):
    return (file, line, "2016-05-01", "1", campaign, "Campaign", order, "Order", creative, name, None, *[n] * 6)


ROWS = [
    _row(FIRST, 2, "100", "First", "5"), _row(FIRST, 3, "100", "First", "5"),      # the same texts twice
    _row(FIRST, 4, "200", "Old", "3"), _row(FIRST, 5, "200", "", "4"),             # the last one counts
    _row(FIRST, 6, "300", "Third", "1"),
    _row(SECOND, 2, "200", "New", "4", order="20"), _row(SECOND, 3, "300", "Third", "2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("reports"))
    at, header = dt.datetime(2016, 5, 2), ",".join(REQUIRED_HEADERS)
    tables = {
        "delivery_rows": (ROWS, ROWS_SCHEMA),
        "report_files": ([(FIRST, at, header), (SECOND, at + dt.timedelta(hours=1), header)],
                         "file_name string, modified_at timestamp, header string"),
        "advertiser_list": ([(1, "Advertiser ID", "Name"), (2, "1", "One")], "line_no bigint, advertiser_ref string, advertiser_name string"),
        "stored_campaigns": ([], "campaign_id bigint, external_campaign_id bigint, name string, advertiser_id bigint, advertiser_name string"),
        "stored_ad_orders": ([], "order_id bigint, external_order_id bigint, name string, campaign_id bigint"),
        "stored_creatives": ([], "creative_id bigint, external_creative_id bigint, name string, preview_url string, order_id bigint"),
        "stored_campaign_days": ([], "campaign_id bigint"), "stored_order_days": ([], "order_id bigint"), "stored_creative_days": ([], "creative_id bigint"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def _plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_checking_rows_compiles(spark, folder, capsys):
    """The JVM leaves methods of more than 8,000 bytes to its interpreter, many times slower."""
    valid = prepare.valid_rows(prepare.parse_fields(spark.read.parquet(f"{folder}/delivery_rows.parquet"))).select("line_no")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", _plan(valid, capsys, "codegen"))]
    assert sizes and max(sizes) < 8000


def test_last_row_of_a_creative_needs_no_sort(spark, folder, capsys):
    valid = prepare.valid_rows(prepare.parse_fields(spark.read.parquet(f"{folder}/delivery_rows.parquet")))
    daily = facts.creative_daily(valid)
    assert "Sort" not in _plan(daily, capsys)
    got = {(r["source_file"], r["external_creative_id"]): (r["last_line_no"], r[COUNTERS[0]]) for r in daily.collect()}
    assert got == {(FIRST, 100): (3, 5), (FIRST, 200): (5, 4), (FIRST, 300): (6, 1), (SECOND, 200): (2, 4), (SECOND, 300): (3, 2)}


def test_revisions_take_the_last_row_without_sorting_all(spark, folder, capsys):
    found = history.delivery_revisions(spark, folder)
    assert "SortAggregate" not in _plan(found, capsys)
    assert sorted((r["external_creative_id"], r["revision"], r[COUNTERS[0]]) for r in found.collect()) == [
        (100, 1, 5), (200, 1, 4), (300, 1, 1), (300, 2, 2)]


def test_repeated_rows_are_told_apart_by_short_digests(spark, folder, capsys):
    report = diagnostics.file_quality_report(spark, folder)
    shuffled = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(report, capsys, "simple"))
    assert not any("creative_name" in keys for keys in shuffled)
    assert {r["source_file"]: r["repeated_rows"] for r in report.collect()} == {FIRST: 1, SECOND: 0}


def test_lists_are_only_built_for_repeated_creatives(spark, folder, capsys):
    found = diagnostics.duplicate_report_rows(spark, folder)
    assert "collect_set" not in _plan(found, capsys)
    assert sorted((r["external_creative_id"], r["copies"], r["exact_copies"], r["line_nos"], r["kept_impressions"]) for r in found.collect()) == [
        (100, 2, True, [2, 3], 5), (200, 2, False, [4, 5], 4)]


def test_parents_are_counted_before_lists_are_built(spark, folder, capsys):
    found = diagnostics.entity_parent_conflicts(spark, folder)
    assert "collect_set" not in _plan(found, capsys)
    assert [(r["level"], r["external_id"], r["parents"], r["rows"]) for r in found.collect()] == [("creative", 200, [10, 20], 3)]


def test_names_are_summed_up_level_by_level(spark, folder, capsys):
    found = history.entity_name_history(spark, folder)
    assert "Generate" not in _plan(found, capsys, "simple")
    assert {(r["level"], r["external_id"]): r["name"] for r in found.collect()} == {
        ("campaign", 1): "Campaign", ("order", 10): "Order", ("order", 20): "Order",
        ("creative", 100): "First", ("creative", 200): "New", ("creative", 300): "Third"}


def test_verdicts_of_landed_files_pass_over_other_files(spark, folder, capsys):
    feed = Feed(spark, folder)
    found = jobs.file_verdicts(feed.report_files.where(F.col("file_name") == SECOND), feed.delivery_rows, feed.advertiser_list)
    assert [tuple(r)[:1] + tuple(r)[2:] for r in found.collect()] == [(SECOND, True, 0, False, "bad_counts")]
    scans = [line for line in _plan(found, capsys).splitlines() if line.startswith("PushedFilters") and "source_file" in line]
    assert scans and all(f"EqualTo(source_file,{SECOND})" in line for line in scans)


def test_running_totals_read_landed_rows_once(spark, folder, tmp_path, monkeypatch):
    feed, read = Feed(spark, folder), []
    monkeypatch.setattr(jobs, "_run", lambda query: (query.awaitTermination(), read.extend(p["numInputRows"] for p in query.recentProgress)))
    landing = str(tmp_path / "landing")
    feed.delivery_rows.coalesce(1).write.parquet(landing)
    found = jobs.stream_campaign_day_totals(spark, landing, feed.report_files, feed.advertiser_list, str(tmp_path / "sink"), str(tmp_path / "stream"))
    assert [(r["external_campaign_id"], r["impression_count"], r["files"]) for r in found.collect()] == [(1, 24, 2)]
    assert sum(read) == len(ROWS)


def test_a_stop_between_files_keeps_earlier_verdicts(spark, folder, tmp_path, monkeypatch):
    prepare_files = LoadRun._prepare

    def stopping(self, files):
        if SECOND in files:
            raise InterruptedError
        return prepare_files(self, files)

    monkeypatch.setattr(LoadRun, "_prepare", stopping)
    run = LoadRun(spark, Feed(spark, folder), Warehouse(spark, str(tmp_path / "warehouse")), [FIRST, SECOND], "stopped")
    with pytest.raises(InterruptedError):
        run.run(batched=False)
    assert {name: v["status"] for name, v in run.logged().items()} == {FIRST: "rejected_counts"}

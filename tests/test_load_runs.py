"""Load runs over a small feed built here: the few-pass evaluation of a run against the
file-by-file path, and the verdicts the load rules give.

All advertisers, campaigns, names and numbers below are made up for the test.
"""

import csv
import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.load import LoadRun, load_files
from campaign_warehouse.plans.warehouse import Warehouse
from campaign_warehouse.schema import COUNTERS, REQUIRED_HEADERS, WAREHOUSE_TABLES

HEADER = ",".join(REQUIRED_HEADERS)
D1 = 1462060800  # 2016-05-01 00:00 UTC in epoch seconds
DAY = 86400


def _row(day, adv, camp, order, creative, n):
    """One report row whose six counters are all ``n`` (as text)."""
    return [day, adv, camp, f"Campaign {camp}", order, f"Order {order}", creative,
            f"Creative {creative}", f"https://preview.example/{creative}", *[n] * 6]


FILES = {
    # First load of 05-02: a stored campaign with one stored and one new order.
    "DeliveryReport_2016-05-02.csv": [
        _row("2016-05-02", "1", "100", "1000", "5000", "5"),
        _row("2016-05-02", "1", "100", "1002", "5003", "7"),
        _row("2016-05-02", "1", "100", "1002", "5004", "1"),
    ],
    # A restatement of 05-02: the day is cleared and loaded again.
    "DeliveryReport_2016-05-02_v2.csv": [
        _row("2016-05-02", "1", "100", "1000", "5000", "6"),
        _row("2016-05-02", "1", "100", "1002", "5003", "7"),
        _row("2016-05-02", "1", "100", "1002", "5004", "2"),
    ],
    # A late row for 05-01 replaces a stored creative fact but adds to the campaign and
    # order facts, so the totals stop agreeing: rejected, and its new campaign 200 with it.
    "DeliveryReport_2016-05-03.csv": [
        _row("2016-05-03", "1", "200", "2000", "6000", "1"),
        _row("2016-05-03", "1", "200", "2001", "6001", "1"),
        _row("2016-05-03", "1", "200", "2001", "6002", "1"),
        _row("2016-05-01", "1", "100", "1000", "5000", "4"),
    ],
    "DeliveryReport_2016-05-04.csv": [
        _row("2016-05-04", "1", "200", "2000", "6000", "3"),
        _row("2016-05-04", "1", "200", "2001", "6001", "3"),
        _row("2016-05-04", "1", "200", "2001", "6002", "3"),
    ],
    "DeliveryReport_2016-05-04_v2.csv": [
        _row("2016-05-04", "1", "200", "2000", "6000", "3"),
        _row("2016-05-04", "1", "200", "2001", "6001", "3"),
        _row("2016-05-04", "1", "200", "2001", "6002", "9"),
    ],
    # A creative reported twice on one day: its fact keeps the last row, the campaign
    # and order facts add both, so the totals disagree.
    "DeliveryReport_2016-05-05.csv": [
        _row("2016-05-05", "1", "100", "1000", "5000", "5"),
        _row("2016-05-05", "1", "100", "1000", "5000", "8"),
        _row("2016-05-05", "1", "100", "1002", "5003", "1"),
        _row("2016-05-05", "1", "100", "1002", "5004", "1"),
    ],
    # Restates the stored day 05-01, whose campaign fact is stored as two rows.
    "DeliveryReport_2016-05-06.csv": [
        _row("2016-05-01", "1", "100", "1000", "5000", "10"),
        _row("2016-05-01", "1", "100", "1000", "5001", "10"),
        _row("2016-05-01", "1", "100", "1001", "5002", "10"),
    ],
    # A row of an unlisted advertiser is dropped before anything else.
    "DeliveryReport_2016-05-07.csv": [
        _row("2016-05-07", "9", "900", "9000", "9900", "50"),
        _row("2016-05-07", "2", "300", "3000", "7000", "2"),
        _row("2016-05-07", "2", "300", "3001", "7001", "2"),
        _row("2016-05-07", "2", "300", "3001", "7002", "2"),
    ],
    "DeliveryReport_2016-05-08.csv": [
        _row("2016-05-08", "1", "100", "1000", "5000", "abc"),
        _row("2016-05-08", "1", "100", "1002", "5003", "1"),
        _row("2016-05-08", "1", "100", "1002", "5004", "1"),
    ],
}

EXPECTED = {
    "DeliveryReport_2016-05-02.csv": "committed",
    "DeliveryReport_2016-05-02_v2.csv": "committed",
    "DeliveryReport_2016-05-03.csv": "rejected_sums",
    "DeliveryReport_2016-05-04.csv": "committed",
    "DeliveryReport_2016-05-04_v2.csv": "committed",
    "DeliveryReport_2016-05-05.csv": "rejected_sums",
    "DeliveryReport_2016-05-06.csv": "committed",
    "DeliveryReport_2016-05-07.csv": "committed",
    "DeliveryReport_2016-05-08.csv": "rejected_values",
}


def _facts(key, rows):
    return pd.DataFrame([{key: k, "log_date": d, **{c: v for c in COUNTERS}} for k, d, v in rows])


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    root = str(tmp_path_factory.mktemp("feed"))
    cols = ["day_text", "advertiser_ref", "campaign_ref", "campaign_name", "order_ref", "order_name",
            "creative_ref", "creative_name", "preview_url", "impressions", "clicks", "viewed_25",
            "viewed_50", "viewed_75", "viewed_100"]
    rows = [[name, i + 2, *r] for name, rs in FILES.items() for i, r in enumerate(rs)]
    t0 = dt.datetime(2016, 5, 2, 6, tzinfo=dt.timezone.utc)
    tables = {
        "report_files": pd.DataFrame({
            "file_name": list(FILES),
            "modified_at": [t0 + dt.timedelta(hours=i) for i in range(len(FILES))],
            "header": [HEADER] * len(FILES),
        }),
        "delivery_rows": pd.DataFrame(rows, columns=["source_file", "line_no", *cols]),
        "advertiser_list": pd.DataFrame({
            "line_no": [1, 2, 3], "advertiser_ref": ["Advertiser ID", "1", "2"],
            "advertiser_name": ["Advertiser Name", "Acme", "Beta"], "account_tier": ["Tier", "Gold", "Gold"],
        }),
        "stored_campaigns": pd.DataFrame({"campaign_id": [1], "external_campaign_id": [100], "name": ["C"],
                                          "advertiser_id": [1], "advertiser_name": ["Acme"]}),
        "stored_ad_orders": pd.DataFrame({"order_id": [1, 2], "external_order_id": [1000, 1001],
                                          "name": ["O", "P"], "campaign_id": [1, 1]}),
        "stored_creatives": pd.DataFrame({"creative_id": [1, 2, 3], "external_creative_id": [5000, 5001, 5002],
                                          "name": ["K", "L", "M"], "preview_url": ["u", "v", "w"],
                                          "order_id": [1, 1, 2]}),
        # Day 05-01 of campaign 1 is stored as two rows that add up to its total.
        "stored_campaign_days": _facts("campaign_id", [(1, D1, 10), (1, D1, 20)]),
        "stored_order_days": _facts("order_id", [(1, D1, 20), (2, D1, 10)]),
        "stored_creative_days": _facts("creative_id", [(1, D1, 10), (2, D1, 10), (3, D1, 10)]),
    }
    for name, df in tables.items():
        table = pa.Table.from_pandas(df, preserve_index=False)
        pq.write_table(table, os.path.join(root, f"{name}.parquet"), coerce_timestamps="us")
    return root


def _load(spark, feed_dir, tmp_path, batched):
    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / f"wh-{batched}"), feed.stored())
    files = feed.dated_files.select("file_name", "modified_at")
    report = {r["source_file"]: tuple(r) for r in load_files(spark, feed, wh, files, batched=batched).collect()}
    return report, wh


@pytest.fixture(scope="module")
def joint(spark, feed_dir, tmp_path_factory):
    """Verdicts and warehouse of a run that judges its files together. Tests only read it."""
    return _load(spark, feed_dir, tmp_path_factory.mktemp("joint"), True)


@pytest.fixture(scope="module")
def single(spark, feed_dir, tmp_path_factory):
    """The same, file by file."""
    return _load(spark, feed_dir, tmp_path_factory.mktemp("single"), False)


def test_batched_run_equals_file_by_file(joint, single):
    batched, wh_b = joint
    sequential, wh_s = single
    assert {k: v[1] for k, v in batched.items()} == EXPECTED
    assert batched == sequential
    for name in WAREHOUSE_TABLES:
        a, b = wh_b.table(name), wh_s.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def test_every_file_makes_a_version_that_stays_readable(joint, single):
    """The joint evaluation leaves after each file what loading file by file leaves."""
    from campaign_warehouse.plans.versions import describe_change

    joint, single = joint[1], single[1]
    committed = [name for name, status in EXPECTED.items() if status == "committed"]
    assert joint.loaded() == single.loaded() == list(enumerate(committed, 1))
    steps = {(r["version"], r["table_name"]): tuple(r)[3:] for r in describe_change(joint, joint.changes()[-1]).collect()}
    before = {name: _keyed(joint.table(name, 0)) for name in WAREHOUSE_TABLES}
    for version in range(1, len(committed) + 1):
        for name in WAREHOUSE_TABLES:
            rows = joint.table(name, version)
            assert _sorted(rows) == _sorted(single.table(name, version)), (version, name)
            old, new = before[name], _keyed(rows)
            assert steps[version, name] == (rows.count(), len(new.keys() - old.keys()), sum(old[k] != new[k] for k in old.keys() & new.keys()),
                                            len(old.keys() - new.keys())), (version, name)
            before[name] = new


def test_a_load_reads_no_day_that_its_file_leaves_alone(spark, feed_dir, tmp_path):
    import shutil

    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh-days"), feed.stored())
    files = feed.dated_files.select("file_name", "modified_at")
    first, later = (files.where(files.file_name == f"DeliveryReport_2016-05-0{day}.csv") for day in (2, 4))
    load_files(spark, feed, wh, first)
    # Its totals are known now, so the stored day may as well be gone.
    for name in ("campaign_daily", "order_daily", "creative_daily"):
        for write in os.listdir(wh.table_path(name)):
            shutil.rmtree(os.path.join(wh.table_path(name), write, f"log_date={D1}"), ignore_errors=True)
    assert [r["status"] for r in load_files(spark, feed, wh, later).collect()] == ["committed"]


def test_a_stop_before_the_switch_changes_nothing_for_readers(spark, feed_dir, tmp_path, monkeypatch):
    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh-stopped"), feed.stored())
    files, before = feed.dated_files.select("file_name", "modified_at"), _contents(wh)
    reading = wh.tables()

    def stop(*_, **__):
        raise Stopped

    with monkeypatch.context() as patched:
        patched.setattr(Warehouse, "_publish", stop)
        with pytest.raises(Stopped):
            load_files(spark, feed, wh, files, run_id="again")
    assert _contents(wh) == before
    report = {r["source_file"]: r["status"] for r in load_files(spark, feed, wh, files, run_id="again").collect()}
    assert report == EXPECTED and _contents(wh) != before
    # Who started reading earlier still sees the earlier tables, all of them.
    assert {name: _sorted(rows) for name, rows in reading.items()} == before


def test_loads_can_be_taken_back(spark, feed_dir, tmp_path):
    from campaign_warehouse.plans.versions import take_back

    _, wh = _load(spark, feed_dir, tmp_path, True)
    after = _contents(wh)
    undone = take_back(wh, "DeliveryReport_2016-05-04_v2.csv").collect()
    want = {name: _sorted(wh.table(name, 3)) for name in WAREHOUSE_TABLES}
    assert _contents(wh) == want != after
    changes = {(r["table_name"], r["entity_id"], r["log_date"]): tuple(r)[3:] for r in undone}
    assert changes["campaign_daily", 2, D1 + 3 * DAY] == ("reverted", 15, 9)
    assert changes["campaign", 3, None] == ("removed", None, None)
    assert ("creative_daily", 1, D1 + DAY) not in changes
    assert wh.loaded()[-1][1] == "DeliveryReport_2016-05-04.csv"
    with pytest.raises(ValueError):
        take_back(wh, "DeliveryReport_2016-05-07.csv")
    assert _contents(wh) == want
    # Loading the undone files again brings the tables back, IDs included.
    feed = Feed(spark, feed_dir)
    files = feed.dated_files.select("file_name", "modified_at")
    load_files(spark, feed, wh, files.where("file_name > 'DeliveryReport_2016-05-04.csv'"))
    assert _contents(wh) == after


def test_versions_are_compared_only_where_they_may_differ(joint, monkeypatch):
    from campaign_warehouse.plans import versions

    wh, compared, by_key = joint[1], {}, versions._by_key

    def noting(name, rows, *more):
        compared[name] = compared.get(name, 0) + rows.count()
        return by_key(name, rows, *more)

    monkeypatch.setattr(versions, "_by_key", noting)
    last, name = wh.loaded()[-1]
    versions.differences(wh, wh.state(last), wh.state(last - 1))
    # Each row of the last file stands for at most one row on either side.
    assert 0 < compared["creative_daily"] <= 2 * len(FILES[name])


def test_new_facts_are_counted_without_comparing_them(joint, monkeypatch):
    from campaign_warehouse.plans import versions

    wh, compared, by_key = joint[1], [], versions._by_key

    def noting(name, rows, *more):
        if name == "creative_daily":
            compared.extend((r["log_date"], r["since"], r["until"]) for r in rows.collect())
        return by_key(name, rows, *more)

    monkeypatch.setattr(versions, "_by_key", noting)
    versions.describe_change(wh, wh.changes()[-1])
    ended = {(day, until) for day, _, until in compared if until is not None}
    first = wh.read_change(wh.changes()[-1])["first"]
    assert compared and all(until is not None or since < first or (day, since) in ended for day, since, until in compared)


def test_two_writers_do_not_mix(spark, feed_dir, tmp_path):
    wh = Warehouse.create(spark, str(tmp_path / "wh-two"), Feed(spark, feed_dir).stored())
    first, second = wh.begin(), wh.begin()
    for change, name in ((first, "one"), (second, "two")):
        change.add_rows("campaign", spark.createDataFrame([(9, 9, name, 1, "A")], wh.table("campaign").schema))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert [r["name"] for r in wh.table("campaign").where("campaign_id = 9").collect()] == ["one"]


def test_rejected_file_takes_no_surrogate_ids(joint):
    _, wh = joint
    campaigns = {r["external_campaign_id"]: r["campaign_id"] for r in wh.table("campaign").collect()}
    # 200 first appears in the rejected 05-03 file; it is numbered when 05-04 commits.
    assert campaigns == {100: 1, 200: 2, 300: 3}
    day1 = wh.table("campaign_daily").filter(f"log_date = {D1}").collect()
    assert [(r["campaign_id"], r["impression_count"]) for r in day1] == [(1, 30)]
    day4 = {r["campaign_id"]: r["impression_count"]
            for r in wh.table("campaign_daily").filter(f"log_date = {D1 + 3 * DAY}").collect()}
    assert day4 == {2: 15}


class Stopped(Exception):
    pass


def test_resumed_run_equals_uninterrupted_run(spark, feed_dir, tmp_path, monkeypatch, joint):
    whole, wh_whole = joint
    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh-resumed"), feed.stored())
    files = feed.dated_files.select("file_name", "modified_at")
    # Stopped after two loaded files, then started again with the same id: the first
    # part runs file by file, the rest in passes from the state the first part left.
    load_one, loaded = LoadRun._load_file, []

    def stopping(self, info, rows_path):
        if len(loaded) == 2:
            raise Stopped
        loaded.append(info.source_file)
        return load_one(self, info, rows_path)

    with monkeypatch.context() as patched:
        patched.setattr(LoadRun, "_load_file", stopping)
        with pytest.raises(Stopped):
            load_files(spark, feed, wh, files, run_id="stopped", batched=False)
    resumed = {r["source_file"]: tuple(r) for r in load_files(spark, feed, wh, files, run_id="stopped").collect()}
    assert resumed == whole
    for name in WAREHOUSE_TABLES:
        a, b = wh.table(name), wh_whole.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name


def _sorted(rows):
    return sorted(map(tuple, rows.collect()), key=repr)


def _keyed(rows):
    """Rows by entity and day; repeated ones together."""
    found = {}
    for r in sorted(map(tuple, rows.collect()), key=repr):
        found.setdefault(r[:2] if "log_date" in rows.columns else r[0], []).append(r)
    return found


def _contents(wh):
    return {name: _sorted(wh.table(name)) for name in WAREHOUSE_TABLES}


def test_a_run_id_covers_only_its_own_files_and_is_published_once(spark, feed_dir, tmp_path):
    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh-repeat"), feed.stored())
    files = feed.dated_files.select("file_name", "modified_at")
    names = [r["file_name"] for r in files.orderBy("file_name").collect()]
    one, other = (files.filter(files.file_name == n) for n in (names[0], names[1]))
    load_files(spark, feed, wh, one, run_id="same")
    before = _contents(wh)
    load_files(spark, feed, wh, other, run_id="same")
    both = _contents(wh)
    assert both != before
    # Starting the older run again changes nothing, whatever has been loaded since.
    load_files(spark, feed, wh, one, run_id="same")
    assert _contents(wh) == both


def test_a_selection_without_kept_rows_gives_no_rows(spark, feed_dir, tmp_path):
    feed = Feed(spark, feed_dir)
    wh = Warehouse.create(spark, str(tmp_path / "wh-empty"), feed.stored())
    files = feed.dated_files.select("file_name", "modified_at").filter("false")
    assert load_files(spark, feed, wh, files).count() == 0


def test_writing_the_same_tables_again_changes_nothing(spark, feed_dir, tmp_path):
    from campaign_warehouse.plans.warehouse import write_tables

    _, wh = _load(spark, feed_dir, tmp_path, True)
    before = _contents(wh)
    rows = {name: spark.createDataFrame(wh.table(name).collect(), wh.table(name).schema) for name in WAREHOUSE_TABLES}
    write_tables(spark, wh.path, rows)
    assert _contents(wh) == before
    assert dict(wh.table("campaign_daily").dtypes)["log_date"] == "bigint"


def _land(folder, names, advertisers=None):
    """Write some files as CSV, each a second after the one before; columns take turns."""
    folder.mkdir(exist_ok=True)
    for name in names:
        at = list(FILES).index(name)
        with open(folder / name, "w", newline="") as file:
            csv.writer(file, lineterminator="\n").writerows([r[at:] + r[:at] for r in [REQUIRED_HEADERS, *FILES[name]]])
        os.utime(folder / name, (1.4e9 + at,) * 2)
    if advertisers:
        advertisers.write_text("Advertiser ID,Advertiser Name,Tier\n1,Acme,Gold\n2,Beta,Gold\n")


def test_a_stored_feed_reads_only_the_files_asked_for(spark, feed_dir, tmp_path):
    from campaign_warehouse.sources.feed_store import StoredFeed

    plain = Feed(spark, feed_dir)
    listing = plain.report_files
    stored = StoredFeed.create(spark, str(tmp_path / "feed"), plain)
    assert _sorted(stored.delivery_rows) == _sorted(plain.delivery_rows.select(*stored.delivery_rows.columns))
    name = "DeliveryReport_2016-05-04.csv"
    rows = stored.rows_of([name, "absent_2016-05-04.csv"])
    assert all("name_date=2016-05-04" in f for f in rows.inputFiles())
    assert {r["source_file"] for r in rows.collect()} == {name} and rows.count() == len(FILES[name])
    stored.add(listing.where(listing.file_name == name).selectExpr("'late.csv' AS file_name", "modified_at", "header"),
               plain.delivery_rows.selectExpr("'late.csv' AS source_file", *[c for c in plain.delivery_rows.columns if c != "source_file"]))
    assert StoredFeed(spark, stored.data_dir).rows_of(["late.csv"]).count() == plain.delivery_rows.count()
    assert StoredFeed(spark, stored.data_dir).rows_of([]).count() == 0

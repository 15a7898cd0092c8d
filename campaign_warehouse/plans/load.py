"""Loading report files into the warehouse, each all-or-nothing.

A load run takes an ordered list of report files. A file's header, values and entity counts are
checked for all files in one pass over their rows. The last check depends on what was loaded
before: after clearing the file's first day from campaign and order facts and applying its rows,
the all-time totals of every campaign must agree across the three fact levels. All files of a run
are judged together (``batch_load``), and the committed ones become visible at once, each as a
version of its own.

A run's verdicts stand in its log, under the run's ID in the warehouse. What is logged together
with a change of the tables counts only if that change was published, so a run that was stopped
anywhere goes on from the last complete version when it is started again with the same ID.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.functions.names import name_date_text
from campaign_warehouse.operators import checks, dimensions, facts, prepare
from campaign_warehouse.plans import totals
from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.warehouse import Warehouse, written
from campaign_warehouse.schema import COUNTERS, CREATIVE, LEVELS, RAW_COUNTERS, REPORT_COLUMNS
from campaign_warehouse.session import run_together
from campaign_warehouse.sources.storage import create_text, folder_exists, list_files, read_text, remove_folder

VERDICTS = "source_file string, status string, kept_rows bigint, campaigns bigint, orders bigint, creatives bigint"


@dataclass
class FileInfo:
    """What a report file holds, as far as its own rows tell."""

    load_rank: int
    source_file: str
    header_ok: bool
    kept_rows: int = 0
    invalid_rows: int = 0
    campaigns: int = 0
    orders: int = 0
    creatives: int = 0
    first_date: int | None = None
    days: list[int] = field(default_factory=list)

    def precheck(self) -> str | None:
        if not self.header_ok:
            return "rejected_header"
        if self.invalid_rows > 0:
            return "rejected_values"
        if not (self.campaigns < self.orders < self.creatives):
            return "rejected_counts"
        return None

    def report_row(self, status: str) -> dict:
        row = {c: asdict(self).get(c) for c in REPORT_COLUMNS} | {"status": status}
        if status in ("rejected_header", "rejected_values"):
            row.update(campaigns=None, orders=None, creatives=None)
        return row


class LoadRun:
    """One run over an ordered selection of report files (see module docstring)."""

    def __init__(self, spark: SparkSession, feed: Feed, warehouse: Warehouse, files: list[str], run_id: str):
        self.spark, self.feed, self.wh = spark, feed, warehouse
        self.files = files      # in load order
        self.log_dir = f"{warehouse.path}/_runs/{run_id}"
        self.work = f"{self.log_dir}/work-{uuid.uuid4().hex}"

    # -- the log ----------------------------------------------------------------------

    def log(self, verdicts: list[dict], change: int | None = None) -> str:
        """Note verdicts, which count once the change with this number is published with the
        name that this returns (at once without a change)."""
        name = f"{uuid.uuid4().hex}.json"
        create_text(self.spark, f"{self.log_dir}/{name}", json.dumps({"change": change, "verdicts": verdicts}))
        return name

    def logged(self) -> dict[str, dict]:
        """The verdicts of this run that count, by file."""
        if not folder_exists(self.spark, self.log_dir):
            return {}
        found, names = {}, [name for name, _ in list_files(self.spark, self.log_dir) if name.endswith(".json")]
        changes = set(self.wh.changes())
        for name in names:
            entry = json.loads(read_text(self.spark, f"{self.log_dir}/{name}"))
            number = entry["change"]
            if number is None or (number in changes and self.wh.read_change(number)["log"] == name):
                found |= {v["source_file"]: v for v in entry["verdicts"]}
        return found

    # -- checks of the files themselves -----------------------------------------------

    def _prepare(self, files: dict[str, int]) -> tuple[list[FileInfo], DataFrame]:
        """What the checks need of each file, and the kept rows of all files, parsed as they are
        read. ``files`` holds each file's place in the run."""
        ranks = self.spark.createDataFrame(list(files.items()), "source_file string, load_rank int")
        listed = self.feed.report_files.where(F.col("file_name").isin(list(files)))
        infos = {r["file_name"]: FileInfo(files[r["file_name"]], r["file_name"], bool(r["header_ok"]))
                 for r in checks.validate_report_headers(listed).select("file_name", "header_ok").collect()}
        rows = self.feed.rows_of(list(files)).join(F.broadcast(ranks), "source_file")
        kept = prepare.filter_advertisers(rows, self.feed.advertiser_list)
        parsed = prepare.with_problems(prepare.parse_fields(prepare.attach_advertiser(kept, self.feed.advertiser_list)))
        parsed = parsed.drop("day_text", "advertiser_ref", *[lv.ref for lv in LEVELS], *RAW_COUNTERS)
        stats = parsed.groupBy("source_file").agg(
            F.count(F.lit(1)).alias("kept_rows"), F.count_if("problem").alias("invalid_rows"),
            *[F.count_distinct(lv.external).alias(n) for lv, n in zip(LEVELS, ("campaigns", "orders", "creatives"))],
            F.min_by("log_date", "line_no").alias("first_date"))
        days = parsed.where("log_date is not null").select("source_file", "log_date").distinct()
        found, dated = run_together(self.spark, stats.collect, days.orderBy("log_date").collect)
        for r in found:
            for name in ("kept_rows", "invalid_rows", "campaigns", "orders", "creatives", "first_date"):
                setattr(infos[r["source_file"]], name, r[name])
        for r in dated:
            infos[r["source_file"]].days.append(r["log_date"])
        return sorted(infos.values(), key=lambda i: i.load_rank), parsed

    # -- one file at a time -------------------------------------------------------------

    def _load_file(self, info: FileInfo, rows_path: str) -> str:
        """Judge and load one file by building all six candidate tables.

        This reads the whole warehouse. Runs need it only where stored rows refer to an ID that
        is still free: the entity that gets it brings old facts into the totals."""
        before = self.wh.tables()
        rows = self.spark.read.parquet(rows_path).where(F.col("load_rank") == info.load_rank)
        new = dimensions.new_entities(rows, before)
        assigned = written(dimensions.assign_surrogate_keys(new, before), "assigned")
        ids = dimensions.id_maps(before, assigned)
        resolved = dimensions.resolve_keys(rows, ids)
        change, after = self.wh.begin(), dict(before)
        for lv in LEVELS:
            added = written(dimensions.new_dimension_rows(rows, assigned, ids, lv), "new-rows")
            after[lv.dim_table] = before[lv.dim_table].unionByName(added)
            change.add_rows(lv.dim_table, added)
            days, stored = set(info.days), before[lv.fact_table]
            if lv is CREATIVE:
                last = resolved.groupBy(lv.key, "log_date").agg(F.max(F.struct("line_no", *COUNTERS)).alias("last"))
                touched = facts.replace_rows(stored.where(F.col("log_date").isin(list(days))), last.select(lv.key, "log_date", "last.*"), lv.key)
            else:
                days |= {info.first_date}
                kept = facts.clear_day(stored.where(F.col("log_date").isin(list(days))), info.first_date)
                touched = facts.upsert_additive(kept, resolved, lv.key)
            touched = written(touched, "touched")
            after[lv.fact_table] = stored.where(~F.col("log_date").isin(list(days))).unionByName(touched)
            change.replace_days(lv.fact_table, touched, sorted(days))
        compared = totals.side_by_side(totals.stored_totals(after), "campaign_id")
        status = "rejected_sums" if compared.where(~totals.agree()).limit(1).count() else "committed"
        verdict = [info.report_row(status)]
        if status == "committed":
            change.publish([info.source_file], log=self.log(verdict, change.before.change + 1))
        else:
            self.log(verdict)
        return status

    # -- the run ------------------------------------------------------------------------

    def run(self, batched: bool = True) -> DataFrame:
        """Verdict rows of all selected files. Files that the log doesn't hold are loaded first."""
        from campaign_warehouse.plans.batch_load import BatchLoad

        done = self.logged()
        todo = {name: rank for rank, name in enumerate(self.files, 1) if name not in done}
        # Files that load one by one are read in groups that double: few reads, and an early stop loses little.
        waiting, size = list(todo), len(todo) if batched else 1
        while waiting:
            part, waiting, size = {name: todo[name] for name in waiting[:size]}, waiting[size:], 2 * size
            try:
                infos, rows = self._prepare(part)
                rejected = [i.report_row(i.precheck()) for i in infos if i.precheck()]
                candidates = [i for i in infos if not i.precheck()]
                if not (batched and candidates and BatchLoad(self, candidates, rows).load(rejected)):
                    if rejected:
                        self.log(rejected)
                    rows_path = f"{self.work}/rows"
                    if candidates:
                        rows.write.parquet(rows_path)
                    for info in candidates:
                        self._load_file(info, rows_path)
            finally:
                remove_folder(self.spark, self.work)
        done = self.logged() if todo else done
        return self.spark.createDataFrame([[done[name][c] for c in REPORT_COLUMNS] for name in self.files], VERDICTS)


def ordered_selection(files: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Add load_rank: by the first YYYY-MM-DD of the name as text, then the name in binary order;
    or by arrival (modified_at, then name). One row per file, so this stays small."""
    first = F.col("modified_at") if by_arrival else name_date_text("file_name")
    order = Window.orderBy(first, F.col("file_name").cast("binary"))
    return files.select("file_name", "modified_at").withColumn("load_rank", F.row_number().over(order))


def load_files(spark: SparkSession, feed: Feed, warehouse: Warehouse, files: DataFrame,
               run_id: str | None = None, by_arrival: bool = False, batched: bool = True) -> DataFrame:
    """Load the given files (a frame with file_name and modified_at) in order, each
    all-or-nothing, and return one verdict row per file."""
    selection = ordered_selection(files, by_arrival).orderBy("load_rank").select("file_name")
    names = [r["file_name"] for r in selection.collect()]
    # The files belong to the run's identity: the same ID with other files is another run.
    identity = f"{run_id or uuid.uuid4().hex}-{hashlib.sha256(chr(10).join(names).encode()).hexdigest()[:16]}"
    return LoadRun(spark, feed, warehouse, names, identity).run(batched)

"""The warehouse folder: six Parquet tables in versions, all changed together or not at all.

Layout under the warehouse path::

    campaign/write=<id>/                     rows that a change added to a dimension
    campaign_daily/write=<id>/log_date=<day>/   whole days that a change wrote to the facts
    campaign_totals/write=<id>/              changes of each campaign's totals (see ``totals``)
    _versions/<number>.json                  what the tables consist of after each change

Nothing that a reader may look at is ever rewritten. A change writes its rows under a new ID and
then creates one small file in ``_versions``, which switches all six tables at once; the file with
the highest number counts. A change that stops before leaves only rows that nothing refers to.
Readers keep the version that they started with, and every earlier version stays readable.

One change may bring several versions, one for each report file that it loads. Its rows then
carry the version since which they hold (``since``) and from which on they no longer do
(``until``, null for the latest), so a row that outlives many versions is stored once.

Limits: one writer at a time. A second one that started from the same version fails when it
publishes, before readers see anything of it. Old versions take up room until they are removed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaign_warehouse.schema import COUNTERS, DIM_TABLES, FACT_TABLES, LEVELS, WAREHOUSE_TABLES, fact_columns
from campaign_warehouse.session import run_together, scratch_path
from campaign_warehouse.sources.storage import create_text, list_files, list_folders, read_text

COLUMNS = {lv.dim_table: list(lv.dim_columns) for lv in LEVELS}
COLUMNS.update({lv.fact_table: fact_columns(lv) for lv in LEVELS})
TOTALS = "campaign_totals"
COLUMNS[TOTALS] = ["campaign_id", "level", *COUNTERS, "n_rows"]

_TEXTS = {"name", "advertiser_name", "preview_url", "level"}
_NO_DAY = "__HIVE_DEFAULT_PARTITION__"      # the folder of rows without a day


def written(df: DataFrame, label: str) -> DataFrame:
    """The rows as read back from a working table, so that later steps don't repeat them."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class State:
    """What the tables consist of at one version.

    Rows are found by the change that wrote them and the version as of which to read them; None
    stands for the latest rows of that change."""

    change: int = -1
    version: int = -1
    parts: dict[str, list] = field(default_factory=dict)      # table: [[write, as of], ...]
    days: dict[str, dict] = field(default_factory=dict)       # fact table: {day: [write, as of]}
    unbalanced: int | None = None       # campaigns whose totals disagree; None: totals not known
    referenced: dict[str, int] = field(default_factory=dict)  # per level, the highest ID that stored rows refer to


class Warehouse:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    # -- versions -------------------------------------------------------------------

    def _change_file(self, number: int) -> str:
        return f"{self.path}/_versions/{number:010d}.json"

    def changes(self) -> list[int]:
        """The numbers of all changes, in order."""
        if "_versions" not in list_folders(self.spark, self.path):
            return []
        return [int(name[:-5]) for name, _ in list_files(self.spark, f"{self.path}/_versions") if name.endswith(".json")]

    def read_change(self, number: int) -> dict:
        return json.loads(read_text(self.spark, self._change_file(number)))

    def state(self, version: int | None = None) -> State:
        """The tables at a version (default: the current one). Versions rise with the changes,
        so an earlier one is found by bisection."""
        numbers = self.changes()
        if not numbers:
            return State()
        low, high = (numbers[-1],) * 2 if version is None else (numbers[0], numbers[-1])
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.read_change(middle)["last"] >= version else (middle + 1, high)
        change = self.read_change(low)
        state = State(**change["state"])
        if version is None or version == change["last"]:
            return state
        if not change["first"] <= version < change["last"]:
            raise ValueError(f"no version {version}")
        # Days that the change's later versions touched are still as before it.
        days = {name: dict(found) for name, found in state.days.items()}
        for name, touched in change["touched"].items():
            for day, (since, before, has_rows) in touched.items():
                days[name].pop(day, None)
                if since <= version:
                    days[name] |= {day: [change["write"], version]} if has_rows else {}
                elif before is not None:
                    days[name][day] = before
        parts = {name: [[w, version if w == change["write"] else at] for w, at in found] for name, found in state.parts.items()}
        return replace(state, version=version, parts=parts, days=days, unbalanced=0)

    def loaded(self) -> list[tuple[int, str]]:
        """The report files whose loads are still in effect, each with the version it made."""
        made = {change["first"] + i: (change["restored"], name)
                for change in map(self.read_change, self.changes()) for i, name in enumerate(change["files"])}
        found, version = [], max(made, default=-1)
        while version in made:
            restored, name = made[version]
            found += [(version, name)] if name is not None else []
            version = version - 1 if restored is None else restored
        return found[::-1]

    # -- reading --------------------------------------------------------------------

    def rows(self, name: str, parts: list, days: list | None = None, other: list | None = None) -> DataFrame:
        """Rows of some changes ([write, as of]), for facts each of one day. With ``other``, a part or
        None for each part, rows that the other part holds too are left out where both are of one change."""
        fields = ", ".join(f"{c} {'string' if c in _TEXTS else 'bigint'}" for c in [*COLUMNS[name], "since", "until"])
        by_moment: dict[tuple, list[str]] = {}

        def holds(as_of: int | None) -> Column:
            latest = F.col("until").isNull()
            return latest if as_of is None else (F.col("since") <= as_of) & (latest | (F.col("until") > as_of))

        for i, (write, as_of) in enumerate(parts):
            folder = f"{self.table_path(name)}/write={write}"
            beside = other[i] if other else None
            apart = beside[1:] if beside and beside[0] == write else []
            by_moment.setdefault((as_of, *apart), []).append(folder if days is None else f"{folder}/log_date={days[i]}")
        found = [self.spark.createDataFrame([], fields)] if not by_moment else []
        for (as_of, *apart), paths in by_moment.items():
            rows = self.spark.read.schema(fields).option("basePath", self.table_path(name)).parquet(*paths)
            found.append(reduce(DataFrame.where, [~holds(moment) for moment in apart], rows.where(holds(as_of))))
        return reduce(DataFrame.unionByName, found).select(*COLUMNS[name])

    def table(self, name: str, version: int | None = None, state: State | None = None, days: list[int] | None = None) -> DataFrame:
        """A table at a version, or some days of a fact table. Other days aren't looked at."""
        state = state or self.state(version)
        if name not in FACT_TABLES:
            return self.rows(name, state.parts.get(name, []))
        stored = state.days.get(name, {})
        wanted = sorted(stored) if days is None else [str(d) for d in days if str(d) in stored]
        return self.rows(name, [stored[d] for d in wanted], wanted)

    def tables(self, version: int | None = None) -> dict[str, DataFrame]:
        state = self.state(version)
        return {name: self.table(name, state=state) for name in WAREHOUSE_TABLES}

    # -- writing --------------------------------------------------------------------

    def begin(self) -> Change:
        return Change(self)

    def append_dimension_rows(self, name: str, rows: DataFrame) -> None:
        """Add the rows whose surrogate key isn't stored yet."""
        change = self.begin()
        change.add_missing(name, rows)
        change.publish()

    def write_fact_days(self, name: str, rows: DataFrame, days: DataFrame | None = None) -> None:
        """Replace exactly the days present in ``rows`` or ``days``; the rest stays as it is."""
        change = self.begin()
        change.replace_days(name, rows, days)
        change.publish()

    def restore(self, version: int) -> None:
        """Make the tables of an earlier version the current ones, as a new version."""
        old, now = self.state(version), self.state()
        self._publish(replace(old, change=now.change + 1, version=now.version + 1), now, [None], restored=version)

    def _publish(self, state: State, before: State, files: list[str | None], write: str | None = None,
                 touched: dict | None = None, log: str | None = None, restored: int | None = None) -> None:
        text = json.dumps({"first": before.version + 1, "last": state.version, "files": files, "write": write, "log": log,
                           "restored": restored, "touched": touched or {}, "state": vars(state)})
        create_text(self.spark, self._change_file(state.change), text)

    @classmethod
    def create(cls, spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> Warehouse:
        """Write six tables as version 0 of a new warehouse."""
        wh = cls(spark, path)
        change = wh.begin()
        run_together(spark, *[partial(change.add_rows, name, tables[name]) for name in DIM_TABLES],
                     *[partial(change.replace_days, name, tables[name]) for name in FACT_TABLES])
        change.publish()
        return wh


class Change:
    """Rows on their way into the warehouse. ``publish`` switches all tables at once. Different
    tables may be written at the same time."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.before = warehouse.state()
        self.write = uuid.uuid4().hex
        self.parts = {name: list(found) for name, found in self.before.parts.items()}
        self.days = {name: dict(found) for name, found in self.before.days.items()}
        self.replaced: dict[str, list[str]] = {}

    def _complete(self, name: str, rows: DataFrame) -> DataFrame:
        extra = [F.col(c).cast("bigint").alias(c) if c in rows.columns else F.lit(value).cast("bigint").alias(c)
                 for c, value in (("since", 0), ("until", None))]
        return rows.select(*[F.col(c).cast("string" if c in _TEXTS else "bigint").alias(c) for c in COLUMNS[name]], *extra)

    def add_rows(self, name: str, rows: DataFrame) -> None:
        """Add rows to a dimension or to the totals."""
        self._complete(name, rows).write.parquet(f"{self.wh.table_path(name)}/write={self.write}")
        self.parts[name] = [*self.parts.get(name, []), [self.write, None]]

    def add_missing(self, name: str, rows: DataFrame) -> None:
        key = COLUMNS[name][0]
        self.add_rows(name, rows.join(self.wh.table(name, state=self.before).select(key), key, "left_anti"))

    def replace_days(self, name: str, rows: DataFrame, days: DataFrame | list[int] | None = None) -> None:
        """Replace the days present in ``rows`` or ``days``. Rows are range-partitioned by day and
        key: a day's rows stay in few files, and a large day is split over tasks."""
        folder = f"{self.wh.table_path(name)}/write={self.write}"
        (self._complete(name, rows).repartitionByRange("log_date", COLUMNS[name][0])
         .write.partitionBy("log_date").parquet(folder))
        new = [f.removeprefix("log_date=") for f in list_folders(self.wh.spark, folder)]
        if isinstance(days, DataFrame):     # one row per day
            days = [r[0] for r in days.select("log_date").distinct().collect()]
        self.replaced[name] = sorted({*new, *(_NO_DAY if d is None else str(d) for d in days or [])})
        stored = self.days.setdefault(name, {})
        for day in self.replaced[name]:
            stored.pop(day, None)
        stored.update({day: [self.write, None] for day in new})

    def publish(self, files: list[str | None] | None = None, since: dict[str, dict[str, int]] | None = None,
                unbalanced: int | None = None, referenced: dict[str, int] | None = None, log: str | None = None) -> None:
        """Make the change visible. ``files`` names the report file behind each new version
        (default: one version that no file made; an empty list changes no table). ``since`` holds
        the first of these versions that touched a day, by table."""
        files = [None] if files is None else files
        last = self.before.version + len(files)
        # What readers of the versions in between need: since when a day is new, and what it was before.
        touched = {name: {day: [(since or {}).get(name, {}).get(day, last), self.before.days.get(name, {}).get(day), day in self.days[name]]
                          for day in days} for name, days in self.replaced.items()}
        if unbalanced is None:      # the totals no longer fit the tables
            self.parts.pop(TOTALS, None)
        state = State(self.before.change + 1, last, self.parts, self.days, unbalanced, referenced or {})
        self.wh._publish(state, self.before, files, self.write, touched, log)


def write_tables(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Persist six candidate tables into a warehouse folder, together, and read them back.

    Dimension rows are added unless their surrogate key is stored already; of the facts, only the
    days present in the candidates are replaced. Returns table_name and the row count read back.
    """
    wh = Warehouse(spark, path)
    change = wh.begin()
    run_together(spark, *[partial(change.add_missing, name, tables[name]) for name in DIM_TABLES],
                 *[partial(change.replace_days, name, tables[name]) for name in FACT_TABLES])
    change.publish()
    state = wh.state()
    parts = [wh.table(name, state=state).groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("rows"))
             for name in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, parts)

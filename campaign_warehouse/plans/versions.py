"""What each load did to the warehouse, and taking loads back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campaign_warehouse.plans.feed import Feed
from campaign_warehouse.plans.load import load_files
from campaign_warehouse.plans.load_jobs import open_warehouse
from campaign_warehouse.plans.warehouse import COLUMNS, State, Warehouse
from campaign_warehouse.schema import DIM_TABLES, FACT_TABLES, WAREHOUSE_TABLES


def _by_key(name: str, rows: DataFrame, *more: str) -> DataFrame:
    """``entity_id``, ``log_date`` and what is stored there; repeated rows of a key stay together."""
    key, *values = COLUMNS[name]
    day = F.lit(None).cast("bigint") if name in DIM_TABLES else F.col("log_date")
    return rows.select(F.col(key).alias("entity_id"), day.alias("log_date"), F.struct(*[v for v in values if v != "log_date"]).alias("stored"), *more) \
        .groupBy("entity_id", "log_date", *more).agg(F.array_sort(F.collect_list("stored")).alias("stored"))


def differences(warehouse: Warehouse, before: State, after: State) -> DataFrame:
    """The rows that differ between two versions: ``table_name``, ``entity_id``, ``log_date``
    and the stored values of either side as ``before`` and ``after`` (null where absent; only the
    impressions of facts are given). What both versions share isn't compared."""
    found = []
    for name in WAREHOUSE_TABLES:
        sides = []
        for state, other in ((before, after), (after, before)):
            if name in FACT_TABLES:
                stored, there = state.days.get(name, {}), other.days.get(name, {})
                days = sorted(d for d in stored if stored[d] != there.get(d))
                sides.append(_by_key(name, warehouse.rows(name, [stored[d] for d in days], days, [there.get(d) for d in days])))
            else:
                there = {part[0]: part for part in other.parts.get(name, [])}
                parts = [p for p in state.parts.get(name, []) if p != there.get(p[0])]
                sides.append(_by_key(name, warehouse.rows(name, parts, other=[there.get(p[0]) for p in parts])))
        old, new = (side.withColumnRenamed("stored", label) for side, label in zip(sides, ("before", "after")))
        same_key = old["entity_id"].eqNullSafe(new["entity_id"]) & old["log_date"].eqNullSafe(new["log_date"])
        both = old.join(new, same_key, "full_outer").where(~F.col("before").eqNullSafe(F.col("after")))

        def impressions(side: str) -> F.Column:
            if name in DIM_TABLES:
                return F.lit(None).cast("bigint")
            return F.aggregate(f"{side}.impression_count", F.lit(0).cast("bigint"), lambda a, b: a + b)

        found.append(both.select(
            F.lit(name).alias("table_name"), F.coalesce(old["entity_id"], new["entity_id"]).alias("entity_id"),
            F.coalesce(old["log_date"], new["log_date"]).alias("log_date"), F.col("before").isNotNull().alias("in_before"),
            F.col("after").isNotNull().alias("in_after"), impressions("before").alias("impressions_before"),
            impressions("after").alias("impressions_after")))
    return reduce(DataFrame.unionByName, found)


def _steps(warehouse: Warehouse, change: dict, name: str) -> DataFrame:
    """Per version of a change: rows that a table gained or lost, and keys that were inserted,
    updated or deleted. Follows each key through the change's versions in one pass."""
    first, last, write = change["first"], change["last"], change["write"]
    path = warehouse.table_path(name)
    if name in DIM_TABLES:
        new = warehouse.spark.read.parquet(f"{path}/write={write}") if [write, None] in change["state"]["parts"].get(name, []) else None
        if new is None:
            return warehouse.spark.createDataFrame([], "version bigint, gained bigint, inserted bigint, updated bigint, deleted bigint")
        return new.groupBy(F.greatest("since", F.lit(first)).alias("version")).agg(
            F.count("*").alias("gained"), F.count("*").alias("inserted"), F.lit(0).alias("updated"), F.lit(0).alias("deleted"))
    touched = change["touched"].get(name, {})
    moments = warehouse.spark.createDataFrame([(int(day), since) for day, (since, _, _) in touched.items() if day.lstrip("-").isdigit()],
                                              "log_date bigint, _touched bigint")
    old_days = {day: found for day, (_, found, _) in touched.items() if found is not None}
    old = warehouse.rows(name, list(old_days.values()), list(old_days)).join(F.broadcast(moments), "log_date").select(
        *COLUMNS[name], F.lit(first - 1).cast("bigint").alias("since"), F.col("_touched").alias("until"))
    fields = ", ".join(f"{c} bigint" for c in [*COLUMNS[name], "since", "until"])
    new_days = [f"{path}/write={write}/log_date={day}" for day, (_, _, has_rows) in touched.items() if has_rows]
    parts = [old]
    if new_days:
        rows = warehouse.spark.read.schema(fields).option("basePath", path).parquet(*new_days).join(F.broadcast(moments), "log_date")
        rows = rows.withColumn("since", F.greatest("since", "_touched")).where("until is null or until > since")
        parts.append(rows.select(*COLUMNS[name], "since", "until"))
    # A row can only follow another one where some row of its day ended just then. The rest, most of
    # what a load brings, are new keys that need no comparison.
    rows = reduce(DataFrame.unionByName, parts)
    ended = rows.where("until is not null").select("log_date", F.col("until").alias("since"), F.lit(True).alias("_ended")).distinct()
    rows = rows.join(F.broadcast(ended), ["log_date", "since"], "left")
    new = F.col("until").isNull() & F.col("_ended").isNull() & (F.col("since") >= first)
    added = rows.where(new).groupBy(F.col("since").alias("version")).agg(F.count("*").alias("gained"), F.count("*").alias("inserted")).select(
        "version", "gained", "inserted", F.lit(0).alias("updated"), F.lit(0).alias("deleted"))
    held = _by_key(name, rows.where(~new), "since", "until")
    in_order = Window.partitionBy("entity_id", "log_date").orderBy("since")
    steps = held.select(
        "since", "until", F.size("stored").alias("n"), (F.lag("until").over(in_order) == F.col("since")).alias("follows"),
        F.lag("stored").over(in_order).eqNullSafe(F.col("stored")).alias("same"),
        (F.lead("since").over(in_order) == F.col("until")).alias("goes_on"))
    follows, ends = F.coalesce("follows", F.lit(False)), F.col("until").isNotNull()
    begun = steps.where(F.col("since") >= first).select(
        F.col("since").alias("version"), F.col("n").alias("gained"), (~follows).cast("int").alias("inserted"),
        (follows & ~F.col("same")).cast("int").alias("updated"), F.lit(0).alias("deleted"))
    gone = steps.where(ends & (F.col("until") <= last)).select(
        F.col("until").alias("version"), (-F.col("n")).alias("gained"), F.lit(0).alias("inserted"), F.lit(0).alias("updated"),
        (~F.coalesce("goes_on", F.lit(False))).cast("int").alias("deleted"))
    return reduce(DataFrame.unionByName, [added, begun, gone]).groupBy("version").agg(*[F.sum(c).alias(c) for c in ("gained", "inserted", "updated", "deleted")])


def describe_change(warehouse: Warehouse, number: int) -> DataFrame:
    """One row per version and table that a change brought: ``version``, ``source_file``,
    ``table_name``, its number of ``rows``, and how many were inserted, updated and deleted since
    the version before. Only days that the change touched are read, other than to count rows."""
    change = warehouse.read_change(number)
    before = warehouse.state(change["first"] - 1) if change["first"] else State()
    files = warehouse.spark.createDataFrame([(change["first"] + i, name) for i, name in enumerate(change["files"])],
                                            "version int, source_file string")
    found = []
    for name in WAREHOUSE_TABLES:
        at_first = warehouse.table(name, state=before).agg(F.count("*").alias("gained")).withColumn("version", F.lit(change["first"] - 1))
        steps = files.join(_steps(warehouse, change, name), "version", "left").unionByName(at_first, allowMissingColumns=True).fillna(0)
        # One row per version.
        upto = F.sum("gained").over(Window.orderBy("version").rowsBetween(Window.unboundedPreceding, 0))
        found.append(steps.select("version", "source_file", F.lit(name).alias("table_name"), upto.cast("bigint").alias("rows"),
                                  *[F.col(c).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")]).where(F.col("version") >= change["first"]))
    return reduce(DataFrame.unionByName, found)


def _load_all(spark: SparkSession, data_dir: str, warehouse: str | None) -> tuple[Warehouse, State]:
    """The warehouse after loading every dated report, and its state before."""
    feed = Feed(spark, data_dir)
    target = open_warehouse(spark, feed, warehouse)
    before = target.state()
    load_files(spark, feed, target, feed.dated_files.select("file_name", "modified_at"))
    return target, before


def publish_warehouse_versions(spark: SparkSession, data_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every dated report and show what each committed file did to each table.

    Each committed file makes a version of all six tables, which ``Warehouse.tables(version)``
    reads at any later time. The tables before the first file come first, without changes."""
    target, before = _load_all(spark, data_dir, warehouse)
    found = [target.table(name, state=before).agg(F.count("*").alias("rows")).select(
        F.lit(before.version).alias("version"), F.lit(None).cast("string").alias("source_file"), F.lit(name).alias("table_name"), "rows",
        *[F.lit(0).cast("bigint").alias(c) for c in ("inserted", "updated", "deleted")]) for name in WAREHOUSE_TABLES]
    found += [describe_change(target, number) for number in target.changes() if number > before.change and target.read_change(number)["files"]]
    return reduce(DataFrame.unionByName, found)


def take_back(warehouse: Warehouse, source_file: str | None = None) -> DataFrame:
    """Undo the load of a file (default: the last one) and of all later ones. Returns the rows
    that this changed. The tables switch back together; the undone versions stay readable."""
    loaded = warehouse.loaded()
    if source_file is None and not loaded:
        state = warehouse.state()
        return _undone(differences(warehouse, state, state))
    versions = [version for version, name in loaded if source_file in (None, name)]
    if not versions:
        raise ValueError(f"no load of {source_file} is in effect")
    now = warehouse.state()
    warehouse.restore(versions[-1] - 1)
    return _undone(differences(warehouse, now, warehouse.state()))


def _undone(rows: DataFrame) -> DataFrame:
    change = F.when(~F.col("in_after"), "removed").when(~F.col("in_before"), "restored").otherwise("reverted")
    return rows.select("table_name", "entity_id", "log_date", change.alias("change"), "impressions_before", "impressions_after")


def undo_load(spark: SparkSession, data_dir: str, source_file: str | None = None, warehouse: str | None = None) -> DataFrame:
    """Load every dated report, then take back one file (default: the last one committed) with
    everything loaded after it. Without ``warehouse``, this happens in a copy of the stored tables."""
    return take_back(_load_all(spark, data_dir, warehouse)[0], source_file)

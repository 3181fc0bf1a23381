"""The scheduled daily refresh, replayed over time or resumed after a stop.

A refresh takes the current dump of a run date and merges it into the latest
state of every layer, whatever dates were refreshed before it:

* bronze: the dump's keyed rows are merged into bronze by reading key; its
  readings without a key (NULL city or timestamp) replace those that an
  earlier delivery of the same date left;
* silver: the hours the dump touched are re-decided from all bronze rows of
  those hours (first reading per city and UTC hour) and merged into silver by
  key, so an earlier winner that loses its hour stays, as with a full
  recompute followed by a merge;
* gold: the business days whose silver rows changed are recomputed from all
  valid silver rows of those days and replace their gold rows; rows without a
  key are recomputed with them;
* bi and the reports are recomputed from gold.

The layers are partitioned by day, and a refresh reads and rewrites only the
days that its dump touches.  Refreshes are numbered in the order they run, and
``runs`` records which delivered file each number belongs to: a delivery that
is complete is not run again, a new delivery of a date is, and a refresh that
stopped between or within layers is resumed first, with the tables a single
complete run gives.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.functions import day_key, hour_bucket
from meteoframe.operators import first_per_group, upsert, with_reporting_day
from meteoframe.plans import stages
from meteoframe.plans.derived import DEFAULT_AS_OF, Layers
from meteoframe.plans.stages import TIE_BREAK
from meteoframe.schema import GOLD_COLUMNS, SILVER_COLUMNS
from meteoframe.session import run_instant, scratch_root, use_utc
from meteoframe.sources import current_files, load_tables, snapshot_rows
from meteoframe.sources.by_day import DayTable, Days, among, around
from meteoframe.sources.layers import _exists
from meteoframe.sources.versioned import VersionedTable

log = logging.getLogger("meteoframe")

#: The layers in the order in which they are built, with the column that dates their rows.
LAYERS = {"bronze": "timestamp", "silver": "timestamp", "gold": "reporting_day"}


class RefreshInterrupted(RuntimeError):
    """Raised when a refresh is told to stop after a layer."""


@dataclass(frozen=True)
class Warehouse:
    """Layer tables of the daily refresh under one root folder."""

    root: str

    def table(self, layer: str) -> DayTable:
        return DayTable(f"{self.root}/{layer}", LAYERS[layer])

    def published(self, name: str) -> VersionedTable:
        """A table that is written anew from gold: bi or a report."""
        return VersionedTable(f"{self.root}/{name}")


RUN_DAY = "_run_day"  # run date that last wrote a row of a refresh table


def day_source(dump: DataFrame, now: datetime, run_day) -> DataFrame:
    """Bronze rows a dump contributes: one row per reading key (smallest
    measures first, so a dump repeating a key cannot make the merge
    ambiguous)."""
    keyed = stages.bronze(dump, now, keep=(F.lit(run_day).cast("date").alias(RUN_DAY),)).where(
        F.col("surrogate_key").isNotNull())
    return first_per_group(keyed, ["surrogate_key", RUN_DAY], [F.col(c) for c in TIE_BREAK])


def keyless_source(dump: DataFrame, now: datetime, run_day) -> DataFrame:
    """Bronze rows of a dump that have no key, as they were delivered."""
    rows = dump.where(F.col("city").isNull() | F.col("timestamp").isNull())
    return stages.bronze(rows, now, keep=(F.lit(run_day).cast("date").alias(RUN_DAY),))


def keyless_silver(bronze: DataFrame, now: datetime) -> DataFrame:
    """Silver rows of all bronze rows without a key, which form hours of their own."""
    rows = stages.silver(bronze.where(F.col("surrogate_key").isNull()).drop(RUN_DAY), now)
    return rows.withColumn(RUN_DAY, F.lit(None).cast("date"))


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("surrogate_key").isNotNull())


def _of_run(run_date: str) -> Column:
    return F.col(RUN_DAY) == F.lit(run_date).cast("date")


def _bronze(warehouse: Warehouse, dump: DataFrame, run_date: str, now: datetime, again: bool) -> tuple[DataFrame, Days]:
    """Bronze of the days that a dump touches: all its rows, and the others whose key it does not hold.

    If the date was delivered before (``again``), its readings without a key go wherever they are."""
    spark = dump.sparkSession
    incoming = stages.bronze(dump, now, keep=(F.lit(run_date).cast("date").alias(RUN_DAY),))
    days = {r[0] for r in incoming.select(F.to_date("timestamp")).distinct().collect()}
    replaced = F.col("surrogate_key").isNull() & _of_run(run_date)
    if again:
        days |= {r[0] for r in warehouse.table("bronze").read(spark).where(replaced).select(F.to_date("timestamp")).distinct().collect()}
    base = warehouse.table("bronze").read(spark, days)
    if base is None:
        return incoming, days
    return upsert(base.where(~F.coalesce(replaced, F.lit(False))), incoming, check=False), days


def _silver(spark: SparkSession, warehouse: Warehouse, run_date: str, now: datetime, days: Days) -> DataFrame:
    """Silver of the touched days: the hours that the dump's rows fall in are decided anew and merged by key."""
    stored = warehouse.table("bronze").read(spark, days)
    bronze = _keyed(stored).withColumn("_hour", hour_bucket(F.col("timestamp")))
    hours = bronze.where(_of_run(run_date)).select("city", "_hour").distinct()
    touched = bronze.join(hours, ["city", "_hour"], "left_semi").drop("_hour")
    merged = stages.silver(touched.drop(RUN_DAY), now).withColumn(RUN_DAY, F.lit(run_date).cast("date"))
    base = warehouse.table("silver").read(spark, days)
    if base is not None:
        merged = upsert(_keyed(base), merged, check=False)
    return merged.unionByName(keyless_silver(stored, now))


def _gold(spark: SparkSession, warehouse: Warehouse, run_date: str, now: datetime, days: Days) -> DataFrame:
    """Gold of ``days``: city-days whose silver rows changed are recomputed and
    replace their gold rows (all countries of a changed city-day, since the key
    leaves country out; a city-day left without valid readings loses its rows)."""
    silver = with_reporting_day(warehouse.table("silver").read(spark, around(days))).where(among(F.col("reporting_day"), days))
    changed = _keyed(silver).where(_of_run(run_date)).select("city", "reporting_day").distinct()
    touched = _keyed(silver).join(changed, ["city", "reporting_day"], "left_semi").select(*SILVER_COLUMNS)
    keyless = silver.where(F.col("city").isNull() | F.col("reporting_day").isNull()).select(*SILVER_COLUMNS)
    recomputed = stages.gold(touched.unionByName(keyless), now)
    base = warehouse.table("gold").read(spark, days)
    if base is None:
        return recomputed
    replaced = changed.select(day_key(F.col("city"), F.col("reporting_day")).alias("surrogate_key"))
    return _keyed(base).join(replaced, "surrogate_key", "left_anti").unionByName(recomputed)


RUNS = "number int, run_date string, file_id long"


def runs(spark: SparkSession, warehouse: Warehouse) -> dict[int, list[tuple[str, int | None]]]:
    """Run dates and delivered files of every refresh begun so far, by number.

    0 stands for what the tables began with, negative numbers for files taken out again."""
    found: dict[int, list] = {}
    if _exists(spark, f"{warehouse.root}/runs"):
        for r in spark.read.schema(RUNS).parquet(f"{warehouse.root}/runs").collect():
            found.setdefault(r["number"], []).append((r["run_date"], r["file_id"]))
    return found


def record_run(spark: SparkSession, warehouse: Warehouse, number: int, files: list[tuple[str, int | None]]) -> None:
    spark.createDataFrame([(number, *f) for f in files], RUNS).coalesce(1).write.mode("append").parquet(f"{warehouse.root}/runs")


def complete_runs(spark: SparkSession, warehouse: Warehouse) -> list[int]:
    """Numbers of the refreshes whose gold is in place."""
    return sorted(n for n in runs(spark, warehouse) if n > 0 and warehouse.table("gold").applied(spark, n))


def refresh_with(spark: SparkSession, warehouse: Warehouse, asked: tuple[str, int | None], dump_of: Callable[[str, int | None], DataFrame],
                 stop_after: str | None = None) -> None:
    """Merge one delivery into all layers, after completing those that stopped earlier."""
    begun = runs(spark, warehouse)
    if asked not in [f for files in begun.values() for f in files]:
        number = 1 + max([0, *begun])
        record_run(spark, warehouse, number, [asked])
        begun[number] = [asked]
    for number, files in sorted(begun.items()):
        if number > 0 and not warehouse.table("gold").applied(spark, number):
            day, again = files[0][0], any(f[0] == files[0][0] for n, earlier in begun.items() if n != number for f in earlier)
            _refresh(spark, warehouse, dump_of(*files[0]), day, number, again, stop_after if files[0] == asked else None)


def daily_refresh(spark: SparkSession, data_dir: str, warehouse: Warehouse, run_date: str,
                  stop_after: str | None = None) -> None:
    """Refresh bronze, silver and gold with the current dump of one run date.

    Does nothing if that very file is merged already.  A refresh that stopped
    earlier, of this or another date, is completed first.  Raises
    ``SnapshotMissing`` if the date has no dump."""
    use_utc(spark)
    tables = load_tables(spark, data_dir)
    delivered = snapshot_rows(tables, run_date)[1]
    dump_of = lambda day, file_id: tables.records.where((F.col("snapshot_date") == day) & (F.col("file_id") == F.lit(file_id)))
    refresh_with(spark, warehouse, (run_date, delivered["file_id"]), dump_of, stop_after)


def _refresh(spark: SparkSession, warehouse: Warehouse, dump: DataFrame, run_date: str, number: int, again: bool, stop_after: str | None) -> None:
    """Bring the layers of one refresh into place that are not there yet."""
    now = run_instant()
    days = lambda: warehouse.table("bronze").prepared_days(spark, number)
    steps = {
        "bronze": lambda: _bronze(warehouse, dump, run_date, now, again),
        "silver": lambda: (_silver(spark, warehouse, run_date, now, days()), days()),
        "gold": lambda: (_gold(spark, warehouse, run_date, now, around(days())), around(days())),
    }
    for layer in LAYERS:
        table = warehouse.table(layer)
        if table.applied(spark, number):
            log.info("refresh %s: %s already written, skipped", run_date, layer)
        else:
            if not table.prepared(spark, number):
                table.prepare(*steps[layer](), number)
            table.apply(spark, number)
        if stop_after == layer:
            raise RefreshInterrupted(f"refresh of {run_date} stopped after {layer}")


def publish_gold(spark: SparkSession, gold: DataFrame, root: str, as_of: str) -> DataFrame:
    """Write bi and both reports from a gold table; returns gold.

    Each is written as a new version, so a stop halfway leaves the last one whole."""
    now = run_instant()
    summary, weekly = stages.reports(gold, now)
    for name, rows in (("bi", stages.bi(gold, as_of, now)), ("city_summary", summary), ("weekly_rollup", weekly)):
        table = Warehouse(root).published(name)
        table.write(rows, 1 + max(table.versions(spark), default=-1))
    return gold


def publish(spark: SparkSession, warehouse: Warehouse, as_of: str) -> DataFrame:
    """Write bi and both reports from the gold table; returns gold."""
    return publish_gold(spark, warehouse.table("gold").read(spark), warehouse.root, as_of)


def _run_dates(spark: SparkSession, data_dir: str) -> list[str]:
    files = load_tables(spark, data_dir).files
    return [r[0] for r in files.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def replay_daily_refresh_loop(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              root: str | None = None, until: str | None = None) -> DataFrame:
    """Run the daily refresh for every delivered run date in order (up to
    ``until``), then publish bi and the reports; returns the final gold.

    This is the schedule itself, one date at a time.  ``meteoframe.plans.
    replay`` reaches the same tables in one distributed pass."""
    warehouse = Warehouse(root or scratch_root(spark, "replay"))
    for run_date in _run_dates(spark, data_dir):
        if until is None or run_date <= until:
            daily_refresh(spark, data_dir, warehouse, run_date)
    return publish(spark, warehouse, as_of)


def seed_from_replay(spark: SparkSession, data_dir: str, warehouse: Warehouse, before: str) -> None:
    """Start the layer tables from a one-pass replay of every run date
    before ``before``."""
    from meteoframe.plans.replay import store_replay

    layers = Layers.open(spark, data_dir)
    store_replay(layers, layers.current.where(F.col("snapshot_date") < before), warehouse)
    record_start(layers, warehouse, F.col("snapshot_date") < before)


def restart_interrupted_refresh(spark: SparkSession, data_dir: str, run_date: str = "2024-07-15",
                                as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Refresh ``run_date`` on top of every earlier date, stop it after the
    silver layer, resume it, and return the resulting gold table.

    The tables of the earlier dates are replayed in one pass; the interrupted
    run leaves bronze and silver of ``run_date`` written and gold not; the
    resumed run skips those layers and writes gold, so the tables end as if
    the run had completed once."""
    warehouse = Warehouse(root or scratch_root(spark, "restart"))
    seed_from_replay(spark, data_dir, warehouse, run_date)
    try:
        daily_refresh(spark, data_dir, warehouse, run_date, stop_after="silver")
    except RefreshInterrupted as stopped:
        log.info("%s; resuming", stopped)
    daily_refresh(spark, data_dir, warehouse, run_date)
    return publish(spark, warehouse, as_of)


def record_start(layers: Layers, warehouse: Warehouse, chosen: Column) -> None:
    """Remember the deliveries that the tables began with."""
    files = current_files(layers.tables.files).where(chosen).select("snapshot_date", "file_id").collect()
    record_run(layers.spark, warehouse, 0, [tuple(f) for f in files])


def seed_from_rebuild(layers: Layers, warehouse: Warehouse, chosen: Column) -> None:
    """Start the layer tables from a clean rebuild of the ``chosen`` run dates (a condition on ``snapshot_date``)."""
    spark, now, rows = layers.spark, layers.now, layers.current.where(chosen)

    def write(name: str, df: DataFrame) -> DataFrame:
        warehouse.table(name).create(df)
        return warehouse.table(name).read(spark)

    bronze = write("bronze", stages.bronze_history(rows, now, keep=(F.to_date("snapshot_date").alias(RUN_DAY),)))
    silver = write("silver", stages.silver(bronze, now).withColumn(RUN_DAY, F.lit(None).cast("date")))
    write("gold", stages.gold(silver.select(*SILVER_COLUMNS), now))
    record_start(layers, warehouse, chosen)


def backfill_run_date(spark: SparkSession, data_dir: str, run_date: str = "2024-07-15",
                      as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Refresh one missed run date onto tables that already hold newer dates;
    publishes bi and both reports anew and returns bi.

    The run merged last wins: readings that a newer date delivered too take
    the values of the missed file.  A ``root`` that holds layer tables is
    refreshed as it is; an empty one starts from a rebuild of all other run
    dates.  Raises ``SnapshotMissing``, writing nothing, if the date has no
    dump.  Running it again merges nothing new."""
    use_utc(spark)
    snapshot_rows(load_tables(spark, data_dir), run_date)
    warehouse = Warehouse(root or scratch_root(spark, "backfill"))
    if not runs(spark, warehouse):
        seed_from_rebuild(Layers.open(spark, data_dir), warehouse, F.col("snapshot_date") != run_date)
    daily_refresh(spark, data_dir, warehouse, run_date)
    publish(spark, warehouse, as_of)
    return warehouse.published("bi").read(spark)


def withdraw_run_date(spark: SparkSession, data_dir: str, run_date: str = "2024-07-15", as_of: str = DEFAULT_AS_OF,
                      root: str | None = None) -> DataFrame:
    """Take one faulty dump back out of every layer and return the daily statistics that change.

    The readings it had replaced come back with their values from the latest
    other dump, those that only it delivered go, and hours and days follow.
    Only the days that the dump touched are rebuilt, from the deliveries of all
    other dates; bi and both reports are published anew.

    One row per changed city, country and business day: change (``removed``,
    ``added`` or ``changed``), and the readings and mean temperature before and
    after.  The withdrawn file stays out; a new delivery of its date can be merged.  A ``root`` that holds layer tables is corrected as it is; an empty
    one starts from a rebuild of all run dates.  Raises ``SnapshotMissing``,
    changing nothing, if the date has no dump."""
    layers = Layers.open(spark, data_dir)
    dump, delivered = snapshot_rows(layers.tables, run_date)
    warehouse = Warehouse(root or scratch_root(spark, "withdraw"))
    if not runs(spark, warehouse):
        seed_from_rebuild(layers, warehouse, F.lit(True))
    begun, now = runs(spark, warehouse), layers.now
    number = min([0, *begun]) - 1
    loaded = {day for n, files in begun.items() if n >= 0 for day, _ in files}
    withdrawn = [file_id for n, files in begun.items() if n < 0 for _, file_id in files] + [delivered["file_id"]]
    days = {r[0] for r in dump.select(F.to_date("timestamp")).distinct().collect()}
    gold_days = around(days)
    path = f"{warehouse.root}/gold_before{number}"  # stored, as its partitions are about to be replaced
    if not _exists(spark, f"{path}/_SUCCESS"):
        warehouse.table("gold").read(spark, gold_days).write.mode("overwrite").parquet(path)
    kept = F.col("snapshot_date").isin(list(loaded)) & ~F.col("file_id").isin(withdrawn)
    others = layers.current.where(kept & among(F.to_date("timestamp"), days))

    def correct(name: str, rows: DataFrame, days: Days) -> None:
        warehouse.table(name).prepare(rows, days, number)
        warehouse.table(name).apply(spark, number)

    correct("bronze", stages.bronze_history(others, now, keep=(F.to_date("snapshot_date").alias(RUN_DAY),)), days)
    silver = stages.silver(warehouse.table("bronze").read(spark, days), now).withColumn(RUN_DAY, F.lit(None).cast("date"))
    correct("silver", silver, days)
    silver = warehouse.table("silver").read(spark, around(gold_days)).select(*SILVER_COLUMNS)
    correct("gold", stages.gold(silver, now).where(among(F.col("reporting_day"), gold_days)), gold_days)
    record_run(spark, warehouse, number, [(run_date, delivered["file_id"])])
    publish(spark, warehouse, as_of)
    return gold_changes(spark.read.parquet(path), warehouse.table("gold").read(spark, gold_days))


def gold_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that two states of gold do not share; NULL equals NULL."""
    keys = ["city", "country", "reporting_day"]
    values = [c for c in GOLD_COLUMNS if c not in (*keys, "surrogate_key", "aggregated_at")]
    state = lambda df, name: df.select(*keys, F.struct(*values).alias(name))
    both = state(before, "_before").unionByName(state(after, "_after"), allowMissingColumns=True).groupBy(*keys).agg(
        F.max("_before").alias("_before"), F.max("_after").alias("_after"))
    change = F.when(F.col("_after").isNull(), "removed").when(F.col("_before").isNull(), "added").otherwise("changed")
    readings = lambda side: F.coalesce(f"{side}.total_readings", F.lit(0)).cast("long")
    return both.where(~F.col("_before").eqNullSafe(F.col("_after"))).select(
        *keys, change.alias("change"), readings("_before").alias("readings_before"), readings("_after").alias("readings_after"),
        F.col("_before.avg_temperature").alias("avg_temp_before"), F.col("_after.avg_temperature").alias("avg_temp_after"))

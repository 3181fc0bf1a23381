"""Jobs that land, upsert and publish the layer tables.

Each job writes the tables its purpose names into a fresh folder under the
session's checkpoint folder (or the ``root`` passed in) and returns the
published table read back from storage, so the returned DataFrame does not
recompute the pipeline and a lost executor cannot lose it.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions.quality import VALID
from meteoframe.operators.upsert import replace_keys
from meteoframe.plans import stages
from meteoframe.plans.derived import DEFAULT_AS_OF, Layers
from meteoframe.session import run_instant, scratch_root, use_utc
from meteoframe.sources import (
    WriteAudit,
    create_or_upsert,
    load_tables,
    overwrite_layer,
    require_raw_schema,
    snapshot_rows,
    write_partitioned,
)
from meteoframe.sources.versioned import VersionedTable

log = logging.getLogger("meteoframe")

DEFAULT_RUN_DATE = "2024-07-15"


LANDING_AUDIT_SCHEMA = T.StructType([
    T.StructField("run_date", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("rows_in_file", T.LongType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
])


@dataclass
class LandingReport:
    run_date: str
    path: str
    rows_read: int
    rows_written: int
    rows_per_file: dict = field(default_factory=dict)


def land(spark: SparkSession, data_dir: str, run_date: str | None, path: str, now: datetime | None = None) -> LandingReport:
    """Land the current dump of ``run_date`` (None: today, UTC) into the staging table at ``path``,
    replacing its rows and schema.  Fails, writing nothing, when the date has
    no dump file.  Rows read, rows written (both counted during the write)
    and rows per source file are logged and appended to ``<path>_audit``."""
    use_utc(spark)
    now = now or run_instant()
    run_date = run_date or now.strftime("%Y-%m-%d")
    tables = load_tables(spark, data_dir)
    raw, delivered = snapshot_rows(tables, run_date)
    audit = WriteAudit()
    raw = audit.observe("read", raw.select(*[c for c in raw.columns if c not in ("snapshot_date", "file_id")]))
    staged = audit.observe("written", stages.staging(raw, run_date, delivered["file_path"], now))
    overwrite_layer(staged, path, replace_schema=True)
    landed = spark.read.parquet(path)
    per_file = {r["source_file"]: r["count"] for r in landed.groupBy("source_file").count().collect()}
    report = LandingReport(run_date, path, audit.result("read")["rows"], audit.result("written")["rows"], per_file)
    log.info("landed %s: %d rows read, %d written, per file %s", run_date, report.rows_read,
             report.rows_written, per_file)
    audit_rows = [(run_date, source, int(rows), report.rows_read, report.rows_written)
                  for source, rows in sorted(per_file.items())]
    spark.createDataFrame(audit_rows, LANDING_AUDIT_SCHEMA).write.mode("append").parquet(f"{path}_audit")
    return report


def land_snapshot(spark: SparkSession, data_dir: str, run_date: str | None = DEFAULT_RUN_DATE,
                  root: str | None = None) -> DataFrame:
    """Land one run date's dump into staging with lineage columns; returns the
    staging table."""
    root = root or scratch_root(spark, "land")
    report = land(spark, data_dir, run_date, f"{root}/staging")
    return spark.read.parquet(report.path)


def load_bronze_upsert(spark: SparkSession, data_dir: str, target_date: str = "2024-04-07",
                       source_date: str = "2024-04-12", root: str | None = None) -> DataFrame:
    """Create bronze from one run date's dump, then upsert a later dump into it
    by reading key; returns the upserted bronze table.

    If ``root`` holds a bronze table already, only the later dump is merged
    into its latest version."""
    use_utc(spark)
    now = run_instant()
    root = root or scratch_root(spark, "bronze")
    tables = load_tables(spark, data_dir)
    dumps = [snapshot_rows(tables, run_date)[0] for run_date in (target_date, source_date)]
    table = VersionedTable(f"{root}/bronze")
    for dump in dumps[1:] if table.versions(spark) else dumps:
        done = table.versions(spark)
        current, new = (table.path(done[-1]), done[-1] + 1) if done else (None, 0)
        create_or_upsert(stages.bronze(require_raw_schema(dump), now), current, table.path(new))
    return table.read(spark)


def _merge_into(spark: SparkSession, source: DataFrame, root: str, name: str) -> DataFrame:
    """Create the layer table ``name`` under ``root``, or merge ``source`` into
    its latest version by key; writes a new version and returns it."""
    table = VersionedTable(f"{root}/{name}")
    done = table.versions(spark)
    version = done[-1] + 1 if done else 0
    if done:
        incoming = VersionedTable(f"{root}/{name}_incoming")
        incoming.write(source, version)
        source = replace_keys(table.read(spark, done[-1]), incoming.read(spark, version))
    table.write(source, version)
    return table.read(spark, version)


def clean_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quality-flag the bronze history and keep the first reading per city and
    UTC hour; writes and returns the silver table."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "silver")
    return _merge_into(spark, layers.silver, root, "silver")


def build_gold_daily(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Daily statistics per city, country and local business day; writes and
    returns the gold table."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "gold")
    return _merge_into(spark, layers.gold, root, "gold")


def publish_bi_daily(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                     root: str | None = None) -> DataFrame:
    """Gold rows with range, bands and freshness; writes and returns bi."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "bi")
    return _merge_into(spark, layers.bi(as_of), root, "bi")


def _report(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    overwrite_layer(df, path, replace_schema=False)
    return spark.read.parquet(path)


def report_city_summary(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Whole-period summary per city and country; overwrites the report table."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "reports")
    return _report(spark, stages.reports(layers.gold, layers.now)[0], f"{root}/city_summary")


def report_weekly_rollup(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly summary per city, country and calendar-year week label."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "reports")
    return _report(spark, stages.reports(layers.gold, layers.now)[1], f"{root}/weekly_rollup")


def report_weekly_rollup_iso(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weekly summary labelled by ISO week-numbering year."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "reports")
    weekly = stages.reports(layers.gold, layers.now, iso_year=True)[1]
    return _report(spark, weekly, f"{root}/weekly_rollup_iso")


@dataclass
class Rebuild:
    root: str
    audit: WriteAudit

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.root}/{name}")


def rebuild(spark: SparkSession, data_dir: str, root: str, as_of: str = DEFAULT_AS_OF) -> Rebuild:
    """Rebuild every layer from all landed dumps, from empty tables.

    Each layer is written, then read back as the input of the next one, so
    bi and the reports only start once gold is stored.  Row counts and
    reading sums are observed while each table is written.
    """
    layers = Layers.open(spark, data_dir)
    now = layers.now
    audit = WriteAudit()

    def write(name: str, df: DataFrame, **metrics) -> DataFrame:
        overwrite_layer(audit.observe(name, df, **metrics), f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    staged = write("staging", layers.staged)
    require_raw_schema(staged)
    history = stages.bronze_history(staged.withColumnRenamed("run_date", "snapshot_date"), now)
    bronze = write("bronze", history)
    silver = write("silver", stages.silver(bronze, now),
                   valid=F.count_if(F.col("data_quality_flag") == VALID))
    gold = write("gold", stages.gold(silver, now), readings=F.sum("total_readings"))
    # bi and the two reports depend on gold only, so they run as concurrent
    # Spark jobs once gold is stored.
    summary, weekly = stages.reports(gold, now)
    downstream = [
        ("bi", stages.bi(gold, as_of, now), {"readings": F.sum("total_readings")}),
        ("city_summary", summary, {"readings": F.sum("total_readings")}),
        ("weekly_rollup", weekly, {"readings": F.sum("weekly_readings")}),
    ]
    with ThreadPoolExecutor(max_workers=len(downstream)) as pool:
        for done in [pool.submit(write, name, df, **metrics) for name, df, metrics in downstream]:
            done.result()
    return Rebuild(root, audit)


def rebuild_all_layers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                       root: str | None = None) -> DataFrame:
    """Rebuild every layer from all landed dumps; returns the gold table."""
    root = root or scratch_root(spark, "rebuild")
    result = rebuild(spark, data_dir, root, as_of)
    return result.table(spark, "gold")


LAYER_AUDIT_SCHEMA = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("readings", T.LongType()),
])


def layer_row_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Row counts of every table a full rebuild writes, counted during the
    writes, with reading sums for gold, bi and the reports."""
    root = root or scratch_root(spark, "audit")
    result = rebuild(spark, data_dir, root)
    rows = []
    for layer in ("bronze", "silver", "gold", "bi", "city_summary", "weekly_rollup"):
        metrics = result.audit.result(layer)
        readings = metrics.get("readings")
        rows.append((layer, int(metrics["rows"]), None if readings is None else int(readings)))
    return spark.createDataFrame(rows, LAYER_AUDIT_SCHEMA)


def flagged_readings_report(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine every bronze-history reading that breaks a quality rule."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "quarantine")
    flags = stages.flagged(layers.bronze, layers.now).where(F.col("data_quality_flag") != VALID)
    out = flags.select("surrogate_key", "city", "timestamp", "temperature", "humidity", "wind_speed",
                       "data_quality_flag", "data_quality_notes")
    overwrite_layer(out, f"{root}/flagged_readings")
    return spark.read.parquet(f"{root}/flagged_readings")


def null_key_readings(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine current-delivery readings with a NULL city or timestamp;
    they can never be keyed or merged."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "quarantine")
    city_missing = F.col("city").isNull()
    ts_missing = F.col("timestamp").isNull()
    reason = (
        F.when(city_missing & ts_missing, F.lit("null_city_and_timestamp"))
        .when(city_missing, F.lit("null_city"))
        .otherwise(F.lit("null_timestamp"))
    )
    out = layers.current.where(city_missing | ts_missing).select(
        "id", "city", "timestamp", "snapshot_date", "file_id", reason.alias("reason"))
    overwrite_layer(out, f"{root}/null_key_readings")
    return spark.read.parquet(f"{root}/null_key_readings")


def export_gold_partitioned(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish gold partitioned by year and month of the reporting day and
    return one row per partition written (read back from the folder)."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "export")
    path = f"{root}/gold_by_month"
    parts = layers.gold.withColumns({
        "year": F.year("reporting_day"),
        "month": F.month("reporting_day"),
    })
    write_partitioned(parts, path, ["year", "month"])
    written = spark.read.parquet(path)
    return written.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
    )



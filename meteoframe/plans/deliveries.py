"""Audits of the delivered dump files and of what a keyed load would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import reading_key
from meteoframe.operators import upsert_outcomes
from meteoframe.plans import stages
from meteoframe.schema import RAW_COLUMNS, READING_COLUMNS, VALUE_COLUMNS
from meteoframe.session import run_instant, use_utc
from meteoframe.sources import current_files, current_rows, load_tables, snapshot_rows


def _tables(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return load_tables(spark, data_dir)


def reconcile_file_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claimed row count of every delivered file against the rows found in it."""
    tables = _tables(spark, data_dir)
    found = tables.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = tables.files.join(found, "file_id", "left")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    status = (
        F.when(F.col("row_count").isNull(), F.lit("unknown"))
        .when(F.col("row_count") == actual, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select("file_id", "snapshot_date", "file_path", F.col("row_count").alias("claimed_rows"),
                         actual.alias("actual_rows"), status.alias("status"))


def detect_missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run dates inside the delivery period with no dump file.

    The period's calendar is generated from the smallest and largest run
    date, so its size is bounded by the number of days, not by the data.
    """
    tables = _tables(spark, data_dir)
    delivered = tables.files.select(F.to_date("snapshot_date").alias("day")).distinct()
    calendar = tables.files.agg(
        F.min(F.to_date("snapshot_date")).alias("first"), F.max(F.to_date("snapshot_date")).alias("last")
    ).select(F.explode(F.sequence("first", "last")).alias("day"))
    marked = calendar.join(delivered.withColumn("_delivered", F.col("day")), "day", "left")
    # Nearest later delivered day: a growing frame over the days in reverse order.
    later = Window.orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    with_next = marked.withColumn("_next", F.last("_delivered", ignorenulls=True).over(later))
    missing = with_next.where(F.col("_delivered").isNull())
    run_key = Window.partitionBy("_next")
    return missing.select(
        F.date_format("day", "yyyy-MM-dd").alias("snapshot_date"),
        F.date_format("_next", "yyyy-MM-dd").alias("next_delivered_date"),
        F.count(F.lit(1)).over(run_key).cast("int").alias("days_missing_in_run"),
    )


def _is_current(files: DataFrame) -> DataFrame:
    """Add ``is_current`` and the number of ``deliveries`` of the file's run date.

    A window rather than a join: Spark still knows that the result is as small
    as the log, and so broadcasts it to the readings."""
    same_date = Window.partitionBy("snapshot_date")
    latest = F.max(F.struct("landed_at", "file_id")).over(same_date)["file_id"]
    return files.select("*", F.coalesce(F.col("file_id") == latest, F.lit(False)).alias("is_current"),
                        F.count(F.lit(1)).over(same_date).alias("deliveries"))


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivered file and whether it is the current delivery of its date."""
    tables = _tables(spark, data_dir)
    counts = tables.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows"))
    listed = _is_current(tables.files).select("file_id", "file_path", "snapshot_date", "is_current")
    return counts.join(listed, "file_id", "left").select("file_id", "file_path", "snapshot_date", "rows",
                                                         "is_current")


def resolve_redelivered_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delivery of every run date and what superseded deliveries held.

    Deliveries are ``identical`` when each holds every distinct raw row the
    same number of times.  The log alone tells which dates were delivered more
    than once, so only their rows are shuffled.
    """
    tables = _tables(spark, data_dir)
    files = _is_current(tables.files).select("file_id", "snapshot_date", "is_current", "deliveries")
    per_file = tables.records.groupBy("file_id").agg(F.count(F.lit(1)).alias("_rows"))
    sized = files.join(per_file, "file_id", "left").withColumn("_rows", F.coalesce("_rows", F.lit(0)))
    per_date = sized.groupBy("snapshot_date").agg(
        F.max(F.when(F.col("is_current"), F.col("file_id"))).alias("current_file_id"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum(F.when(F.col("is_current"), F.col("_rows")).otherwise(0)).alias("current_rows"),
        F.sum(F.when(~F.col("is_current"), F.col("_rows")).otherwise(0)).alias("superseded_rows"),
    )

    redelivered = files.where(F.col("deliveries") > 1).drop("is_current")
    rows = tables.records.select("file_id", *RAW_COLUMNS).join(redelivered, "file_id")
    per_delivery = rows.groupBy("snapshot_date", "deliveries", "file_id", *RAW_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"))
    everywhere = (F.count(F.lit(1)) == F.col("deliveries")) & (F.min("_n") == F.max("_n"))
    verdict = per_delivery.groupBy("snapshot_date", "deliveries", *RAW_COLUMNS).agg(everywhere.alias("_same")).groupBy(
        "snapshot_date").agg(F.bool_and("_same").alias("_identical"))
    return per_date.join(verdict, "snapshot_date", "left").select(
        "snapshot_date", "current_file_id", F.col("deliveries").cast("long"), F.col("current_rows").cast("long"),
        F.col("superseded_rows").cast("long"), F.coalesce("_identical", F.lit(True)).alias("identical"))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run date, readings of the current dump that arrived late, and how late."""
    tables = _tables(spark, data_dir)
    rows = current_rows(tables.records, tables.files)
    lateness = (F.datediff(F.to_date("snapshot_date"), F.to_date("timestamp")) - 1).cast("int")
    return rows.withColumn("_late", lateness).groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > 0).alias("late_rows"),
        F.max("_late").alias("max_lateness_days"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp_rows"),
    )


def _keyed_current(tables) -> DataFrame:
    rows = current_rows(tables.records, tables.files)
    return rows.withColumn("surrogate_key", reading_key(F.col("city"), F.col("timestamp"))).where(
        F.col("surrogate_key").isNotNull())


def ambiguous_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading keys repeated within one run date's current dump.

    Repeated keys are found on the keys alone; only their rows are then read
    with all values and compared."""
    tables = _tables(spark, data_dir)
    keyed = _keyed_current(tables)
    key = ["snapshot_date", "surrogate_key"]
    repeated = keyed.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    compared = keyed.join(repeated, key).groupBy(*key).agg(
        F.min("city").alias("city"),
        F.min("timestamp").alias("timestamp"),
        F.first("occurrences").alias("occurrences"),
        F.count_distinct(F.struct(*VALUE_COLUMNS)).alias("versions"),
    )
    return compared.withColumn("identical", F.col("versions") == 1)


def reading_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections of readings: consecutive run dates re-sending a key with
    different values.  Keys repeated within a run date are left out.

    Keys that two or more run dates hold are found on the keys alone, and only
    their rows are read with all values.  These are reduced to one row per key
    and run date, so a key's window holds at most one row per run date."""
    tables = _tables(spark, data_dir)
    keyed = _keyed_current(tables)
    sent_again = keyed.groupBy("surrogate_key").agg(
        F.min("snapshot_date").alias("_first"), F.max("snapshot_date").alias("_last")).where("_first < _last")
    versions = keyed.join(sent_again, "surrogate_key", "left_semi").groupBy("surrogate_key", "snapshot_date").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct("city", "timestamp", *VALUE_COLUMNS)).alias("_v"),
    )
    per_key = Window.partitionBy("surrogate_key")
    ordered = per_key.orderBy("snapshot_date")
    chained = (
        versions.withColumn("_worst", F.max("_n").over(per_key))
        .where(F.col("_worst") == 1)
        .withColumn("_prev", F.lag("_v").over(ordered))
        .withColumn("from_snapshot", F.lag("snapshot_date").over(ordered))
        .where(F.col("_prev").isNotNull())
    )
    changed = F.array(*[
        F.when(~F.col(f"_v.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in VALUE_COLUMNS
    ])
    logged = chained.withColumn("changed_columns", F.array_sort(F.filter(changed, lambda x: x.isNotNull())))
    return logged.where(F.size("changed_columns") > 0).select(
        "surrogate_key", F.col("_v.city").alias("city"), F.col("_v.timestamp").alias("timestamp"),
        "from_snapshot", F.col("snapshot_date").alias("to_snapshot"), "changed_columns",
        F.col("_prev.temperature").alias("old_temperature"), F.col("_v.temperature").alias("new_temperature"),
    )


def upsert_change_summary(spark: SparkSession, data_dir: str, target_date: str = "2024-04-07",
                          source_date: str = "2024-04-12") -> DataFrame:
    """Rows inserted, updated, unchanged and untouched by one bronze upsert."""
    tables = _tables(spark, data_dir)
    now = run_instant()
    target, _ = snapshot_rows(tables, target_date)
    source, _ = snapshot_rows(tables, source_date)
    return upsert_outcomes(stages.bronze(target, now), stages.bronze(source, now), "surrogate_key",
                           READING_COLUMNS)


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every delivered file before it is loaded: rows, readings
    that cannot be keyed, missing measures and rows breaking a quality rule.

    One aggregate over the readings grouped by file (partial counts are
    combined before the shuffle), joined to the delivery log."""
    from meteoframe.functions import quality_flag
    from meteoframe.functions.quality import INVALID, SUSPECT

    tables = _tables(spark, data_dir)
    flag = quality_flag()
    counts = tables.records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("city").isNull() | F.col("timestamp").isNull()).alias("unkeyed_rows"),
        F.count_if(F.col("temperature").isNull() | F.isnan("temperature")).alias("missing_temperature"),
        F.count_if(F.col("humidity").isNull()).alias("missing_humidity"),
        F.count_if(F.col("wind_speed").isNull() | F.isnan("wind_speed")).alias("missing_wind_speed"),
        F.count_if(flag == INVALID).alias("invalid_rows"),
        F.count_if(flag == SUSPECT).alias("suspect_rows"),
    )
    listed = _is_current(tables.files).select("file_id", "snapshot_date", "is_current")
    return counts.join(listed, "file_id", "left").select(
        "file_id", "snapshot_date", "is_current", "rows", "unkeyed_rows", "missing_temperature",
        "missing_humidity", "missing_wind_speed", "invalid_rows", "suspect_rows",
        (F.col("invalid_rows") / F.col("rows")).alias("invalid_share"))

"""The six layers as DataFrame-to-DataFrame stages.

::

    raw dump -> staging -> bronze -> silver -> gold -+-> bi
                lineage    keyed     flagged   daily  +-> city summary, weekly rollup
                           history   1 / hour  stats

Stages take and return DataFrames and do no I/O; :mod:`meteoframe.plans.pipeline`
stores them.  One processing instant ``now`` is passed to every stage of a run.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.functions import hour_bucket, quality_flag, quality_notes, reading_key
from meteoframe.functions.quality import DEFAULT_RULES
from meteoframe.operators import (
    bi_rows,
    city_summary,
    daily_stats,
    first_per_group,
    keep_valid,
    latest_version,
    weekly_rollup,
)
from meteoframe.schema import BRONZE_COLUMNS, RAW_COLUMNS, READING_COLUMNS, SILVER_COLUMNS, SOURCE_SYSTEM

# Tie-break of readings sharing an instant: smaller measures first, NULLs last.
TIE_BREAK = ("temperature", "feels_like", "humidity", "wind_speed", "pressure")


def staging(raw: DataFrame, run_date: str, source_file, now: datetime) -> DataFrame:
    """Raw columns plus lineage: ``loaded_at``, ``source_file``, ``run_date``
    and ``load_status``.  ``source_file`` may be a literal path or a column."""
    source = source_file if not isinstance(source_file, str) else F.lit(source_file)
    run = run_date if not isinstance(run_date, str) else F.lit(run_date)
    return raw.select(
        *RAW_COLUMNS,
        F.lit(now).alias("loaded_at"),
        source.alias("source_file"),
        run.alias("run_date"),
        F.lit("loaded").alias("load_status"),
    )


def bronze(staged: DataFrame, now: datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keyed, conformed readings: ``surrogate_key``, city..timestamp,
    ``ingested_at`` and ``source_system``.  ``keep`` carries extra columns
    (for example ``snapshot_date``) after the bronze ones."""
    return staged.select(
        reading_key(F.col("city"), F.col("timestamp")).alias("surrogate_key"),
        *READING_COLUMNS,
        F.lit(now).alias("ingested_at"),
        F.lit(SOURCE_SYSTEM).alias("source_system"),
        *keep,
    )


def bronze_history(current: DataFrame, now: datetime, keep: tuple = ()) -> DataFrame:
    """Bronze history of many run dates at once.

    ``current`` holds the current-delivery rows of every run date (with
    ``snapshot_date``).  For each non-NULL key only the rows of the latest run
    date holding it remain, as if the dates had been upserted in order;
    NULL-key rows all remain.  Rows without a key are told by their city and
    timestamp, a filter that reaches the scan.  ``keep`` carries extra columns.
    """
    has_key = F.col("city").isNotNull() & F.col("timestamp").isNotNull()
    keyed = bronze(current.where(has_key), now, keep=(F.to_date("snapshot_date").alias("_delivered"), *keep))
    latest = latest_version(keyed, "surrogate_key", "_delivered").drop("_delivered")
    return latest.unionByName(bronze(current.where(~has_key), now, keep=keep))


def flagged(bronze_rows: DataFrame, now: datetime, rules=DEFAULT_RULES, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bronze rows with ``processed_at``, ``data_quality_flag`` and
    ``data_quality_notes``; nothing is removed.  ``keep`` carries extra columns."""
    return bronze_rows.select(
        *BRONZE_COLUMNS,
        F.lit(now).alias("processed_at"),
        quality_flag(rules).alias("data_quality_flag"),
        quality_notes(rules).alias("data_quality_notes"),
        *keep,
    )


def silver(bronze_rows: DataFrame, now: datetime, rules=DEFAULT_RULES, columns=None) -> DataFrame:
    """Flag every reading, then keep the earliest reading per exact city and
    UTC hour whatever its flag (ties broken on the measures, NULLs last).

    ``columns`` narrows the carried columns to a subset of the silver ones
    (the chosen row travels through the shuffle as one struct, which Spark
    cannot prune afterwards, so a consumer that needs only the measures says
    so here and the scan reads only those)."""
    flags = flagged(bronze_rows, now, rules)
    if columns is not None:
        flags = flags.select(*[c for c in SILVER_COLUMNS if c in columns])
    flags = flags.withColumn("_hour", hour_bucket(F.col("timestamp")))
    order = [F.col("timestamp")] + [F.col(c) for c in TIE_BREAK]
    first = first_per_group(flags, ["city", "_hour"], order)
    return first.select(*[c for c in SILVER_COLUMNS if columns is None or c in columns])


def silver_from_deliveries(current: DataFrame, now: datetime, columns=None) -> DataFrame:
    """Silver of the bronze history of ``current``, without building that history.

    The earliest instant of a city and hour is the same in every version of
    its readings, so the reading to keep is the earliest one and, among its
    versions, the one of the latest run date.  One shuffle settles both, and
    each task first reduces its own rows to one per city and hour.  Readings
    without a key have no versions, so their run date does not count.  Keys
    are made for the kept readings only.  ``current`` and ``columns`` are as
    for :func:`bronze_history` and :func:`silver`.
    """
    wanted = [c for c in SILVER_COLUMNS if columns is None or c in columns]
    has_key = F.col("city").isNotNull() & F.col("timestamp").isNotNull()
    newest_first = -F.unix_date(F.when(has_key, F.to_date("snapshot_date")))
    flags = flagged(bronze(current, now, keep=(newest_first.alias("_newest_first"),)), now, keep=("_newest_first",))
    rows = flags.select(*[c for c in wanted if c != "surrogate_key"], "_newest_first", hour_bucket(F.col("timestamp")).alias("_hour"))
    first = first_per_group(rows, ["city", "_hour"], [F.col(c) for c in ("timestamp", "_newest_first", *TIE_BREAK)])
    return first.withColumn("surrogate_key", reading_key(F.col("city"), F.col("timestamp"))).select(*wanted)


# Silver columns the daily statistics and the reading analytics use.
MEASURE_COLUMNS = ("surrogate_key", "city", "country", "temperature", "feels_like", "humidity", "wind_speed",
                   "wind_direction", "pressure", "timestamp", "data_quality_flag")


def gold(silver_rows: DataFrame, now: datetime) -> DataFrame:
    """Daily statistics of valid silver readings per city, country and
    local 06:00 business day."""
    return daily_stats(keep_valid(silver_rows), now)


def bi(gold_rows: DataFrame, as_of: date | str, now: datetime) -> DataFrame:
    """Gold rows with range, bands and freshness for BI use."""
    return bi_rows(gold_rows, as_of, now)


def reports(gold_rows: DataFrame, now: datetime, iso_year: bool = False) -> tuple[DataFrame, DataFrame]:
    """The city summary and the weekly rollup of gold rows."""
    return city_summary(gold_rows, now), weekly_rollup(gold_rows, now, iso_year=iso_year)

"""The raw delivery tables.

* ``weather_records`` -- every reading row of every delivered dump file, with
  the dump's ``snapshot_date`` (run date) and ``file_id``.
* ``snapshot_files``  -- one row per delivered file: run date, landing path,
  landing instant and the row count claimed by the sender.
* ``city_zones``      -- city lookup with state and IANA time zone.

A run date can be delivered more than once; the *current* delivery of a date
is its file with the latest ``landed_at`` (larger ``file_id`` on a tie).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.schema import RAW_FIELDS, simple_type_name


@dataclass(frozen=True)
class Tables:
    """DataFrames over the raw tables of one data folder."""

    records: DataFrame
    files: DataFrame
    zones: DataFrame


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, data_dir: str, check: bool = True) -> Tables:
    """Lazily open ``weather_records``, ``snapshot_files`` and ``city_zones``.

    Readings that lack a declared column or have one mistyped are refused, so
    no job loads them; only a report on the schema turns ``check`` off."""
    read = spark.read.parquet
    records = read(table_path(data_dir, "weather_records"))
    return Tables(
        records=require_raw_schema(records) if check else records,
        files=read(table_path(data_dir, "snapshot_files")),
        zones=read(table_path(data_dir, "city_zones")),
    )


def current_files(files: DataFrame) -> DataFrame:
    """Current delivery of every run date: one row per ``snapshot_date``.

    The delivery log holds one row per file, so this window is over a table
    that grows with the number of files, not with the readings.
    """
    latest_first = Window.partitionBy("snapshot_date").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return (
        files.withColumn("_delivery", F.row_number().over(latest_first))
        .where(F.col("_delivery") == 1)
        .drop("_delivery")
    )


def current_rows(records: DataFrame, files: DataFrame) -> DataFrame:
    """Reading rows of the current delivery of every run date.

    A semi join with the (small) delivery log; Spark broadcasts the log when
    its size estimate is under the broadcast threshold and falls back to a
    sort-merge join otherwise.
    """
    return records.join(current_files(files).select("file_id"), "file_id", "left_semi")


def snapshot_file(files: DataFrame, run_date: str):
    """The current delivery row of one run date, or None when none landed."""
    rows = current_files(files.where(F.col("snapshot_date") == run_date)).take(1)
    return rows[0] if rows else None


class SnapshotMissing(RuntimeError):
    """No dump file was delivered for the requested run date."""


def snapshot_rows(tables: Tables, run_date: str | None = None):
    """Rows of the current dump of ``run_date`` (default: today's UTC date)
    and its delivery row.

    Raises :class:`SnapshotMissing` when the date has no file.  The filter on
    ``snapshot_date`` and ``file_id`` is pushed into the Parquet scan.
    """
    if run_date is None:
        run_date = datetime.now(timezone.utc).strftime("%Y-%m-%d")
    delivered = snapshot_file(tables.files, run_date)
    if delivered is None:
        raise SnapshotMissing(f"no dump file delivered for run date {run_date}")
    rows = tables.records.where(
        (F.col("snapshot_date") == run_date) & (F.col("file_id") == F.lit(delivered["file_id"]))
    )
    return rows, delivered


class SchemaMismatch(ValueError):
    """A declared raw column is missing or has another type."""


def schema_report(df: DataFrame, declared=RAW_FIELDS) -> list[tuple]:
    """Compare a DataFrame's columns with the declared raw schema.

    Returns ``(column_name, expected_type, found_type, status)`` per declared
    column and per extra column; status is ``ok``, ``type_mismatch``,
    ``missing`` or ``extra``.  Only the schema is inspected, no data is read.
    """
    found = {f.name: simple_type_name(f.dataType) for f in df.schema.fields}
    report = []
    for name, data_type in declared:
        expected = simple_type_name(data_type)
        got = found.get(name)
        status = "missing" if got is None else ("ok" if got == expected else "type_mismatch")
        report.append((name, expected, got, status))
    declared_names = {n for n, _ in declared}
    for field in df.schema.fields:
        if field.name not in declared_names:
            report.append((field.name, None, simple_type_name(field.dataType), "extra"))
    return report


def require_raw_schema(df: DataFrame) -> DataFrame:
    """Stop a load whose input lacks a declared column or has one mistyped."""
    problems = [r for r in schema_report(df) if r[3] in ("missing", "type_mismatch")]
    if problems:
        detail = ", ".join(f"{n} ({s}: expected {e}, found {g})" for n, e, g, s in problems)
        raise SchemaMismatch(f"raw readings do not match the declared schema: {detail}")
    return df


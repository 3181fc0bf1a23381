"""The daily refresh: one-pass replay against the date-by-date schedule, and
a resumed refresh against an uninterrupted one."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import pipeline, refresh, replay
from meteoframe.plans.derived import Layers
from meteoframe.session import scratch_root
from meteoframe.sources import SchemaMismatch
from meteoframe.sources.raw import SnapshotMissing

PROCESSING = ["ingested_at", "processed_at", "aggregated_at", "created_at"]


def _same(a, b):
    cols = [c for c in b.columns if c not in PROCESSING]
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_in_one_pass_equals_refreshing_date_by_date(spark, odd_dir):
    dates = refresh._run_dates(spark, odd_dir)[:8]
    warehouse = refresh.Warehouse(scratch_root(spark, "loop"))
    for run_date in dates:
        refresh.daily_refresh(spark, odd_dir, warehouse, run_date)
    layers = Layers.open(spark, odd_dir)
    replayed = refresh.Warehouse(scratch_root(spark, "replayed"))
    replay.store_replay(layers, layers.current.where(F.col("snapshot_date") <= dates[-1]), replayed)
    for name in refresh.LAYERS:
        assert _same(replayed.table(name).read(spark), warehouse.table(name).read(spark)), name


def test_resumed_refresh_equals_one_complete_run(spark, small_dir):
    resumed = refresh.restart_interrupted_refresh(spark, small_dir, run_date="2024-03-10")
    warehouse = refresh.Warehouse(scratch_root(spark, "once"))
    refresh.seed_from_replay(spark, small_dir, warehouse, "2024-03-10")
    refresh.daily_refresh(spark, small_dir, warehouse, "2024-03-10")
    assert _same(resumed, warehouse.table("gold").read(spark))


# The readings and files below are made up for these tests.
READINGS = """id long, city string, country string, temperature double, feels_like double, humidity int,
description string, wind_speed double, wind_direction int, pressure int, visibility int, weather_category string,
timestamp timestamp, snapshot_date string, file_id long"""


def _reading(city, hour, temperature, run_date, file_id, country="AU", minute=30):
    at = None if hour is None else datetime(2024, 1, 20 + hour // 24, hour % 24, minute, tzinfo=timezone.utc)
    return (1, city, country, temperature, 1.0, 50, "rain", 1.0, 1, 1000, 100, "Rain", at, run_date, file_id)


def _write(spark, folder, readings, files):
    """A data folder with the given readings and (file, run date, day it landed)."""
    spark.createDataFrame(readings, READINGS).write.mode("overwrite").parquet(f"{folder}/weather_records.parquet")
    log = [(f, d, f"/in/{d}", datetime(2024, 2, landed, tzinfo=timezone.utc), 1) for f, d, landed in files]
    spark.createDataFrame(log, "file_id long, snapshot_date string, file_path string, landed_at timestamp, row_count long").write.mode(
        "overwrite").parquet(f"{folder}/snapshot_files.parquet")
    zones = [("Perth", "AU", "WA", "Australia/Perth", -32.0, 116.0, 5)]
    spark.createDataFrame(zones, "city string, country string, state string, time_zone string, latitude double, longitude double, elevation_m int").write.mode(
        "overwrite").parquet(f"{folder}/city_zones.parquet")


def _temperatures(table):
    return sorted((r["city"] or "", r["temperature"]) for r in table.collect())


def test_late_and_repeated_deliveries_are_merged(spark, tmp_path):
    folder, warehouse = str(tmp_path / "in"), refresh.Warehouse(str(tmp_path / "out"))
    readings = [_reading("Perth", 1, 10.0, "2024-01-22", 1), _reading(None, 2, 11.0, "2024-01-22", 1),
                _reading("Perth", 49, 20.0, "2024-01-24", 2), _reading("Perth", 25, 15.0, "2024-01-23", 3)]
    files = [(1, "2024-01-22", 1), (2, "2024-01-24", 2), (3, "2024-01-23", 3)]
    _write(spark, folder, readings, files)
    for run_date in ("2024-01-22", "2024-01-24"):
        refresh.daily_refresh(spark, folder, warehouse, run_date)
    for stop in ("bronze", "silver"):  # the late date is stopped twice
        with pytest.raises(refresh.RefreshInterrupted):
            refresh.daily_refresh(spark, folder, warehouse, "2024-01-23", stop_after=stop)
    again = [_reading("Perth", 1, 12.0, "2024-01-22", 4), _reading(None, 2, 13.0, "2024-01-22", 4)]
    _write(spark, folder, readings + again, [*files, (4, "2024-01-22", 4)])
    for _ in range(2):
        refresh.daily_refresh(spark, folder, warehouse, "2024-01-22")
    expected = [("", 13.0), ("Perth", 12.0), ("Perth", 15.0), ("Perth", 20.0)]
    assert _temperatures(warehouse.table("bronze").read(spark)) == expected
    gold = warehouse.table("gold").read(spark)
    assert sorted(r["avg_temperature"] for r in gold.collect()) == [12.0, 13.0, 15.0, 20.0]
    assert refresh.complete_runs(spark, warehouse) == [1, 2, 3, 4]


def test_replayed_gold_keeps_readings_without_a_key(spark, small_dir):
    replayed, built = replay.replay_daily_refresh(spark, small_dir), pipeline.build_gold_daily(spark, small_dir)
    keyless = F.col("surrogate_key").isNull()
    assert built.where(keyless).count() > 0
    assert _same(replayed.where(keyless), built.where(keyless))


@pytest.mark.parametrize("job", [pipeline.clean_silver, pipeline.build_gold_daily, pipeline.publish_bi_daily])
def test_publishing_again_merges_into_the_table(spark, tmp_path, job):
    folder, root = str(tmp_path / "in"), str(tmp_path / "out")
    old = [_reading("Perth", 1, 10.0, "2024-01-22", 1), _reading("Perth", 2, 12.0, "2024-01-22", 1, "Australia"),
           _reading("Perth", 80, 14.0, "2024-01-22", 1), _reading(None, 2, 11.0, "2024-01-22", 1)]
    _write(spark, folder, old, [(1, "2024-01-22", 1)])
    first = job(spark, folder, root=root)
    assert first.count() == 4
    assert _same(job(spark, folder, root=root), first)
    changed = [_reading("Perth", 1, 30.0, "2024-01-22", 1), _reading("Perth", 2, 32.0, "2024-01-22", 1, "Australia")]
    _write(spark, folder, changed, [(1, "2024-01-22", 1)])
    column = "temperature" if job is pipeline.clean_silver else "avg_temperature"
    assert sorted(r[column] for r in job(spark, folder, root=root).collect()) == [11.0, 14.0, 30.0, 32.0]


def test_mistyped_readings_are_refused_before_any_write(spark, tmp_path):
    folder, root = str(tmp_path / "in"), tmp_path / "out"
    _write(spark, folder, [_reading("Perth", 1, 10.0, "2024-01-22", 1)], [(1, "2024-01-22", 1)])
    bad = spark.read.parquet(f"{folder}/weather_records.parquet").withColumn("humidity", F.col("humidity").cast("string"))
    bad.write.parquet(f"{folder}-bad/weather_records.parquet")
    for name in ("snapshot_files", "city_zones"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{folder}-bad/{name}.parquet")
    folder += "-bad"
    loads = [lambda: pipeline.land_snapshot(spark, folder, "2024-01-22", str(root)), lambda: pipeline.build_gold_daily(spark, folder, str(root)),
             lambda: pipeline.rebuild(spark, folder, str(root)), lambda: refresh.daily_refresh(spark, folder, refresh.Warehouse(str(root)), "2024-01-22")]
    for load in loads:
        with pytest.raises(SchemaMismatch):
            load()
    assert not root.exists()


def test_missed_date_is_merged_onto_newer_ones(spark, tmp_path):
    folder, root = str(tmp_path / "in"), tmp_path / "out"
    readings = [_reading("Perth", 1, 10.0, "2024-01-22", 1), _reading("Perth", 49, 20.0, "2024-01-24", 2),
                _reading("Perth", 1, 12.0, "2024-01-24", 2), _reading("Perth", 25, 15.0, "2024-01-23", 3),
                _reading("Perth", 1, 14.0, "2024-01-23", 3)]
    _write(spark, folder, readings, [(1, "2024-01-22", 1), (2, "2024-01-24", 2), (3, "2024-01-23", 3)])
    with pytest.raises(SnapshotMissing):
        refresh.backfill_run_date(spark, folder, "2024-01-25", root=str(root))
    assert not root.exists()
    for _ in range(2):
        bi = refresh.backfill_run_date(spark, folder, "2024-01-23", root=str(root))
        assert sorted(r["avg_temperature"] for r in bi.collect()) == [14.0, 15.0, 20.0]


def test_drift_audit_finds_readings_that_lost_their_hour(spark, tmp_path):
    folder = str(tmp_path / "in")
    readings = [_reading("Perth", 1, 10.0, "2024-01-22", 1), _reading("Perth", 1, 20.0, "2024-01-23", 2, minute=5),
                _reading("Hobart", 1, 10.0, "2024-01-22", 1), _reading("Hobart", 1, 99.0, "2024-01-23", 2, minute=5),
                _reading("Sydney", 1, 10.0, "2024-01-22", 1), _reading("Sydney", 1, 11.0, "2024-01-23", 2),
                _reading(None, 1, 10.0, "2024-01-22", 1)]
    _write(spark, folder, readings, [(1, "2024-01-22", 1), (2, "2024-01-23", 2)])
    found = {r["city"]: tuple(r)[3:] for r in replay.refresh_drift_audit(spark, folder).collect()}
    assert found == {"Perth": ("changed", 2, 1, 15.0, 20.0), "Hobart": ("leftover", 1, 0, 10.0, None)}

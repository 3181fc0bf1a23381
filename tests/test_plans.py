"""Physical plans: no Python evaluation, filters and column pruning reach
the scans, one-row-per-group choices combine before the shuffle."""

import pytest

from meteoframe.plans import gold_jobs, pipeline, readings, silver_jobs
from meteoframe.plans.derived import Layers
from meteoframe.sources import load_tables, snapshot_rows
from meteoframe.sources.raw import SnapshotMissing


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_layers_run_without_python(spark, small_dir):
    layers = Layers.open(spark, small_dir)
    for df in (layers.bronze, layers.silver, layers.gold, layers.bi()):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_gold_reads_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(Layers.open(spark, small_dir).gold)
    for schema in [line for line in plan.splitlines() if "weather_records" in line or "ReadSchema" in line]:
        assert "description" not in schema and "visibility" not in schema


def test_snapshot_filter_reaches_the_scan(spark, small_dir):
    rows, _ = snapshot_rows(load_tables(spark, small_dir), "2024-01-05")
    plan = _plan(rows)
    assert "PushedFilters" in plan and "snapshot_date" in plan.split("PushedFilters")[1].split("]")[0]


def test_missing_run_date_fails_and_writes_nothing(spark, small_dir, tmp_path):
    with pytest.raises(SnapshotMissing):
        pipeline.land_snapshot(spark, small_dir, run_date="1999-01-01", root=str(tmp_path / "run"))
    assert not (tmp_path / "run").exists()


def test_first_reading_per_hour_combines_before_the_shuffle(spark, small_dir):
    plan = _plan(readings.first_reading_per_hour(spark, small_dir))
    # partial aggregate below the exchange, final aggregate above it
    assert plan.count("Aggregate") >= 2


def test_first_reading_per_hour_of_silver_limits_before_the_shuffle(spark, small_dir):
    assert "WindowGroupLimit" in _plan(Layers.open(spark, small_dir).silver)


def test_top_k_per_city_limits_before_the_shuffle(spark, small_dir):
    plan = _plan(gold_jobs.hottest_days_per_city_topk(spark, small_dir))
    assert "WindowGroupLimit" in plan


def test_time_zone_is_pinned(spark, small_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        readings.local_reporting_day(spark, small_dir)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_readings_are_shuffled_once_for_silver(spark, small_dir):
    plan = _plan(Layers.open(spark, small_dir).silver)  # the delivery log has a small shuffle of its own
    assert [line.count("(city") for line in plan.splitlines() if "Exchange hashpartitioning" in line and "snapshot_date" not in line] == [1]


def test_hourly_series_reads_silver_once(spark, small_dir):
    plan = _plan(silver_jobs.interpolate_hourly_gaps(spark, small_dir))
    assert plan.count("Generate") == 1 and "Union" not in plan

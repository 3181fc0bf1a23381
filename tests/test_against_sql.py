"""Each job against the DuckDB statement of its result, on the smallest
tables and on a copy full of NULLs, repeated rows and repeated keys."""

import pytest

from meteoframe.plans import climate, deliveries, gold_jobs, pipeline, readings, refresh, repair, silver_jobs, stations
from meteoframe.plans import result_sql as sql
from oracle import assert_same_rows, duckdb_over

PROCESSING_INSTANTS = {"ingested_at", "processed_at", "aggregated_at", "created_at", "generated_at", "loaded_at"}

CASES = {
    "clean_silver": (pipeline.clean_silver, sql.SILVER_SQL),
    "build_gold_daily": (pipeline.build_gold_daily, sql.GOLD_DAILY_SQL),
    "repair_city_names": (repair.repair_city_names, sql.REPAIRED_GOLD_SQL),
    "rebuild_all_layers": (pipeline.rebuild_all_layers, sql.GOLD_DAILY_SQL),
    "publish_bi_daily": (pipeline.publish_bi_daily, sql.BI_DAILY_SQL),
    "report_city_summary": (pipeline.report_city_summary, sql.CITY_SUMMARY_SQL),
    "report_weekly_rollup": (pipeline.report_weekly_rollup, sql.WEEKLY_ROLLUP_SQL),
    "report_weekly_rollup_iso": (pipeline.report_weekly_rollup_iso, sql.WEEKLY_ROLLUP_ISO_SQL),
    "land_snapshot": (pipeline.land_snapshot, sql.LAND_SNAPSHOT_SQL),
    "load_bronze_upsert": (pipeline.load_bronze_upsert, sql.LOAD_BRONZE_UPSERT_SQL),
    "flagged_readings_report": (pipeline.flagged_readings_report, sql.FLAGGED_READINGS_SQL),
    "null_key_readings": (pipeline.null_key_readings, sql.NULL_KEY_READINGS_SQL),
    "export_gold_partitioned": (pipeline.export_gold_partitioned, sql.EXPORT_GOLD_PARTITIONED_SQL),
    "layer_row_audit": (pipeline.layer_row_audit, sql.LAYER_ROW_AUDIT_SQL),
    "reading_surrogate_keys": (readings.reading_surrogate_keys, sql.READING_KEYS_SQL),
    "day_surrogate_keys": (readings.day_surrogate_keys, sql.DAY_KEYS_SQL),
    "flag_reading_quality": (readings.flag_reading_quality, sql.READING_FLAGS_SQL),
    "first_reading_per_hour": (readings.first_reading_per_hour, sql.FIRST_READING_PER_HOUR_SQL),
    "local_reporting_day": (readings.local_reporting_day, sql.LOCAL_REPORTING_DAY_SQL),
    "reporting_day_by_zone_table": (readings.reporting_day_by_zone_table, sql.REPORTING_DAY_BY_ZONE_TABLE_SQL),
    "hourly_coverage_gaps": (readings.hourly_coverage_gaps, sql.HOURLY_COVERAGE_GAPS_SQL),
    "reading_cadence": (readings.reading_cadence, sql.READING_CADENCE_SQL),
    "unmapped_city_report": (readings.unmapped_city_report, sql.UNMAPPED_CITY_SQL),
    "reconcile_file_row_counts": (deliveries.reconcile_file_row_counts, sql.RECONCILE_FILE_ROW_COUNTS_SQL),
    "detect_missing_snapshots": (deliveries.detect_missing_snapshots, sql.DETECT_MISSING_SNAPSHOTS_SQL),
    "rows_per_source_file": (deliveries.rows_per_source_file, sql.ROWS_PER_SOURCE_FILE_SQL),
    "resolve_redelivered_snapshots": (deliveries.resolve_redelivered_snapshots,
                                      sql.RESOLVE_REDELIVERED_SNAPSHOTS_SQL),
    "late_arrival_report": (deliveries.late_arrival_report, sql.LATE_ARRIVAL_REPORT_SQL),
    "ambiguous_key_check": (deliveries.ambiguous_key_check, sql.AMBIGUOUS_KEY_CHECK_SQL),
    "reading_change_log": (deliveries.reading_change_log, sql.READING_CHANGE_LOG_SQL),
    "upsert_change_summary": (deliveries.upsert_change_summary, sql.UPSERT_CHANGE_SUMMARY_SQL),
    "daily_valid_share": (silver_jobs.daily_valid_share, sql.DAILY_VALID_SHARE_SQL),
    "diurnal_profile": (silver_jobs.diurnal_profile, sql.DIURNAL_PROFILE_SQL),
    "wind_rose": (silver_jobs.wind_rose, sql.WIND_ROSE_SQL),
    "condition_frequency": (silver_jobs.condition_frequency, sql.CONDITION_FREQUENCY_SQL),
    "extreme_reading_records": (silver_jobs.extreme_reading_records, sql.EXTREME_READING_RECORDS_SQL),
    "quality_trend_monthly": (silver_jobs.quality_trend_monthly, sql.QUALITY_TREND_MONTHLY_SQL),
    "reporting_day_completeness": (silver_jobs.reporting_day_completeness, sql.REPORTING_DAY_COMPLETENESS_SQL),
    "monthly_city_climate": (gold_jobs.monthly_city_climate, sql.MONTHLY_CITY_CLIMATE_SQL),
    "hottest_days_per_city_topk": (gold_jobs.hottest_days_per_city_topk, sql.HOTTEST_DAYS_PER_CITY_SQL),
    "hottest_days_nationwide_topk": (gold_jobs.hottest_days_nationwide_topk, sql.HOTTEST_DAYS_NATIONWIDE_SQL),
    "heatwave_streaks": (gold_jobs.heatwave_streaks, sql.HEATWAVE_STREAKS_SQL),
    "day_over_day_change": (gold_jobs.day_over_day_change, sql.DAY_OVER_DAY_CHANGE_SQL),
    "rolling_7day_mean": (gold_jobs.rolling_7day_mean, sql.ROLLING_7DAY_MEAN_SQL),
    "band_matrix_pivot": (gold_jobs.band_matrix_pivot, sql.BAND_MATRIX_PIVOT_SQL),
    "band_counts_rollup": (gold_jobs.band_counts_rollup, sql.BAND_COUNTS_ROLLUP_SQL),
    "state_daily_stats": (gold_jobs.state_daily_stats, sql.STATE_DAILY_STATS_SQL),
    "gold_key_collisions": (gold_jobs.gold_key_collisions, sql.GOLD_KEY_COLLISIONS_SQL),
    "city_freshness": (gold_jobs.city_freshness, sql.CITY_FRESHNESS_SQL),
    "dst_transition_days": (gold_jobs.dst_transition_days, sql.DST_TRANSITION_DAYS_SQL),
    "late_reading_impact": (gold_jobs.late_reading_impact, sql.LATE_READING_IMPACT_SQL),
    "file_quality_scorecard": (deliveries.file_quality_scorecard, sql.FILE_QUALITY_SCORECARD_SQL),
    "pressure_tendency": (silver_jobs.pressure_tendency, sql.PRESSURE_TENDENCY_SQL),
    "neighbour_station_check": (silver_jobs.neighbour_station_check, sql.NEIGHBOUR_STATION_CHECK_SQL),
    "backfill_run_date": (refresh.backfill_run_date, sql.BACKFILL_SQL),
    "sensor_outages": (stations.sensor_outages, sql.SENSOR_OUTAGES_SQL),
    "front_passages": (stations.front_passages, sql.FRONT_PASSAGES_SQL),
    "extreme_temperature_risk": (climate.extreme_temperature_risk, sql.EXTREME_TEMPERATURE_RISK_SQL),
    "feels_like_offset_monthly": (silver_jobs.feels_like_offset_monthly, sql.FEELS_LIKE_OFFSET_MONTHLY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small_dir, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, small_dir), duckdb_over(small_dir), statement, ignore=PROCESSING_INSTANTS)


ODD_CASES = ["clean_silver", "repair_city_names", "build_gold_daily", "publish_bi_daily", "report_city_summary",
             "first_reading_per_hour", "reading_change_log", "resolve_redelivered_snapshots",
             "ambiguous_key_check", "unmapped_city_report", "condition_frequency", "upsert_change_summary",
             "neighbour_station_check", "backfill_run_date", "sensor_outages", "front_passages", "extreme_temperature_risk"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_odd_tables(spark, odd_dir, name):
    job, statement = CASES[name]
    assert_same_rows(job(spark, odd_dir), duckdb_over(odd_dir), statement, ignore=PROCESSING_INSTANTS)

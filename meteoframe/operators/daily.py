"""Daily statistics per city and business day, BI columns and reports."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteoframe.functions import (
    HUMIDITY_BANDS,
    TEMPERATURE_BANDS,
    band,
    city_zone,
    day_key,
    freshness_days,
    local_time,
    reporting_day,
    rounded_difference,
    rounded_mean,
    year_week,
)
from meteoframe.functions.quality import VALID
from meteoframe.schema import BI_COLUMNS, GOLD_COLUMNS


def keep_valid(df: DataFrame) -> DataFrame:
    """Readings flagged ``valid`` (suspect and invalid ones are dropped)."""
    return df.where(F.col("data_quality_flag") == VALID)


def with_reporting_day(df: DataFrame, zone=None) -> DataFrame:
    """Add ``time_zone``, ``local_time`` and ``reporting_day`` to readings.

    ``zone`` defaults to the fixed city-to-zone mapping; pass a column to use
    another source of zones (for example a lookup table).
    """
    zone = city_zone(F.col("city")) if zone is None else zone
    return (
        df.withColumn("time_zone", zone)
        .withColumn("local_time", local_time(F.col("timestamp"), F.col("time_zone")))
        .withColumn("reporting_day", reporting_day(F.col("local_time")))
    )


def daily_measures() -> dict[str, Column]:
    """The aggregates of a day's readings by name."""
    return {
        "avg_temperature": rounded_mean(F.col("temperature")),
        "max_temperature": F.max("temperature"),
        "min_temperature": F.min("temperature"),
        "avg_feels_like": rounded_mean(F.col("feels_like")),
        "avg_humidity": rounded_mean(F.col("humidity")),
        "avg_wind_speed": rounded_mean(F.col("wind_speed")),
        "avg_pressure": rounded_mean(F.col("pressure")),
        "total_readings": F.count(F.lit(1)),
        "valid_readings": F.count_if(F.col("data_quality_flag") == VALID),
    }


def daily_stats(valid: DataFrame, now: datetime) -> DataFrame:
    """Gold rows: one per city, country and reporting day of valid readings.

    Means are exact and rounded half away from zero; extremes skip NULLs;
    ``total_readings`` counts rows; ``valid_readings`` counts rows flagged
    valid (equal to the total when the input is already filtered).  The key
    covers city and day only, not country.
    """
    dayed = with_reporting_day(valid)
    stats = dayed.groupBy("city", "country", "reporting_day").agg(*[c.alias(name) for name, c in daily_measures().items()])
    return (
        stats.withColumn("surrogate_key", day_key(F.col("city"), F.col("reporting_day")))
        .withColumn("aggregated_at", F.lit(now))
        .select(*GOLD_COLUMNS)
    )


def bi_rows(gold: DataFrame, as_of: date | str, now: datetime) -> DataFrame:
    """Gold rows with temperature range, bands, freshness and a stamp."""
    return gold.select(
        *[F.col(c) for c in GOLD_COLUMNS],
        rounded_difference(F.col("max_temperature"), F.col("min_temperature")).alias("temperature_range"),
        band(F.col("avg_temperature"), TEMPERATURE_BANDS).alias("temperature_band"),
        band(F.col("avg_humidity"), HUMIDITY_BANDS).alias("humidity_band"),
        freshness_days(F.col("reporting_day"), as_of).alias("data_freshness_days"),
        F.lit(now).alias("created_at"),
    ).select(*BI_COLUMNS)


def city_summary(gold: DataFrame, now: datetime) -> DataFrame:
    """Whole-period summary per city and country from daily gold rows.

    Means are unweighted means of the daily means (each day counts once).
    """
    return gold.groupBy("city", "country").agg(
        rounded_mean(F.col("avg_temperature")).alias("overall_avg_temp"),
        F.max("max_temperature").alias("period_max_temp"),
        F.min("min_temperature").alias("period_min_temp"),
        rounded_mean(F.col("avg_humidity")).alias("overall_avg_humidity"),
        rounded_mean(F.col("avg_wind_speed")).alias("overall_avg_wind"),
        F.sum("total_readings").alias("total_readings"),
        F.min("reporting_day").alias("period_start"),
        F.max("reporting_day").alias("period_end"),
        F.count(F.lit(1)).alias("days_of_data"),
    ).withColumns({"report_type": F.lit("city_summary"), "generated_at": F.lit(now)})


def weekly_rollup(gold: DataFrame, now: datetime, iso_year: bool = False) -> DataFrame:
    """Weekly summary per city, country and week label from daily gold rows."""
    return (
        gold.withColumn("year_week", year_week(F.col("reporting_day"), iso_year=iso_year))
        .groupBy("city", "country", "year_week")
        .agg(
            rounded_mean(F.col("avg_temperature")).alias("weekly_avg_temp"),
            F.max("max_temperature").alias("weekly_max_temp"),
            F.min("min_temperature").alias("weekly_min_temp"),
            rounded_mean(F.col("avg_humidity")).alias("weekly_avg_humidity"),
            F.sum("total_readings").alias("weekly_readings"),
            F.count(F.lit(1)).alias("days_in_week"),
        )
        .withColumns({"report_type": F.lit("weekly_rollup"), "generated_at": F.lit(now)})
    )

"""Jobs over silver readings (quality-flagged, one per city and UTC hour) and
over the bronze history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import compass_sector, day_hours, hour_bucket, rounded_difference, rounded_mean, wind_speed_class
from meteoframe.functions.quality import INVALID, SUSPECT, VALID
from meteoframe.operators import keep_valid, nearest_places, with_reporting_day
from meteoframe.operators.clip import sigma_clip
from meteoframe.operators.series import interpolate_hourly
from meteoframe.plans.derived import Layers
from meteoframe.session import scratch_root


def _valid_placed(layers: Layers) -> DataFrame:
    return keep_valid(layers.silver_measures).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())


def _valid_temperatures(layers: Layers) -> DataFrame:
    return _valid_placed(layers).where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))


def daily_valid_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver readings per city, country and reporting day by quality flag."""
    layers = Layers.open(spark, data_dir)
    flag = F.col("data_quality_flag")
    counts = with_reporting_day(layers.silver_measures).groupBy("city", "country", "reporting_day").agg(
        F.count(F.lit(1)).alias("total_readings"),
        F.count_if(flag == VALID).alias("valid_readings"),
        F.count_if(flag == SUSPECT).alias("suspect_readings"),
        F.count_if(flag == INVALID).alias("invalid_readings"),
    )
    return counts.withColumn("valid_share", F.col("valid_readings") / F.col("total_readings"))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid temperature by local hour of day per city."""
    layers = Layers.open(spark, data_dir)
    placed = with_reporting_day(_valid_placed(layers))
    return placed.groupBy("city", F.hour("local_time").alias("local_hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean(F.col("temperature")).alias("avg_temperature"),
    )


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each city's valid readings by compass sector and speed class.

    Counts are aggregated first; the per-city share is a window over at most
    32 aggregated rows per city."""
    layers = Layers.open(spark, data_dir)
    winds = keep_valid(layers.silver_measures).where(
        F.col("city").isNotNull() & F.col("wind_direction").isNotNull()
        & F.col("wind_speed").isNotNull() & ~F.isnan("wind_speed"))
    counts = winds.groupBy(
        "city", compass_sector(F.col("wind_direction")).alias("sector"),
        wind_speed_class(F.col("wind_speed")).alias("speed_class"),
    ).agg(F.count(F.lit(1)).alias("readings"))
    city_total = F.sum("readings").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("readings") / city_total)


def description_norm(col):
    """Description trimmed of outer white space, inner runs of white space
    collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct cities per weather category and normalised
    description across the bronze history."""
    layers = Layers.open(spark, data_dir)
    return layers.bronze.groupBy("weather_category", description_norm(F.col("description")).alias(
        "description_norm")).agg(F.count(F.lit(1)).alias("readings"), F.count_distinct("city").alias("cities"))


def extreme_reading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's hottest and coldest valid reading (earliest on a tie)."""
    layers = Layers.open(spark, data_dir)
    temps = _valid_temperatures(layers)
    best = temps.groupBy("city").agg(
        F.min(F.struct((-F.col("temperature")).alias("k"), "timestamp", "temperature", "surrogate_key")).alias("hot"),
        F.min(F.struct(F.col("temperature").alias("k"), "timestamp", "temperature", "surrogate_key")).alias("cold"),
    )
    def pick(kind: str, field: str) -> DataFrame:
        return best.select("city", F.lit(kind).alias("kind"), F.col(f"{field}.temperature").alias("temperature"),
                           F.col(f"{field}.timestamp").alias("timestamp"),
                           F.col(f"{field}.surrogate_key").alias("surrogate_key"))
    return pick("max", "hot").unionByName(pick("min", "cold"))


def quality_trend_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly silver readings per quality flag for each city."""
    layers = Layers.open(spark, data_dir)
    flag = F.col("data_quality_flag")
    counts = layers.silver_measures.where(F.col("timestamp").isNotNull()).groupBy(
        "city", F.date_format("timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(flag == VALID).alias("valid"),
        F.count_if(flag == SUSPECT).alias("suspect"),
        F.count_if(flag == INVALID).alias("invalid"),
    )
    return counts.withColumn("invalid_share", F.col("invalid") / F.col("readings"))


def reporting_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each business day's hours holding a valid silver reading."""
    layers = Layers.open(spark, data_dir)
    placed = with_reporting_day(_valid_placed(layers))
    days = placed.groupBy("city", "reporting_day", "time_zone").agg(
        F.count_distinct(hour_bucket(F.col("timestamp"))).alias("hours_with_valid"))
    hours = day_hours(F.col("reporting_day"), F.col("time_zone"))
    return days.select("city", "reporting_day", hours.alias("day_hours"), "hours_with_valid",
                       (F.col("hours_with_valid") / hours).alias("completeness"))


def approx_temperature_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of valid temperatures per
    city and UTC month (mergeable quantile sketch; rank error <= n/accuracy)."""
    layers = Layers.open(spark, data_dir)
    temps = _valid_temperatures(layers)
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    stats = temps.groupBy("city", F.date_format("timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return stats.select("city", "month", "readings", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                        F.col("_q")[2].alias("p90"))


def sigma_clip_daily_temperature(spark: SparkSession, data_dir: str, k: float = 3.0) -> DataFrame:
    """Iterative 3-sigma clipping of valid temperatures per city and
    reporting day, with the clipped mean."""
    layers = Layers.open(spark, data_dir)
    temps = with_reporting_day(_valid_temperatures(layers)).select("city", "reporting_day", "temperature")
    return sigma_clip(temps, ["city", "reporting_day"], "temperature", k=k)


def interpolate_hourly_gaps(spark: SparkSession, data_dir: str, max_gap_hours: float = 6) -> DataFrame:
    """Hourly valid temperature per city with short gaps linearly interpolated."""
    layers = Layers.open(spark, data_dir)
    temps = _valid_temperatures(layers).select("city", "timestamp", "temperature")
    return interpolate_hourly(temps, "city", "timestamp", "temperature", max_gap_hours=max_gap_hours)



def pressure_tendency(spark: SparkSession, data_dir: str, hours: int = 3, steady_hpa: float = 1.0) -> DataFrame:
    """Three-hour pressure tendency of valid hourly readings per city.

    Each valid silver reading is paired with the valid reading of the same
    city ``hours`` UTC hours earlier (silver holds one reading per city and
    hour, so this is an equi-join on city and hour with one partner at
    most).  ``tendency`` is rising, falling or steady (a change within
    ``steady_hpa``)."""
    layers = Layers.open(spark, data_dir)
    valid = _valid_placed(layers).where(F.col("pressure").isNotNull()).select(
        "city", hour_bucket(F.col("timestamp")).alias("hour_start"), "pressure")
    earlier = valid.select("city", (F.col("hour_start") + F.make_dt_interval(hours=F.lit(hours))).alias("hour_start"),
                           F.col("pressure").alias("pressure_before"))
    paired = valid.join(earlier, ["city", "hour_start"])
    change = F.col("pressure") - F.col("pressure_before")
    tendency = (F.when(change > steady_hpa, "rising").when(change < -steady_hpa, "falling").otherwise("steady"))
    return paired.select("city", "hour_start", "pressure", "pressure_before", change.alias("change_hpa"),
                         tendency.alias("tendency"))


def feels_like_offset_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean gap between apparent and air temperature per city and UTC month
    (wind chill below zero, humidity above), from valid silver readings."""
    layers = Layers.open(spark, data_dir)
    both = _valid_placed(layers).where(
        F.col("temperature").isNotNull() & ~F.isnan("temperature")
        & F.col("feels_like").isNotNull() & ~F.isnan("feels_like"))
    offset = F.col("feels_like").cast("decimal(20,6)") - F.col("temperature").cast("decimal(20,6)")
    return both.groupBy("city", F.date_format("timestamp", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("readings"),
        rounded_mean(offset.cast("double")).alias("avg_offset"),
        rounded_mean(F.col("temperature")).alias("avg_temperature"),
        rounded_mean(F.col("feels_like")).alias("avg_feels_like"),
    )


def neighbour_station_check(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Each city's daily temperature departure beside that of its ``k`` nearest cities.

    A day's departure is its mean temperature less the city's mean over all
    its days.  Weather is shared with the surroundings, so a large ``excess``
    over the neighbours' mean departure points at the station.  Covers valid
    readings of cities in the city lookup; neighbours are chosen among the
    cities that have such readings on any day."""
    layers = Layers.open(spark, data_dir)
    listed = layers.tables.zones.groupBy("city").agg(F.min(F.struct("latitude", "longitude")).alias("_at"))
    readings = with_reporting_day(_valid_temperatures(layers)).join(listed, "city", "left_semi")
    daily = readings.groupBy("city", "reporting_day").agg(rounded_mean(F.col("temperature")).alias("avg_temperature"))
    path = f"{scratch_root(spark, 'neighbours')}/daily"  # stored, as it is read several times
    daily.write.parquet(path)
    daily = spark.read.parquet(path)
    usual = daily.groupBy("city").agg(rounded_mean(F.col("avg_temperature")).alias("_usual"))
    departures = daily.join(usual, "city").withColumn(
        "departure", rounded_difference(F.col("avg_temperature"), F.col("_usual"))).drop("_usual")
    places = listed.join(usual, "city", "left_semi").select("city", "_at.*")
    beside = nearest_places(places, k).join(
        departures.select(F.col("city").alias("neighbour"), "reporting_day", "departure"), "neighbour")
    around = beside.groupBy("city", "reporting_day").agg(
        F.count(F.lit(1)).alias("neighbours"), rounded_mean(F.col("departure")).alias("neighbour_departure"))
    return departures.join(around, ["city", "reporting_day"], "left").select(
        "city", "reporting_day", "avg_temperature", "departure",
        F.coalesce("neighbours", F.lit(0)).cast("long").alias("neighbours"), "neighbour_departure",
        rounded_difference(F.col("departure"), F.col("neighbour_departure")).alias("excess"))

"""Jobs that watch single stations and what travels between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import hour_bucket
from meteoframe.operators import keep_valid, nearest_places
from meteoframe.operators.breaks import level_shifts
from meteoframe.plans.derived import Layers
from meteoframe.plans.repair import with_listed_city
from meteoframe.plans.silver_jobs import neighbour_station_check
from meteoframe.session import scratch_root

EARTH_RADIUS_KM = 6371.0
HOUR_MICROS = 3_600_000_000


def silences(instants: DataFrame, entity: str, ts: str, hours: int) -> DataFrame:
    """Spans of at least ``hours`` without an instant, up to the last instant of the whole table.

    Instants are first reduced to one row per entity and hour, whose own span
    is added to the gap that Spark's session window allows, so that a busy
    station costs no task more than its hours.
    """
    hourly = instants.select(entity, ts).distinct().groupBy(entity, hour_bucket(F.col(ts)).alias("_hour")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_instants"))
    micros = F.unix_micros("_last") - F.unix_micros("_first") + hours * HOUR_MICROS - 1  # a session goes on at the very end of its gap
    gap = F.make_interval(secs=(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    sessions = hourly.groupBy(entity, F.session_window("_first", gap)).agg(
        F.min("_first").alias("session_start"), F.max("_last").alias("silent_from"), F.sum("_instants").alias("session_instants"))
    following = sessions.withColumn("silent_until", F.lead("session_start").over(Window.partitionBy(entity).orderBy("session_start")))
    now = instants.agg(F.max(F.unix_micros(ts))).first()[0]
    until = F.coalesce(F.unix_micros("silent_until"), F.lit(now)) - F.unix_micros("silent_from")
    return following.withColumn("silent_hours", F.floor(until / HOUR_MICROS)).where(until >= hours * HOUR_MICROS).select(
        entity, "silent_from", "silent_until", "silent_hours", "session_start", "session_instants")


def sensor_outages(spark: SparkSession, data_dir: str, hours: int = 12) -> DataFrame:
    """When each city's station fell silent for ``hours`` or more; ``silent_until`` is NULL if it still is.

    Misspelled cities count for the city they mean; repeated and re-delivered
    readings change nothing."""
    tables = Layers.open(spark, data_dir).tables
    named = with_listed_city(tables.records.select("city", "country", "timestamp"), tables.zones)
    return silences(named.where("city is not null and timestamp is not null"), "city", "timestamp", hours)


def distance_km(latitude, longitude, to_latitude, to_longitude):
    """Great-circle distance of two points given in degrees."""
    half = lambda a, b: F.sin((F.radians(b) - F.radians(a)) / 2)
    part = half(latitude, to_latitude) ** 2 + F.cos(F.radians(latitude)) * F.cos(F.radians(to_latitude)) * half(longitude, to_longitude) ** 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def front_passages(spark: SparkSession, data_dir: str, fall_hpa: int = 5, fall_hours: int = 6, within_hours: int = 12, k: int = 5) -> DataFrame:
    """Follow pressure falls from each city to its ``k`` nearest ones.

    A fall is a valid hourly reading at least ``fall_hpa`` below the city's
    one before, if that is at most ``fall_hours`` older.  It is paired with the
    next fall of each nearby city within ``within_hours``: falls meet by blocks
    of that length, so a fall looks into two blocks, never at a whole series."""
    layers = Layers.open(spark, data_dir)
    listed = layers.tables.zones.groupBy("city").agg(F.min(F.struct("latitude", "longitude")).alias("_at")).select("city", "_at.*")
    readings = keep_valid(layers.silver_measures).where("timestamp is not null and pressure is not null").join(listed, "city", "left_semi")
    in_order = Window.partitionBy("city").orderBy("timestamp")
    since = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(in_order))
    series = readings.select("city", "timestamp", (F.lag("pressure").over(in_order) - F.col("pressure")).alias("fall_hpa"), since.alias("_since"))
    path = f"{scratch_root(spark, 'fronts')}/series"  # stored, as the cities and their falls are both read from it
    series.write.parquet(path)
    series = spark.read.parquet(path)
    falls = series.where((F.col("fall_hpa") >= fall_hpa) & (F.col("_since") <= fall_hours * HOUR_MICROS)).select("city", "timestamp", "fall_hpa")
    places = listed.join(series.select("city").distinct(), "city", "left_semi")
    to = places.select(F.col("city").alias("neighbour"), F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    nearby = nearest_places(places, k).join(places, "city").join(to, "neighbour").select(
        "city", "neighbour", distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon")).alias("distance_km"))
    limit = within_hours * HOUR_MICROS
    block = F.floor(F.unix_micros("timestamp") / limit)
    left = falls.join(nearby, "city").withColumn("_block", F.explode(F.array(block, block + 1)))
    right = falls.select(F.col("city").alias("neighbour"), F.col("timestamp").alias("reached_at"), block.alias("_block"))
    delay = F.unix_micros("reached_at") - F.unix_micros("timestamp")
    met = left.join(right, ["neighbour", "_block"]).where((delay > 0) & (delay <= limit))
    first = met.groupBy("city", "timestamp", "fall_hpa", "neighbour", "distance_km").agg(F.min("reached_at").alias("reached_at"))
    return first.select(F.col("city").alias("from_city"), F.col("timestamp").alias("fell_at"), "fall_hpa", F.col("neighbour").alias("to_city"),
                        "reached_at", "distance_km", (delay / HOUR_MICROS).alias("delay_hours"))


def climate_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of each station's temperature against its neighbours, and the shifts between them.

    A lasting shift that the neighbours don't share points at the station: it
    was moved, or its sensor was changed."""
    excess = neighbour_station_check(spark, data_dir).where("excess is not null")
    return level_shifts(excess, "city", "reporting_day", "excess")

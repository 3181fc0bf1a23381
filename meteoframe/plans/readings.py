"""Jobs over every delivered reading row (all files, nothing deduplicated)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions import (
    day_key,
    hour_bucket,
    local_time,
    quality_flag,
    quality_notes,
    reading_key,
    reporting_day,
)
from meteoframe.operators import first_per_group, with_reporting_day
from meteoframe.operators.series import hour_coverage, instant_spacing
from meteoframe.session import use_utc
from meteoframe.sources import load_tables, schema_report
from meteoframe.functions.timezone import DEFAULT_ZONE


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return load_tables(spark, data_dir).records


def _keyed_instant(df: DataFrame) -> DataFrame:
    return df.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())


def reading_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deterministic reading key of every delivered row."""
    records = _records(spark, data_dir)
    return records.select("id", "city", "timestamp",
                          reading_key(F.col("city"), F.col("timestamp")).alias("surrogate_key"))


def day_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city-and-reporting-day key of every city and business day with readings."""
    records = _keyed_instant(_records(spark, data_dir))
    days = with_reporting_day(records).groupBy("city", "reporting_day").agg(F.count(F.lit(1)).alias("readings"))
    return days.select("city", "reporting_day", day_key(F.col("city"), F.col("reporting_day")).alias("day_key"),
                       "readings")


def flag_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality flag and note of every delivered reading; nothing removed."""
    records = _records(spark, data_dir)
    return records.select("id", "city", "timestamp", "temperature", "humidity", "wind_speed",
                          quality_flag().alias("data_quality_flag"), quality_notes().alias("data_quality_notes"))


def first_reading_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest delivered reading per exact city and UTC hour, whatever its quality."""
    records = _records(spark, data_dir).select(
        "city", "timestamp", "id", "temperature", "feels_like", "humidity", "wind_speed", "pressure",
        hour_bucket(F.col("timestamp")).alias("hour_start"))
    order = [F.col(c) for c in ("timestamp", "temperature", "feels_like", "humidity", "wind_speed", "pressure", "id")]
    first = first_per_group(records, ["city", "hour_start"], order, count_as="readings_in_hour")
    return first.select("city", "hour_start", "timestamp", "id", "temperature", "humidity", "wind_speed",
                        "readings_in_hour")


def local_reporting_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone, local wall time and 06:00-based reporting day of every reading."""
    records = _records(spark, data_dir).where(F.col("timestamp").isNotNull())
    return with_reporting_day(records).select("id", "city", "timestamp", "time_zone", "local_time",
                                              "reporting_day")


def reporting_day_by_zone_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per city and reporting day with zones from the city lookup.

    The lookup holds one row per city; Spark broadcasts it when its measured
    size is under the broadcast threshold (a skewed city then costs
    nothing), else joins by sort-merge with adaptive skew handling.
    """
    use_utc(spark)
    tables = load_tables(spark, data_dir)
    records = _keyed_instant(tables.records)
    zones = tables.zones.select("city", F.col("time_zone").alias("_lookup_zone"))
    joined = records.join(zones, "city", "left")
    zone = F.coalesce(F.col("_lookup_zone"), F.lit(DEFAULT_ZONE))
    dayed = joined.withColumn("time_zone", zone).withColumn(
        "reporting_day", reporting_day(local_time(F.col("timestamp"), F.col("time_zone"))))
    return dayed.groupBy("city", "time_zone", "reporting_day").agg(F.count(F.lit(1)).alias("readings"))


def hourly_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, UTC hours between its first and last reading without any reading."""
    records = _keyed_instant(_records(spark, data_dir))
    hours = records.select("city", hour_bucket(F.col("timestamp")).alias("hour")).distinct()
    return hour_coverage(hours, "city", "hour")


def reading_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, readings, distinct instants and the spacing between them."""
    records = _keyed_instant(_records(spark, data_dir)).select("city", "timestamp")
    return instant_spacing(records, "city", "timestamp")


def approx_distinct_cities_per_day(spark: SparkSession, data_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Approximate distinct city spellings per UTC event day.

    Uses a mergeable HyperLogLog sketch (partial sketches are combined after
    the shuffle, so memory per group is fixed whatever the volume).  Below a
    few hundred distinct values the sketch keeps exact coupons, so small
    counts come out exact.
    """
    records = _keyed_instant(_records(spark, data_dir))
    return records.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.round(F.hll_sketch_estimate(F.hll_sketch_agg("city", lg_config_k))).cast("long").alias("approx_cities"),
    )


def approx_heavy_cities(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Cities holding at least ``share`` of all delivered readings.

    Per-city counts are a partial-then-final aggregate, so a city with a
    third of the rows costs one partial row per task; the total is one
    scalar.  The counts are exact, which is within any approximation bound.
    """
    records = _records(spark, data_dir)
    total = records.count()
    counts = records.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("approx_readings"))
    return counts.where(F.col("approx_readings") >= F.lit(share * total)).select(
        "city", "approx_readings", (F.col("approx_readings") / F.lit(float(total))).alias("share"))


def normalised_name(col):
    trimmed = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    return F.lower(trimmed)


def unmapped_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings with no exact entry in the city lookup, with a suggested
    lookup city equal after trimming white space and lower-casing."""
    use_utc(spark)
    tables = load_tables(spark, data_dir)
    cities = tables.records.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    unmapped = cities.join(tables.zones.select("city"), "city", "left_anti")
    suggestions = tables.zones.groupBy(normalised_name(F.col("city")).alias("_norm")).agg(
        F.min("city").alias("suggested_city"))
    return unmapped.withColumn("_norm", normalised_name(F.col("city"))).join(
        suggestions, "_norm", "left").select("city", "readings", "first_seen", "last_seen", "suggested_city")


SCHEMA_REPORT_SCHEMA = T.StructType([
    T.StructField("column_name", T.StringType()),
    T.StructField("expected_type", T.StringType()),
    T.StructField("found_type", T.StringType()),
    T.StructField("status", T.StringType()),
])


def validate_snapshot_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered reading columns checked against the declared raw schema.

    Only the Parquet footers are read.  Every other job refuses readings with
    a missing or mistyped column."""
    records = load_tables(use_utc(spark), data_dir, check=False).records
    return spark.createDataFrame(schema_report(records), SCHEMA_REPORT_SCHEMA)


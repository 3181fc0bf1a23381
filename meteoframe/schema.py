"""Declared schemas and column orders of the raw input and the layer tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The declared raw reading schema, in delivery order.
RAW_FIELDS = (
    ("id", T.LongType()),
    ("city", T.StringType()),
    ("country", T.StringType()),
    ("temperature", T.DoubleType()),
    ("feels_like", T.DoubleType()),
    ("humidity", T.IntegerType()),
    ("description", T.StringType()),
    ("wind_speed", T.DoubleType()),
    ("wind_direction", T.IntegerType()),
    ("pressure", T.IntegerType()),
    ("visibility", T.IntegerType()),
    ("weather_category", T.StringType()),
    ("timestamp", T.TimestampType()),
)
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])
RAW_COLUMNS = [n for n, _ in RAW_FIELDS]

# Columns a reading carries from city to timestamp (everything but the id).
READING_COLUMNS = RAW_COLUMNS[1:]

# Measures and descriptors that can change when a reading is re-sent.
VALUE_COLUMNS = RAW_COLUMNS[2:12]

# Delivery columns of weather_records beside the raw reading.
DELIVERY_FIELDS = (("snapshot_date", T.StringType()), ("file_id", T.LongType()))

STAGING_COLUMNS = RAW_COLUMNS + ["loaded_at", "source_file", "run_date", "load_status"]

BRONZE_COLUMNS = ["surrogate_key"] + READING_COLUMNS + ["ingested_at", "source_system"]

SILVER_COLUMNS = BRONZE_COLUMNS + ["processed_at", "data_quality_flag", "data_quality_notes"]

GOLD_COLUMNS = [
    "surrogate_key", "city", "country", "reporting_day",
    "avg_temperature", "max_temperature", "min_temperature",
    "avg_feels_like", "avg_humidity", "avg_wind_speed", "avg_pressure",
    "total_readings", "valid_readings", "aggregated_at",
]

BI_COLUMNS = GOLD_COLUMNS + [
    "temperature_range", "temperature_band", "humidity_band",
    "data_freshness_days", "created_at",
]

SOURCE_SYSTEM = "weather_api_sql"


def simple_type_name(data_type: T.DataType) -> str:
    """SQL-style type name used in schema reports (bigint, string, ...)."""
    return data_type.simpleString()

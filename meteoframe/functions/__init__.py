"""Column expressions shared by the layers and the jobs."""

from meteoframe.functions.keys import day_key, reading_key, timestamp_text
from meteoframe.functions.stats import (
    finite,
    rounded_difference,
    rounded_mean,
    rounded_mean_over,
    rounded_ratio,
    decimal_units,
)
from meteoframe.functions.timezone import (
    city_zone,
    day_hours,
    freshness_days,
    hour_bucket,
    local_time,
    reporting_day,
    year_week,
)
from meteoframe.functions.quality import (
    DEFAULT_RULES,
    QualityRule,
    quality_flag,
    quality_notes,
)
from meteoframe.functions.bands import (
    HUMIDITY_BANDS,
    TEMPERATURE_BANDS,
    band,
    compass_sector,
    wind_speed_class,
)

__all__ = [
    "day_key", "reading_key", "timestamp_text",
    "finite", "rounded_difference", "rounded_mean", "rounded_mean_over", "rounded_ratio", "decimal_units",
    "city_zone", "day_hours", "freshness_days", "hour_bucket", "local_time", "reporting_day", "year_week",
    "DEFAULT_RULES", "QualityRule", "quality_flag", "quality_notes",
    "HUMIDITY_BANDS", "TEMPERATURE_BANDS", "band", "compass_sector", "wind_speed_class",
]

"""DataFrame operators: each takes DataFrames and returns a DataFrame."""

from meteoframe.operators.upsert import AmbiguousMatch, ambiguous_keys, upsert, upsert_outcomes
from meteoframe.operators.dedup import first_per_group, latest_version
from meteoframe.operators.daily import (
    bi_rows,
    city_summary,
    daily_stats,
    keep_valid,
    weekly_rollup,
    with_reporting_day,
)
from meteoframe.operators.nearby import nearest_places

__all__ = [
    "AmbiguousMatch", "ambiguous_keys", "upsert", "upsert_outcomes",
    "first_per_group", "latest_version",
    "bi_rows", "city_summary", "daily_stats", "keep_valid", "weekly_rollup", "with_reporting_day",
    "nearest_places",
]

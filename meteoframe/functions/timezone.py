"""Event-time, wall-time and business-day expressions.

Readings carry UTC instants.  A city's business ("reporting") day runs from
06:00 local wall time to just before 06:00 the next day and is named after
the date it starts on.  The shift is applied to wall time, so the days on
which daylight saving starts or ends last 23 or 25 hours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cities with a zone of their own; every other spelling uses DEFAULT_ZONE.
ZONED_CITIES = ("Brisbane", "Sydney", "Melbourne", "Perth", "Adelaide")
ZONE_PREFIX = "Australia/"
DEFAULT_ZONE = "Australia/Sydney"
DAY_START_HOUR = 6


def city_zone(city: Column, zoned_cities=ZONED_CITIES, default: str = DEFAULT_ZONE) -> Column:
    """IANA zone of a city: ``Australia/<city>`` for the zoned cities (exact
    spelling), ``default`` for anything else, NULL city included."""
    return F.when(city.isin(*zoned_cities), F.concat(F.lit(ZONE_PREFIX), city)).otherwise(F.lit(default))


def local_time(ts: Column, zone: Column) -> Column:
    """Wall-clock time (``timestamp_ntz``) of a UTC instant in a per-row zone."""
    return F.convert_timezone(F.lit("UTC"), zone, ts)


def reporting_day(local_ts: Column, start_hour: int = DAY_START_HOUR) -> Column:
    """Business day of a wall-clock time: the date of ``local_ts - start_hour``."""
    return F.to_date(local_ts - F.make_dt_interval(hours=F.lit(start_hour)))


def hour_bucket(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return F.date_trunc("hour", ts)


def _day_start_utc(day: Column, zone: Column, start_hour: int) -> Column:
    local_start = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day),
        F.lit(start_hour), F.lit(0), F.lit(0),
    )
    return F.convert_timezone(zone, F.lit("UTC"), local_start)


def day_hours(day: Column, zone: Column, start_hour: int = DAY_START_HOUR) -> Column:
    """Elapsed whole hours of a business day in a zone (23, 24 or 25)."""
    start = _day_start_utc(day, zone, start_hour)
    end = _day_start_utc(F.date_add(day, 1), zone, start_hour)
    return F.timestamp_diff("HOUR", start, end).cast("int")


def year_week(day: Column, iso_year: bool = False) -> Column:
    """Week label ``YYYY-Www`` with the ISO week number.

    By default the year is the calendar year, so 2024-12-30 (ISO week 1 of
    2025) is labelled ``2024-W01`` and shares a label with the first days of
    2024.  ``iso_year=True`` uses the ISO week-numbering year instead.
    """
    year = F.extract(F.lit("YEAROFWEEK"), day) if iso_year else F.year(day)
    return F.concat(year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(day).cast("string"), 2, "0"))


def freshness_days(day: Column, as_of=None) -> Column:
    """Days from a reporting day to ``as_of`` (default: the session's current
    date); negative when the day is later."""
    reference = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.datediff(reference, day).cast("int")

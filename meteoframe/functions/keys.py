"""Deterministic row keys, computed natively (no Python UDF) across a table.

A reading is identified by its city and its UTC event instant; a gold row by
its city and reporting day.  The key is the lower-case hex MD5 of the UTF-8
text ``city|instant``.  The instant is written ``yyyy-MM-dd HH:mm:ss.ffffff``
and a zero fraction is dropped entirely, which is how Python renders a
``datetime``; keys therefore stay equal to those produced by row-at-a-time
Python code while running inside whole-stage codegen.

``concat`` (not ``concat_ws``) is used so a NULL city or instant gives a NULL
key instead of a key of the remaining parts.  The session must be in UTC
(``meteoframe.session.use_utc``) because ``date_format`` renders in it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"


def timestamp_text(ts: Column) -> Column:
    """UTC instant as ``yyyy-MM-dd HH:mm:ss.ffffff``, fraction dropped when zero."""
    whole_second = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0
    return F.when(whole_second, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def reading_key(city: Column, ts: Column) -> Column:
    """Key of one reading: md5 of ``city|instant``; NULL if either is NULL."""
    return F.md5(F.concat(city, F.lit(KEY_SEPARATOR), timestamp_text(ts)))


def day_key(city: Column, day: Column) -> Column:
    """Key of one city and reporting day: md5 of ``city|yyyy-MM-dd``."""
    return F.md5(F.concat(city, F.lit(KEY_SEPARATOR), F.date_format(day, "yyyy-MM-dd")))

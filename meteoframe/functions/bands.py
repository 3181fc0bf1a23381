"""Banding of daily means and of wind readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Daily mean temperature bands: (upper bound, label); the last label has no bound.
TEMPERATURE_BANDS = ((10, "cold"), (20, "mild"), (28, "warm"), (None, "hot"))
# Daily mean humidity bands: (upper bound, label).
HUMIDITY_BANDS = ((30, "dry"), (60, "comfortable"), (80, "humid"), (None, "very_humid"))

# Compass sectors of 45 degrees, clockwise from north.
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
# Wind speed classes in m/s: (upper bound, label).
WIND_SPEED_CLASSES = ((0.5, "calm"), (5, "light"), (10, "moderate"), (None, "strong"))


def band(col: Column, bands, keep_null: bool = False) -> Column:
    """Label of the first band whose upper bound the value is below.

    A NULL value falls through to the last label, as the published tables
    always did; ``keep_null=True`` returns NULL for it instead.
    """
    expr = None
    for bound, label in bands:
        if bound is None:
            expr = expr.otherwise(F.lit(label)) if expr is not None else F.lit(label)
            break
        test = col < bound
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    if keep_null:
        expr = F.when(col.isNotNull(), expr)
    return expr


def compass_sector(direction: Column) -> Column:
    """Eight 45-degree sectors centred on N, NE, ...; direction taken mod 360."""
    index = F.floor(F.pmod(direction.cast("double") + F.lit(22.5), F.lit(360.0)) / F.lit(45.0)).cast("int")
    return F.element_at(F.array(*[F.lit(s) for s in COMPASS_SECTORS]), index + 1)


def wind_speed_class(speed: Column) -> Column:
    """calm / light / moderate / strong by wind speed."""
    return band(speed, WIND_SPEED_CLASSES)

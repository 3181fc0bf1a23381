"""Per-entity time-series summaries that stay distributed.

Windows over a whole entity would put a city holding a large share of the
readings into one task.  These operators either window over data whose size
is bounded by the time span (distinct hours or days of one city), or work in
two levels: exact per-bucket summaries first, then a window over the small
per-bucket rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def instant_spacing(df: DataFrame, entity: str, ts: str, bucket: Column | None = None) -> DataFrame:
    """Spacing of the distinct instants of every entity.

    Returns ``entity, readings, distinct_instants, min_gap_seconds,
    max_gap_seconds, mean_gap_seconds`` where gaps are the differences
    between consecutive distinct instants in seconds (microsecond
    precision), NULL for an entity with one instant.

    Instants are first reduced to distinct values (a partial aggregate), then
    gaps are found inside hour buckets and across bucket edges from one
    summary row per bucket, so no task ever holds all of an entity's
    instants.  The mean gap telescopes to ``(last - first) / (n - 1)``.
    """
    bucket = F.date_trunc("hour", F.col(ts)) if bucket is None else bucket
    instants = df.groupBy(entity, ts).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(entity, "_bucket").orderBy(ts)
    gaps = instants.withColumn(
        "_gap", (_micros(F.col(ts)) - _micros(F.lag(ts).over(in_bucket))) / F.lit(1e6)
    )
    buckets = gaps.groupBy(entity, "_bucket").agg(
        F.min(ts).alias("_first"),
        F.max(ts).alias("_last"),
        F.min("_gap").alias("_min_gap"),
        F.max("_gap").alias("_max_gap"),
        F.count(F.lit(1)).alias("_instants"),
        F.sum("_rows").alias("_rows"),
    )
    across = Window.partitionBy(entity).orderBy("_bucket")
    edges = buckets.withColumn(
        "_edge_gap", (_micros(F.col("_first")) - _micros(F.lag("_last").over(across))) / F.lit(1e6)
    )
    summary = edges.groupBy(entity).agg(
        F.sum("_rows").alias("readings"),
        F.sum("_instants").alias("distinct_instants"),
        F.least(F.min("_min_gap"), F.min("_edge_gap")).alias("min_gap_seconds"),
        F.greatest(F.max("_max_gap"), F.max("_edge_gap")).alias("max_gap_seconds"),
        F.min("_first").alias("_start"),
        F.max("_last").alias("_end"),
    )
    mean_gap = F.when(
        F.col("distinct_instants") > 1,
        (_micros(F.col("_end")) - _micros(F.col("_start"))) / F.lit(1e6) / (F.col("distinct_instants") - 1),
    )
    return summary.select(
        entity, F.col("readings").cast("long"), F.col("distinct_instants").cast("long"),
        "min_gap_seconds", "max_gap_seconds", mean_gap.alias("mean_gap_seconds"),
    )


def hour_coverage(df: DataFrame, entity: str, hour: str) -> DataFrame:
    """Coverage of the hours between an entity's first and last hour.

    ``df`` holds one row per entity and distinct hour (at most one row per
    hour of the time span per entity).  Returns ``first_hour, last_hour,
    hours_with_data, missing_hours, longest_gap_hours``.
    """
    ordered = Window.partitionBy(entity).orderBy(hour)
    step = (F.unix_seconds(F.col(hour)) - F.unix_seconds(F.lag(hour).over(ordered))) / F.lit(3600)
    gaps = df.withColumn("_missing_run", (step - 1).cast("long"))
    summary = gaps.groupBy(entity).agg(
        F.min(hour).alias("first_hour"),
        F.max(hour).alias("last_hour"),
        F.count(F.lit(1)).alias("hours_with_data"),
        F.coalesce(F.max("_missing_run"), F.lit(0)).alias("longest_gap_hours"),
    )
    span = ((F.unix_seconds(F.col("last_hour")) - F.unix_seconds(F.col("first_hour"))) / 3600 + 1).cast("long")
    return summary.select(
        entity, "first_hour", "last_hour", F.col("hours_with_data").cast("long"),
        (span - F.col("hours_with_data")).alias("missing_hours"),
        F.col("longest_gap_hours").cast("long"),
    )


def streaks(df: DataFrame, keys: list[str], day: str, condition: Column, min_days: int,
            peak_of: str) -> DataFrame:
    """Maximal runs of consecutive days meeting ``condition`` per entity.

    ``df`` holds at most one row per entity and day (a daily table, so an
    entity's rows are bounded by the time span).  A run is broken by a
    missing day or a day failing the condition.  Returns ``keys,
    streak_start, streak_end, days, peak_temperature`` for runs of at least
    ``min_days`` days.
    """
    hot = df.where(condition)
    ordered = Window.partitionBy(*keys).orderBy(day)
    # Consecutive days share date - row_number (the classic gaps-and-islands key).
    island = F.date_sub(F.col(day), F.row_number().over(ordered).cast("int"))
    runs = hot.withColumn("_island", island).groupBy(*keys, "_island").agg(
        F.min(day).alias("streak_start"),
        F.max(day).alias("streak_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.max(peak_of).alias("peak_temperature"),
    )
    return runs.where(F.col("days") >= min_days).drop("_island")


def interpolate_hourly(df: DataFrame, entity: str, ts: str, value: str, max_gap_hours: float = 6,
                       digits: int = 2) -> DataFrame:
    """Hourly series per entity from its first to its last input hour.

    ``df`` holds at most one input row per entity and UTC hour.  An hour with
    an input row keeps its value (``interpolated`` false).  Any other hour
    lies between two consecutive input rows; when those are at most
    ``max_gap_hours`` apart the value is linear in time between them at the
    hour's start, rounded half away from zero, else NULL (``interpolated``
    true).

    One window pairs every input row with the next one of its entity (an
    entity has at most one row per hour, so the window is bounded by the time
    span); each pair then emits its own hour and the empty hours up to the
    next input hour.  No calendar is joined back to the data.
    """
    hour = F.date_trunc("hour", F.col(ts))
    ordered = Window.partitionBy(entity).orderBy("_ts")
    pairs = df.select(entity, hour.alias("_hour"), F.col(ts).alias("_ts"), F.col(value).alias("_value")).withColumns({
        "_next_ts": F.lead("_ts").over(ordered),
        "_next_value": F.lead("_value").over(ordered),
    })
    one_hour = F.expr("INTERVAL 1 HOUR")
    last_gap = F.date_trunc("hour", F.col("_next_ts")) - one_hour
    hours = F.when(last_gap > F.col("_hour"), F.sequence(F.col("_hour"), last_gap, one_hour)).otherwise(F.array("_hour"))
    series = pairs.withColumn("hour_start", F.explode(hours))
    t0 = F.unix_micros(F.col("_ts"))
    t1 = F.unix_micros(F.col("_next_ts"))
    at = F.unix_micros(F.col("hour_start"))
    linear = F.col("_value") + (F.col("_next_value") - F.col("_value")) * ((at - t0) / (t1 - t0))
    close = (t1 - t0) <= F.lit(int(max_gap_hours * 3600 * 1_000_000))
    filled = F.when(close, F.round(linear.cast("decimal(38,12)"), digits).cast("double"))
    observed = F.col("hour_start").eqNullSafe(F.col("_hour"))
    return series.select(entity, "hour_start", F.when(observed, F.col("_value")).otherwise(filled).alias(value),
                         (~observed).alias("interpolated"))


def value_runs(df: DataFrame, entity: str, ts: str, value: str, alias: str = "run_length") -> DataFrame:
    """Length of the run of identical consecutive ``value`` readings each row
    belongs to, in its entity's series ordered by ``ts``.

    Meant for series with at most one row per entity and hour (silver), so an
    entity's window is bounded by the time span."""
    series = Window.partitionBy(entity).orderBy(ts)
    changed = F.when(F.col(value) == F.lag(value).over(series), 0).otherwise(1)
    runs = df.withColumn("_run", F.sum(changed).over(series.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.withColumn(alias, F.count(F.lit(1)).over(Window.partitionBy(entity, "_run"))).drop("_run")

"""Jobs over the daily gold rows (one per city, country and business day).

Gold holds one row per city and day, so windows per city here are bounded by
the number of days in the period, never by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import city_zone, day_hours, rounded_difference, rounded_mean, rounded_mean_over
from meteoframe.functions.bands import HUMIDITY_BANDS, TEMPERATURE_BANDS
from meteoframe.operators.series import streaks
from meteoframe.plans import stages
from meteoframe.plans.derived import DEFAULT_AS_OF, Layers


def _dated_gold(spark: SparkSession, data_dir: str) -> tuple[Layers, DataFrame]:
    layers = Layers.open(spark, data_dir)
    return layers, layers.gold.where(F.col("reporting_day").isNotNull())


def monthly_city_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly climate per city and country from daily gold rows."""
    _, gold = _dated_gold(spark, data_dir)
    return gold.groupBy("city", "country", F.date_format("reporting_day", "yyyy-MM").alias("month")).agg(
        rounded_mean(F.col("avg_temperature")).alias("monthly_avg_temp"),
        F.max("max_temperature").alias("monthly_max_temp"),
        F.min("min_temperature").alias("monthly_min_temp"),
        rounded_mean(F.col("avg_humidity")).alias("monthly_avg_humidity"),
        F.count(F.lit(1)).alias("days_of_data"),
        F.sum("total_readings").alias("readings"),
    )


def _hot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return Layers.open(spark, data_dir).gold.where(
        F.col("city").isNotNull() & F.col("reporting_day").isNotNull() & F.col("max_temperature").isNotNull())


def hottest_days_per_city_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` hottest reporting days of every city by daily maximum.

    ``row_number() <= k`` lets Spark keep only the top ``k`` per city in each
    task before the shuffle (a window group limit), so a city with many days
    sends at most ``k`` rows per task."""
    days = _hot_days(spark, data_dir)
    order = Window.partitionBy("city").orderBy(
        F.col("max_temperature").desc(), F.col("reporting_day").asc(), F.col("country").asc_nulls_last())
    ranked = days.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("city", F.col("rank").cast("int"), "country", "reporting_day", "max_temperature",
                         "avg_temperature")


def hottest_days_nationwide_topk(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hottest city-days overall (a distributed top-k: each task
    keeps its own top ``k``, then they are merged)."""
    days = _hot_days(spark, data_dir)
    order = [F.col("max_temperature").desc(), F.col("city").asc(), F.col("reporting_day").asc(),
             F.col("country").asc_nulls_last()]
    top = days.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "city", "country", "reporting_day", "max_temperature")


def heatwave_streaks(spark: SparkSession, data_dir: str, threshold: float = 35.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days with a maximum of at
    least ``threshold`` degrees per city and country."""
    _, gold = _dated_gold(spark, data_dir)
    return streaks(gold, ["city", "country"], "reporting_day", F.col("max_temperature") >= threshold, min_days,
                   "max_temperature")


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of the daily mean from the previous day with data per city."""
    _, gold = _dated_gold(spark, data_dir)
    ordered = Window.partitionBy("city", "country").orderBy("reporting_day")
    prev_day = F.lag("reporting_day").over(ordered)
    prev_temp = F.lag("avg_temperature").over(ordered)
    return gold.select(
        "city", "country", "reporting_day", "avg_temperature",
        prev_day.alias("previous_day"),
        F.datediff(F.col("reporting_day"), prev_day).cast("int").alias("gap_days"),
        rounded_difference(F.col("avg_temperature"), prev_temp).alias("delta_avg_temperature"),
    )


def rolling_7day_mean(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Trailing mean of the daily mean over calendar days (not rows)."""
    _, gold = _dated_gold(spark, data_dir)
    day_number = F.unix_date(F.col("reporting_day"))
    frame = Window.partitionBy("city", "country").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return gold.select(
        "city", "country", "reporting_day",
        F.count(F.lit(1)).over(frame).alias("days_in_window"),
        rounded_mean_over(F.col("avg_temperature"), frame).alias("rolling_avg_temp"),
    )


BAND_PAIRS = [f"{t}_{h}" for _, t in TEMPERATURE_BANDS for _, h in HUMIDITY_BANDS]


def band_matrix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per city in each temperature-band and humidity-band pair.

    Bands are never NULL, so the sixteen counts of a city add up to its
    days; the total is their sum rather than a second aggregate."""
    bi = Layers.open(spark, data_dir).bi()
    pairs = bi.withColumn("_pair", F.concat_ws("_", "temperature_band", "humidity_band"))
    matrix = pairs.groupBy("city").pivot("_pair", BAND_PAIRS).agg(F.count(F.lit(1))).na.fill(0, BAND_PAIRS)
    total = sum((F.col(p) for p in BAND_PAIRS[1:]), F.col(BAND_PAIRS[0]))
    return matrix.select("city", *[F.col(p).cast("long").alias(p) for p in BAND_PAIRS],
                         total.cast("long").alias("total_days"))


def band_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-days per month and temperature band with month subtotals and a total."""
    bi = Layers.open(spark, data_dir).bi()
    months = bi.withColumn("month", F.date_format("reporting_day", "yyyy-MM"))
    rolled = months.rollup("month", "temperature_band").agg(
        F.count(F.lit(1)).alias("days"), F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, "band").when(F.col("_level") == 1, "month").otherwise("all")
    return rolled.select(level.alias("level"), "month", "temperature_band", "days")


def state_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily statistics per state, joining gold to the city lookup (a
    one-row-per-city table that Spark broadcasts while it is small)."""
    layers, gold = _dated_gold(spark, data_dir)
    states = layers.tables.zones.select("city", "state")
    joined = gold.join(states, "city", "left").withColumn("state", F.coalesce("state", F.lit("unknown")))
    return joined.groupBy("state", "reporting_day").agg(
        F.count_distinct("city").alias("cities"),
        rounded_mean(F.col("avg_temperature")).alias("state_avg_temp"),
        F.max("max_temperature").alias("state_max_temp"),
        F.sum("total_readings").alias("readings"),
    )


def gold_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold keys held by several rows (one city and day under several
    country spellings; the key leaves country out)."""
    gold = Layers.open(spark, data_dir).gold.where(F.col("surrogate_key").isNotNull())
    grouped = gold.groupBy("surrogate_key").agg(
        F.min("city").alias("city"),
        F.min("reporting_day").alias("reporting_day"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.max(F.col("country").isNull()).alias("has_null_country"),
        F.count(F.lit(1)).alias("rows"),
        F.sum("total_readings").alias("readings"),
    )
    return grouped.where(F.col("rows") > 1)


def city_freshness(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, stale_after: int = 2) -> DataFrame:
    """Last published reporting day per city and country and its staleness."""
    _, gold = _dated_gold(spark, data_dir)
    last = gold.groupBy("city", "country").agg(F.max("reporting_day").alias("last_reporting_day"))
    age = F.datediff(F.lit(as_of).cast("date"), F.col("last_reporting_day")).cast("int")
    return last.withColumn("data_freshness_days", age).withColumn("stale", F.col("data_freshness_days") > stale_after)


def dst_transition_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold days lasting 23 or 25 hours because of a clock change."""
    gold = Layers.open(spark, data_dir).gold.where(F.col("city").isNotNull() & F.col("reporting_day").isNotNull())
    hours = day_hours(F.col("reporting_day"), city_zone(F.col("city")))
    return gold.withColumn("day_hours", hours).where(F.col("day_hours") != 24).select(
        "city", "country", "reporting_day", "day_hours", "total_readings",
        (F.col("total_readings") / F.col("day_hours")).alias("readings_per_hour"))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    cond = None
    for c in columns:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def late_reading_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold days that change when only on-time readings are used (readings in
    a dump dated at most one day after their UTC event day)."""
    layers = Layers.open(spark, data_dir)
    on_time_rows = layers.current.where(
        F.col("timestamp").isNotNull()
        & (F.to_date("snapshot_date") <= F.date_add(F.to_date("timestamp"), 1)))
    on_time = stages.gold(stages.silver_from_deliveries(on_time_rows, layers.now, columns=stages.MEASURE_COLUMNS), layers.now)
    keys = ["city", "country", "reporting_day"]
    full = layers.gold.select(*keys, "total_readings", "avg_temperature")
    late = on_time.select(*keys, F.col("total_readings").alias("_on_readings"),
                          F.col("avg_temperature").alias("_on_avg"))
    joined = full.join(late, _same(full, late, keys), "left")
    differs = (F.col("_on_readings").isNull()
               | (F.col("total_readings") != F.col("_on_readings"))
               | ~F.col("avg_temperature").eqNullSafe(F.col("_on_avg")))
    return joined.where(differs).select(
        *[full[k] for k in keys],
        F.col("total_readings").alias("full_readings"),
        F.coalesce(F.col("_on_readings"), F.lit(0)).cast("long").alias("on_time_readings"),
        F.col("avg_temperature").alias("full_avg_temp"),
        F.col("_on_avg").alias("on_time_avg_temp"),
    )

"""Jobs that describe climates: yearly curves, rare heat, similar weeks and stored daily summaries."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.operators.similar import most_similar
from meteoframe.plans.derived import Layers
from meteoframe.session import scratch_root

YEAR_DAYS = 365.25
CURVE_START = "2024-01-01"


def seasonal_baseline(spark: SparkSession, data_dir: str, least_days: int = 90) -> DataFrame:
    """The yearly temperature curve of each city and country: level, amplitude, warmest_t and typical_error.

    Least squares on one yearly wave, solved from variances and covariances,
    which Spark combines before the shuffle.  ``warmest_t`` counts days from
    1 January 2024.  Fewer than ``least_days`` days give no curve."""
    gold = Layers.open(spark, data_dir).gold.where("reporting_day is not null and avg_temperature is not null")
    angle = F.datediff("reporting_day", F.lit(CURVE_START).cast("date")) * (2 * math.pi / YEAR_DAYS)
    rows = gold.select("city", "country", F.col("avg_temperature").alias("y"), F.cos(angle).alias("c"), F.sin(angle).alias("s"))
    sums = rows.groupBy("city", "country").agg(
        F.count(F.lit(1)).alias("days"), *[F.avg(x).alias(x) for x in "ycs"], *[F.var_pop(x).alias(f"{x}{x}") for x in "ycs"],
        *[F.covar_pop(*pair).alias("".join(pair)) for pair in ("cs", "yc", "ys")])
    det = F.col("cc") * F.col("ss") - F.col("cs") * F.col("cs")
    waves = sums.where(F.col("days") >= least_days).withColumns({
        "a": (F.col("yc") * F.col("ss") - F.col("ys") * F.col("cs")) / det,
        "b": (F.col("ys") * F.col("cc") - F.col("yc") * F.col("cs")) / det,
    })
    left = F.col("yy") - F.col("a") * F.col("yc") - F.col("b") * F.col("ys")
    fitted = waves.select(
        "city", "country", "days", (F.col("y") - F.col("a") * F.col("c") - F.col("b") * F.col("s")).alias("level"),
        F.hypot("a", "b").alias("amplitude"), F.pmod(F.atan2("b", "a") * (YEAR_DAYS / (2 * math.pi)), F.lit(YEAR_DAYS)).alias("warmest_t"),
        F.sqrt(F.greatest(left, F.lit(0.0))).alias("typical_error"))
    unfitted = sums.where(F.col("days") < least_days).select("city", "country", "days")
    return fitted.unionByName(unfitted, allowMissingColumns=True)


def extreme_temperature_risk(spark: SparkSession, data_dir: str, apart_days: int = 3, least_peaks: int = 5) -> DataFrame:
    """The daily maximum that each city must expect once a year and once in ten years.

    Days above a city's threshold (its 95th percentile) at most ``apart_days``
    apart are one spell of heat.  By how much the spells' peaks exceed the
    threshold is taken as exponentially distributed, which tells how often
    higher ones come.  Fewer than ``least_peaks`` spells give no estimate."""
    gold = Layers.open(spark, data_dir).gold.where("city is not null and reporting_day is not null and max_temperature is not null")
    days = gold.groupBy("city", F.col("reporting_day").alias("day")).agg(F.max("max_temperature").alias("hottest"))
    by_heat = Window.partitionBy("city").orderBy("hottest")
    ranked = days.withColumn("_rank", F.row_number().over(by_heat)).withColumn("days", F.count(F.lit(1)).over(Window.partitionBy("city")))
    at = F.expr("(19 * days + 19) div 20")
    hot = ranked.withColumn("threshold", F.max(F.when(F.col("_rank") == at, F.col("hottest"))).over(Window.partitionBy("city")))
    in_order = Window.partitionBy("city").orderBy("day")
    above = hot.where("hottest > threshold").withColumn("_new", F.coalesce(F.datediff("day", F.lag("day").over(in_order)) > apart_days, F.lit(True)))
    spells = above.withColumn("_spell", F.count_if("_new").over(in_order)).groupBy("city", "_spell").agg((F.max("hottest") - F.first("threshold")).alias("_excess"))
    peaks = spells.groupBy("city").agg(F.count(F.lit(1)).alias("peaks"), F.avg("_excess").alias("mean_excess"))
    cities = hot.groupBy("city").agg(F.first("days").alias("days"), F.first("threshold").alias("threshold"))
    once_in = lambda n: F.when(F.col("peaks") >= least_peaks, F.col("threshold") + F.col("mean_excess") * F.log(F.lit(n) * F.col("peaks") / F.col("days")))
    return cities.join(peaks, "city", "left").withColumn("peaks", F.coalesce("peaks", F.lit(0)).cast("long")).select(
        "city", "days", "threshold", "peaks", "mean_excess", once_in(YEAR_DAYS).alias("once_a_year"), once_in(10 * YEAR_DAYS).alias("once_in_ten_years"))


def store_daily_summaries(spark: SparkSession, data_dir: str, path: str, lg_config_k: int = 14) -> DataFrame:
    """Write one row per UTC day: its readings and a sketch of its cities, whose size is fixed however many readings came."""
    records = Layers.open(spark, data_dir).tables.records.where("city is not null and timestamp is not null")
    records.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.hll_sketch_agg("city", lg_config_k).alias("cities")).write.parquet(path)
    return spark.read.parquet(path)


def distinct_cities_any_period(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Readings and approximate number of cities of every month, quarter and year.

    Each day's cities are stored once as a sketch.  Sketches can be merged, so
    any period is answered from these small rows, and a city counts once
    however many days it reports."""
    summaries = store_daily_summaries(spark, data_dir, f"{root or scratch_root(spark, 'periods')}/daily_summaries")
    period = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), F.trunc("day", p).alias("period_start")) for p in ("month", "quarter", "year")]))
    return summaries.select(period.alias("p"), "readings", "cities").groupBy("p.period", "p.period_start").agg(
        F.sum("readings").alias("readings"), F.round(F.hll_sketch_estimate(F.hll_union_agg("cities"))).cast("long").alias("approx_cities"))


def similar_weather_weeks(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` weeks of other cities whose daily mean temperatures are most like those of each city's week.

    Weeks run from Monday to Sunday and need a value on all seven days."""
    gold = Layers.open(spark, data_dir).gold.where("city is not null and reporting_day is not null and avg_temperature is not null")
    days = gold.groupBy("city", "reporting_day").agg(F.avg("avg_temperature").alias("t"))
    monday = F.to_date(F.date_trunc("week", "reporting_day"))
    weeks = days.groupBy("city", monday.alias("week_start")).agg(F.array_sort(F.collect_list(F.struct("reporting_day", "t"))).alias("_days")).where(F.size("_days") == 7)
    series = weeks.select(F.struct("city", "week_start").alias("id"), "city", F.transform("_days", lambda x: x["t"]).alias("values"))
    return most_similar(series, 7, k).select(
        "id.city", "id.week_start", "rank", F.col("similar_id.city").alias("similar_city"), F.col("similar_id.week_start").alias("similar_week_start"), "distance")

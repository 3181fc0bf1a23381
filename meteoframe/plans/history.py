"""What the daily statistics said at any earlier run date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import hour_bucket, quality_flag
from meteoframe.functions.quality import VALID
from meteoframe.operators import with_reporting_day
from meteoframe.operators.daily import daily_measures
from meteoframe.plans.derived import Layers
from meteoframe.plans.stages import TIE_BREAK

#: Day number of what still stands.
STANDING = 2**31 - 1

#: What tells readings of one hour apart, in the order in which they are preferred.
PREFERENCE = ("timestamp", *TIE_BREAK, "country", "wind_direction", "data_quality_flag")


def _change_days(versions: Column) -> Column:
    """Days on which any of the versions begins or ends, in order."""
    begins = F.transform(versions, lambda x: x["known"])
    ends = F.filter(F.transform(versions, lambda x: x["gone"]), lambda day: day < STANDING)
    return F.array_sort(F.array_distinct(F.concat(begins, ends)))


def _standing_on(versions: Column, day: Column) -> Column:
    return F.filter(versions, lambda x: (x["known"] <= day) & (day < x["gone"]))


def hourly_choices(current: DataFrame) -> DataFrame:
    """The reading that stood for each city and UTC hour, with the run dates ``known`` (first) and ``gone`` (first not).

    ``current`` holds the readings of every run date's current dump.  A reading
    stands until a later dump holds its key again.  Of readings that came and
    went together only the best can ever be chosen, and of those that stay only
    one that is better than all before it, so an hour has few versions, also
    the one that holds all readings without a time.
    """
    rows = current.select(
        "city", hour_bucket(F.col("timestamp")).alias("hour"), F.unix_date(F.to_date("snapshot_date")).alias("known"),
        "timestamp", *TIE_BREAK, "country", "wind_direction", quality_flag().alias("data_quality_flag"))
    reading = F.struct(*[x for c in PREFERENCE for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]).alias("reading")
    has_key = F.col("city").isNotNull() & F.col("timestamp").isNotNull()
    later = Window.partitionBy("city", "hour", "timestamp").orderBy("known").rangeBetween(1, Window.unboundedFollowing)
    keyed = rows.where(has_key).repartition("city", "hour").withColumn("gone", F.coalesce(F.min("known").over(later), F.lit(STANDING)))
    keyless = rows.where(~has_key).withColumn("gone", F.lit(STANDING))
    best = lambda df: df.select("city", "hour", "known", "gone", reading).groupBy("city", "hour", "known", "gone").agg(F.min("reading").alias("reading"))
    before = Window.partitionBy("city", "hour", "gone").orderBy("known").rowsBetween(Window.unboundedPreceding, -1)
    better = F.coalesce(F.col("reading") < F.min("reading").over(before), F.lit(True)) | (F.col("gone") < STANDING)
    hours = best(keyed).unionByName(best(keyless)).withColumn("_better", better).where("_better").groupBy("city", "hour").agg(
        F.collect_list(F.struct("known", "gone", "reading")).alias("versions"))
    days = hours.withColumn("days", _change_days(F.col("versions")))
    chosen = F.transform("days", lambda day, i: F.struct(
        day.alias("known"), F.coalesce(F.get("days", i + 1), F.lit(STANDING)).alias("gone"),
        F.array_min(F.transform(_standing_on(F.col("versions"), day), lambda x: x["reading"])).alias("reading")))
    return days.select("city", F.inline(chosen)).where("reading is not null").select("city", "known", "gone", *[f"reading.{c}" for c in PREFERENCE])


def daily_versions(choices: DataFrame) -> DataFrame:
    """Every version of the daily statistics with the run dates ``known_from`` and ``known_until`` between which it stood."""
    keys = ["city", "country", "reporting_day"]
    valid = with_reporting_day(choices.where(F.col("data_quality_flag") == VALID))
    measures = ["temperature", "feels_like", "humidity", "wind_speed", "pressure", "data_quality_flag"]
    days = valid.groupBy(*keys).agg(F.collect_list(F.struct("known", "gone", *measures)).alias("readings"))
    dated = days.withColumn("day", F.explode(_change_days(F.col("readings"))))
    standing = dated.select(*keys, "day", F.explode_outer(_standing_on(F.col("readings"), F.col("day"))).alias("r")).select(*keys, "day", "r.*")
    stats = daily_measures()
    names = list(stats)
    states = standing.groupBy(*keys, "day").agg(F.count("known").alias("_standing"), *[c.alias(name) for name, c in stats.items()]).withColumn(
        "_values", F.when(F.col("_standing") > 0, F.struct(*names)))
    in_order = Window.partitionBy(*keys).orderBy("day")
    changes = states.withColumn("_changed", ~F.col("_values").eqNullSafe(F.lag("_values").over(in_order))).where("_changed")
    as_text = lambda day: F.date_from_unix_date(day).cast("string")
    return changes.withColumn("_next", F.lead("day").over(in_order)).where("_values is not null").select(
        *keys, as_text(F.col("day")).alias("known_from"), as_text(F.col("_next")).alias("known_until"), *names)


def readings_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of the daily statistics and the run dates during which it stood.

    The rows with ``known_from`` up to a run date and ``known_until`` after it
    (or NULL) are the statistics that a rebuild on that date would have given,
    so any past report can be made again.  A row that goes and comes back
    starts a new version.  All dates are worked out in one pass: a day's
    statistics are computed anew only for run dates that changed one of its
    hours."""
    return daily_versions(hourly_choices(Layers.open(spark, data_dir).current))

"""Replaying the daily refresh over every run date in one distributed pass.

Running :func:`meteoframe.plans.refresh.daily_refresh` date after date costs
a few Spark jobs per date.  The tables it ends with can be stated directly:

* bronze holds, per reading key, the rows of the last run date whose dump
  held the key;
* silver: an hour is re-decided on every run date whose dump touches it, and
  the winner of an hour is the reading with the earliest instant among the
  keys seen so far.  As keys arrive, that earliest instant can only move
  earlier, so each key wins its hour over one run of consecutive touching
  dates; silver keeps every key that ever won, in the version it had on the
  last date it won (an earlier winner that lost its hour stays, as merges
  never delete);
* readings without a key are kept as delivered and form hours of their own;
* gold is the daily statistics of the valid silver rows (each changed
  city-day is recomputed from all of its rows).

Those statements are computed with aggregates, one window over the dates
touching each hour (bounded by the number of run dates) and joins on the key,
so the replay costs a few shuffles whatever the number of dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import hour_bucket, quality_flag, quality_notes
from meteoframe.operators import first_per_group, latest_version
from meteoframe.plans import stages
from meteoframe.plans.derived import DEFAULT_AS_OF, Layers
from meteoframe.plans.pipeline import build_gold_daily
from meteoframe.plans.refresh import RUN_DAY, Warehouse, day_source, keyless_silver, keyless_source, publish_gold
from meteoframe.schema import BRONZE_COLUMNS, GOLD_COLUMNS, SILVER_COLUMNS
from meteoframe.session import scratch_root


def _newest(df: DataFrame) -> DataFrame:
    """The latest run date's row of every key (one row per key and date)."""
    return first_per_group(df, ["surrogate_key"], [-F.unix_date(F.col(RUN_DAY))])


def replay_tables(layers: Layers, current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bronze and silver after refreshing every run date of ``current``
    (current-delivery rows with ``snapshot_date``) in order."""
    now = layers.now
    events = day_source(current, now, F.to_date("snapshot_date")).withColumn(
        "_hour", hour_bucket(F.col("timestamp")))
    delivered = stages.bronze(current, now, keep=(F.to_date("snapshot_date").alias(RUN_DAY),))
    bronze = latest_version(delivered.where(F.col("surrogate_key").isNotNull()), "surrogate_key", RUN_DAY)

    bucket = ["city", "_hour"]
    first_seen = events.groupBy("surrogate_key", *bucket, "timestamp").agg(F.min(RUN_DAY).alias("_first"))
    arrivals = first_seen.groupBy(*bucket, F.col("_first").alias(RUN_DAY)).agg(F.min("timestamp").alias("_arrival"))
    touching = events.select(*bucket, RUN_DAY).distinct().join(arrivals, [*bucket, RUN_DAY], "left")
    so_far = Window.partitionBy(*bucket).orderBy(RUN_DAY).rowsBetween(Window.unboundedPreceding, 0)
    winners = touching.withColumn("_winner", F.min("_arrival").over(so_far)).groupBy(
        *bucket, F.col("_winner").alias("timestamp")).agg(F.max(RUN_DAY).alias("_last_win"))
    won = events.join(winners, [*bucket, "timestamp"]).where(F.col(RUN_DAY) <= F.col("_last_win"))
    versions = _newest(won)
    silver = versions.select(
        *BRONZE_COLUMNS,
        F.lit(now).alias("processed_at"),
        quality_flag().alias("data_quality_flag"),
        quality_notes().alias("data_quality_notes"),
        F.col("_last_win").alias(RUN_DAY),
    )
    keyless = keyless_source(current, now, F.to_date("snapshot_date"))
    return bronze.unionByName(keyless), silver.unionByName(keyless_silver(keyless, now))


def store_replay(layers: Layers, current: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the replayed tables to an empty warehouse and return gold.

    Gold is computed from the stored silver, so silver is built once."""
    for name, table in zip(("bronze", "silver"), replay_tables(layers, current)):
        warehouse.table(name).create(table)
    silver = warehouse.table("silver").read(layers.spark).select(*SILVER_COLUMNS)
    warehouse.table("gold").create(stages.gold(silver, layers.now))
    return warehouse.table("gold").read(layers.spark)


def replay_daily_refresh(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                         root: str | None = None) -> DataFrame:
    """Tables of the daily refresh run for every delivered run date in order;
    writes bronze, silver, gold, bi and the reports and returns gold."""
    layers = Layers.open(spark, data_dir)
    warehouse = Warehouse(root or scratch_root(spark, "replay"))
    return publish_gold(spark, store_replay(layers, layers.current, warehouse), warehouse.root, as_of)


def refresh_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows where the daily refresh has drifted from a clean rebuild.

    A merge never deletes, so readings that lost their hour to an earlier one
    go on counting in the refreshed table.  One row per city, country and
    business day that differs: ``leftover`` if a rebuild has no such row, else
    ``changed``, with the readings and the mean temperature of both tables.
    Many rows, or large differences, say that a rebuild is due."""
    layers = Layers.open(spark, data_dir)
    refreshed = store_replay(layers, layers.current, Warehouse(scratch_root(spark, "drift")))
    return gold_drift(refreshed, build_gold_daily(spark, data_dir))


def gold_drift(refreshed: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Rows of one gold table that another lacks or states differently; NULL equals NULL."""
    keys = ["city", "country", "reporting_day"]
    values = [c for c in GOLD_COLUMNS if c not in (*keys, "surrogate_key", "aggregated_at")]
    old = refreshed.select(*keys, F.struct(*values).alias("_refreshed"))
    new = rebuilt.select(*[F.col(c).alias(f"_{c}") for c in keys], F.struct(*values).alias("_rebuilt"))
    same_day = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    readings = lambda side: F.coalesce(f"{side}.total_readings", F.lit(0)).cast("long")
    return old.join(new, same_day, "left").where(~F.col("_refreshed").eqNullSafe(F.col("_rebuilt"))).select(
        *keys,
        F.when(F.col("_rebuilt").isNull(), "leftover").otherwise("changed").alias("difference"),
        readings("_refreshed").alias("refreshed_readings"), readings("_rebuilt").alias("rebuilt_readings"),
        F.col("_refreshed.avg_temperature").alias("refreshed_avg_temp"),
        F.col("_rebuilt.avg_temperature").alias("rebuilt_avg_temp"))

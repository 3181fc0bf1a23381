"""Rebuilding the daily statistics from readings with corrected city names."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.operators.names import closest_names
from meteoframe.plans import stages
from meteoframe.plans.derived import Layers
from meteoframe.plans.readings import normalised_name
from meteoframe.session import scratch_root
from meteoframe.sources import overwrite_layer


def with_listed_city(records: DataFrame, zones: DataFrame) -> DataFrame:
    """Readings with the spelling and country that the city lookup has for their city.

    A city that the lookup lacks takes the name equal to it but for outer
    white space and case (the smallest if several are).  Without one, the
    reading stays as it is.
    """
    listed = zones.groupBy("city").agg(F.min("country").alias("_country")).withColumn("_listed", F.col("city"))
    alike = listed.groupBy(normalised_name(F.col("city")).alias("_name")).agg(
        F.min(F.struct("city", "_country")).alias("_alike"))
    found = records.join(listed, "city", "left").withColumn("_name", normalised_name(F.col("city"))).join(
        alike, "_name", "left")
    exact = F.col("_listed").isNotNull()
    known = exact | F.col("_alike").isNotNull()
    return found.withColumns({
        "city": F.when(exact, F.col("city")).otherwise(F.coalesce("_alike.city", "city")),
        "country": F.when(known, F.when(exact, F.col("_country")).otherwise(F.col("_alike._country")))
        .otherwise(F.col("country")),
    }).select(*records.columns)


def repair_city_names(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Correct misspelled cities in all delivered readings and rebuild bronze,
    silver and gold from them, so that a listed city has one row a day.

    Keys, hours, zones and groups follow the corrected names.  Writes the
    three tables to new folders and returns gold."""
    layers = Layers.open(spark, data_dir)
    root = root or scratch_root(spark, "repair")
    tables = replace(layers.tables, records=with_listed_city(layers.tables.records, layers.tables.zones))
    repaired = Layers(spark, tables, layers.now)

    def write(name: str, df: DataFrame) -> DataFrame:
        overwrite_layer(df, f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    bronze = write("bronze", repaired.bronze)
    silver = write("silver", stages.silver(bronze, layers.now))
    return write("gold", stages.gold(silver, layers.now))


def suggest_cities(readings: DataFrame, zones: DataFrame, most: int = 2) -> DataFrame:
    """The listed city that each spelling of ``readings.city`` most likely means.

    One row per exact spelling: typed_city, readings, suggested_city, distance
    and candidates.  Distance is the number of characters to insert, delete or
    replace, white space around names and case left aside.  Without a listed
    city within ``most`` there is no suggestion; of several equally near ones
    (``candidates``) the smallest name is suggested."""
    typed = readings.where("city is not null").groupBy(F.col("city").alias("typed_city")).agg(F.count(F.lit(1)).alias("readings")).withColumn(
        "name", normalised_name(F.col("typed_city")))
    listed = zones.groupBy(normalised_name(F.col("city")).alias("name")).agg(F.min("city").alias("city"), F.count_distinct("city").alias("cities"))
    nearest = closest_names(typed.select("name").distinct(), listed, most)
    found = nearest.join(listed.withColumnRenamed("name", "listed_name"), "listed_name").groupBy("name").agg(
        F.min("city").alias("suggested_city"), F.first("distance").alias("distance"), F.sum("cities").alias("candidates"))
    return typed.join(found, "name", "left").select(
        "typed_city", "readings", "suggested_city", "distance", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"))

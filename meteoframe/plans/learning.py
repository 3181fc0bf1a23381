"""Learned summaries: next-day forecasts, imputation, climate clusters and
anomaly scores.

Models are Spark ML estimators fitted on DataFrames, so training and scoring
run on the executors; features come from window and group-by expressions
over the gold and silver layers, stored before the first fit.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meteoframe.functions import finite
from meteoframe.operators import keep_valid, with_reporting_day
from meteoframe.operators.series import value_runs
from meteoframe.plans.derived import Layers
from meteoframe.plans.pipeline import build_gold_daily
from meteoframe.session import scratch_root

FORECAST_TEST_START = "2024-12-01"


def _season_angle(day):
    return F.dayofyear(day) * F.lit(2 * math.pi / 365.25)


def forecast_next_day_temperature(spark: SparkSession, data_dir: str,
                                  test_start: str = FORECAST_TEST_START) -> DataFrame:
    """Predict each city's daily mean temperature from its earlier days.

    Features of a day, all from earlier days of the same city and country:
    the previous day's mean, the means of the last 3 and 7 calendar days and
    the season.  A linear model is fitted on days before ``test_start`` that
    follow a day with data; it is scored on later days that follow one.
    """
    gold = build_gold_daily(spark, data_dir).where(F.col("city").isNotNull() & F.col("reporting_day").isNotNull()
                             & F.col("avg_temperature").isNotNull())
    day_number = F.unix_date(F.col("reporting_day"))
    entity = Window.partitionBy("city", "country")
    ordered = entity.orderBy(day_number)
    last3 = ordered.rangeBetween(-3, -1)
    last7 = ordered.rangeBetween(-7, -1)
    featured = gold.select(
        "city", "country", "reporting_day", "avg_temperature",
        F.lag("avg_temperature").over(ordered).alias("prev"),
        (day_number - F.lag(day_number).over(ordered)).alias("gap"),
        F.avg("avg_temperature").over(last3).alias("mean3"),
        F.avg("avg_temperature").over(last7).alias("mean7"),
        F.sin(_season_angle(F.col("reporting_day"))).alias("season_sin"),
        F.cos(_season_angle(F.col("reporting_day"))).alias("season_cos"),
    ).where(F.col("gap") == 1).withColumns({
        "mean3": F.coalesce("mean3", "prev"), "mean7": F.coalesce("mean7", "prev"),
    })
    assembler = VectorAssembler(inputCols=["prev", "mean3", "mean7", "season_sin", "season_cos"],
                                outputCol="features")
    model = Pipeline(stages=[assembler, LinearRegression(featuresCol="features", labelCol="avg_temperature",
                                                         regParam=0.01)])
    train = featured.where(F.col("reporting_day") < F.lit(test_start).cast("date"))
    fitted = model.fit(train)
    test = featured.where(F.col("reporting_day") >= F.lit(test_start).cast("date"))
    return fitted.transform(test).select(
        "city", "country", "reporting_day", F.col("prediction").alias("predicted_avg_temp"),
        F.col("avg_temperature").alias("actual_avg_temp"))


IMPUTE_FEATURES = ["feels_like", "humidity", "wind_speed", "pressure"]


def impute_missing_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in temperature of silver readings from their other measures.

    Known readings are valid ones with a finite temperature; those whose key
    ends in '0' are held out to measure the error, the rest train a linear
    model on feels-like temperature, humidity, wind, pressure and season
    (missing features are replaced by training means).  Output: every
    held-out reading and every reading with a NULL temperature.
    """
    layers = Layers.open(spark, data_dir)
    silver = layers.silver_measures.where(F.col("city").isNotNull() & F.col("timestamp").isNotNull())
    angle = _season_angle(F.col("timestamp"))
    rows = silver.select(
        "surrogate_key", "city", "timestamp", "data_quality_flag",
        F.col("temperature").alias("actual"),
        *[finite(F.col(c)).cast("double").alias(c) for c in IMPUTE_FEATURES],
        F.sin(angle).alias("season_sin"), F.cos(angle).alias("season_cos"),
    )
    path = f"{scratch_root(spark, 'impute')}/features"  # stored, as fitting and scoring both read them
    rows.write.parquet(path)
    rows = spark.read.parquet(path)
    known = (F.col("data_quality_flag") == "valid") & F.col("actual").isNotNull() & ~F.isnan("actual")
    holdout = F.col("surrogate_key").endswith("0")
    labelled = rows.withColumn("_known", known).withColumn("holdout", F.col("_known") & holdout)
    train = labelled.where(F.col("_known") & ~F.col("holdout"))
    imputed_cols = [f"{c}_filled" for c in IMPUTE_FEATURES]
    stages = [
        Imputer(inputCols=IMPUTE_FEATURES, outputCols=imputed_cols, strategy="mean"),
        VectorAssembler(inputCols=imputed_cols + ["season_sin", "season_cos"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01),
    ]
    fitted = Pipeline(stages=stages).fit(train)
    targets = labelled.where(F.col("holdout") | F.col("actual").isNull())
    scored = fitted.transform(targets)
    return scored.select(
        "surrogate_key", "city", "timestamp", F.col("prediction").alias("imputed_temperature"), "holdout",
        F.when(F.col("holdout"), F.col("actual")).alias("actual_temperature"))


def cluster_cities_by_climate(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group cities into ``k`` climate clusters by their monthly profile.

    A city's profile is its mean daily temperature and humidity in each
    calendar month (12 + 12 values; a month without data takes the city's
    overall mean), standardised and clustered with k-means."""
    gold = build_gold_daily(spark, data_dir).where(F.col("city").isNotNull() & F.col("reporting_day").isNotNull())
    months = list(range(1, 13))
    by_month = gold.withColumn("_month", F.month("reporting_day"))
    profile = by_month.groupBy("city").pivot("_month", months).agg(
        F.avg("avg_temperature").alias("t"), F.avg("avg_humidity").alias("h"))
    overall = gold.groupBy("city").agg(
        F.avg("avg_temperature").alias("mean_temperature"), F.avg("avg_humidity").alias("mean_humidity"),
        F.count(F.lit(1)).alias("days_of_data"))
    joined = profile.join(overall, "city")
    filled = joined.select(
        "city", "days_of_data", "mean_temperature", "mean_humidity",
        *[F.coalesce(F.col(f"{m}_t"), F.col("mean_temperature"), F.lit(0.0)).alias(f"t{m}") for m in months],
        *[F.coalesce(F.col(f"{m}_h"), F.col("mean_humidity"), F.lit(0.0)).alias(f"h{m}") for m in months],
    )
    features = [f"t{m}" for m in months] + [f"h{m}" for m in months]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ]).fit(filled)
    return model.transform(filled).select(
        "city", F.col("cluster").cast("int"), "days_of_data",
        F.round("mean_temperature", 2).alias("mean_temperature"), F.round("mean_humidity", 2).alias("mean_humidity"))


def _season(month):
    return (F.when(month.isin(12, 1, 2), "summer").when(month.isin(3, 4, 5), "autumn")
            .when(month.isin(6, 7, 8), "winter").otherwise("spring"))


def detect_sensor_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.0,
                            min_readings: int = 5, stuck_after: int = 4, drift_days: int = 7,
                            drift_threshold: float = 1.5) -> DataFrame:
    """Score every valid reading for how unusual it is, and flag stuck and
    drifting sensors.

    * ``score``: distance of the temperature from the mean of its (city,
      southern-hemisphere season, local hour) cell in standard deviations;
      ``is_anomaly`` when it exceeds ``threshold`` in a cell with at least
      ``min_readings`` readings.  Cells are one row each, so the join back is
      cheap.
    * ``stuck_run``: length of the run of identical consecutive temperatures
      the reading belongs to in its city's series; ``is_stuck`` from
      ``stuck_after`` readings on.  Silver holds at most one reading per
      city and hour, so a city's series is bounded by the time span.
    * ``drift_score``: mean score of the city over the ``drift_days`` UTC days
      ending on the reading's day; ``is_drifting`` when its size exceeds
      ``drift_threshold`` (a sensor reading persistently warm or cold).
    """
    layers = Layers.open(spark, data_dir)
    valid = keep_valid(layers.silver_measures).where(F.col("city").isNotNull() & F.col("timestamp").isNotNull()
                                                     & F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    placed = with_reporting_day(valid).withColumns({
        "season": _season(F.month("local_time")), "local_hour": F.hour("local_time")})
    cells = ["city", "season", "local_hour"]
    baseline = placed.groupBy(*cells).agg(
        F.avg("temperature").alias("baseline_mean"),
        F.stddev_pop("temperature").alias("baseline_std"),
        F.count(F.lit(1)).alias("baseline_readings"))
    scored = placed.join(baseline, cells).withColumn(
        "score", F.when(F.col("baseline_std") > 0,
                        (F.col("temperature") - F.col("baseline_mean")) / F.col("baseline_std")))

    runs = value_runs(scored, "city", "timestamp", "temperature", alias="stuck_run")

    daily = scored.groupBy("city", F.to_date("timestamp").alias("_day")).agg(F.avg("score").alias("_day_score"))
    trailing = Window.partitionBy("city").orderBy(F.unix_date("_day")).rangeBetween(-(drift_days - 1), 0)
    drift = daily.withColumn("drift_score", F.avg("_day_score").over(trailing)).drop("_day_score")
    flagged = runs.withColumn("_day", F.to_date("timestamp")).join(drift, ["city", "_day"], "left")
    return flagged.select(
        "surrogate_key", "city", "timestamp", "temperature", "season", "local_hour",
        F.round("baseline_mean", 2).alias("baseline_mean"), F.round("baseline_std", 3).alias("baseline_std"),
        "baseline_readings", F.round("score", 3).alias("score"),
        ((F.abs(F.col("score")) > threshold) & (F.col("baseline_readings") >= min_readings)).alias("is_anomaly"),
        "stuck_run", (F.col("stuck_run") >= stuck_after).alias("is_stuck"),
        F.round("drift_score", 3).alias("drift_score"),
        (F.abs(F.col("drift_score")) > drift_threshold).alias("is_drifting"),
    )

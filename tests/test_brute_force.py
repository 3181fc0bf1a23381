"""Jobs whose result has no single SQL statement, checked against a
brute-force computation, a tolerance or held-out accuracy."""

import math
import random
from fractions import Fraction
import os
from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meteoframe.operators import nearest_places
from meteoframe.operators.clip import sigma_clip
from meteoframe.operators.series import interpolate_hourly
from meteoframe.plans import learning, readings, silver_jobs
from meteoframe.plans.derived import Layers
from meteoframe.session import use_utc


def _clip_by_hand(values, k=3.0):
    kept = [Fraction(str(v)) for v in values]
    passes = 0
    while True:
        passes += 1
        n = len(kept)
        mean = sum(kept) / n
        variance = sum((v - mean) ** 2 for v in kept) / n
        keep = [v for v in kept if (v - mean) ** 2 <= Fraction(k) ** 2 * variance]
        if len(keep) == len(kept):
            return len(kept), len(values) - len(kept), passes
        kept = keep


def test_sigma_clip_matches_brute_force(spark):
    groups = {
        "flat": [20.0] * 5,
        "one_outlier": [20.0] * 20 + [45.0],
        "two_passes": [10.0] * 30 + [11.0] * 30 + [18.0, 19.5, 40.0],
        "single": [12.5],
        "equal_tenths": [0.1] * 3,
        "exactly_three_deviations": [0.1] * 9 + [0.7],
    }
    rows = [(g, v) for g, vs in groups.items() for v in vs]
    got = {r["g"]: r for r in sigma_clip(spark.createDataFrame(rows, "g string, t double"), ["g"], "t").collect()}
    for g, values in groups.items():
        kept, removed, passes = _clip_by_hand(values)
        assert (got[g]["kept"], got[g]["removed"], got[g]["passes"]) == (kept, removed, passes), g


def test_interpolation_matches_brute_force(spark):
    use_utc(spark)
    base = datetime(2024, 1, 1, 0, 10)
    points = [("A", base, 10.0), ("A", base + timedelta(hours=3), 16.0), ("A", base + timedelta(hours=12), 0.0),
              ("B", base, 5.0)]
    df = spark.createDataFrame(points, "city string, ts timestamp, t double")
    got = {(r["city"], r["hour_start"]): (r["t"], r["interpolated"])
           for r in interpolate_hourly(df, "city", "ts", "t").collect()}
    hour0 = datetime(2024, 1, 1, 0, 0)
    assert got[("A", hour0)] == (10.0, False)
    # 01:00 lies 50 minutes after the 00:10 reading on a 3-hour segment from 10 to 16.
    assert got[("A", hour0 + timedelta(hours=1))] == (round(10 + 6 * 50 / 180, 2), True)
    assert got[("A", hour0 + timedelta(hours=3))] == (16.0, False)
    assert got[("A", hour0 + timedelta(hours=4))] == (None, True)
    assert len([k for k in got if k[0] == "A"]) == 13
    assert got[("B", hour0)] == (5.0, False)


def test_approximate_distinct_cities(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    use_utc(spark)
    records = spark.read.parquet(f"{data}/weather_records.parquet").where("city is not null and timestamp is not null")
    exact = {r[0]: r[1] for r in records.groupBy(F.to_date("timestamp")).agg(F.count_distinct("city")).collect()}
    approx = {r["day"]: r["approx_cities"] for r in readings.approx_distinct_cities_per_day(spark, data).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert approx[day] == n if n < 100 else abs(approx[day] - n) <= 0.05 * n


def test_heavy_cities(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/weather_records.parquet")
    total = records.count()
    exact = {r[0]: r[1] for r in records.where("city is not null").groupBy("city").count().collect()}
    got = {r["city"]: r["approx_readings"] for r in readings.approx_heavy_cities(spark, small_dir).collect()}
    for city, n in exact.items():
        if n >= 0.01 * total:
            assert city in got
        if n < 0.009 * total:
            assert city not in got
    for city, n in got.items():
        assert abs(n - exact[city]) <= 0.001 * total


def test_quantile_ranks(spark, small_dir):
    layers = Layers.open(spark, small_dir)
    temps = layers.silver.where("data_quality_flag = 'valid' and city is not null and timestamp is not null "
                                "and temperature is not null and not isnan(temperature)").select(
        "city", F.date_format("timestamp", "yyyy-MM").alias("month"), "temperature").toPandas()
    got = silver_jobs.approx_temperature_quantiles(spark, small_dir).toPandas()
    for _, row in got.iterrows():
        values = sorted(temps[(temps.city == row.city) & (temps.month == row.month)].temperature)
        n = len(values)
        assert n == row.readings
        slack = max(1, 0.01 * n)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert any(abs(r - target) <= slack for r in ranks), (row.city, row.month, col)
        assert row.p10 <= row.p50 <= row.p90


def test_imputation_beats_city_month_means(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = learning.impute_missing_temperature(spark, data)
    assert out.where("imputed_temperature is null").count() == 0
    held = out.where("holdout").toPandas()
    layers = Layers.open(spark, data)
    train = layers.silver.where(
        "data_quality_flag = 'valid' and city is not null and timestamp is not null and temperature is not null "
        "and not isnan(temperature) and not endswith(surrogate_key, '0')").select(
        "city", F.date_format("timestamp", "yyyy-MM").alias("month"), "temperature").toPandas()
    means = train.groupby(["city", "month"]).temperature.mean()
    held["month"] = pd.to_datetime(held.timestamp).dt.strftime("%Y-%m")
    baseline = [means.get((c, m), train.temperature.mean()) for c, m in zip(held.city, held.month)]
    model_mae = (held.imputed_temperature - held.actual_temperature).abs().mean()
    base_mae = (pd.Series(baseline, index=held.index) - held.actual_temperature).abs().mean()
    assert model_mae <= 0.8 * base_mae


def test_forecast_beats_persistence(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    forecast = learning.forecast_next_day_temperature(spark, data).toPandas()
    gold = Layers.open(spark, data).gold.where(
        "city is not null and reporting_day is not null and avg_temperature is not null").toPandas()
    gold["reporting_day"] = pd.to_datetime(gold.reporting_day)
    index = {(c, k, d): t for c, k, d, t in zip(gold.city, gold.country, gold.reporting_day, gold.avg_temperature)}
    previous = [index[(c, k, pd.Timestamp(d) - pd.Timedelta(days=1))]
                for c, k, d in zip(forecast.city, forecast.country, forecast.reporting_day)]
    persistence = (pd.Series(previous) - forecast.actual_avg_temp).abs().mean()
    assert (forecast.predicted_avg_temp - forecast.actual_avg_temp).abs().mean() <= persistence


def test_schema_report_lists_every_declared_column(spark, small_dir):
    report = {r["column_name"]: r["status"] for r in readings.validate_snapshot_schema(spark, small_dir).collect()}
    assert report["timestamp"] == "ok" and report["snapshot_date"] == "extra" and report["file_id"] == "extra"
    assert sum(1 for s in report.values() if s == "ok") == 13


@pytest.mark.parametrize("job", [silver_jobs.sigma_clip_daily_temperature, silver_jobs.interpolate_hourly_gaps,
                                 learning.cluster_cities_by_climate, learning.detect_sensor_anomalies])
def test_jobs_run_on_odd_tables(spark, odd_dir, job):
    assert job(spark, odd_dir).count() > 0


def test_value_runs_match_brute_force(spark):
    from meteoframe.operators.series import value_runs

    series = {"A": [1.0, 1.0, 1.0, 2.0, 1.0, 1.0, 3.0, 3.0, 3.0, 3.0], "B": [5.0], "C": [4.0, 4.0]}
    rows = [(c, i, v) for c, vs in series.items() for i, v in enumerate(vs)]
    got = {(r["c"], r["i"]): r["run_length"]
           for r in value_runs(spark.createDataFrame(rows, "c string, i int, v double"), "c", "i", "v").collect()}
    for c, vs in series.items():
        for i in range(len(vs)):
            j, k = i, i
            while j > 0 and vs[j - 1] == vs[i]:
                j -= 1
            while k + 1 < len(vs) and vs[k + 1] == vs[i]:
                k += 1
            assert got[(c, i)] == k - j + 1, (c, i)


def test_nearest_places_match_brute_force(spark):
    rng = random.Random(4)
    places = [(f"town {i}", rng.gauss(-33, 2), rng.gauss(150, 2)) for i in range(150)]
    places += [(f"far {i}", rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(60)]
    places += [("b", 0.0, 1.0), ("a", 0.0, -1.0), ("middle", 0.0, 0.0), ("twin", 0.0, 0.0), ("date line", 0.0, 180.0),
               ("nowhere", None, 5.0)]

    def apart(p, q):
        (u, v), (x, y) = [[math.radians(c) for c in z[1:]] for z in (p, q)]
        chord = math.sin((u - x) / 2) ** 2 + math.cos(u) * math.cos(x) * math.sin((v - y) / 2) ** 2
        return round(2 * math.sqrt(chord), 11)

    located = [p for p in places if p[1] is not None]
    expected = {p[0]: {q[0] for q in sorted((q for q in located if q is not p), key=lambda q: (apart(p, q), q[0]))[:3]}
                for p in located}
    schema = "city string, latitude double, longitude double"
    got = {}
    for r in nearest_places(spark.createDataFrame(places, schema), 3).collect():
        got.setdefault(r["city"], set()).add(r["neighbour"])
    assert got == expected
    few = nearest_places(spark.createDataFrame(places[:2], schema), 3)
    assert sorted(tuple(r) for r in few.collect()) == [("town 0", "town 1"), ("town 1", "town 0")]
    assert nearest_places(spark.createDataFrame([], schema), 3).count() == 0


def _made_up_readings(spark, folder, series):
    """A data folder with hourly readings (city, hour, temperature, humidity) made up for the test."""
    start = datetime(2024, 1, 1, 0, 30)
    rows = [(1, city, "AU", float(t), float(t), int(h), "rain", 1.0, 1, 1000, 100, "Rain", start + timedelta(hours=hour),
             "2024-12-31", 1) for city, hour, t, h in series]
    spark.createDataFrame(rows, """id long, city string, country string, temperature double, feels_like double,
        humidity int, description string, wind_speed double, wind_direction int, pressure int, visibility int,
        weather_category string, timestamp timestamp, snapshot_date string, file_id long""").write.parquet(
        f"{folder}/weather_records.parquet")
    spark.createDataFrame([(1, "2024-12-31", "/in/1", start, 1)], """file_id long, snapshot_date string,
        file_path string, landed_at timestamp, row_count long""").write.parquet(f"{folder}/snapshot_files.parquet")
    spark.createDataFrame([("Perth", "AU", "WA", "Australia/Perth", -32.0, 116.0, 5)], """city string, country string,
        state string, time_zone string, latitude double, longitude double, elevation_m int""").write.parquet(
        f"{folder}/city_zones.parquet")


def test_cities_of_one_climate_share_a_cluster(spark, tmp_path):
    use_utc(spark)
    climates = {"hot": (35, 20), "cold": (2, 60), "humid": (24, 95), "mild": (18, 45)}
    _made_up_readings(spark, str(tmp_path), [
        (f"{name} {i}", 24 * 10 * day, t + i * 0.3 + day % 3, h + i % 2)
        for name, (t, h) in climates.items() for i in range(5) for day in range(36)])
    groups = {}
    for r in learning.cluster_cities_by_climate(spark, str(tmp_path)).collect():
        groups.setdefault(r["city"].split()[0], set()).add(r["cluster"])
    assert sorted(len(g) for g in groups.values()) == [1, 1, 1, 1]
    assert len(set.union(*groups.values())) == 4


def test_stuck_drifting_and_odd_readings_are_flagged(spark, tmp_path):
    use_utc(spark)
    rng = random.Random(8)
    normal = lambda hour: round(20 + 5 * math.sin(hour * math.pi / 12) + rng.gauss(0, 0.5), 2)
    hours = range(24 * 60)
    series = [("healthy", h, normal(h), 50) for h in hours]
    series += [("spike", h, 45 if h == 700 else normal(h), 50) for h in hours]
    series += [("stuck", h, 21.5 if 600 <= h < 612 else normal(h), 50) for h in hours]
    series += [("drifting", h, normal(h) + (8 if h >= 24 * 50 else 0), 50) for h in hours]
    _made_up_readings(spark, str(tmp_path), series)
    found = learning.detect_sensor_anomalies(spark, str(tmp_path)).toPandas()
    found["hour"] = (found.timestamp - pd.Timestamp(2024, 1, 1)) // pd.Timedelta(hours=1)
    at = lambda flag, city: set(found[found[flag].fillna(False).astype(bool) & (found.city == city)].hour)
    assert at("is_anomaly", "spike") >= {700}
    assert at("is_stuck", "stuck") == set(range(600, 612))
    assert not at("is_stuck", "healthy") and not at("is_drifting", "healthy")
    drifting = at("is_drifting", "drifting")
    assert drifting and min(drifting) >= 24 * 50 and max(hours) in drifting

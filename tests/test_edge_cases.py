"""Bounds, zones, keys, upserts and report rules on rows built by the test."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteoframe.functions import (
    HUMIDITY_BANDS,
    TEMPERATURE_BANDS,
    band,
    city_zone,
    compass_sector,
    day_hours,
    day_key,
    local_time,
    quality_flag,
    quality_notes,
    reading_key,
    reporting_day,
    rounded_mean,
    year_week,
)
from meteoframe.operators import AmbiguousMatch, first_per_group, upsert
from meteoframe.plans import deliveries, pipeline
from meteoframe.schema import RAW_FIELDS
from meteoframe.session import use_utc

NAN = float("nan")


def test_quality_rules_bounds_nulls_and_nan(spark):
    rows = [
        (-20.0, 0, 0.0, "valid"), (50.0, 100, 0.0, "valid"),
        (-50.0, 50, 1.0, "suspect"), (-20.01, 50, 1.0, "suspect"), (50.01, 50, 1.0, "suspect"),
        (60.0, 50, 1.0, "suspect"),
        (-50.01, 50, 1.0, "invalid"), (60.01, 50, 1.0, "invalid"),
        (20.0, -1, 1.0, "invalid"), (20.0, 101, 1.0, "invalid"), (20.0, 50, -0.01, "invalid"),
        (61.0, 101, -1.0, "invalid"), (55.0, 101, -1.0, "invalid"), (55.0, 50, -1.0, "invalid"),
        (None, None, None, "valid"), (NAN, 50, 1.0, "invalid"), (20.0, 50, NAN, "valid"),
    ]
    schema = "temperature double, humidity int, wind_speed double, expected string"
    df = spark.createDataFrame(rows, schema).select("*", quality_flag().alias("flag"), quality_notes().alias("note"))
    got = df.collect()
    assert [r["flag"] for r in got] == [r[3] for r in rows]
    notes = {(r["temperature"], r["humidity"], r["wind_speed"]): r["note"] for r in got if r["temperature"] is not None}
    assert notes[(61.0, 101, -1.0)] == "Temperature out of physical range"
    assert notes[(55.0, 101, -1.0)] == "Humidity out of range"
    assert notes[(55.0, 50, -1.0)] == "Negative wind speed"
    assert notes[(50.01, 50, 1.0)] == "Temperature suspect for Australian conditions"
    assert notes[(50.0, 100, 0.0)] is None


REPORTING_DAYS = [
    ("Sydney", datetime(2024, 1, 1, 19, 0, 0), date(2024, 1, 2)),
    ("Melbourne", datetime(2024, 1, 1, 19, 0, 0), date(2024, 1, 2)),
    ("Brisbane", datetime(2024, 1, 1, 20, 0, 0), date(2024, 1, 2)),
    ("Adelaide", datetime(2024, 1, 1, 19, 30, 0), date(2024, 1, 2)),
    ("Perth", datetime(2024, 1, 1, 22, 0, 0), date(2024, 1, 2)),
    ("perth", datetime(2024, 1, 1, 19, 0, 0), date(2024, 1, 2)),
    ("Sydney", datetime(2024, 4, 6, 20, 0, 0), date(2024, 4, 7)),
    ("Sydney", datetime(2024, 10, 5, 19, 0, 0), date(2024, 10, 6)),
]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo"])
def test_reporting_day_starts_at_six_local(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        use_utc(spark)
        rows = [(c, t, d) for c, t, d in REPORTING_DAYS]
        df = spark.createDataFrame(rows, "city string, ts string, expected date").withColumn(
            "ts", F.to_timestamp("ts"))
        zoned = df.withColumn("day", reporting_day(local_time(F.col("ts"), city_zone(F.col("city")))))
        earlier = df.withColumn("ts", F.col("ts") - F.expr("INTERVAL 1 SECOND")).withColumn(
            "day", reporting_day(local_time(F.col("ts"), city_zone(F.col("city")))))
        assert [r["day"] for r in zoned.collect()] == [d for _, _, d in REPORTING_DAYS]
        assert [r["day"] for r in earlier.collect()] == [date.fromordinal(d.toordinal() - 1)
                                                         for _, _, d in REPORTING_DAYS]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_day_hours_with_clock_changes(spark):
    df = spark.createDataFrame([("2024-04-06",), ("2024-10-05",), ("2024-01-10",)], "d string").select(
        day_hours(F.to_date("d"), F.lit("Australia/Sydney")).alias("h"),
        day_hours(F.to_date("d"), F.lit("Australia/Brisbane")).alias("b"))
    assert [(r["h"], r["b"]) for r in df.collect()] == [(25, 24), (23, 24), (24, 24)]


def test_reading_and_day_keys(spark):
    use_utc(spark)
    rows = [("Sydney", "2024-01-01 19:00:00"), ("Sydney", "2024-01-01 19:00:00.12"), (None, "2024-01-01 19:00:00"),
            ("Sydney", None)]
    df = spark.createDataFrame(rows, "city string, ts string").withColumn("ts", F.to_timestamp("ts"))
    keys = [r[0] for r in df.select(reading_key(F.col("city"), F.col("ts"))).collect()]
    assert keys == ["916386c250ae6a7479f1033a815ed269", "b784d32905eb9e855eabe9c0b6c9ce1c", None, None]
    days = spark.createDataFrame([("Sydney", date(2024, 1, 2)), ("Sydney", None)], "city string, d date")
    assert [r[0] for r in days.select(day_key(F.col("city"), F.col("d"))).collect()] == [
        "89959b30a7490bc07e2f126c75e69cd4", None]


def _table(spark, rows):
    return spark.createDataFrame(rows, "surrogate_key string, v int")


def _sorted(df):
    return sorted((r["surrogate_key"] or "", r["v"]) for r in df.collect())


def test_upsert_cases(spark):
    assert _sorted(upsert(_table(spark, [("a", 1), ("b", 1)]), _table(spark, [("b", 2), ("c", 2)]))) == [
        ("a", 1), ("b", 2), ("c", 2)]
    assert _sorted(upsert(_table(spark, [("a", 1)]), _table(spark, [("a", None)]))) == [("a", None)]
    assert _sorted(upsert(_table(spark, [(None, 1)]), _table(spark, [(None, 2)]))) == [("", 1), ("", 2)]
    with pytest.raises(AmbiguousMatch):
        upsert(_table(spark, [("a", 1)]), _table(spark, [("a", 2), ("a", 3)]))
    assert _sorted(upsert(_table(spark, [("a", 1)]), _table(spark, [("n", 2), ("n", 3)]))) == [
        ("a", 1), ("n", 2), ("n", 3)]
    assert _sorted(upsert(_table(spark, [("a", 1), ("a", 5)]), _table(spark, [("a", 2)]))) == [("a", 2)]
    assert _sorted(upsert(_table(spark, [("a", 1)]), _table(spark, []))) == [("a", 1)]


def test_first_per_hour_keeps_earliest_and_is_partition_independent(spark):
    use_utc(spark)
    rows = [("X", "2024-01-01 10:05:00", 20.0), ("X", "2024-01-01 10:40:00", 1.0), ("X", "2024-01-01 11:00:00", 5.0),
            ("Y", "2024-01-01 10:10:00", 3.0), ("Y", "2024-01-01 10:10:00", 2.0), ("Y", "2024-01-01 10:10:00", None),
            (None, "2024-01-01 10:10:00", 9.0), (None, None, 8.0), (None, None, 7.0)]
    df = spark.createDataFrame(rows, "city string, ts string, temperature double").withColumn(
        "ts", F.to_timestamp("ts")).withColumn("hour", F.date_trunc("hour", "ts"))
    for parts in (1, 3, 7):
        first = first_per_group(df.repartition(parts), ["city", "hour"], [F.col("ts"), F.col("temperature")], "n")
        got = sorted((r["city"] or "", str(r["ts"]), r["temperature"], r["n"]) for r in first.collect())
        assert got == [("", "2024-01-01 10:10:00", 9.0, 1), ("", "None", 7.0, 2),
                       ("X", "2024-01-01 10:05:00", 20.0, 2), ("X", "2024-01-01 11:00:00", 5.0, 1),
                       ("Y", "2024-01-01 10:10:00", 2.0, 3)]


def test_bands_with_null_fall_through(spark):
    temps = [9.99, 10.0, 19.99, 20.0, 27.99, 28.0, None]
    hums = [29.99, 30.0, 59.99, 60.0, 79.99, 80.0, None]
    df = spark.createDataFrame(list(zip(temps, hums)), "t double, h double")
    got = df.select(band(F.col("t"), TEMPERATURE_BANDS).alias("t"), band(F.col("h"), HUMIDITY_BANDS).alias("h"),
                    band(F.col("t"), TEMPERATURE_BANDS, keep_null=True).alias("k")).collect()
    assert [r["t"] for r in got] == ["cold", "mild", "mild", "warm", "warm", "hot", "hot"]
    assert [r["h"] for r in got] == ["dry", "comfortable", "comfortable", "humid", "humid", "very_humid",
                                     "very_humid"]
    assert got[-1]["k"] is None


def test_week_labels(spark):
    df = spark.createDataFrame([(date(2024, 1, 1),), (date(2024, 12, 30),), (date(2021, 1, 1),)], "d date")
    got = df.select(year_week(F.col("d")).alias("a"), year_week(F.col("d"), iso_year=True).alias("b")).collect()
    assert [r["a"] for r in got] == ["2024-W01", "2024-W01", "2021-W53"]
    assert [r["b"] for r in got] == ["2024-W01", "2025-W01", "2020-W53"]


def test_rounded_mean_is_exact_and_half_away_from_zero(spark):
    rows = [("a", 1.00), ("a", 1.01), ("b", -1.00), ("b", -1.01), ("c", 1.005), ("c", NAN), ("d", None),
            ("e", 0.1), ("e", 0.2), ("e", 0.3)]
    df = spark.createDataFrame(rows, "g string, x double").groupBy("g").agg(rounded_mean(F.col("x")).alias("m"))
    got = {r["g"]: r["m"] for r in df.collect()}
    assert got == {"a": 1.01, "b": -1.01, "c": 1.01, "d": None, "e": 0.2}


def test_compass_sectors(spark):
    df = spark.createDataFrame([(d,) for d in (0, 22, 23, 67, 68, 180, 337, 338, 359, 360, 405)], "d int")
    got = [r[0] for r in df.select(compass_sector(F.col("d"))).collect()]
    assert got == ["N", "N", "NE", "NE", "E", "S", "NW", "N", "N", "N", "NE"]


def test_session_zone_does_not_change_keys(spark, small_dir):
    from meteoframe.plans.readings import reading_surrogate_keys
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        tokyo = sorted(r["surrogate_key"] or "" for r in reading_surrogate_keys(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = sorted(r["surrogate_key"] or "" for r in reading_surrogate_keys(spark, small_dir).collect())
    assert tokyo == utc


def test_rows_schema_check_stops_a_bad_load(spark):
    from meteoframe.sources import SchemaMismatch, require_raw_schema
    bad = spark.createDataFrame([(1, "x")], T.StructType([T.StructField("id", T.StringType()),
                                                           T.StructField("city", T.StringType())]))
    with pytest.raises(SchemaMismatch):
        require_raw_schema(bad)


def test_misspelled_cities_take_the_listed_name_and_country(spark):
    from meteoframe.plans.repair import with_listed_city
    zones = spark.createDataFrame([("Perth", "AU"), ("PERTH", "NZ"), ("Hobart", "AU")], "city string, country string")
    given = [("Perth", "x"), (" perth ", None), ("PERTH", "x"), ("hobart\t", "au"), ("Elsewhere", "x"), (None, "x")]
    rows = with_listed_city(spark.createDataFrame(given, "city string, country string"), zones).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(
        [("Perth", "AU"), ("PERTH", "NZ"), ("PERTH", "NZ"), ("Hobart", "AU"), ("Elsewhere", "x"), (None, "x")], key=str)


def test_means_over_infinite_and_huge_values(spark):
    groups = {"one": [1.0, math.inf], "both": [math.inf, -math.inf], "huge": [1e13, 3.0], "plain": [1.0, 2.005, math.nan], "none": [math.nan, None]}
    rows = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double")
    found = {r["g"]: r["m"] for r in rows.groupBy("g").agg(rounded_mean(F.col("x")).alias("m")).collect()}
    assert math.isnan(found.pop("both"))
    assert found == {"one": math.inf, "huge": 5e12 + 1.5, "plain": 1.5, "none": None}


def test_second_load_merges_into_the_bronze_table(spark, small_dir, tmp_path):
    first = pipeline.load_bronze_upsert(spark, small_dir, root=str(tmp_path / "t"))
    keys = lambda df: sorted(r[0] for r in df.where("surrogate_key is not null").select("surrogate_key").collect())
    before = keys(first)
    assert keys(pipeline.load_bronze_upsert(spark, small_dir, root=str(tmp_path / "t"))) == before


@pytest.fixture
def delivered_again(spark, tmp_path):
    """Made-up dumps: one date sent once, one sent three times alike, two sent again with other copies or rows."""
    sent = {"2024-03-01": [[1, 2]], "2024-03-02": [[1, 1, 2], [2, 1, 1], [1, 2, 1]], "2024-03-03": [[1, 1, 2], [1, 2, 2]],
            "2024-03-04": [[1, 2], []], "2024-03-05": [[1, None], [1, None]], "2024-03-06": [[], []]}
    files = [(date, hour, rows) for date, dumps in sent.items() for hour, rows in enumerate(dumps)]
    records = [(None,) * 3 + (value,) + (None,) * (len(RAW_FIELDS) - 4) + (date, number)
               for number, (date, _, rows) in enumerate(files) for value in [v and float(v) for v in rows]]
    schema = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in RAW_FIELDS) + ", snapshot_date string, file_id long"
    spark.createDataFrame(records, schema).write.parquet(str(tmp_path / "weather_records.parquet"))
    log = [(number, date, f"dumps/{date}", datetime(2024, 3, 9, hour), len(rows))
           for number, (date, hour, rows) in enumerate(files)]
    spark.createDataFrame(log, "file_id long, snapshot_date string, file_path string, landed_at timestamp, row_count long"
                          ).coalesce(1).write.parquet(str(tmp_path / "snapshot_files.parquet"))
    spark.createDataFrame([("Perth",)], "city string").write.parquet(str(tmp_path / "city_zones.parquet"))
    return str(tmp_path)


def test_deliveries_are_identical_when_all_hold_the_same_rows_as_often(spark, delivered_again):
    rows = deliveries.resolve_redelivered_snapshots(spark, delivered_again).orderBy("snapshot_date").collect()
    assert [tuple(r)[1:] for r in rows] == [
        (0, 1, 2, 0, True), (3, 3, 3, 6, True), (5, 2, 3, 3, False), (7, 2, 0, 2, False), (9, 2, 2, 2, True), (11, 2, 0, 0, True)]


def test_only_dates_delivered_again_are_shuffled(spark, delivered_again):
    """The log is broadcast to the readings, however large these are."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = deliveries.resolve_redelivered_snapshots(spark, delivered_again)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin [file_id" in plan and "SortMergeJoin [file_id" not in plan

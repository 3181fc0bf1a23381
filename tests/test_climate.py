"""Station and climate jobs against brute force, on made-up rows and on the smallest tables."""

import itertools
import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from meteoframe.operators.breaks import cut_levels, level_shifts
from meteoframe.operators.names import closest_names
from meteoframe.operators.similar import most_similar
from meteoframe.plans import climate
from meteoframe.plans.derived import Layers
from meteoframe.plans.repair import suggest_cities
from meteoframe.plans.stations import silences
from meteoframe.session import use_utc


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_match_a_comparison_of_all(spark):
    rng = random.Random(2)
    name = lambda: "".join(rng.choice("abé ") for _ in range(rng.randrange(0, 12)))
    typed, listed = ({name() for _ in range(150)} for _ in range(2))
    typed |= {"", "a" * 300, "b" + "a" * 300}
    listed |= {"a" * 299, "x"}
    table = lambda names: spark.createDataFrame([(n,) for n in names], "name string")
    want = set()
    for t in typed:
        apart = {n: _edits(t, n) for n in listed if abs(len(n) - len(t)) <= 2}
        least = min(apart.values(), default=9)
        want |= {(t, n, d) for n, d in apart.items() if d == least <= 2}
    assert {tuple(r) for r in closest_names(table(typed), table(listed)).collect()} == want


def test_suggested_cities(spark):
    readings = spark.createDataFrame([(c,) for c in [" SYDNY ", "Sydney", "sydney", "Sydney", "Qqqqqqq", "Perht", None, "Bark"]], "city string")
    zones = spark.createDataFrame([(c,) for c in ["Sydney", "Perth", "Dark", "Mark"]], "city string")
    found = {r["typed_city"]: tuple(r)[1:] for r in suggest_cities(readings, zones).collect()}
    assert found == {" SYDNY ": (1, "Sydney", 1, 1), "Sydney": (2, "Sydney", 0, 1), "sydney": (1, "Sydney", 0, 1), "Qqqqqqq": (1, None, None, 0),
                     "Perht": (1, "Perth", 2, 1), "Bark": (1, "Dark", 1, 2)}


def test_silences_of_exactly_the_shortest_length(spark):
    use_utc(spark)
    at, micro = datetime(2024, 5, 1), timedelta(microseconds=1)
    times = [at, at + timedelta(minutes=50), at + timedelta(hours=12, minutes=50), at + timedelta(hours=24, minutes=50) - micro]
    rows = spark.createDataFrame([("A", t) for t in times] * 2 + [("B", times[-1] + timedelta(hours=12)), ("C", times[0])], "city string, t timestamp")
    found = sorted(tuple(r) for r in silences(rows, "city", "t", 12).collect())
    last = times[-1] + timedelta(hours=12)
    assert [r[:2] + r[3:] for r in found] == [("A", times[1], 12, times[0], 2), ("A", times[3], 12, times[2], 2), ("C", times[0], 36, times[0], 1)]
    assert [r[2] for r in found] == [times[2], None, None] and last - times[0] > timedelta(hours=36)


@pytest.mark.parametrize("seed", range(8))
def test_level_cuts_match_all_cuts(seed):
    rng = np.random.default_rng(seed)
    values = np.round(rng.normal(size=14) + np.repeat([0, seed, 2], [5, 5, 4]), 2)
    noise = np.mean(np.diff(values) ** 2) / 2
    costs = {}
    for k in range(4):
        for cuts in itertools.combinations(range(3, 12), k):
            edges = [0, *cuts, 14]
            if min(np.diff(edges)) >= 3:
                costs[tuple(edges[:-1])] = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + 3 * noise * math.log(14) for a, b in zip(edges, edges[1:]))
    assert tuple(cut_levels(values, 3, 3.0)) == min(costs, key=lambda c: (costs[c], len(c)))


def test_level_shifts_of_short_and_constant_series(spark):
    start = date(2024, 1, 1)
    rows = [("one", start, 1.5)] + [("flat", start + timedelta(i), 0.1) for i in range(200)]
    rows += [("moved", start + timedelta(i), (i % 3) * 0.1 + (4.0 if i >= 80 else 0.0)) for i in range(150)] + [("brief", start + timedelta(i), i // 30 * 9.0) for i in range(59)]
    found = level_shifts(spark.createDataFrame(rows, "city string, day date, x double"), "city", "day", "x").orderBy("city", "segment_start").collect()
    assert [(r["city"], r["days"]) for r in found] == [("brief", 59), ("flat", 200), ("moved", 80), ("moved", 70), ("one", 1)]
    assert [r["shift"] is None for r in found] == [True, True, True, False, True]
    assert found[3]["segment_start"] == start + timedelta(80) and abs(found[3]["shift"] - 4) < 0.01


def test_most_similar_series_match_a_comparison_of_all(spark):
    rng = np.random.default_rng(4)
    values = np.cumsum(rng.normal(size=(400, 7)), axis=1) + rng.normal(size=(400, 1)) * 8
    values[5:9] = values[4]
    values[0] = 500
    group = rng.integers(0, 9, 400)
    table = spark.createDataFrame([(i, int(g), [float(x) for x in v]) for i, (g, v) in enumerate(zip(group, values))], "id int, city int, values array<double>")
    found = {(r["id"], r["rank"]): r["distance"] for r in most_similar(table, 7, 3).collect()}
    assert len(found) == 1200
    for i in range(400):
        apart = np.sort(np.sqrt(((values[group != group[i]] - values[i]) ** 2).mean(axis=1)))[:3]
        assert np.allclose([found[i, k] for k in (1, 2, 3)], apart)


def test_few_series_are_all_found(spark):
    table = spark.createDataFrame([(1, "a", [0.0, 0.0]), (2, "b", [900.0, 1.0]), (3, "b", [1.0, 1.0])], "id int, city string, values array<double>")
    found = sorted((r["id"], r["rank"], r["similar_id"]) for r in most_similar(table, 2, 3).collect())
    assert found == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (3, 1, 1)]
    assert most_similar(table.limit(0), 2, 3).collect() == []


def test_seasonal_curves_match_least_squares(spark, small_dir):
    gold = Layers.open(spark, small_dir).gold.where("reporting_day is not null and avg_temperature is not null").collect()
    groups = {}
    for r in gold:
        groups.setdefault((r["city"], r["country"]), []).append(((r["reporting_day"] - date(2024, 1, 1)).days, r["avg_temperature"]))
    found = {(r["city"], r["country"]): r for r in climate.seasonal_baseline(spark, small_dir).collect()}
    assert set(found) == set(groups) and any(len(g) >= 90 for g in groups.values())
    for key, rows in groups.items():
        r, t, y = found[key], *map(np.array, zip(*rows))
        assert r["days"] == len(rows)
        if len(rows) < 90:
            assert r["level"] is r["amplitude"] is r["warmest_t"] is r["typical_error"] is None
            continue
        wave = np.stack([np.ones(len(t)), np.cos(2 * np.pi * t / 365.25), np.sin(2 * np.pi * t / 365.25)], axis=1)
        (level, a, b), *_ = np.linalg.lstsq(wave, y, rcond=None)
        want = [level, math.hypot(a, b), math.atan2(b, a) / 2 / math.pi * 365.25 % 365.25, np.sqrt(np.mean((y - wave @ [level, a, b]) ** 2))]
        assert np.allclose([r["level"], r["amplitude"], r["warmest_t"], r["typical_error"]], want, atol=1e-7)


def test_cities_of_any_period(spark, small_dir):
    records = spark.read.parquet(f"{small_dir}/weather_records.parquet").where("city is not null and timestamp is not null")
    found = {(r["period"], r["period_start"]): (r["readings"], r["approx_cities"]) for r in climate.distinct_cities_any_period(spark, small_dir).collect()}
    want = {}
    for period in ("month", "quarter", "year"):
        for r in records.groupBy(F.to_date(F.date_trunc(period, "timestamp"))).agg(F.count("*"), F.count_distinct("city")).collect():
            want[period, r[0]] = (r[1], r[2])
    assert set(found) == set(want)
    for key, (readings, cities) in want.items():
        assert found[key][0] == readings and (found[key][1] == cities if cities < 100 else abs(found[key][1] - cities) <= 0.05 * cities)

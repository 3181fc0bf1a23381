"""Versions of the daily statistics against rebuilds from the dumps up to a run date."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from meteoframe.plans import history
from meteoframe.plans.derived import Layers
from oracle import spark_rows


def _rebuilt(spark, folder, run_date):
    layers = Layers.open(spark, folder)
    files = layers.tables.files.where(F.col("snapshot_date") <= run_date)
    return Layers(spark, replace(layers.tables, files=files), layers.now).gold


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_versions_reproduce_every_rebuild(spark, folder, request):
    folder = request.getfixturevalue(folder)
    versions = history.readings_as_known_on(spark, folder).cache()
    assert versions.count() == versions.select("city", "country", "reporting_day", "known_from").distinct().count()
    columns = [c for c in versions.columns if not c.startswith("known_")]
    dates = [r[0] for r in spark.read.parquet(f"{folder}/snapshot_files.parquet").select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
    for run_date in (dates[0], dates[40], dates[197], dates[-1]):
        known = versions.where((F.col("known_from") <= run_date) & (F.col("known_until").isNull() | (F.col("known_until") > run_date)))
        assert spark_rows(known, columns) == spark_rows(_rebuilt(spark, folder, run_date), columns), run_date
    assert spark_rows(versions.where("known_until is null"), columns) == spark_rows(_rebuilt(spark, folder, dates[-1]), columns)

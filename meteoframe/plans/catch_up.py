"""Bringing existing tables up to date from dated landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meteoframe.plans.derived import DEFAULT_AS_OF
from meteoframe.plans.refresh import LAYERS, Warehouse, publish, refresh_with, runs
from meteoframe.session import use_utc
from meteoframe.sources.dated import landed_dates, read_dump

LOADED = "run_date string, rows_read long, replaced_rows long, bronze_rows long, silver_rows long, gold_rows long"


def catch_up_dated_dumps(spark: SparkSession, landing: str, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Load every dated folder that the tables under ``root`` still lack, oldest first, then publish bi and both reports.

    One row per folder loaded: its rows, the bronze rows it replaced, and the
    rows of each layer afterwards.  The tables remember which dates they hold,
    so running it again loads nothing and changes nothing; a run that stopped is
    completed first."""
    use_utc(spark)
    warehouse = Warehouse(root)
    begun = runs(spark, warehouse)
    held = {day for n, files in begun.items() for day, _ in files if n <= 0 or warehouse.table("gold").applied(spark, n)}
    missing = [day for day in landed_dates(spark, landing) if day not in held]
    size = {layer: 0 if (table := warehouse.table(layer).read(spark)) is None else table.count() for layer in LAYERS} if missing else {}
    loaded = []
    for run_date in missing:
        refresh_with(spark, warehouse, (run_date, None), lambda day, _: read_dump(spark, landing, day))
        number = next(n for n, files in runs(spark, warehouse).items() if (run_date, None) in files)
        growth = {layer: warehouse.table(layer).growth(spark, number) for layer in LAYERS}
        size = {layer: size[layer] + growth[layer] for layer in LAYERS}
        rows = read_dump(spark, landing, run_date).count()
        loaded.append((run_date, rows, rows - growth["bronze"], *size.values()))
    if loaded:
        publish(spark, warehouse, as_of)
    return spark.createDataFrame(loaded, LOADED)

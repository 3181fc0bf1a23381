"""Lazily derived layers of one data folder, shared by the jobs.

``Layers`` builds each layer's plan once from the raw tables; nothing runs
until a job writes or returns it.  Jobs that only need a layer as input use
these plans directly; jobs whose purpose is to publish a table write it
(see :mod:`meteoframe.plans.pipeline`).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.plans import stages
from meteoframe.session import run_instant, use_utc
from meteoframe.sources import Tables, current_files, current_rows, load_tables

DEFAULT_AS_OF = "2025-02-15"


@dataclass
class Layers:
    spark: SparkSession
    tables: Tables
    now: datetime = field(default_factory=run_instant)

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str) -> "Layers":
        use_utc(spark)
        return cls(spark, load_tables(spark, data_dir))

    @cached_property
    def current(self) -> DataFrame:
        """Rows of the current delivery of every run date."""
        return current_rows(self.tables.records, self.tables.files)

    @cached_property
    def staged(self) -> DataFrame:
        """Current rows of every run date with lineage columns."""
        files = current_files(self.tables.files).select("file_id", "file_path")
        rows = self.current.join(files, "file_id")
        return stages.staging(rows, F.col("snapshot_date"), F.col("file_path"), self.now)

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze history: latest run date's version of every reading key."""
        return stages.bronze_history(self.current, self.now)

    @cached_property
    def silver(self) -> DataFrame:
        return stages.silver_from_deliveries(self.current, self.now)

    @cached_property
    def silver_measures(self) -> DataFrame:
        """Silver with only the measure columns (no descriptions or audit
        columns), for jobs that aggregate or score readings."""
        return stages.silver_from_deliveries(self.current, self.now, columns=stages.MEASURE_COLUMNS)

    @cached_property
    def gold(self) -> DataFrame:
        return stages.gold(self.silver_measures, self.now)

    def bi(self, as_of: str = DEFAULT_AS_OF) -> DataFrame:
        return stages.bi(self.gold, as_of, self.now)

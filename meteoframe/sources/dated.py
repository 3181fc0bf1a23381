"""Dumps in dated landing folders: ``<landing>/<yyyy-MM-dd>/``, one per run date."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from meteoframe.sources.raw import require_raw_schema


def landed_dates(spark: SparkSession, landing: str) -> list[str]:
    """Run dates that have a folder, oldest first; folders with other names are passed over."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing)
    found = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root)
    names = [f.getPath().getName() for f in found if f.isDirectory()]
    return sorted(n for n in names if re.fullmatch(r"\d{4}-\d{2}-\d{2}", n))


def read_dump(spark: SparkSession, landing: str, run_date: str) -> DataFrame:
    """The readings of one run date's folder; a dump that does not match the declared schema is refused."""
    return require_raw_schema(spark.read.parquet(f"{landing}/{run_date}"))

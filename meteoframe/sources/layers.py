"""Layer tables stored as Parquet folders.

Plain Parquet has no row-level update, so an upsert is a DataFrame operation
(:func:`meteoframe.operators.upsert`) whose result is written as a new table
folder; Spark cannot overwrite a folder that the same plan still reads.
Every write can be audited with :class:`WriteAudit`, which counts rows with
``DataFrame.observe`` while the write runs instead of recomputing the table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


@dataclass
class WriteAudit:
    """Metrics gathered while tables are written (one dict per table)."""

    tables: dict = field(default_factory=dict)

    def observe(self, name: str, df: DataFrame, **metrics: Column) -> DataFrame:
        obs = Observation(name)
        exprs = [F.count(F.lit(1)).alias("rows")] + [m.alias(k) for k, m in metrics.items()]
        self.tables[name] = obs
        return df.observe(obs, *exprs)

    def result(self, name: str) -> dict:
        return dict(self.tables[name].get)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    """The whole current state of a layer table."""
    return spark.read.parquet(path)


def overwrite_layer(df: DataFrame, path: str, replace_schema: bool = True) -> None:
    """Replace all rows of a layer table.

    With ``replace_schema=False`` an existing table whose schema differs from
    ``df`` is refused instead of replaced.
    """
    spark = df.sparkSession
    if not replace_schema and _exists(spark, path):
        current = spark.read.parquet(path).schema
        if [(f.name, f.dataType) for f in current] != [(f.name, f.dataType) for f in df.schema]:
            raise ValueError(f"schema of {path} differs from the new rows; refusing to replace it")
    df.write.mode("overwrite").parquet(path)


def create_or_upsert(source: DataFrame, current_path: str | None, out_path: str, key: str = "surrogate_key",
                     audit: WriteAudit | None = None, name: str | None = None) -> DataFrame:
    """Write ``source`` as a new table, or upsert it into the table at
    ``current_path`` and write the result to ``out_path``.

    Returns the written table read back, so later stages start from storage
    rather than from the lineage that produced it.
    """
    from meteoframe.operators.upsert import upsert

    spark = source.sparkSession
    if current_path and os.path.normpath(current_path) == os.path.normpath(out_path):
        raise ValueError("an upsert must be written to a new folder, not over the table it reads")
    if current_path and _exists(spark, current_path):
        result = upsert(spark.read.parquet(current_path), source, key)
    else:
        result = source
    if audit is not None:
        result = audit.observe(name or out_path, result)
    result.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def write_partitioned(df: DataFrame, path: str, columns: list[str]) -> None:
    """Write ``df`` partitioned by ``columns``; only the partitions present in
    ``df`` are replaced (dynamic partition overwrite)."""
    writer = df.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*columns).parquet(path)

"""Layer tables partitioned by day, of which a run replaces only the days it touches.

The new rows of those days are written to a folder of their own first, then
Spark's dynamic overwrite puts them in place of the old partitions.  A run that
stops in between is completed from that folder, however often that takes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteoframe.sources.layers import _exists, write_partitioned

DAY, BLANK, HELD = "_day", "_blank", "_held"

#: The folder of rows without a day.
UNDATED = "__HIVE_DEFAULT_PARTITION__"

#: Days, with None for rows that have none.
Days = set[date | None]


def around(days: Days) -> Days:
    """The days with those before and after them."""
    return {d if d is None else d + timedelta(step) for d in days for step in (-1, 0, 1)}


def among(day: Column, days: Iterable[date | None]) -> Column:
    """Whether a day is one of ``days``; NULL can be one of them."""
    dated = [d for d in days if d is not None]
    found = day.isin(dated) if dated else F.lit(False)
    return F.coalesce(found, F.lit(False)) | day.isNull() if None in days else found


@dataclass(frozen=True)
class DayTable:
    """A table under ``root`` whose day is the date of the column ``dated_by``."""

    root: str
    dated_by: str

    def create(self, rows: DataFrame) -> None:
        """Write the whole table."""
        write_partitioned(self._dated(rows), self.root, [DAY])

    def read(self, spark: SparkSession, days: Days | None = None) -> DataFrame | None:
        """All rows, or those of some days, of which no other folder is even listed; None if there is no table yet."""
        if not _exists(spark, self.root):
            return None
        table = spark.read.parquet(self.root) if days is None else self._partitions(spark, days)
        return table.where(~F.col(BLANK)).drop(DAY, BLANK, HELD)

    def _partitions(self, spark: SparkSession, days: Days) -> DataFrame:
        root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.root)
        there = [f.getPath() for f in root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(root) if f.isDirectory()]
        wanted = {f"{DAY}={UNDATED if d is None else d}" for d in days}
        found = [p.toString() for p in there if p.getName() in wanted]
        return spark.read.parquet(*found) if found else spark.read.parquet(there[0].toString()).limit(0)

    def prepare(self, rows: DataFrame, days: Days, number: int) -> None:
        """Write what run ``number`` puts in place of ``days``.

        Each day gets a blank row, so that one left without rows is replaced
        too; it also says how many rows the day held before."""
        spark, held = rows.sparkSession, {}
        if _exists(spark, self.root):
            held = {r[0]: r[1] for r in self._dated(self.read(spark, days)).groupBy(DAY).count().collect()}
        blank = spark.createDataFrame([(d, True, held.get(d, 0)) for d in days], f"{DAY} date, {BLANK} boolean, {HELD} long")
        self._dated(rows).unionByName(blank, allowMissingColumns=True).write.mode("overwrite").parquet(self._pending(number))

    def growth(self, spark: SparkSession, number: int) -> int:
        """By how many rows run ``number`` made the table longer."""
        return spark.read.parquet(self._pending(number)).agg(F.count_if(~F.col(BLANK)) - F.coalesce(F.sum(HELD), F.lit(0))).first()[0]

    def prepared(self, spark: SparkSession, number: int) -> bool:
        return _exists(spark, f"{self._pending(number)}/_SUCCESS")

    def prepared_days(self, spark: SparkSession, number: int) -> Days:
        """The days that run ``number`` replaces."""
        return {r[0] for r in spark.read.parquet(self._pending(number)).where(BLANK).select(DAY).collect()}

    def apply(self, spark: SparkSession, number: int) -> None:
        """Put the prepared days in place.  Repeating it changes nothing."""
        write_partitioned(spark.read.parquet(self._pending(number)), self.root, [DAY])
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._pending(number)}/_APPLIED")
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()

    def applied(self, spark: SparkSession, number: int) -> bool:
        return _exists(spark, f"{self._pending(number)}/_APPLIED")

    def _dated(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns({DAY: F.to_date(self.dated_by), BLANK: F.lit(False), HELD: F.lit(None).cast("long")})

    def _pending(self, number: int) -> str:
        return f"{self.root}_days/run-{number:09d}"

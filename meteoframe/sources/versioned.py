"""A table kept as numbered versions, one per refresh run.

Plain Parquet cannot update rows in place, so the daily refresh writes the
merged table of run ``n`` to ``<root>/v=<n>``.  Spark only marks a folder
complete (``_SUCCESS``) when its write finished, and a run that is repeated
after a failure rewrites the same version from the last version before it,
so the result is the same however often a run is repeated, and a reader
always sees a complete version.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


@dataclass(frozen=True)
class VersionedTable:
    root: str

    def path(self, version: int) -> str:
        return f"{self.root}/v={version:09d}"

    def versions(self, spark: SparkSession) -> list[int]:
        """Completed versions, oldest first."""
        hroot, fs = _fs(spark, self.root)
        if not fs.exists(hroot):
            return []
        done = []
        for status in fs.listStatus(hroot):
            name = status.getPath().getName()
            if name.startswith("v=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
                done.append(int(name[2:]))
        return sorted(done)

    def latest_before(self, spark: SparkSession, version: int) -> int | None:
        earlier = [v for v in self.versions(spark) if v < version]
        return earlier[-1] if earlier else None

    def read(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The given version, or the latest completed one; None when empty."""
        if version is None:
            done = self.versions(spark)
            if not done:
                return None
            version = done[-1]
        return spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self.path(version))

"""Intermediate tables that outlive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from meteoframe.session import checkpoint_dir


#: Session setting under which Spark removes a query's shuffle files when it ends.
RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str, release: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage, so work above is never repeated, and keeps the rows in
    shared storage.  Every call writes a folder of its own.  With ``release``,
    the shuffle files of the write go at once instead of when the driver next
    collects its garbage.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    before = spark.conf.get(RELEASE)
    spark.conf.set(RELEASE, str(release or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)

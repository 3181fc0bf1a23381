"""Choosing one row per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], count_as: str | None = None) -> DataFrame:
    """Keep the first row of every group of ``keys`` by ``order`` (ascending,
    NULLs last in every order column); NULL key values form their own groups.

    Rows still tied on every order column are broken on the remaining
    columns, so the choice is the same on any partitioning and on a retried
    task.

    Without ``count_as`` this is ``row_number() == 1`` over the group, which
    Spark plans as a window group limit: each task keeps only its first row
    per group before the shuffle, so a group holding a large share of the
    table costs one row per task on the wire.  With ``count_as`` (the number
    of rows of the group is wanted too) it is one aggregate, ``min`` of a
    struct that leads with the order values plus a count, which Spark also
    combines before the shuffle.
    """
    ranked = [c.asc_nulls_last() for c in order]
    ranked += [F.col(c).asc_nulls_last() for c in df.columns if c not in keys]
    if count_as is None:
        window = Window.partitionBy(*keys).orderBy(*ranked)
        return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
    ranking = []
    for i, c in enumerate(order):
        ranking += [c.isNull().alias(f"_null{i}"), c.alias(f"_value{i}")]
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    grouped = df.groupBy(*keys).agg(F.min(F.struct(*ranking, row)).alias("_first"),
                                    F.count(F.lit(1)).alias(count_as))
    extra_keys = [k for k in keys if k not in df.columns]
    out = [F.col(k) for k in extra_keys] + [F.col(f"_first._row.{c}").alias(c) for c in df.columns]
    return grouped.select(*out, F.col(count_as))


def latest_version(df: DataFrame, key: str, version: str) -> DataFrame:
    """Keep, for every ``key``, the rows with its largest ``version`` (several
    rows when the latest version repeats).

    One shuffle by key: Spark plans the rank as a window group limit, so each
    task first drops the older versions it holds itself.  Rows without a key
    would all meet in one task, so the caller passes keyed rows only.
    """
    newest_first = Window.partitionBy(key).orderBy(F.col(version).desc())
    return df.withColumn("_rank", F.rank().over(newest_first)).where(F.col("_rank") == 1).drop("_rank")

"""Numbering the rows of groups of any size without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is spread over, at least.
PARTS = 512

#: Rows of the largest group that a part holds on average, once ``PARTS`` would hold more.
PART_ROWS = 20_000


def number_in_groups(
    df: DataFrame, keys: list[str], order: list[Column], name: str, largest: int, extra: DataFrame | None = None
) -> DataFrame:
    """Add ``name``, the number (from 0) of each row among the rows with its ``keys``.

    Rows are dealt by a hash of ``order`` into parts of their group, numbered
    there in that order, and shifted by the size of the parts before.  A
    group that holds most of the table is thus numbered by many tasks, and
    by more of them as it grows: ``largest`` is the number of rows in the
    largest group.  ``keys`` must not be null.  ``df`` is read twice, so it should be
    cheap to compute.  ``extra``, a table with a row for each group, adds its
    columns on the way.
    """
    part, before = f"_{name}_part", f"_{name}_before"
    parts = max(PARTS, -(-largest // PART_ROWS))
    dealt = df.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy(*keys, part).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(*keys, part, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(before))
    if extra is not None:
        shifts = shifts.join(extra, keys)
    own = Window.partitionBy(*keys, part).orderBy(*order)
    numbered = dealt.withColumn(name, F.row_number().over(own) - 1)
    return (
        numbered.join(shifts, [*keys, part])
        .withColumn(name, F.col(name) + F.col(before))
        .drop(part, before)
    )

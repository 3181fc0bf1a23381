"""Iterative sigma clipping per group.

Each pass computes the mean and population standard deviation of the kept
values of every group and drops values more than ``k`` deviations from the
mean; a group stops at the first pass that drops nothing.

The clipping depends only on the multiset of values in a group, so readings
are first reduced to ``(group, value, count)`` by a partial aggregate.  The
passes then run on that compact table, whose groups are bounded by the
number of distinct values (readings carry two decimals) however many
readings a group holds.  Values are compared as exact integers: with ``n``
kept values ``x`` of sum ``S`` and sum of squares ``Q``, a value is dropped
if ``(n*x - S)**2 > k**2 * (n*Q - S**2)``, so equal values and values exactly
``k`` deviations away always stay.  Only groups that dropped something go on
to the next pass.  Every pass is checkpointed to the session's reliable
checkpoint folder so lineage stays short and a lost executor only repeats the
current pass.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from meteoframe.functions import decimal_units, rounded_ratio
from meteoframe.session import checkpoint_dir


def sigma_clip(df: DataFrame, keys: list[str], value: str, k: float = 3.0) -> DataFrame:
    """Clip ``value`` per group of ``keys``; returns ``keys, kept, removed,
    passes, clipped_mean`` (clipped mean rounded half away from zero)."""
    checkpoint_dir(df.sparkSession)
    square = Fraction(str(k)) ** 2
    group = Window.partitionBy(*keys)
    whole = lambda c: c.cast("decimal(38,0)")
    count, x = whole(F.col("_n")), F.col("_x")
    active = df.groupBy(*keys, decimal_units(F.col(value)).alias("_x")).agg(F.count(F.lit(1)).alias("_n"))
    active = active.withColumn("_all", F.sum("_n").over(group))
    results, passes, unfinished = [], 0, 1
    while unfinished:
        passes += 1
        summed = active.withColumns({
            "_kept": F.sum("_n").over(group),
            "_sum": whole(F.sum(whole(count * x)).over(group)),
            "_squares": whole(F.sum(whole(count * whole(x * x))).over(group)),
        })
        off = whole(whole(F.col("_kept")) * x - F.col("_sum"))
        variance = whole(whole(F.col("_kept")) * F.col("_squares") - whole(F.col("_sum") * F.col("_sum")))
        far = whole(off * off) * F.lit(square.denominator) > variance * F.lit(square.numerator)
        more = Observation()
        marked = summed.withColumn("_drop", far).withColumn("_more", F.max("_drop").over(group)).observe(
            more, F.count_if("_more").alias("rows")).checkpoint(eager=True)
        results.append(marked.where("not _more").groupBy(*keys).agg(
            F.first("_kept").alias("kept"),
            (F.first("_all") - F.first("_kept")).alias("removed"),
            F.lit(passes).alias("passes"),
            rounded_ratio(F.first("_sum"), F.first("_kept")).alias("clipped_mean"),
        ))
        active = marked.where("_more and not _drop").select(*keys, "_x", "_n", "_all")
        unfinished = more.get["rows"]
    return reduce(DataFrame.unionByName, results)

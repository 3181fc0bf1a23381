"""Most similar series of equal length, without comparing every pair of them."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import checkpoint_dir

#: Directions that series are projected on, and the first cell edge.
DIRECTIONS, FIRST_EDGE = 4, 2.0


def projection(values: Column, length: int, direction: int) -> Column:
    """A series on one of the cosine waves of its length, scaled so that no two series get further apart."""
    wave = [math.cos(math.pi * direction * (i + 0.5) / length) for i in range(length)]
    size = math.sqrt(sum(w * w for w in wave))
    return sum(values[i] * (w / size) for i, w in enumerate(wave))


def most_similar(series: DataFrame, length: int, k: int, group: str = "city") -> DataFrame:
    """(id, rank, similar_id, distance): the ``k`` series of other groups nearest to each, all if there are fewer.

    ``series`` has ``id`` (unique), the group and ``values``, an array of
    ``length`` numbers; distance is the root of the mean squared difference.

    Series are projected on a few slow waves, which hold most of what tells
    weather series apart, and dealt into cells.  Projections never lie further
    apart than the series, so one with ``k`` others within a cell's edge has
    certainly met its nearest in the cells around it.  The rest search again in
    larger cells.  The result is exact.
    """
    checkpoint_dir(series.sparkSession)
    axes = [f"_p{i}" for i in range(DIRECTIONS)]
    points = series.select("id", group, "values", *[projection(F.col("values"), length, i).alias(a) for i, a in enumerate(axes)]).checkpoint()
    ends = points.agg(*[(F.max(a) - F.min(a)).alias(a) for a in axes]).first()
    span = max([0.0, *(x for x in ends if x is not None)])
    left, found, edge = points, None, FIRST_EDGE
    while True:
        whole = edge > span  # the cells around a series then hold them all
        around = left
        for a in axes:
            around = around.withColumn(f"{a}_cell", F.explode(F.array(*[F.floor(F.col(a) / edge) + step for step in (-1, 0, 1)])))
        there = points.select(F.col("id").alias("similar_id"), F.col(group).alias("_group"), F.col("values").alias("_values"),
                              *[F.floor(F.col(a) / edge).alias(f"{a}_cell") for a in axes])
        squares = sum((F.col("values")[i] - F.col("_values")[i]) ** 2 for i in range(length))
        met = around.join(there, [f"{a}_cell" for a in axes]).where(F.col(group) != F.col("_group")).select(
            "id", "similar_id", F.sqrt(squares / length).alias("distance"))
        near = met if whole else met.where(F.col("distance") * math.sqrt(length) <= edge)
        nearest = Window.partitionBy("id").orderBy("distance", "similar_id")
        ranked = near.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
        if not whole:
            ranked = ranked.withColumn("_met", F.count(F.lit(1)).over(Window.partitionBy("id"))).where(F.col("_met") == k)
        settled = ranked.select("id", "rank", "similar_id", "distance").checkpoint()
        found = settled if found is None else found.unionByName(settled)
        if whole:
            return found
        left, edge = left.join(settled.select("id"), "id", "left_anti").checkpoint(), edge * 2
        if left.isEmpty():
            return found

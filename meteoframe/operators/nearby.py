"""Nearest places on the globe, without comparing every pair of places."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meteoframe.session import checkpoint_dir

#: Edge of the first search cells, as a share of the earth's radius (about 100 km), and by how much they grow.
FIRST_EDGE, GROWTH = 1 / 64, 4

AXES = ("x", "y", "z")


def on_sphere(places: DataFrame, name: str) -> DataFrame:
    """(name, x, y, z) of places with ``latitude`` and ``longitude`` on a sphere of radius 1."""
    up, east = F.radians("latitude"), F.radians("longitude")
    located = places.where(F.col(name).isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return located.select(name, (F.cos(up) * F.cos(east)).alias("x"), (F.cos(up) * F.sin(east)).alias("y"),
                          F.sin(up).alias("z"))


def nearest_places(places: DataFrame, k: int, name: str = "city") -> DataFrame:
    """(name, neighbour): the ``k`` other places nearest to each by great-circle
    distance, all others if there are fewer; ties go to the smaller name.

    ``places`` has one row per name.  Places meet only those in the cells
    around them.  A place with ``k`` others no further than a cell's edge has
    certainly met its nearest ones; the rest search again in larger cells, so
    only remote places ever look far.  Distances are compared to 12 digits,
    well below a millimetre, so that rounding does not decide ties.
    """
    checkpoint_dir(places.sparkSession)
    points = on_sphere(places, name).checkpoint()
    left, found, edge = points, None, FIRST_EDGE
    while found is None or not left.isEmpty():
        whole = edge > 2  # the cells around a place then hold the whole globe
        cell = lambda axis, step=0: (F.floor(F.col(axis) / edge) + step).alias(f"_{axis}")
        around = left
        for axis in AXES:
            around = around.withColumn(f"_{axis}", F.explode(F.array(*[cell(axis, step) for step in (-1, 0, 1)])))
        there = points.select(F.col(name).alias("neighbour"), *[F.col(a).alias(f"to_{a}") for a in AXES],
                              *[cell(a) for a in AXES])
        apart = F.round(F.sqrt(sum((F.col(a) - F.col(f"to_{a}")) ** 2 for a in AXES)), 12)
        met = around.join(there, [f"_{a}" for a in AXES]).where(F.col(name) != F.col("neighbour")).select(
            name, "neighbour", apart.alias("_apart"))
        near = met if whole else met.where(F.col("_apart") < edge)
        own = Window.partitionBy(name)
        ranked = near.withColumn("_rank", F.row_number().over(own.orderBy("_apart", "neighbour"))).withColumn(
            "_met", F.count(F.lit(1)).over(own))
        settled = ranked.where((F.col("_rank") <= k) & (F.lit(whole) | (F.col("_met") >= k))).select(
            name, "neighbour").checkpoint()
        found = settled if found is None else found.unionByName(settled)
        if whole:
            break
        left, edge = left.join(settled, name, "left_anti").checkpoint(), edge * GROWTH
    return found

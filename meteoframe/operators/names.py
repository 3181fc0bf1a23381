"""Matching mistyped names with a list of right ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of a name that the index covers.
INDEXED = 8


def with_omissions(text: Column, most: int) -> Column:
    """A text with up to ``most`` of its characters left out, in every way."""
    level = every = F.array(text)
    for _ in range(most):
        shorter = lambda x: F.transform(F.sequence(F.lit(1), F.length(x)), lambda i: F.concat(
            F.substring(x, F.lit(1), i - 1), F.substring(x, i + 1, F.length(x))))
        level = F.array_distinct(F.flatten(F.transform(F.filter(level, lambda x: F.length(x) > 0), shorter)))
        every = F.array_union(every, level)
    return every


def closest_names(typed: DataFrame, listed: DataFrame, most: int = 2) -> DataFrame:
    """(name, listed_name, distance): every listed name at the smallest distance from each typed name.

    Both tables have a column ``name`` of different, non-NULL names.  Distance
    is the number of characters to insert, delete or replace; names with none
    within ``most`` have no row.

    Two names within ``most`` edits have a form in common once up to ``most``
    characters of each are left out, and so have their beginnings.  An index of
    those forms finds the few pairs whose distance is worked out, so names are
    never compared all with all.
    """
    form = F.explode(with_omissions(F.substring("name", 1, INDEXED), most)).alias("_form")
    pairs = typed.select("name", form).join(listed.select(F.col("name").alias("listed_name"), form), "_form")
    alike = F.abs(F.length("name") - F.length("listed_name")) <= most
    apart = pairs.where(alike).select("name", "listed_name").distinct().withColumn(
        "distance", F.levenshtein("name", "listed_name", most)).where(F.col("distance") >= 0)
    nearest = apart.groupBy("name").agg(F.min("distance").alias("distance"))
    return apart.join(nearest, ["name", "distance"]).select("name", "listed_name", "distance")

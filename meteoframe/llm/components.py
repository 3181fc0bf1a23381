"""Connected components, over a table of links and within a task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.storage import stored


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in place; ``group`` names each item's smallest fellow."""
    while len(a):
        ga, gb = group[a], group[b]
        apart = ga != gb
        if not apart.any():
            return
        a, b, ga, gb = a[apart], b[apart], ga[apart], gb[apart]
        np.minimum.at(group, np.maximum(ga, gb), np.minimum(ga, gb))
        while True:
            shorter = group[group]
            if np.array_equal(shorter, group):
                break
            group[:] = shorter


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Every round, each node takes the smallest name among its own and its
    neighbours', then the name that this name's node has taken, so names
    travel in doubling steps.  Each round is stored, and the rounds end when
    no name changes.  Nodes and links stay distributed; skewed nodes only
    meet partial minima and joins that Spark can split.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")
    names = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        offered = both.join(names, both.b == names.node).groupBy("a").agg(F.min("component").alias("offer"))
        taken = names.join(offered, names.node == offered.a).select(
            "node", F.col("component").alias("before"), F.least("component", "offer").alias("name")
        )
        further = taken.select(F.col("node").alias("name"), F.col("name").alias("next"))
        jumped = taken.join(further, "name").select("node", "before", F.col("next").alias("component"))
        names = stored(jumped, "names")
        if names.where("component != before").isEmpty():
            return names.select("node", "component")

"""Mixing sources to target weights by fitting each source's budget of words.

A mix takes a share of all words from every source.  Whole passes over a
source serve most of its target; for what remains, its documents are counted
by exact length, a seeded proportional draw of lengths comes close, and a
bounded-knapsack dynamic program over the counts left fits the rest, as a
rule to the word.  Documents are then chosen by a seeded order within their
length.  No step sees more of a source than its different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteoframe.llm.ranking import number_in_groups

#: Largest rest, in words, that the dynamic program fits.
FITTED = 1 << 20

#: Documents of mean length whose words are left for it, so that it has lengths to choose from.
RESERVE = 16


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    targets = [0.0] * len(sizes)
    free, left = list(range(len(sizes))), float(total)
    while free:
        per_weight = left / sum(weights[i] for i in free)
        over = [i for i in free if per_weight * weights[i] > most * sizes[i]]
        if not over:
            for i in free:
                targets[i] = per_weight * weights[i]
            break
        for i in over:
            targets[i] = most * sizes[i]
            left -= targets[i]
        free = [i for i in free if i not in set(over)]
        left = max(left, 0.0)
    return targets


def knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of each size to take for the largest sum up to ``budget``."""
    taken = np.zeros(len(sizes), np.int64)
    via = np.full(budget + 1, -1, np.int64)  # the bundle that first reached a sum
    bundles: list[tuple[int, int]] = []
    reached = np.zeros(budget + 1, bool)
    reached[0] = True
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)).tolist():
        left, bundle = min(int(counts[i]), budget // int(sizes[i])), 1
        while left and not reached[budget]:
            bundle = min(bundle, left)
            step = bundle * int(sizes[i])
            if step <= budget:
                new = np.flatnonzero(reached[: budget + 1 - step] & ~reached[step:]) + step
                reached[new] = True
                via[new] = len(bundles)
                bundles.append((i, bundle))
            left -= bundle
            bundle *= 2
        if reached[budget]:
            break
    at = int(np.flatnonzero(reached)[-1])
    while at:
        i, bundle = bundles[via[at]]
        taken[i] += bundle
        at -= bundle * int(sizes[i])
    return taken


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int) -> np.ndarray:
    """How many documents of each length to take so that their words come nearest below ``budget``.

    Lengths are drawn in proportion to their counts in a seeded order; the
    words kept back for it are then fitted exactly where lengths allow.
    """
    words = int((sizes * counts).sum())
    taken = np.zeros(len(sizes), np.int64)
    if budget <= 0 or words == 0:
        return taken
    if budget >= words:
        return counts.copy()
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sizes))
    kept_back = min(budget, FITTED, RESERVE * words // int(counts.sum()))
    drawn = budget - kept_back
    expected = np.cumsum(counts[order] * (drawn / words)) + rng.random()
    taken[order] = np.minimum(np.diff(np.floor(expected), prepend=0).astype(np.int64), counts[order])
    over = int((sizes * taken).sum()) - drawn
    for i in order:  # give back, then top up, length by length
        if over <= 0:
            break
        back = min(int(taken[i]), -(-over // max(int(sizes[i]), 1)))
        taken[i] -= back
        over -= back * int(sizes[i])
    rest = kept_back - over
    for i in order:
        more = min(int(counts[i] - taken[i]), rest // int(sizes[i])) if 0 < sizes[i] and rest > FITTED else 0
        taken[i] += more
        rest -= more * int(sizes[i])
    taken[order] += knapsack(sizes[order], (counts - taken)[order], min(rest, FITTED))
    return taken


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    total: float = 1.5,
    most: float = 2.0,
    source: str = "source",
    size: str = "size",
    doc_id: str = "doc_id",
    seed: int = 17,
) -> DataFrame:
    """Add how often a mix takes each document.

    ``weights`` repeat over the sources in code point order, null last.
    Targets share ``total`` times all words, none above ``most`` (a whole
    number) times its source.  Adds ``source_size``, ``target`` and
    ``copies`` (0 to ``most``).  The number of sources is taken to be small
    enough for the driver, as each has a weight.  Documents without words
    count as length 0.  ``docs`` is read several times, so ``size`` should
    be stored or cheap.  Reruns over the same rows give the same copies.
    """
    keyed = docs.withColumn("_source", F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")))
    lengths = keyed.groupBy("_source", size).agg(F.count(F.lit(1)).alias("n"))
    totals = lengths.groupBy("_source").agg(F.sum(F.col(size) * F.col("n")), F.max("n")).collect()
    sums = {source: words for source, words, _ in totals}
    names = sorted(sums, key=lambda x: (x == "", x))
    targets = share_targets([sums[x] for x in names], [w for w, _ in zip(cycle(weights), names)], total * sum(sums.values()), most)
    of_source = {x: (int(sums[x]), float(t)) for x, t in zip(names, targets)}

    def quotas(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        words, target = of_source[key[0]]
        passes = int(target // words) if words else 0
        group = group.sort_values(size)
        extra = fit_budget(group[size].to_numpy(), group["n"].to_numpy(), round(target) - passes * words, seed)
        return pd.DataFrame(
            {"_source": key[0], size: group[size], "_passes": passes, "_extra": extra, "source_size": words, "target": target}
        )

    kinds = f"_source string, `{size}` long, _passes long, _extra long, source_size long, target double"
    quota = lengths.groupBy("_source").applyInPandas(quotas, kinds)
    order = [F.xxhash64(F.lit(seed), F.col(doc_id)), F.col(doc_id)]
    largest = max((n for _, _, n in totals), default=0)
    numbered = number_in_groups(keyed.drop("source_size", "target", "copies"), ["_source", size], order, "_turn", largest, quota)
    copies = F.col("_passes") + (F.col("_turn") < F.col("_extra")).cast("long")
    return numbered.withColumn("copies", copies).drop("_source", "_turn", "_passes", "_extra")

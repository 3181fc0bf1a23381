"""Hard negatives for training embeddings: rows of another label that are near an anchor, but not as near as its positives.

Scores are inner products.  Anchors form a minimum spanning tree, and scores
are bounded from parent to child: they differ by at most the length of the
edge times the length of the candidate's vector.  Only candidates whose bounds
overlap the scores looked for are scored again.  The closer anchors lie to
each other, the more candidates are passed over; the result is exact anyway.

Anchors are compared with all rows some thousands at a time.  A share of the
rows is looked at first: its best scores already tell which other rows are too
far down to be chosen, so tasks return few rows however many tasks there are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from meteoframe.llm.storage import stored
from meteoframe.session import checkpoint_dir

#: Anchors in one tree, and trees compared with all rows at once.
TREE_SIZE, TREES_AT_ONCE = 1024, 8

#: Candidates scored together in a task.
CANDIDATES_AT_ONCE = 2048

#: One row in so many is looked at first.
LOOKED_AT_FIRST = 16

#: Vectors longer than this take no part, so that scores fit 64 bits.
LONGEST = 2.0**31

CHOSEN = StructType([StructField("anchor", IntegerType()), StructField("window", IntegerType()), StructField("vec_id", LongType()), StructField("score", LongType())])


class Anchors(NamedTuple):
    """Anchors in an order in which parents come before their children."""

    vec_id: np.ndarray
    label: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order, parent (as a place in that order; -1 for the root) and edge length of a minimum spanning tree."""
    n = len(vectors)
    away = np.full(n, np.inf)
    via = np.full(n, -1)
    order, parent, edge, free = [], [], [], np.ones(n, bool)
    nearest = 0
    for step in range(n):
        order.append(nearest)
        parent.append(via[nearest])
        edge.append(away[nearest] if step else 0.0)
        free[nearest] = False
        apart = np.linalg.norm(vectors - vectors[nearest], axis=1)
        closer = free & (apart < away)
        away[closer], via[closer] = apart[closer], step
        nearest = int(np.argmin(np.where(free, away, np.inf)))
    return np.array(order), np.array(parent), np.array(edge)


def padded(values: list, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing ones are 0, further ones left out."""
    if all(len(v) == width for v in values):
        return np.array(values, np.int64).reshape(len(values), width)
    return np.array([(list(v) + [0] * width)[:width] for v in values], np.int64).reshape(len(values), width)


def plant(rows: list, width: int) -> Anchors:
    """The tree of some anchors, given as rows of vec_id, label and vector."""
    vectors = padded([r["vector"] for r in rows], width)
    order, parent, edge = spanning_tree(vectors.astype(float))
    pick = lambda name: np.array([r[name] for r in rows], np.int64)[order]
    return Anchors(pick("vec_id"), pick("label"), vectors[order], parent, edge)


class Best:
    """The first ``most`` candidates of a window of scores: highest first, ties by smaller id."""

    def __init__(self, low: float, high: float, most: int) -> None:
        self.low, self.high, self.most = low, high, most
        self.score, self.vec_id = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def offer(self, score: np.ndarray, vec_id: np.ndarray) -> None:
        fits = (score >= self.low) & (score <= self.high)
        if not fits.any():
            return
        score, vec_id = np.append(self.score, score[fits]), np.append(self.vec_id, vec_id[fits])
        first = np.lexsort((vec_id, -score))[: self.most]
        self.score, self.vec_id = score[first], vec_id[first]
        if len(first) == self.most:
            self.low = max(self.low, self.score[-1])


def compare(tree: Anchors, best: list[list[Best]], same_label: bool, vec_id: np.ndarray, label: np.ndarray, vectors: np.ndarray, norm: np.ndarray) -> None:
    """Offer candidates to the windows of each anchor, scoring only those whose bounds overlap them."""
    exact = float(norm.max()) * float(np.linalg.norm(tree.vectors.astype(float), axis=1).max()) < 2.0**53
    kind = np.float64 if exact else np.int64
    vectors, anchors = vectors.astype(kind), tree.vectors.astype(kind)
    lower, upper = np.empty((2, len(tree.parent), len(vec_id)))
    for i, parent in enumerate(tree.parent):
        if parent < 0:
            lower[i], upper[i] = -np.inf, np.inf
        else:
            reach = tree.edge[i] * norm * (1 + 1e-9) + 1e-3 + 1e-9 * np.abs(lower[parent])
            lower[i], upper[i] = lower[parent] - reach, upper[parent] + reach
        if not best[i]:
            continue
        low, high = min(b.low for b in best[i]), max(b.high for b in best[i])
        fits = (upper[i] >= low) & (lower[i] <= high)
        if parent >= 0:
            fits &= (label == tree.label[i]) == same_label
        open_ = np.flatnonzero(fits)
        score = vectors[open_] @ anchors[i]
        lower[i, open_] = upper[i, open_] = score
        right = ((label[open_] == tree.label[i]) == same_label) & (vec_id[open_] != tree.vec_id[i])
        for b in best[i]:
            b.offer(score[right].astype(np.int64), vec_id[open_][right])


def choose(rows: DataFrame, trees: list[Anchors], windows: list[list[list[tuple[float, float]]]], most: int, same_label: bool) -> DataFrame:
    """Each task's first ``most`` rows for every window of every anchor (numbered through all trees)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[[Best(low, high, most) for low, high in own] for own in of_tree] for of_tree in windows]
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES_AT_ONCE):
                part = batch.slice(at, CANDIDATES_AT_ONCE)
                vec_id, label, norm = (part.column(c).to_numpy() for c in ("vec_id", "label", "norm"))
                vectors = padded(part.column("vector").to_pylist(), trees[0].vectors.shape[1])
                for tree, own in zip(trees, best):
                    compare(tree, own, same_label, vec_id, label, vectors, norm)
        flat = [(a, w, b) for a, own in enumerate(x for of_tree in best for x in of_tree) for w, b in enumerate(own) if len(b.score)]
        for at in range(0, len(flat), 10_000):
            part = flat[at : at + 10_000]
            size = [len(b.score) for _, _, b in part]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([a for a, _, _ in part], size), pa.int32()), pa.array(np.repeat([w for _, w, _ in part], size), pa.int32()),
                 pa.array(np.concatenate([b.vec_id for _, _, b in part])), pa.array(np.concatenate([b.score for _, _, b in part]))], CHOSEN.names)

    found = rows.mapInArrow(run, CHOSEN)
    first = Window.partitionBy("anchor", "window").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= most)


def raised(rows: DataFrame, trees: list[Anchors], windows: list, most: int, same_label: bool) -> list:
    """The windows with their lower ends brought up to the last score that a share of the rows would give."""
    some = choose(rows.where("looked_at_first"), trees, windows, most, same_label).where(F.col("rank") == most)
    floor = {(r["anchor"], r["window"]): r["score"] for r in some.collect()}
    number = iter(range(sum(map(len, windows))))
    return [[[(max(low, floor.get((a, w), low)), high) for w, (low, high) in enumerate(own)] for own, a in zip(of_tree, number)] for of_tree in windows]


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, nearest: int = 90, furthest: int = 30,
    scale: int = 256, embedding: str = "embedding", label: str = "label", vec_id: str = "vec_id",
) -> DataFrame:
    """Up to ``negatives`` rows of another label for each anchor and each of its ``positives`` nearest rows of its own label.

    A negative's score is ``furthest`` to ``nearest`` percent of the
    positive's.  Components count as whole numbers, ``floor(scale * x)``, so
    scores are exact.  Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score, negative_score; the highest scores come
    first, ties by smaller id.

    Rows without id, label or vector take no part, nor do those with a null or
    non-finite component or a scaled length above 2**31.  Missing components
    of shorter vectors count as 0.  A row with an anchor's id is never its own
    positive or negative.
    """
    spark = vectors.sparkSession
    whole = F.transform(F.col(embedding), lambda x: F.floor(scale * x.cast("double")).cast("long"))
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) * scale < LONGEST))
    square = F.aggregate("vector", F.lit(0.0), lambda n, x: n + x.cast("double") * x.cast("double"))
    usable = F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(embedding).isNotNull()
    rows = vectors.withColumn("_anchor", F.coalesce(anchors, F.lit(False))).where(usable).where(finite).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), whole.alias("vector"), "_anchor")
    rows = rows.withColumn("norm", F.sqrt(square)).where(F.col("norm") < LONGEST).withColumn(
        "looked_at_first", F.pmod(F.xxhash64("vec_id"), F.lit(LOOKED_AT_FIRST)) == 0)
    rows = stored(rows.repartition(spark.sparkContext.defaultParallelism), "vectors", release=True)
    few = TREE_SIZE * TREES_AT_ONCE
    chosen = rows.where("_anchor").select("vec_id", "label", "vector")
    rounds = -(-chosen.count() // few)
    folder = f"{checkpoint_dir(spark)}/hard-negatives-{uuid.uuid4().hex}"
    fields = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], fields).write.parquet(f"{folder}/part=-1")
    for i in range(rounds):
        own = chosen.where(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(rounds)) == i).orderBy("vec_id").collect()
        if own:
            mine(rows, own, positives, negatives, nearest, furthest).write.parquet(f"{folder}/part={i}")
    return spark.read.schema(fields).parquet(*[f"{folder}/part=*"])


def mine(rows: DataFrame, own: list, positives: int, negatives: int, nearest: int, furthest: int) -> DataFrame:
    """Hard negatives of some anchors among all rows."""
    width = max(len(r["vector"]) for r in own)
    trees = [plant(own[at : at + TREE_SIZE], width) for at in range(0, len(own), TREE_SIZE)]
    anywhere = [[[(-np.inf, np.inf)] for _ in tree.parent] for tree in trees]
    near = choose(rows, trees, raised(rows, trees, anywhere, positives, True), positives, True)
    found: dict[int, list] = {}
    for r in near.orderBy("anchor", "rank").collect():
        found.setdefault(r["anchor"], []).append(r)
    number = iter(range(len(own)))
    between = lambda score: (-(-furthest * score // 100), nearest * score // 100)
    windows = [[[between(r["score"]) for r in found.get(a, [])] for _, a in zip(tree.parent, number)] for tree in trees]
    far = choose(rows, trees, raised(rows, trees, windows, negatives, False), negatives, False)
    anchor_ids = np.concatenate([tree.vec_id for tree in trees]).tolist()
    pairs = [(a, w, anchor_ids[a], r["vec_id"], r["score"]) for a, rs in found.items() for w, r in enumerate(rs)]
    known = rows.sparkSession.createDataFrame(pairs, "anchor int, window int, anchor_id long, positive_id long, positive_score long")
    return far.join(known, ["anchor", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

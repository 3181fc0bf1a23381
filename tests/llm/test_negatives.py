"""Hard negatives against a comparison of all vectors.  All vectors are made up."""

import math
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from meteoframe.llm import negatives


def mined_by_comparing(rows, every, positives=5, most=10):
    usable = [(i, l, [math.floor(256 * x) for x in v]) for i, v, l in rows
              if i is not None and l is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    found = []
    for a, al, av in usable:
        if a % every:
            continue
        scored = sorted((-dot(av, v), i, l) for i, l, v in usable if i != a)
        near = [(-s, i) for s, i, l in scored if l == al][:positives]
        for ps, p in near:
            fits = [(-s, i) for s, i, l in scored if l != al and 30 * ps <= -100 * s <= 90 * ps][:most]
            found += [(a, p, rank, i, ps, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(found)


def made_vectors(seed, clustered):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(900):
        v = centres[rng.integers(6)] + rng.normal(size=8) * (0.05 if clustered else 2)
        rows.append((i, [float(np.float32(x)) for x in v / np.linalg.norm(v)], int(rng.integers(4))))
    rows[7:30] = [(i, rows[40][1], i % 3) for i in range(7, 30)]
    rows += [(None, [1.0] * 8, 1), (1000, None, 1), (1010, [1.0] * 8, None), (1020, [math.nan] * 8, 1), (1030, [None] + [1.0] * 7, 1),
             (1040, [math.inf] * 8, 1), (1050, [], 1), (1060, [0.5, 0.5], 2), (1070, [0.0] * 8, 2), (1080, [1.0] * 8, 77), (1090, [1e5] * 8, 3)]
    return rows


@pytest.mark.parametrize("clustered", [True, False])
def test_hard_negatives_match_a_comparison_of_all_vectors(spark, monkeypatch, clustered):
    """Small trees and few of them at once, so that anchors take several rounds."""
    monkeypatch.setattr(negatives, "TREE_SIZE", 20)
    monkeypatch.setattr(negatives, "TREES_AT_ONCE", 2)
    rows = made_vectors(3, clustered)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == mined_by_comparing(rows, 10)


def test_tree_joins_clusters_by_one_long_edge_each():
    rng = np.random.default_rng(1)
    anchors = np.round(256 * np.repeat(np.eye(4), 5, axis=0) + rng.normal(size=(20, 4))).astype(np.int64)
    order, parent, edge = negatives.spanning_tree(anchors.astype(float))
    assert sorted(order) == list(range(20)) and parent[0] == -1 and all(p < i for i, p in enumerate(parent))
    assert sum(edge > 100) == 3


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []

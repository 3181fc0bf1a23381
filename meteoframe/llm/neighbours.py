"""Nearest neighbours by cosine over balanced posting lists.

Centroids of a bounded sample cut the space into lists of like size.  A
vector near a boundary is posted to several lists.  Centroids are searched
through an in-memory graph of their neighbours.  A query visits every list
whose centroid is at most a ratio further away than its nearest one, however
many these are.  The ratio follows from the wanted recall: a few queries are
compared with every vector, and it is chosen so that it reaches the lists of
that share of their true neighbours.  Well separated vectors need few lists,
evenly spread ones many.

With ``exact``, the answers found there bound the angle within which better
ones can lie.  By the triangle inequality this rules out lists that are too
far away for their width, and the query is compared with all others.  A query
that found fewer than ``k`` answers is always searched on like this.

Lists longer than a block are compared block by block, so a crowded region is
shared by many tasks and nothing is left out.  Candidates are scored exactly,
in double precision, on the original vectors.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from meteoframe.llm.storage import stored


class Settings(NamedTuple):
    """Sizes of the index, and how far it looks."""

    list_size: int = 250  # vectors a list is meant to hold
    most_lists: int = 8192  # bounds the centroids that every task holds
    sample_per_list: int = 32  # vectors that centroids are fitted on, for each list
    copies: int = 2  # lists that one vector is posted to at most
    boundary: float = 1.15  # distance, over the nearest, within which it is posted again
    recall: float = 0.97  # share of the true neighbours whose lists are to be visited
    trials: int = 256  # queries compared with every vector to find how far that is
    block: int = 8192  # vectors of one list compared in one task
    regions: int = 64  # groups of lists that the rest of the search is shared out by, at least
    region_size: int = 65536  # vectors of one region compared in one task


class Graph(NamedTuple):
    """Centroids of length 1 and, for each, the places of its nearest fellows."""

    centroids: np.ndarray
    fellows: np.ndarray

    def search(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids found for each vector, and their distances, nearest first.

        Starts from evenly spread centroids and moves on to the fellows of
        the best ones until none of them is nearer.
        """
        k = len(self.centroids)
        width = min(width, k)
        starts = np.linspace(0, k - 1, min(k, 4 * width)).astype(np.int64)
        best = np.broadcast_to(starts, (len(vectors), len(starts)))
        while True:
            distance = 1 - np.einsum("nd,nkd->nk", vectors, self.centroids[best])
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            kept = np.take_along_axis(best, order, 1)
            wider = np.sort(np.concatenate([kept, self.fellows[kept].reshape(len(vectors), -1)], axis=1), axis=1)
            wider[:, 1:][wider[:, 1:] == wider[:, :-1]] = -1
            distance = 1 - np.einsum("nd,nkd->nk", vectors, self.centroids[wider])
            distance[wider < 0] = np.inf
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found = np.take_along_axis(wider, order, 1)
            if np.array_equal(np.sort(found, 1), np.sort(kept, 1)):
                return found, np.maximum(np.take_along_axis(distance, order, 1), 0)
            best = found


    def within(self, vectors: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows, centroids and distances of all pairs at most ``ratio`` times as far apart as the row's nearest.

        Spreads from the nearest centroids over fellows until no more lie
        within that distance.  Pairs that no chain of such fellows leads to
        are missed: about one in a hundred of evenly spread centroids.
        """
        found, distance = self.search(vectors, 8)
        limit = distance[:, 0] * ratio + 1e-6
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        seen[np.arange(len(vectors))[:, None], found] = True
        row, at = np.nonzero(distance <= limit[:, None])
        kept = [(row, found[row, at], distance[row, at])]
        step = max(1, (1 << 22) // vectors.shape[1])  # bounds the components held at once
        while len(kept[-1][0]):
            row, at, _ = kept[-1]
            new = np.zeros_like(seen)
            new[row[:, None], self.fellows[at]] = True
            row, at = np.nonzero(new & ~seen)
            seen |= new
            parts = [slice(i, i + step) for i in range(0, len(row), step)]
            apart = [1 - np.einsum("pd,pd->p", vectors[row[p]], self.centroids[at[p]]) for p in parts]
            distance = np.maximum(np.concatenate([np.empty(0, np.float32), *apart]), 0)
            near = distance <= limit[row]
            kept.append((row[near], at[near], distance[near]))
        return tuple(np.concatenate(part) for part in zip(*kept))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def balanced_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` centroids with lists of like size: each round, the emptiest ones move into the fullest lists."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), k, replace=len(sample) < k)]
    for step in range(rounds):
        nearest = np.concatenate([np.argmax(part @ centroids.T, 1) for part in np.array_split(sample, -(-len(sample) // 4096))])
        sizes = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids = np.where(sizes[:, None] > 0, sums, centroids)
        if step < rounds - 3:
            full = np.flatnonzero(sizes > 2 * len(sample) / k)
            empty = np.argsort(sizes, kind="stable")[: len(full)]
            for a, b in zip(full, empty):
                if sizes[b] < sizes[a] / 3:
                    centroids[b] = sample[rng.choice(np.flatnonzero(nearest == a))]
        centroids = centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return centroids.astype(np.float32)


def graph_of(centroids: np.ndarray, degree: int = 16) -> Graph:
    """The graph that joins each centroid with its nearest ``degree`` ones."""
    degree = min(degree, len(centroids))
    parts = np.array_split(centroids, -(-len(centroids) // 1024))
    return Graph(centroids, np.concatenate([np.argsort(-(p @ centroids.T), 1, kind="stable")[:, :degree] for p in parts]))


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vector.isNotNull() & F.forall(vector, finite) & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow array of equally long lists as rows of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def fit_graph(rows: DataFrame, count: int, settings: Settings) -> Graph:
    """Centroids and their graph from a bounded sample, chosen by a hash of the ids."""
    lists = min(settings.most_lists, max(1, count // settings.list_size))
    wanted = lists * settings.sample_per_list
    share = F.pmod(F.xxhash64(F.lit(29), "id"), F.lit(1_000_000)) <= int(min(1.0, 2 * wanted / count + 0.001) * 1_000_000)
    for chosen in (rows.where(share), rows):
        sample = chosen.select("vector").limit(2 * wanted).toArrow()["vector"].combine_chunks()
        if len(sample):
            break
    return graph_of(balanced_centroids(unit(matrix(sample)), lists))


def post(vectors: DataFrame, graph: Graph, most: int, ratio: float) -> DataFrame:
    """One row per list that each vector (id, vector) is kept in.

    These are up to ``most`` lists within ``ratio`` times the distance of the
    nearest.  A list is passed over if its centroid is nearer to that of a
    list already taken than to the vector.  ``home`` marks the nearest list,
    ``distance`` is that to the list's centroid.
    """
    kept = vectors.columns

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found, distance = graph.search(unit(matrix(part.column("vector"))), 2 * most)
                taken = distance <= distance[:, :1] * ratio + 1e-6
                for j in range(1, found.shape[1]):
                    between = 1 - np.einsum("nd,nkd->nk", graph.centroids[found[:, j]], graph.centroids[found[:, :j]])
                    taken[:, j] &= ~((between < distance[:, j : j + 1]) & taken[:, :j]).any(1) & (taken[:, :j].sum(1) < most)
                row, at = np.nonzero(taken)
                columns = [part.column(c).take(pa.array(row)) for c in kept]
                made = [pa.array(found[row, at].astype(np.int32)), pa.array(at == 0), pa.array(distance[row, at].astype(np.float64))]
                yield pa.RecordBatch.from_arrays([*made, *columns], ["list", "home", "distance", *kept])

    made = [StructField("list", IntegerType()), StructField("home", BooleanType()), StructField("distance", DoubleType())]
    return vectors.mapInArrow(run, StructType([*made, *vectors.schema.fields]))


def visit(queries: DataFrame, graph: Graph, ratio: float) -> DataFrame:
    """One row (list, id, vector) per list within ``ratio`` times the distance of each query's nearest."""
    step = max(1, (1 << 18) // len(graph.centroids))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                row, found, _ = graph.within(unit(matrix(part.column("vector"))), ratio)
                columns = [part.column(c).take(pa.array(row)) for c in ("id", "vector")]
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), *columns], ["list", "id", "vector"])

    return queries.mapInArrow(run, StructType([StructField("list", IntegerType()), queries.schema["id"], queries.schema["vector"]]))


def fit_ratio(posted: DataFrame, queries: DataFrame, graph: Graph, k: int, settings: Settings) -> float:
    """The distance ratio that reaches the lists of ``settings.recall`` of the true neighbours of some queries.

    A bounded number of queries, chosen by a hash of their ids, is compared
    with every vector.
    """
    trials = queries.orderBy(F.xxhash64(F.lit(31), "id"), "id").limit(settings.trials).toArrow()
    if not trials.num_rows:
        return 1.0

    def run(batches):
        for batch in batches:
            yield from compare(trials, pa.Table.from_batches([batch]), k).to_batches()

    scored = posted.where("home").select("id", "vector").mapInArrow(run, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = scored.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= k)
    where = true.join(posted.select(F.col("id").alias("vec_id"), "list"), "vec_id").select("query_id", "vec_id", "list").toPandas()
    if where.empty:
        return 1.0
    distance = np.maximum(1 - unit(matrix(trials["vector"].combine_chunks())) @ graph.centroids.T, 0)
    row = where["query_id"].map({q: i for i, q in enumerate(trials["id"].to_pylist())}).to_numpy()
    where["needed"] = distance[row, where["list"]] / np.maximum(distance.min(1)[row], 1e-6)
    needed = where.groupby(["query_id", "vec_id"])["needed"].min()
    return float(np.quantile(needed, settings.recall, method="higher")) + 1e-4


def angle(cosine: np.ndarray) -> np.ndarray:
    """The angles of cosines that rounding may have moved out of range."""
    return np.arccos(np.clip(cosine, -1, 1))


def visit_open(queries: DataFrame, centroids: np.ndarray, width: np.ndarray, region: np.ndarray) -> DataFrame:
    """One row per region (as ``list``) that may hold an answer to each query (id, vector, least).

    ``width`` is the largest angle between a list's centroid and its vectors,
    ``least`` the score that an answer must reach.
    """
    slack = 0.005  # far above the rounding of angles from single precision
    order = np.argsort(region, kind="stable")
    numbers, starts = np.unique(region[order], return_index=True)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                within = angle(part.column("least").to_numpy())[:, None] + width + slack
                is_open = angle(unit(matrix(part.column("vector"))) @ centroids.T) <= within
                row, at = np.nonzero(np.logical_or.reduceat(is_open[:, order], starts, axis=1))
                columns = [part.column(c).take(pa.array(row)) for c in ("id", "vector")]
                yield pa.RecordBatch.from_arrays([pa.array(numbers[at].astype(np.int32)), *columns], ["list", "id", "vector"])

    return queries.mapInArrow(run, StructType([StructField("list", IntegerType()), queries.schema["id"], queries.schema["vector"]]))


def compare(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The nearest ``k`` of a block's candidates for each of its queries, with all ties of the last."""
    ids = candidates["id"].to_numpy()
    made = {"query_id": [], "vec_id": [], "score": []}
    if queries.num_rows and len(ids):
        there = matrix(candidates["vector"].combine_chunks())
        there_length = np.sqrt((there * there).sum(1))
        scaled = there / there_length[:, None]
        step = max(1, (1 << 21) // len(ids))  # bounds the scores held at once
        for start in range(0, queries.num_rows, step):
            part = queries.slice(start, step)
            own = part["id"].to_numpy()
            here = matrix(part["vector"].combine_chunks())
            length = np.sqrt((here * here).sum(1))
            rough = here @ scaled.T / length[:, None]
            rough[own[:, None] == ids[None, :]] = -np.inf
            least = -np.partition(-rough, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            row, at = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
            made["query_id"].append(own[row])
            made["vec_id"].append(ids[at])
            made["score"].append((here[row] * there[at]).sum(1) / (length[row] * there_length[at]))
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pa.table({c: np.concatenate([np.empty(0, kinds[c]), *x]) for c, x in made.items()})


def best(posted: DataFrame, visits: DataFrame, k: int, block: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the best ``k`` vectors among those posted to the lists that each query visits."""
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / block).alias(name))
    grid = F.broadcast(blocks(posted, "posted_blocks").join(blocks(visits, "visit_blocks"), "list"))
    own = lambda count: F.pmod(F.xxhash64("id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    cell = ["list", "p", "v"]
    there = posted.join(grid, "list").select("list", own("posted_blocks").alias("p"), every("visit_blocks").alias("v"), "id", "vector")
    here = visits.join(grid, "list").select("list", every("posted_blocks").alias("p"), own("visit_blocks").alias("v"), "id", "vector")
    found = here.groupBy(*cell).cogroup(there.groupBy(*cell)).applyInArrow(lambda a, b: compare(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    once = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_on(queries: DataFrame, posted: DataFrame, graph: Graph, count: int, k: int, settings: Settings) -> DataFrame:
    """(query_id, rank, vec_id, score) of the best ``k`` of all vectors for queries (id, vector, least).

    ``least`` is the score that an answer must reach.  ``count`` is the
    number of vectors.
    """
    home = posted.where("home")
    width = np.full(len(graph.centroids), -np.inf)  # lists that are nobody's home stay closed
    for r in home.groupBy("list").agg(F.max("distance").alias("distance")).collect():
        width[r["list"]] = angle(1 - r["distance"])
    regions = min(len(width), max(settings.regions, count // settings.region_size))
    region = np.argmax(graph.centroids @ balanced_centroids(graph.centroids, regions).T, 1)
    region_of = F.element_at(F.lit(region.tolist()), F.col("list") + 1).cast("int")
    return best(home.withColumn("list", region_of), visit_open(queries, graph.centroids, width, region), k, settings.region_size)


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding",
    settings: Settings = Settings(), exact: bool = False,
) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` nearest vectors found for each query; with ``exact``, of all.

    Ties go to the smaller id.  Vectors that are null or zero, hold null or
    non-finite components, or differ in length from most others take no part.
    Rows with one id count as one vector.  Of identical vectors only the
    ``k + 1`` smallest ids are candidates, as no other can be an answer.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asked"))
    rows = rows.where(usable(F.col("vector")) & F.col("id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").limit(1).collect()
    if not sizes:
        return rows.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    rows, count = rows.where(F.size("vector") == sizes[0]["n"]), sizes[0]["count"]
    graph = fit_graph(rows, count, settings)
    alike = Window.partitionBy("vector").orderBy("id")
    different = rows.withColumn("_n", F.row_number().over(alike)).where(F.col("_n") <= k + 1).select("id", "vector")
    posted = stored(post(different, graph, settings.copies, settings.boundary), "posted")
    queries = rows.where("asked").select("id", "vector")
    visits = stored(visit(queries, graph, fit_ratio(posted, queries, graph, k, settings)), "visits")
    found = stored(best(posted, visits, k, settings.block), "nearest")
    last = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("least"))
    unsure = queries.join(last, "id", "left").where(F.lit(exact) | F.col("least").isNull())
    unsure = stored(unsure.withColumn("least", F.coalesce("least", F.lit(-1.0))), "unsure")
    if unsure.isEmpty():
        return found
    sure = found.join(unsure.select(F.col("id").alias("query_id")), "query_id", "left_anti")
    return sure.unionByName(search_on(unsure, posted, graph, count, k, settings))

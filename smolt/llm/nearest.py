"""Approximate nearest neighbours by cosine, found through projections to a few dimensions.

Vectors of length one are projected onto a few normally distributed directions. For two vectors at distance d, the squared
distance of their projections over d squared has a chi-square distribution with as many degrees of freedom as there are
directions. So points are visited in the order of their projected distance, from a kd-tree, and their true distances are
computed, until a point nearer than the k nearest found so far would almost surely have been projected nearer.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DIRECTIONS = 8  # even, for the closed form of the chi-square distribution
#: Chance that a true neighbour is projected nearer than the search went.
CERTAINTY = 0.98
LEAF = 128
#: Most rows of a block of the index, and most queries that search it together; both bound the memory of a task.
BLOCK_ROWS = 65536
BLOCK_QUERIES = 8192
#: Fewest rows that are worth a block of their own where there are cores to spare.
LEAST_ROWS = 1024

RESULT = "query_id long, vec_id long, score double"


def chi_square_limit(certainty: float, degrees: int) -> float:
    """Value that a chi-square variable with an even number of degrees stays under with the given chance."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < certainty else (low, x)
    return high


class Tree:
    """A kd-tree over points, with boxes that bound each node's points."""

    def __init__(self, points: np.ndarray, leaf: int = LEAF):
        self.order = np.arange(len(points))
        self.low, self.high, self.below, self.rows = [], [], [], []
        todo = [(0, len(points), -1)]
        while todo:
            first, stop, parent = todo.pop()
            inside = points[self.order[first:stop]]
            node = len(self.rows)
            if parent >= 0:
                self.below[parent].append(node)
            self.low.append(inside.min(axis=0))
            self.high.append(inside.max(axis=0))
            self.below.append([])
            self.rows.append((first, stop))
            if stop - first > leaf:
                axis, middle = int(np.argmax(self.high[-1] - self.low[-1])), (stop - first) // 2
                self.order[first:stop] = self.order[first:stop][np.argpartition(inside[:, axis], middle)]
                todo += [(first, first + middle, node), (first + middle, stop, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def leaves(self, point: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Groups of rows with the squared distance of their box, nearest first."""
        gap = np.maximum(0, np.maximum(self.low - point, point - self.high))
        away = np.einsum("ij,ij->i", gap, gap).tolist()
        heap = [(away[0], 0)]
        while heap:
            distance, node = heapq.heappop(heap)
            if self.below[node]:
                for child in self.below[node]:
                    heapq.heappush(heap, (away[child], child))
            else:
                yield distance, self.order[slice(*self.rows[node])]


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
    """(query, neighbour, cosine) for up to k rows with other ids that are nearest to each query, in no order."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    # Of equal vectors only those with the smallest ids can be among k neighbours; one more, as one may be the query.
    _, same = np.unique(vectors, axis=0, return_inverse=True)
    by_vector = np.argsort(same.ravel(), kind="stable")
    groups = same.ravel()[by_vector]
    place = np.arange(len(groups)) - np.searchsorted(groups, groups)
    keep = np.sort(by_vector[place <= k])
    ids, vectors = ids[keep], vectors[keep]
    sizes = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    units, query_sizes = vectors / sizes[:, None], np.sqrt(np.einsum("ij,ij->i", queries, queries))
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
    tree = Tree(units @ directions)
    limit = chi_square_limit(CERTAINTY, DIRECTIONS)
    for query_id, query, size in zip(query_ids.tolist(), queries, query_sizes):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for distance, rows in tree.leaves(query / size @ directions):
            # 2 - 2 cos is the squared distance of vectors of length one.
            if len(best) == k and distance > limit * max(2 - 2 * best[-1], 1e-12):
                break
            rows = rows[ids[rows] != query_id]
            cosines = np.einsum("ij,j->i", vectors[rows], query) / (sizes[rows] * size)
            if len(best) == k:
                near = cosines >= best[-1]
                rows, cosines = rows[near], cosines[near]
            if len(rows):
                both_ids, both = np.concatenate([best_ids, ids[rows]]), np.concatenate([best, cosines])
                first = np.lexsort((both_ids, -both))[:k]
                best_ids, best = both_ids[first], both[first]
        yield from zip([query_id] * len(best), best_ids.tolist(), best.tolist())


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `vectors` with the largest cosine to each row of `queries`; both have vec_id and embedding.

    Returns `query_id`, `rank` (from 1), `vec_id`, `score` (the cosine in double precision), ties by smaller vec_id. Rows with
    the id of the query are its own and never found; rows that repeat an id and vector count once. Vectors that are null,
    empty, zero, or hold a null or non-finite component, and rows without an id, take no part. Vectors are only compared
    with vectors of the same length. Other columns are ignored.

    Every block of rows is searched by every block of queries, each pair in a task of its own, and each gives at most
    k rows a query.
    """
    sound = (
        "vec_id is not null and size(embedding) > 0 and exists(embedding, x -> x != 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    clean = lambda df: df.selectExpr("bigint(vec_id) vec_id", "cast(embedding as array<double>) embedding").where(sound).distinct()
    vectors, queries = clean(vectors), clean(queries)
    n, cores = vectors.count(), vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, -(-n // BLOCK_ROWS), min(n // LEAST_ROWS, cores))
    n_parts = max(1, -(-queries.count() // BLOCK_QUERIES))
    spread = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    rows = vectors.select("*", F.lit(False).alias("asks"), spread(n_blocks).alias("block")).select("*", every(n_parts).alias("part"))
    asks = queries.select("*", F.lit(True).alias("asks"), spread(n_parts).alias("part")).select("*", every(n_blocks).alias("block"))

    def run(group: pa.Table) -> pa.Table:
        asking = group["asks"].to_numpy()
        ids, lists = group["vec_id"].to_numpy(), group["embedding"].combine_chunks()
        table = lists.flatten().to_numpy().reshape(len(ids), -1)
        found = [] if asking.all() or not asking.any() else search(ids[~asking], table[~asking], ids[asking], table[asking], k)
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    both = rows.unionByName(asks).withColumn("length", F.size("embedding"))
    found = both.groupBy("block", "part", "length").applyInArrow(run, RESULT).distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))

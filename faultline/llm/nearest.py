"""Exact top-k search by inner product, with pivot tables to rule candidates out.

The distances of every vector to a few pivots are computed once.  Candidates
with like distances form a cell, which knows the range of its distances to each
pivot.  By the triangle inequality, how far a query's own distance lies outside
a range is a lower bound of its distance to the whole cell, hence gives an upper
bound of their inner products.  Each query is scored against its most promising
cell first, then against those whose bound reaches the k-th score found so far:
no candidate of the others can enter the result.

A task compares one block of queries with one shard of candidates, so that all
queries a cell is left with are scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultline.session import staged

PIVOTS = 16
# Vectors that pivots are chosen from; any choice gives the same result.
PIVOT_SAMPLE = 512
# Candidates and queries of one task.  Few candidates are dealt out in smaller
# shards, so that every core has some.
SHARD = 65_536
SMALL_SHARD = 4096
QUERY_BLOCK = 4096
CELL = 1024
# Whole numbers below this are exact in 32 bits, and so are their sums.
EXACT_FLOAT = 1 << 24


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is the farthest from those before."""
    chosen, far = [0], np.full(len(vectors), np.inf)
    while len(chosen) < min(count, len(vectors)):
        far = np.minimum(far, np.square(vectors - vectors[chosen[-1]]).sum(axis=1))
        chosen.append(int(far.argmax()))
    return vectors[chosen]


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    squares = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


class Best:
    """The ``k`` best candidates of each of ``n`` queries so far."""

    def __init__(self, n: int, k: int):
        self.n, self.k = n, k
        self.least = np.full(n, -np.inf)  # the k-th score, once there are k
        self.found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self.waiting = 0

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self.found.append((query, ids, scores))
        self.waiting += len(query)
        if self.waiting > self.n * self.k:
            self.settle()

    def settle(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``query, id, score`` of the best, by query, best first, ties to the least id."""
        query, ids, scores = (np.concatenate(x) for x in zip(*self.found))
        order = np.lexsort((ids, -scores, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        top = order[rank < self.k]
        self.least[query[rank == self.k - 1]] = scores[order[rank == self.k - 1]]
        self.found, self.waiting = [(query[rank < self.k], ids[top], scores[top])], 0
        return self.found[0]


def cells(to_pivots: np.ndarray) -> list[np.ndarray]:
    """Positions of vectors with like distances to the pivots, at most ``CELL`` together."""
    nearest_pivot = to_pivots.argmin(axis=1)
    order = np.lexsort((to_pivots.min(axis=1), nearest_pivot))
    return [order[i:i + CELL] for i in range(0, len(order), CELL)]


def search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
           pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``position of the query, id, score``: each query's ``k`` best of one shard."""
    table, to_pivots = _pivot_distances(vectors, pivots), _pivot_distances(queries, pivots)
    norms, own_norms = (np.square(x, dtype=float).sum(axis=1) for x in (vectors, queries))
    parts = cells(table)
    bound = np.empty((len(queries), len(parts)))
    for c, part in enumerate(parts):
        low, high = table[part].min(axis=0), table[part].max(axis=0)
        gap = np.maximum(low - to_pivots, to_pivots - high).max(axis=1)
        bound[:, c] = (own_norms + norms[part].max() - np.maximum(gap - 1e-6, 0) ** 2) / 2 + 1e-6
    best = Best(len(queries), k)
    first = bound.argmax(axis=1)
    for c, part in enumerate(parts):
        asked = np.flatnonzero(first == c)
        scores = queries[asked] @ vectors[part].T
        scores[query_ids[asked][:, None] == ids[part]] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k, None] if len(part) > k else -np.inf
        q, x = np.nonzero((scores >= least) & (scores > -np.inf))
        best.add(asked[q], ids[part[x]], scores[q, x])
    best.settle()
    for c in np.argsort(-bound.mean(axis=0)):
        part = parts[c]
        asked = np.flatnonzero((bound[:, c] >= best.least) & (first != c))
        scores = queries[asked] @ vectors[part].T
        q, x = np.nonzero(scores >= best.least[asked].astype(scores.dtype)[:, None])
        other = query_ids[asked[q]] != ids[part[x]]
        q, x = q[other], x[other]
        best.add(asked[q], ids[part[x]], scores[q, x])
    return best.settle()


def _blocks(rows: DataFrame, number: str, count: int) -> DataFrame:
    """Rows packed into ``count`` blocks: ids, and all components in one array."""
    packed = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(number)).agg(
        F.collect_list(F.struct("id", "v")).alias("rows"))
    return packed.select(number, F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("data"))


def nearest(vectors: DataFrame, is_query: Column, components: Column, k: int = 20,
            id_col: str = "vec_id") -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best by inner product.

    ``components`` is an array of whole numbers, given as doubles; rows where it
    is NULL or holds a NULL or non-finite value take no part, nor do rows with a
    NULL id.  Ties go to the smaller id; rows with the query's own id are not
    its candidates.  Repeated rows are searched once.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), components.alias("v"),
                            is_query.alias("query")).where(
        F.col("id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("v") > 0))
    usable = staged(usable.dropDuplicates(["id", "v"]), "vectors")
    length = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    n, queries, longest = usable.agg(F.count(F.lit(1)), F.count_if("query"), F.max(length)).first()
    sample = [r["v"] for r in usable.orderBy(F.xxhash64("v"), "id").limit(PIVOT_SAMPLE).select("v").collect()]
    pivots = choose_pivots(np.array(sample), PIVOTS) if sample else np.empty((0, 1))
    if n and longest < EXACT_FLOAT:
        usable = usable.withColumn("v", F.col("v").cast("array<float>"))
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    shards = max(1, -(-n // SHARD), min(cores, -(-n // SMALL_SHARD)))
    blocks = max(1, -(-queries // QUERY_BLOCK))
    table = _blocks(usable, "shard", shards)
    asked = _blocks(usable.where("query"), "block", blocks).select(
        F.col("ids").alias("query_ids"), F.col("data").alias("queries"),
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for ids, data, query_ids, wanted in zip(b["ids"], b["data"], b["query_ids"], b["queries"]):
                x, q = (np.asarray(d).reshape(len(i), -1) for d, i in ((data, ids), (wanted, query_ids)))
                query, found, scores = search(query_ids, q, ids, x, pivots, k)
                yield pd.DataFrame({"query_id": query_ids[query], "vec_id": found, "score": scores.astype(np.int64)})

    # Dealt out one by one: the keys of the join are too few to spread the work evenly.
    partial = table.join(asked, "shard").select("ids", "data", "query_ids", "queries").repartition(
        shards * blocks).mapInPandas(run, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")

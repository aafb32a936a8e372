"""Connected components of a graph given as an edge table.

Large-star / small-star contraction: every round links each node's greater
neighbours, then its lesser ones, to the least node known to it.  Components
shrink to stars around their least node in a number of rounds that grows with
the logarithm of the longest chain.  The loop ends only when a round changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultline.session import checkpoint_dir

# A node's neighbours are spread over this many join keys, so that a hub with
# a large share of all edges is not joined in one task.
SPREAD = 8


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def _with_least(edges: DataFrame, least: DataFrame) -> DataFrame:
    spread = least.withColumn("s", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return edges.withColumn("s", F.pmod(F.xxhash64("v"), F.lit(SPREAD)).cast("int")).join(
        spread, ["u", "s"])


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
    return _with_least(both, least).where(F.col("v") > F.col("u")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Edges point from the greater node ``u`` to the lesser ``v``."""
    least = _least_neighbour(edges)
    moved = _with_least(edges, least).where(F.col("v") > F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(least.select("u", F.col("m").alias("v")))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component``: the least node each linked node can reach.

    ``a`` and ``b`` name the two columns of an undirected edge; any ordered
    type works.  Self-loops, repeated edges and edges with a NULL end add
    nothing.  Nodes without an edge do not appear.
    """
    checkpoint_dir(edges.sparkSession)
    now = (edges.where(F.col(a) != F.col(b))
           .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
           .checkpoint())
    mark = None
    while True:
        row = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(row) == mark:
            break
        mark = tuple(row)
        now = _small_star(_large_star(now)).distinct().checkpoint()
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

"""Connected components of a graph of any size, as rounds of joins and minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the two-column edge table ``links``.

    ``component`` is the smallest node that can be reached.  Each round ties
    every node's larger neighbours to its smallest neighbour, then its smaller
    ones, until each component is a star round its smallest node; the number
    of rounds grows with the logarithm of a component's length.  A node with
    a great many links costs no task more than others: minimums combine
    before the shuffle, and Spark splits a skewed join.  Links with a null end
    and links of a node to itself are left out; an empty table has no nodes.
    Every round is written to the checkpoint folder, so that lost executors
    repeat one round at most.
    """
    a, b = (F.col(f"`{name}`") for name in links.columns)
    stars = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"), a.isNull() | b.isNull())
    stars = stars.where(~F.col(stars.columns[2]) & (F.col("high") != F.col("low"))).select("high", "low")
    stars, before = saved(stars.distinct()), None
    while (state := _state(stars)) != before:
        before = state
        stars = saved(_link_smaller(_link_larger(stars)))
    roots = stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def _state(edges: DataFrame) -> tuple:
    """Number and combined hash of the edges; equal when a round changed nothing."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _link_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest of the node and its neighbours."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    smallest = ends.groupBy("node").agg(F.min(F.least("node", "other")).alias("smallest"))
    larger = ends.where("other > node").join(smallest, "node")
    return larger.select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(smallest, "high").where("low != smallest").select("low", "smallest")
    return moved.union(smallest.select("high", "smallest")).toDF("high", "low").distinct()

"""Connected components of a distributed list of links.

Alternates two rewrites of the links until they stand still: every node hands its
larger neighbours to the smallest node it knows, then its smaller ones. Each rewrite is
a grouped minimum and a join, so no group of neighbours is ever collected, and the
number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerbook.llm.staging import stage


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component: its smallest node.

    Links to null and from a node to itself are dropped; no links give no rows.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                               F.least("a", "b").alias("low")).distinct(), "links")
    before = _digest(edges)
    while before[0]:
        edges = stage(_to_smaller(_to_larger(edges)), "links")
        after = _digest(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _to_larger(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    sides = edges.union(edges.select("low", "high")).toDF("node", "next")
    least = sides.groupBy("node").agg(F.min("next").alias("least"))
    return sides.where("next > node").join(least, "node").select(
        F.col("next").alias("high"), F.least("node", "least").alias("low")).distinct()


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()

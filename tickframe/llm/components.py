"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import cut_lineage


def _toward_larger(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the node's smallest neighbour (or the node)."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))


def _toward_smaller(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    pairs = F.explode(F.array(F.struct("u", F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
    return edges.join(low, "u").select(pairs.alias("pair")).select("pair.*").where("u > v").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges``.

    ``edges`` has two columns of ids; loops and nulls are ignored. Two
    alternating steps turn every component into a star around its smallest
    node, in a number of rounds that grows with the logarithm of the graph.
    Both are joins on a node, and no task holds a component. Each round is
    checkpointed, so a lost executor repeats one round at most.
    """
    a, b = edges.columns
    edges = cut_lineage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") > F.col("v"))).distinct()
    )
    state = None
    while True:
        found = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if found == state or found[0] == 0:
            break
        state = found
        edges = cut_lineage(_toward_smaller(_toward_larger(edges)))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

"""Connected components of a graph held as an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Labels the nodes of ``edges`` (columns ``a`` and ``b``, one orderable type).

    Returns ``node`` and ``root``, the smallest node reachable from it. Every node that occurs in
    an edge between two different nodes gets one row; self-loops, repeated edges and edges with a
    NULL end add nothing, and an empty edge table gives an empty result.

    Each round first hangs every node's larger neighbours under its smallest neighbour, then its
    smaller ones, until the edges form stars. The number of rounds grows with the logarithm of the
    longest path. A node with many neighbours is one row of a map-side-combined ``min`` and a join
    key that adaptive execution can split, never a group collected in one task. For that, the least
    neighbours are stored before the join, so that both of its sides are plain tables. Edges are
    stored in the shared checkpoint folder after each step.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    before = None
    while (now := _digest(edges)) != before:
        before = now
        edges = materialize(_small_star(materialize(_large_star(edges), "edges")), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    )


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lowest")
    return both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = materialize(edges.groupBy("a").agg(F.min("b").alias("low")), "lowest")
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()

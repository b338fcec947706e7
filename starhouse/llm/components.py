"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.llm.frames import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the least node among a and all that a is joined to."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, root) for every node of the edges (a, b) except the roots; root is the least id reachable.

    Ids are longs. Loops and repeated edges are harmless; an edge with a null is left out. All
    steps are joins and aggregates of pairs, so a node with very many links is split like any
    skewed join. Rounds grow with the logarithm of the longest chain."""
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = stored(edges), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = now
        both = edges.union(edges.select("b", "a"))
        large = _least_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _least_neighbour(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.filter("a <> b").distinct())

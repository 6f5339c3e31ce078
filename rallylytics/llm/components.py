"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rallylytics.llm.common import stored


def _hang_larger_neighbours(edges: DataFrame) -> DataFrame:
    """Every node links its larger neighbours to the smallest node it knows."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _hang_smaller_neighbours(edges: DataFrame) -> DataFrame:
    """Every node links its smaller neighbours and itself to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two columns of ids, one row a link).

    ``component`` is the smallest id reachable. The two steps, repeated, turn every
    component into a star around its smallest node in a number of rounds that grows
    with the logarithm of its size (Kiveris and others, "Connected Components in
    MapReduce and Beyond", 2014). Links of a node to itself and null ids are left out.
    """
    a, b = links.columns
    edges = (links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
             .where(F.col(a).isNotNull() & F.col(b).isNotNull()).where("a > b").distinct())
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        edges = stored(_hang_smaller_neighbours(_hang_larger_neighbours(edges)), "links")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))

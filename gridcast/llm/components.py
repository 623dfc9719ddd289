"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.storage import stored


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """One row ``(node, component)`` per node that has an edge to a smaller node.

    ``component`` is the smallest node that can be reached. Nodes that are the
    smallest of their component, and nodes without edges, have no row.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. The number of
    passes grows with the logarithm of the longest chain. Only minima are
    aggregated, so a node with millions of neighbours is never gathered in one
    place; edges with a null end are ignored."""
    a, b = F.col(left), F.col(right)
    links = stored(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct(), "links")
    state = _digest(links)
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = both.groupBy("node").agg(F.min("to").alias("least"))
        large = (both.join(smallest, "node").where(F.col("to") > F.col("node"))
                 .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())
        large = stored(large, "links")
        smallest = large.groupBy("node").agg(F.min("to").alias("least"))
        small = (large.join(smallest, "node").where(F.col("to") != F.col("least"))
                 .select(F.col("to").alias("node"), F.col("least").alias("to")))
        links = stored(small.unionByName(smallest.select("node", F.col("least").alias("to"))).distinct(), "links")
        before, state = state, _digest(links)
        if state == before:
            return links.select("node", F.col("to").alias("component"))


def _digest(links: DataFrame) -> tuple:
    """Equal for equal sets of links, whatever their order."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)")),
                           F.sum(F.xxhash64("to", "node").cast("decimal(38,0)"))).first())

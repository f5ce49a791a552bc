"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.common import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``a`` and ``b`` (bigint, undirected, repeats allowed, null
    ends ignored).  Returns ``node, component`` for every node with a link to a smaller
    one; the smallest node of a component has no row.  Every step points each node's
    neighbours at its smallest neighbour, first from above and then from below, until
    all components are stars; steps grow with the logarithm of the longest path.
    """
    edges = cut_lineage(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while True:
        both = edges.union(edges.select("v", "u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("m"))
        above = (both.join(smallest, "u").where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))
        smallest = above.groupBy("u").agg(F.min("v").alias("m"))
        edges = cut_lineage(
            above.join(smallest, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                      F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u != v").distinct())
        before, state = state, _state(edges)
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _state(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())

"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.llm.tables import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())


def _point_to_least(edges: DataFrame, purpose: str) -> tuple[DataFrame, DataFrame]:
    """Each node ``a`` with its least neighbour, and the edges joined to it."""
    least = stored(edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), purpose)
    return least, edges.join(least, "a")


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """Component of every linked node: rows ``(node, component)``.

    ``links`` has columns ``a`` and ``b`` of one orderable type; direction, repeats and
    self-links do not matter, and rows with a null end are ignored. ``component`` is the
    least node reachable. Nodes without a link to another node are not returned. An
    empty table gives an empty result.

    Every pass joins neighbours of larger nodes to the least neighbour (large star), then
    the same for smaller ones (small star), until the edges no longer change. The number
    of passes grows with the logarithm of the longest chain, and the number of edges never
    grows. Each pass is written to the shared folder, and least neighbours are combined
    before the shuffle, so a node that touches most others is no bottleneck.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose
    )
    before = _signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        _, joined = _point_to_least(both, purpose)
        large = stored(joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct(), purpose)
        least, joined = _point_to_least(large, purpose)
        small = joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), purpose)
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or else its other) neighbours to the least node around it."""
    both = edges.union(edges.select("b", "a"))
    if not larger:
        both = edges  # edges point from a larger node to a smaller one
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("root"))
    met = both.join(least, "a")
    linked = met.filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
    if not larger:
        linked = met.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            least.select("a", F.col("root").alias("b"))
        )
    return linked.filter("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it reaches, for every node with an edge.

    ``edges`` has two columns of one ordered type. Loops and repeated edges are allowed; edges
    with a null end are ignored. Alternating star steps halve the distances, so the number of
    passes grows with the logarithm of the longest path. Every pass is checkpointed to shared
    storage; nothing but an edge count and a checksum reaches the driver.
    """
    a, b = edges.columns
    edges = (
        edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).alias("x"), F.col(b).alias("y"))
        .filter("x is not null and y is not null and a != b")
        .select("a", "b")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
        if seen == before:
            break
        before = seen
        edges = _star(_star(edges, larger=True), larger=False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )

"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b), root being the smallest node reached.

    Alternates two steps until nothing moves: every node points its larger
    neighbours at its smallest one, then its smaller neighbours.  Each step is
    two small aggregates and a join over the edge table, so neither a
    component nor a node's neighbours are ever gathered in one place.  The
    number of steps grows with the logarithm of the component size.  An edge
    from a node to itself keeps the node as its own component; edges with a
    NULL end are ignored.
    """
    edges = edges.where("a is not null and b is not null")
    edges = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b >= a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = larger.union(least.select("a", "m")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = stored(smaller.union(least.select("a", "m")).distinct(), name)
        before, state = state, _state(edges)
        if state == before:
            return edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to notice when nothing moves."""
    return tuple(edges.select(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(xxhash64(b, a) % 1000003)")).first())

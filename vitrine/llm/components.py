"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.texts import stored


def _to_least(edges: DataFrame, node: str, other: str, keep: str) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the least of them."""
    least = edges.groupBy(node).agg(F.min(other).alias("least")).withColumn("least", F.least("least", node))
    return edges.join(least, node).filter(keep).select(F.col(other).alias("a"), F.col("least").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node can reach: node, root.

    edges: two columns of nodes, in any order; repeated edges and loops do no
    harm.  Rounds of linking neighbours to their least one turn every component
    into a star, in a number of rounds that grows with the logarithm of its
    size.  No round gathers a component in one place.
    """
    a, b = edges.columns
    links = stored(edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both, "a", "b", "b > a").filter("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        joined = large.join(least, "a")
        small = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
        links = stored(small.filter("a <> b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())

"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links``; root is the smallest node of its component.

    ``links`` holds pairs of nodes in its first two columns, in any order. Each step links
    every node's larger neighbours to its smallest one, then its smaller neighbours, which
    halves the distances until each component is a star. Links are checkpointed
    after each step, so a lost executor costs one step at most. Rows with a NULL are ignored.
    """
    first, second = links.columns[:2]
    edges = (links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(F.col(first).isNotNull() & F.col(second).isNotNull() & (F.col(first) != F.col(second)))
             .distinct().checkpoint())
    state = fingerprint(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = (larger.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                   .unionByName(least.select("a", F.col("m").alias("b"))))
        edges = smaller.distinct().checkpoint()
        previous, state = state, fingerprint(edges)
        if state == previous:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

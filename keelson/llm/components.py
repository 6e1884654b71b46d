"""Connected components of a large graph, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import written


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Link every neighbour `b` of a node `a`, and `a` itself, to the smallest of them all."""
    smallest = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    near = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return near.union(smallest.select("a", F.col("low").alias("b"))).filter("a <> b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node that each node can reach.

    `links` holds pairs of integer nodes in its first two columns, in any direction;
    repeated pairs, loops and pairs with a null are harmless. Returns `node, component`
    for every node that has a link to another one. Each pass alternates two steps: nodes
    first link their larger neighbours, then their smaller ones, to the smallest node
    they know. The number of passes grows with the logarithm of the largest component.
    """
    a, b = (F.col(links.columns[i]).cast("long") for i in (0, 1))
    edges = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .filter(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    before = _state(edges)
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = (both.filter("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        edges = written(_to_smallest(larger))
        after = _state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("a")).distinct()
    return edges.union(roots.select("a", "a")).toDF("node", "component")

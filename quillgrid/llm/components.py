"""Connected components by alternating large-star and small-star steps.

Each step links every node's neighbours to the smallest node around it: a large-star
step those above the node, a small-star step those below it.  The edges end as stars
whose centre is the component's smallest node, after a number of rounds that grows
with the logarithm of the graph's size.  Node ids are numbers; edges with a null end or
from a node to itself are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.session import discard, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for all nodes of the (a, b) edges but the smallest of each component."""
    edges = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    state = fingerprint(edges)
    while True:
        new = materialize(small_star(large_star(edges)))
        discard(edges)
        edges, before, state = new, state, fingerprint(new)
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b"))).first())


def large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """For edges whose `a` is the larger end."""
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(least.select("a", F.col("low").alias("b"))).distinct()

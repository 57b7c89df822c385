"""Connected components of an undirected graph given as an edge DataFrame.

Every node starts with its own id as label.  In each round it takes the smallest label
among itself and its neighbours, and then the label that this label's own node has, so
that chains shorten by half and the rounds grow with the logarithm of their length.  Each
round's result is written to a table in the shared checkpoint folder, so the lineage stays
one round deep.  Ids are strings; the component id is the smallest member in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from quillgrid.session import discard, materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of the edges; component = smallest node id reachable."""
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = materialize(e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = materialize(both.select(F.col("a").alias("node")).distinct().withColumn("component", F.col("node")))
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(
            F.min("component").alias("offer"))
        least = materialize(labels.join(offered, "node").select("node", F.least("component", "offer").alias("component"),
                                                                F.col("component").alias("before")))
        up = least.select(F.col("node").alias("component"), F.col("component").alias("top"))
        new = materialize(least.join(up, "component").select("node", F.col("top").alias("component"), "before"))
        changed = new.where("component <> before").limit(1).count()
        discard(labels, least)
        labels = new
        if not changed:
            discard(both)
            return labels.select("node", "component")

"""Connected components of an edge table, by repeated hooking to the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaign_warehouse.llm.store import keep


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that edges (``a``, ``b``) lead to.

    Each round links every node's neighbours to the smallest of them instead, which at
    least halves long paths, until all edges lead straight to a component's smallest node.
    Only edges between different nodes are kept, and each node's smallest neighbour is an
    aggregate, so a node with very many edges is no burden for one task.
    """
    edges = keep(edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least"))
        least = least.select(F.col("a").alias("_node"), F.least("a", "_least").alias("_least"))
        # Hook the larger end's neighbours and the node itself to the smallest one.
        hooked = both.join(least, F.col("a") == F.col("_node")).select(F.col("b").alias("a"), F.col("_least").alias("b")) \
            .unionByName(least.select(F.col("_node").alias("a"), F.col("_least").alias("b"))) \
            .where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        hooked = keep(hooked, "edges")
        # Done when every node has one edge and no node is both a child and a parent.
        parents = hooked.select("b").distinct().withColumnRenamed("b", "_parent")
        open_ = hooked.groupBy("a").agg(F.count(F.lit(1)).alias("_n"))
        if open_.join(parents, F.col("a") == F.col("_parent"), "left") \
                .where((F.col("_n") > 1) | F.col("_parent").isNotNull()).isEmpty():
            break
        edges = hooked
    return hooked.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        hooked.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

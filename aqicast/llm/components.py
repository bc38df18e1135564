"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqicast.llm.group_join import join_groups


def connected_components(edges: DataFrame) -> DataFrame:
    """Nodes of the edges (a, b) with the smallest node of their component: (node, root).

    Each step gives every node the smallest root among its neighbours, then the root of that root, until
    nothing changes. One sum per step reaches the driver, and each step's roots are checkpointed. Nodes without an
    edge to another node are not returned. The edges are read several times, so they should be checkpointed too.
    """
    edges = edges.select(F.greatest("a", "b").cast("long").alias("a"), F.least("a", "b").cast("long").alias("b")).where("a != b")
    # A node's further neighbours are tied to its smallest one: many nodes that share a few neighbours keep one edge each.
    smallest = edges.groupBy("a").agg(F.min("b").alias("smallest"), F.count(F.lit(1)).alias("n"))
    edges = (
        join_groups(edges, smallest, ["a"], edges.count())
        .select(F.when(F.col("b") > F.col("smallest"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("smallest").alias("b"))
        .unionByName(smallest.select("a", F.col("smallest").alias("b")))
        .distinct()
    )
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    roots = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root")).withColumnRenamed("a", "node").checkpoint()
    before = None
    while True:
        now = roots.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()
        if now == before:
            return roots
        before = now
        near = both.join(roots, F.col("b") == F.col("node")).select(F.col("a").alias("node"), "root")
        lower = near.unionByName(roots).groupBy("node").agg(F.min("root").alias("root"))
        further = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = lower.join(further, "root").select("node", F.least("root", "next").alias("root")).checkpoint()

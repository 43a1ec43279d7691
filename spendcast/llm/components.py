"""Connected components of a table of links, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendcast.llm.tables import stored


def _ranked(node: Column) -> Column:
    """Nodes ordered at random, so that chains of ids contract as fast as any other links."""
    return F.struct(F.xxhash64(node).alias("rank"), node.alias("node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``); the smallest node names its component.

    Every node is replaced by its lowest-ranked neighbour (or itself), links follow, and
    those within one node vanish; this repeats until none are left, after a number of
    passes that grows with the logarithm of the number of nodes. Each pass reads written
    tables, and a node with very many links costs one row per task.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        parents = stored(both.groupBy("a").agg(F.min(_ranked(F.col("b"))).alias("least")).select(
            F.col("a").alias("node"), F.least(_ranked(F.col("a")), F.col("least"))["node"].alias("parent")), "parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "label")
        else:
            moved = parents.withColumnRenamed("node", "label")
            labels = labels.join(moved, "label", "left").select("node", F.coalesce("parent", "label").alias("label"))
        labels = stored(labels, "labels")
        for end in ("a", "b"):
            edges = edges.join(parents.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("parent", end)
        edges = stored(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), "links")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = stored(labels.groupBy("label").agg(F.min("node").alias("component")), "component-names")
    return stored(labels.join(least, "label").select("node", "component"), "components")

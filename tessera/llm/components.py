"""Connected components of a graph given as a table of edges, computed with joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.common import stored


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node of its component.

    Each round, every node hooks onto its smallest neighbour, trees are flattened by following
    pointers, and edges are rewritten between the roots. Rounds end when no edge joins two
    roots; their number grows with the logarithm of the longest path. All state is in stored
    tables, and hot nodes only meet sums or plain joins, which Spark can split.
    """
    labels = None
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "edges")
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a")).toDF("node", "root")
        hooks = stored(both.groupBy("node").agg(F.min("root").alias("root")).withColumn("root", F.least("node", "root")), "hooks")
        while True:
            up = hooks.toDF("root", "higher")
            hooks = stored(hooks.join(up, "root").select("node", F.col("higher").alias("root"), (F.col("higher") != F.col("root")).alias("moved")), "hooks")
            settled = hooks.where("moved").isEmpty()
            hooks = hooks.drop("moved")
            if settled:
                break
        if labels is None:
            labels = hooks
        else:
            up = hooks.toDF("root", "higher")
            labels = stored(labels.join(up, "root", "left").select("node", F.coalesce("higher", "root").alias("root")), "labels")
        a, b = hooks.toDF("a", "x"), hooks.toDF("b", "y")
        edges = stored(edges.join(a, "a").join(b, "b").where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
    return labels.toDF("node", "component")

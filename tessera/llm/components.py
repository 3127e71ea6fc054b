"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import cut_lineage


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an undirected graph.

    Each round gives every label the smallest label seen next to any of its nodes,
    so whole groups merge at once and the number of rounds grows with the
    logarithm of a component's width. Labels are stored in the checkpoint folder after
    each round. A node's degree should be bounded; use few edges to link a group, not
    all pairs. Self-loops are allowed; an empty graph has no nodes.
    """
    both = edges.select(F.col(a).alias("node"), F.col(b).alias("other"))
    both = cut_lineage(both.union(both.select("other", "node")).distinct())
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("component"))
    labels = cut_lineage(labels)
    while True:
        seen = both.join(labels.select(F.col("node").alias("other"), "component"), "other")
        nearest = seen.groupBy("node").agg(F.min("component").alias("near"))
        moved = cut_lineage(
            labels.join(nearest, "node")
            .groupBy("component")
            .agg(F.min(F.least("near", "component")).alias("lower"))
            .where("lower < component")
        )
        if moved.isEmpty():
            return labels
        # a label that moves may point to one that moves as well: follow it once more
        onward = moved.select(F.col("component").alias("lower"), F.col("lower").alias("lowest"))
        target = moved.join(onward, "lower", "left").select("component", F.coalesce("lowest", "lower").alias("lower"))
        labels = cut_lineage(
            labels.join(target, "component", "left").select("node", F.coalesce("lower", "component").alias("component"))
        )

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.sources.storage import checkpoint_df


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns ``a`` and ``b``) with its component.

    Returns ``node`` and ``root``, one row per node. In each pass every node
    takes its smallest neighbour's name and edges inside one name vanish. Node
    names should be hashes: the order along a path is then random, and the
    graph shrinks by a constant factor per pass. All state stays in tables; a
    node with many edges is reduced by partial aggregation first.
    """
    edges = checkpoint_df(edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        parents = checkpoint_df(ends.groupBy(F.col("a").alias("name")).agg(F.least("a", F.min("b")).alias("parent")))
        if labels is None:
            labels = parents.toDF("node", "root")
        else:
            labels = checkpoint_df(
                labels.join(parents, labels["root"] == parents["name"], "left")
                .select("node", F.coalesce("parent", "root").alias("root"))
            )
        moved = parents.where("name != parent")
        for end in ("a", "b"):
            edges = (
                edges.join(moved, edges[end] == moved["name"], "left")
                .withColumn(end, F.coalesce("parent", end))
                .drop("name", "parent")
            )
        edges = checkpoint_df(
            edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        )
    return edges.toDF("node", "root") if labels is None else labels

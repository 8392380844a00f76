"""Distributed connected components, implemented with DataFrame joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.relations import materialise


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the two-column ``edge_list``.

    The root is the smallest node of the component. Each iteration sets a node's parent to its smallest
    neighbour, shortcuts that edge to the grandparent, and replaces the endpoints of every other edge with
    their parents (Liu and Tarjan, 2019). The edge count never grows, and even long chains converge in a
    logarithmic number of iterations. Minima are partially aggregated before the shuffle, and adaptive query
    execution splits joins skewed by high-degree nodes. Each iteration is materialised, so losing an executor
    requires recomputing at most that iteration.
    """
    edges = (
        edge_list.select(*_orient_edge(*map(F.col, edge_list.columns)))
        .filter("node != neighbour")
        .distinct()
    )
    edges = materialise(edges.withColumn("moved", F.lit(True)), "links")
    while not edges.filter("moved").isEmpty():
        edges = materialise(_shortcut_edges(edges), "links")
    return edges.select("node", F.col("neighbour").alias("root"))


def _orient_edge(src: Column, dst: Column) -> list[Column]:
    return [F.greatest(src, dst).alias("node"), F.least(src, dst).alias("neighbour")]


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    parents = materialise(
        edges.groupBy("node").agg(F.min("neighbour").alias("parent")), "parents"
    )
    is_parent_edge = F.col("neighbour") == F.col("parent")
    new_src = F.when(is_parent_edge, F.col("node")).otherwise(F.col("parent"))
    has_changed = ~is_parent_edge | F.col("beyond").isNotNull()
    return (
        edges.join(parents, "node")
        .join(parents.toDF("neighbour", "beyond"), "neighbour", "left")
        .select(
            *_orient_edge(new_src, F.coalesce("beyond", "neighbour")),
            has_changed.alias("moved")
        )
        .filter("node != neighbour")
        .groupBy("node", "neighbour")
        .agg(F.max("moved").alias("moved"))
    )

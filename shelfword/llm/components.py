"""Connected components of an edge list, using minimum-neighbour hooking and pointer jumping.

No step collects a whole component or adjacency list: minima use map-side partial aggregation, and
both sides of each join are materialised so that adaptive query execution (AQE) can split the skewed
partition of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfword.execution import Materializer


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` has two node columns. Each iteration makes a node's smallest neighbour its parent,
    redirects the parent edge to the grandparent, and moves every other edge to the parents of its
    endpoints. This preserves the components and roughly halves their depth until each is a star.
    """
    edges = materialize(_orient_edges(edges.toDF("one", "other")).distinct())
    while True:
        parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
        joined = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        updated_edges = joined.select(
            F.when(is_parent_edge, F.col("node"))
            .otherwise(F.col("parent"))
            .alias("one"),
            F.coalesce("above", "root").alias("other"),
            (~is_parent_edge | F.isnotnull("above")).alias("has_moved"),
        )
        updated_edges = materialize(_orient_edges(updated_edges))
        if updated_edges.where("has_moved").isEmpty():
            return parents.toDF("node", "root")
        edges = updated_edges.drop("has_moved")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = {"node": F.greatest("one", "other"), "root": F.least("one", "other")}
    return (
        edges.where(F.col("one") != F.col("other"))
        .withColumns(endpoints)
        .drop("one", "other")
    )

"""Connected components using alternating large-star and small-star steps.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in path length, the number of edges never grows, and each step is a min aggregation
and a join, so no node's neighbours are collected in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillworks.operators.joins import skew_join
from tillworks.session import materialize


def component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    No row is returned for the roots themselves.
    """
    src_column, dst_column = edges.columns
    parent_edges = edges.select(
        greatest(src_column, dst_column).alias("node"),
        least(src_column, dst_column).alias("root"),
    )
    parent_edges = materialize(
        parent_edges.where(col("node") != col("root")).distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
    return parent_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's smallest parent, if the target has one."""
    min_parents = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return skew_join(edges, min_parents, "root").select(
        "node", coalesce("smallest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return (
        skew_join(edges, min_parents, "node")
        .select(source_node.alias("node"), col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incoming or outgoing edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("degree")
    )
    return degrees.where("points = 1 AND degree > 1").isEmpty()

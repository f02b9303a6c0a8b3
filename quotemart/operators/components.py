"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number
of edges never grows, and even a long chain needs only a logarithmic number of steps in practice.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.operators.joins import join_lookup
from quotemart.storage.scratch import materialize


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one ``(node, root)`` row per non-root node, where ``root`` is the smallest node in its component."""
    graph = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    graph = materialize(graph.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(graph):
        graph = _small_star(_large_star(graph))
    return graph


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, min_neighbours, ["root"], "left")
    return materialize(
        joined.select("node", F.coalesce("smallest", "root").alias("root")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _find_min_neighbours(edges), ["node"])
    source_node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return materialize(
        joined.select(
            source_node.alias("node"), F.col("smallest").alias("root")
        ).distinct()
    )

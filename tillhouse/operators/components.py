"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). A path of
length n converges in about log(n) iterations, and the edge count never grows. Each step aggregates
a minimum per node and joins it back, so adjacency lists are never collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least

from tillhouse.operators.joins import lookup
from tillhouse.scratch import Relay


def find_connected_components(
    edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each `node` with its component's smallest node as `root`. Roots get no row."""
    checkpointer = Relay()
    directed_edges = edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    directed_edges = checkpointer.pin(directed_edges.distinct())
    while not _is_star_forest(directed_edges):
        directed_edges = checkpointer.pin(_small_star(_large_star(directed_edges)))
    return directed_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its smaller endpoint to that node's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup(edges, min_neighbours, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    joined = lookup(edges, min_neighbours, "node", "inner")
    return joined.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, is_leaf)")
    has_extra_edges = bool_or("is_leaf") & (count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

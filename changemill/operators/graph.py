"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changemill.operators.joins import lookup_join
from changemill.sources.scratch import IterationMaterializer


def find_component_roots(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected non-root ``node`` to its ``root``, the smallest node in its component.

    Each iteration shortens all paths at once, so long chains converge in a logarithmic number of iterations.
    Only min aggregations and lookups are needed, so the edge count never grows and the neighbours of a
    high-degree node are never collected in a single task.
    """
    materializer = IterationMaterializer(edges.sparkSession, "components")
    directed_edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    directed_edges = materializer.advance(
        directed_edges.filter("node <> root").distinct()
    )
    while not _is_star_forest(directed_edges):
        directed_edges = materializer.advance(_small_star(_large_star(directed_edges)))
    return directed_edges


def _get_min_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _get_min_neighbour(edges).withColumnRenamed("node", "root")
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = lookup_join(
        edges, _get_min_neighbour(edges), ["node"], "inner"
    )
    return with_min_neighbour.selectExpr(
        "IF(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, hangs)")
    is_non_leaf_child = F.bool_or("hangs") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_child.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )

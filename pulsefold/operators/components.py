"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and each iteration roughly halves the length of a path.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pulsefold.operators.skew import join_skewed_aggregate
from pulsefold.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with `(node, neighbour)` edges.

    Returns:
        `(node, root)`, where the root is the component's minimum node. Root nodes have no row.
    """
    current_edges = materialize(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges.withColumnRenamed("neighbour", "root")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("node != neighbour")
        .selectExpr(
            "greatest(node, neighbour) AS node", "least(node, neighbour) AS neighbour"
        )
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.selectExpr("neighbour AS node", "node AS neighbour"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    # Use a join rather than a window so Spark can split a high-degree node's edges across tasks.
    min_neighbours = edges.groupBy("node").agg(
        expr("least(node, min(neighbour)) AS least")
    )
    return join_skewed_aggregate(edges, min_neighbours, "node")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return edges_to_larger.selectExpr("neighbour AS node", "least AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "if(neighbour = least, node, neighbour) AS node", "least AS neighbour"
    )
    return _canonicalize_edges(rewired_edges)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    not_converged = expr("count(*) > 1 AND min(neighbour) < node AS unsettled")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged)
        .filter("unsettled")
        .isEmpty()
    )

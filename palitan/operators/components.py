"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from palitan.operators.lookup import Lookup
from palitan.runtime import checkpoint, checkpoint_to_parquet


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its connected component.

    ``edge_list`` has two columns, the endpoints of an undirected edge. The number of iterations is
    logarithmic even for a path graph, and each iteration is checkpointed to the shared directory.
    """
    src, dst = edge_list.columns
    edges = (
        edge_list.filter(f"{src} != {dst}")
        .selectExpr(f"greatest({src}, {dst}) AS node", f"least({src}, {dst}) AS root")
        .distinct()
    )
    edges = checkpoint(edges)
    while not _is_star_forest(edges):
        edges = checkpoint_to_parquet(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node points to exactly one root and no root has an outgoing edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    flags = endpoints.groupBy("member").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_tangled")
    )
    return flags.filter("is_tangled").isEmpty()


def _build_min_neighbour_lookup(edges: DataFrame, join_key: str) -> Lookup:
    min_neighbours = edges.groupBy(col("node").alias(join_key)).agg(
        F.min("root").alias("least")
    )
    return Lookup(min_neighbours, [join_key])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _build_min_neighbour_lookup(edges, "root").join(edges)
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = _build_min_neighbour_lookup(edges, "node").join(edges, "inner")
    new_edges = joined.selectExpr("explode(array(node, root)) AS member", "least")
    return new_edges.filter("member != least").toDF("node", "root").distinct()

"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The edge list grows with the corpus, so nothing here is broadcast or collected. Each node's minimum
neighbour is computed with partial aggregation, and adaptive query execution (AQE) splits the skewed
join partitions caused by high-degree nodes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, expr

from palitan.llm.frames import write_ids


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its component's minimum node as ``root``; roots have no row.

    ``raw_edges`` has two columns, the endpoints of an undirected edge. Self-loops, duplicates and
    edges with a null endpoint are ignored. Each iteration is checkpointed to shared storage, so
    losing an executor costs only one iteration.
    """
    pairs = raw_edges.toDF("one", "other").filter("one != other")
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges = write_ids(edges.distinct())
    while not _is_star_forest(edges):
        edges = write_ids(_small_star(_large_star(edges)))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other edges."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (member, points)"
    )
    nodes = endpoints.groupBy("member").agg(
        expr("bool_or(points) AND count(*) > 1 AS is_tangled")
    )
    return nodes.filter("is_tangled").count() == 0


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``, the minimum of the node in ``endpoint_col`` and all its neighbours."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("member", "least")
    # Using the bitwise complement as the join key forces a separate shuffle after the aggregation.
    # AQE splits a skewed join only if both sides read directly from a shuffle.
    joined = edges.join(
        min_roots, bitwise_not(endpoint_col) == bitwise_not("member"), "left"
    )
    return joined.select("node", "root", coalesce("least", endpoint_col).alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbour(edges, "root").selectExpr("node", "least AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = _with_min_neighbour(edges, "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()

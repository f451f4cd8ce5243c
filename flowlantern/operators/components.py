"""Compute the connected components of a graph from its edge table.

Alternates large-star and small-star passes (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014) over edges from a ``node`` to a smaller ``peer`` until every component is a
star. Each pass halves path lengths. A hub's neighbours are aggregated with ``min``, not collected.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from flowlantern.operators.relational import Join, choose_join_strategy
from flowlantern.runtime import Workspace


def _large_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_peers = edges.groupBy(col("node").alias("peer")).agg(
        F.min("peer").alias("lowest")
    )
    return join(edges, min_peers, ["peer"], "left").select(
        "node",
        coalesce("lowest", "peer").alias("peer"),
        col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame, join: Join) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_peers = edges.groupBy("node").agg(F.min("peer").alias("lowest"))
    is_min_peer = col("peer") == col("lowest")
    return (
        join(edges, min_peers, ["node"])
        .groupBy(
            when(is_min_peer, col("node")).otherwise(col("peer")).alias("node"),
            col("lowest").alias("peer"),
        )
        .agg(F.max(col("moved") | ~is_min_peer).alias("moved"))
    )


def find_component_roots(
    input_edges: DataFrame, src_col: str, dst_col: str, workspace: Workspace
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``input_edges`` should be materialized, and the result is stored in ``workspace``. The edge
    table never grows, so the join strategy (broadcast or salted) is chosen once up front.
    """
    edges = input_edges.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("peer")
    )
    join = choose_join_strategy(edges)
    converged = False
    while not converged:
        prev_edges = edges
        edges = workspace.keep(_small_star(_large_star(edges, join), join))
        workspace.release(prev_edges)
        converged = edges.filter("moved").count() == 0
    return edges.select("node", col("peer").alias("root"))

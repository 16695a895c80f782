"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014).
The number of edges never grows, and a chain of n nodes takes about log n iterations.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count_if, greatest, least

from earlytally.operators.skew import prepare_for_skew_join
from earlytally.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two non-null columns of the same type. Nodes with only self-loops are omitted.
    """
    endpoint_cols = edges.columns
    current_edges = materialize(
        edges.select(
            greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("peer")
        )
        .filter("node != peer")
        .distinct()
    )
    while True:
        symmetric_edges = current_edges.selectExpr(
            "stack(2, node, peer, peer, node) AS (node, peer)"
        )
        observation = Observation()
        current_edges = materialize(
            _small_star(materialize(_large_star(symmetric_edges)), observation)
        )
        if not observation.get["moved"]:
            roots = current_edges.selectExpr("peer AS node", "peer").distinct()
            return current_edges.unionByName(roots).withColumnRenamed("peer", "root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's `smallest` peer. Unlike a window, a join can split skewed keys over tasks."""
    min_neighbours = edges.groupBy("node").agg(F.min("peer").alias("smallest"))
    return edges.join(prepare_for_skew_join(min_neighbours), "node")


def _large_star(symmetric_edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    return (
        _with_min_neighbour(symmetric_edges)
        .filter("peer > node")
        .selectExpr(
            "peer AS node", "least(node, smallest) AS peer", "smallest < node AS moved"
        )
    )


def _small_star(edges: DataFrame, observation: Observation) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return (
        _with_min_neighbour(edges)
        .selectExpr(
            "if(peer = smallest, node, peer) AS node",
            "smallest AS peer",
            "moved OR peer != smallest AS moved",
        )
        .groupBy("node", "peer")
        .agg(bool_or("moved").alias("moved"))
        .observe(observation, count_if("moved").alias("moved"))
        .drop("moved")
    )

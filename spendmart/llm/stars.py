"""Connected components by alternating large-star and small-star.

See Kiveris et al., "Connected Components in MapReduce and Beyond". Neither step collects adjacency
lists: the minimum neighbour is computed with partial aggregation and joined back to the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least

from spendmart.llm.frames import materialize_narrow
from spendmart.operators.lookups import lookup_join


def star_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node linked to another node by an edge ``(a, b)``.

    A component's id is its minimum node. Iterates, with no limit, until every component is a star.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        oriented_edges = materialize_narrow(
            oriented_edges.where(col("high") != col("low")).distinct(), "edges"
        )
        nodes = materialize_narrow(_neighbourhood_stats(oriented_edges), "nodes")
        if nodes.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty():
            return nodes.select("node", col("least").alias("component"))
        oriented_edges = _small_star(_large_star(oriented_edges, nodes))


def _neighbourhood_stats(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum id among the node and its neighbours."""
    endpoints = edges.select("low", explode(array("high", "low")).alias("node"))
    return endpoints.groupBy("node").agg(
        F.min("low").alias("least"), count("*").alias("degree")
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = nodes.select(col("node").alias("low"), "least")
    return lookup_join(edges, min_neighbours, ["low"]).select(
        "high", col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize_narrow(
        edges.groupBy("high").agg(F.min("low").alias("least")), "nodes"
    )
    return lookup_join(edges, min_neighbours, ["high"]).select(
        explode(array("high", "low")).alias("high"), col("least").alias("low")
    )

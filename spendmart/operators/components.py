"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize, materialize_result


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the connected components of an ``(a, b)`` edge list, ignoring self-loops.

    Returns ``(node, component)``, where the label is an arbitrary node in the component. Each
    iteration uses a new hash seed and maps every node to the lowest-hash node among itself and
    its neighbours. This shrinks the graph by a constant factor, so a path of n nodes takes about
    log n progressively cheaper iterations. The loop ends when no edges remain.

    High-degree nodes do not cause skew: neighbours are aggregated map-side, and each lookup join
    spreads a high-degree node or a giant component's label across many tasks.
    """
    return materialize_result(
        edges_df.sparkSession, lambda: _label_components(edges_df), "components"
    )


def _label_components(edges_df: DataFrame) -> DataFrame:
    remaining_df = materialize(_simplify_edges(edges_df), "edges")
    mappings: list[DataFrame] = []
    while not mappings or not remaining_df.isEmpty():
        mapping_df = materialize(
            _min_hash_neighbours(remaining_df, seed=len(mappings)), "merges"
        )
        remaining_df = materialize(_contract_edges(remaining_df, mapping_df), "edges")
        mappings.append(mapping_df)
    labels_df = mappings.pop()
    while mappings:
        labels_df = materialize(_propagate_labels(labels_df, mappings.pop()), "labels")
    return labels_df


def _simplify_edges(edges_df: DataFrame) -> DataFrame:
    """Remove self-loops and deduplicate undirected edges."""
    valid_df = edges_df.where(col("a") != col("b"))
    return valid_df.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _min_hash_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""

    def sort_key(node: str) -> Column:
        return struct(xxhash64(lit(seed), node).alias("rank"), col(node).alias("node"))

    endpoints_df = edges_df.select(
        least(sort_key("a"), sort_key("b")).alias("first"),
        explode(array("a", "b")).alias("node"),
    )
    return endpoints_df.groupBy("node").agg(F.min("first")["node"].alias("component"))


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their representative nodes."""
    for endpoint in ("a", "b"):
        joined_df = lookup_join(
            edges_df, mapping_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges_df = joined_df.drop(endpoint).withColumnRenamed("component", endpoint)
    return _simplify_edges(edges_df)


def _propagate_labels(labels_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Resolve an earlier iteration's node mapping to the final component labels."""
    final_labels_df = labels_df.toDF("component", "final")
    return lookup_join(mapping_df, final_labels_df, ["component"]).select(
        "node", coalesce("final", "component").alias("component")
    )

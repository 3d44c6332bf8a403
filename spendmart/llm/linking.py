"""Link similar members within arbitrarily large groups, without enumerating all pairs.

Each task compares the members of one *tile* and emits a spanning forest of their matches, with at
most one edge per member. A small group is a single tile. A large group is split into blocks, and
each block is first compared with the group's *pivot*. Members connected to the pivot need no
further comparison with each other, so a large set of near duplicates takes linear work. Only the
remaining *unmatched* members are compared with every block of their group. No edge that affects
the connected components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendmart.llm.arrays import lengths_to_offsets
from spendmart.llm.frames import repartition_and_group, materialize_narrow
from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize

BLOCK_ROWS = 512
BLOCK_BYTES = 2 << 20

# Takes a tile's payloads and returns a predicate marking the candidates similar to a given member.
Comparison = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]


def build_group_edges(members: DataFrame, compare: Comparison) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all within-group matches.

    ``members`` has the columns ``group``, ``node``, a binary ``payload`` for ``compare``, and
    ``centrality``. The member with the highest centrality in a large group is its pivot.
    """
    members = materialize(members, "members")
    pivot = F.max(struct("centrality", "node"))["node"].alias("pivot")
    group_stats_df = members.groupBy("group").agg(
        _count_blocks(lit(True)).alias("n_blocks"), pivot
    )
    large_groups_df = materialize_narrow(
        group_stats_df.where(col("n_blocks") > 1), "large-groups"
    )
    members = lookup_join(members, large_groups_df, ["group"])

    n_blocks = coalesce("n_blocks", lit(1))
    blocks = when(col("node") == col("pivot"), sequence(lit(0), n_blocks - 1))
    blocks = blocks.otherwise(array(_assign_block(n_blocks)))
    tiles_df = members.withColumn("tile", explode(blocks)).withColumn(
        "connected", lit(False)
    )
    forest_df = _find_tile_components(
        tiles_df, col("node").eqNullSafe(col("pivot")), compare
    )
    if large_groups_df.isEmpty():
        return _edges(forest_df)

    forest_df = materialize(forest_df, "forest")
    large_members_df = members.where(col("pivot").isNotNull()).join(
        forest_df, ["group", "node"], "left"
    )
    is_connected = (coalesce("root", "node") == col("pivot")).alias("connected")
    large_members_df = materialize(
        large_members_df.select("group", "node", "payload", is_connected), "members"
    )
    return _edges(
        forest_df.unionByName(_link_unmatched_members(large_members_df, compare))
    )


def _link_unmatched_members(members: DataFrame, compare: Comparison) -> DataFrame:
    """Compare each unmatched block with itself, later unmatched blocks and all connected blocks."""
    block_counts_df = members.groupBy("group").agg(
        _count_blocks(~col("connected")).alias("n_stray"),
        _count_blocks(col("connected")).alias("n_connected"),
    )
    block_counts_df = materialize_narrow(
        block_counts_df.where(col("n_stray") > 0), "layout"
    )
    n_unmatched = col("n_stray")
    n_connected = col("n_connected")
    block = when(col("connected"), n_unmatched + _assign_block(n_connected))
    block = block.otherwise(_assign_block(n_unmatched))
    n_paired_blocks = when(col("connected"), n_unmatched).otherwise(
        n_unmatched + n_connected
    )
    tiles_df = (
        lookup_join(members, block_counts_df, ["group"], "inner")
        .withColumn("partner", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("tile", array(least(block, "partner"), greatest(block, "partner")))
    )
    return _find_tile_components(tiles_df, col("connected"), compare)


def _count_blocks(condition: Column) -> Column:
    n_bytes = F.sum(when(condition, length("payload")).otherwise(0))
    return ceil(greatest(count_if(condition) / BLOCK_ROWS, n_bytes / BLOCK_BYTES))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("group", "node"), n_blocks)


def _edges(forest_df: DataFrame) -> DataFrame:
    return forest_df.select(col("node").alias("a"), col("root").alias("b"))


def _find_tile_components(
    members: DataFrame, leads: Column, compare: Comparison
) -> DataFrame:
    """Return ``(group, node, root)`` for each member connected to an earlier one in its tile."""

    def build_forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = np.asarray(batch["members"].value_lengths())
            _, nodes, is_connected, payloads = batch["members"].flatten().flatten()
            nodes = np.asarray(nodes)
            is_connected = np.asarray(is_connected)
            roots = nodes.copy()
            for start, end in pairwise(lengths_to_offsets(tile_sizes).tolist()):
                n_connected = int(is_connected[start:end].sum())
                root_indices = _find_component_roots(
                    end - start, n_connected, compare(payloads[start:end])
                )
                roots[start:end] = nodes[start + root_indices]
            groups = np.repeat(np.asarray(batch["group"]), tile_sizes)
            edges = pa.record_batch({"group": groups, "node": nodes, "root": roots})
            yield edges.filter(nodes != roots)

    member = struct((~leads).alias("follows"), "node", "connected", "payload")
    return (
        repartition_and_group(members, "group", "tile")
        .agg(sort_array(collect_list(member)).alias("members"))
        .mapInArrow(build_forest, "group bigint, node bigint, root bigint")
    )


def _find_component_roots(
    size: int, n_connected: int, is_similar: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return each member's lowest reachable index. The first ``n_connected`` are already linked."""
    roots = np.arange(size)
    unvisited = np.arange(size)
    n_seeds = max(n_connected, 1)
    while len(unvisited):
        root = unvisited[0]
        frontier = unvisited[:n_seeds].tolist()
        unvisited = unvisited[n_seeds:]
        n_seeds = 1
        while frontier and len(unvisited):
            is_match = is_similar(frontier.pop(), unvisited)
            roots[unvisited[is_match]] = root
            frontier += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
    return roots

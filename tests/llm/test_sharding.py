"""Tests that the Feistel shuffle is bijective, uniform, deterministic and invertible."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from spendmart.llm import queries
from spendmart.llm.sharding import (
    FeistelPermutation,
    assign_shards,
    row_number_at,
    write_shards,
)
from spendmart.llm.tables import read_corpus_table
from tests.compare import collect_row_counts, get_formatted_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents, with_clashing_columns


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1025])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = FeistelPermutation(size, seed=7)
    shuffled = spark.range(size).withColumn("position", permutation.forward(col("id")))
    rows = shuffled.withColumn("back", permutation.backward(col("position"))).collect()
    assert sorted(row.position for row in rows) == list(range(size))
    assert all(row.back == row.id for row in rows)


def test_positions_are_uncorrelated_across_adjacent_rows_and_seeds(spark):
    positions = [FeistelPermutation(5000, seed).forward(col("id")) for seed in (1, 2)]
    ids, first, second = np.array(
        spark.range(5000).select("id", *positions).collect()
    ).T
    correlations = np.corrcoef([ids, first, second, np.roll(first, 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_edge_case_rows_get_contiguous_slots_regardless_of_partitioning(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 400_000]),
        *((None, text) for text in EDGE_CASE_TEXTS),
    ]
    rows += [(3, "tie"), *[(4, "copy")] * 9]
    sharded = assign_shards(documents(spark, rows), 4)
    assert collect_row_counts(sharded) == collect_row_counts(
        assign_shards(documents(spark, rows[::-1], n_parts=5), 4)
    )
    assert collect_row_counts(sharded.select("doc_id", "text")) == Counter(rows)
    assignments = sorted(sharded.select("slot", "shard").collect())
    assert assignments == [divmod(position, 4) for position in range(len(rows))]
    computed_row_number = row_number_at(col("shard"), col("slot"), len(rows), 4)
    assert sharded.where(computed_row_number != col("row_number")).isEmpty()


def test_row_numbers_follow_key_order_across_partitions(spark, many_slices):
    sharded = assign_shards(spark.range(500).repartition(4), 3, order_by=["id"])
    assert all(row.id == row.row_number for row in sharded.collect())


def test_shard_files_are_sorted_by_slot(spark, many_slices, tmp_path):
    write_shards(
        assign_shards(spark.range(101), 2, order_by=["id"]), str(tmp_path / "shards")
    )
    for shard, n_rows in enumerate((51, 50)):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))


def test_handles_column_name_collisions_and_empty_input(spark):
    row = assign_shards(with_clashing_columns(documents(spark, [(1, "a")])), 8).first()
    assert (row.row_number, row.shard, row.slot, row.key, row.position) == (
        0,
        0,
        0,
        *["extra"] * 2,
    )
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_shards_sample_corpus_without_python_udfs(spark, small_dir, written_plans):
    result = queries.shuffled_shards(spark, small_dir)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*written_plans, get_formatted_plan(result)])
    )
    rows = read_corpus_table(spark, small_dir, "documents").collect()
    texts = {row.doc_id: row.text.encode() for row in rows}
    assert {row[:3] for row in result.collect()} == {
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in texts.items()
    }
    assert collect_row_counts(result.select("law", "shard", "grown_shard")) == {
        ("rows", shard, None): result.count() // 8 for shard in range(8)
    }

"""Test the generic operators against brute-force reference implementations."""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, concat, count, desc, lit, md5, substring

from spendmart.functions.text import trigrams
from spendmart.operators.components import connected_components
from spendmart.operators.kmeans import refine_clusters
from spendmart.operators.membership import any_not_in
from spendmart.operators.ranking import rank_globally
from spendmart.operators.sessions import merge_sessions, time_slot
from spendmart.operators.similarity import (
    LshConfig,
    generate_candidate_pairs,
    find_similar_pairs,
)
from spendmart.sources.literals import literal_table
from tests import brute_force
from tests.builders import AS_OF
from tests.compare import assert_scalable_plan, collect_row_counts


def test_global_ranks_are_continuous_across_partitions(spark, many_slices):
    rng = random.Random(1)
    rows = [(key, Decimal(rng.randrange(-50, 50)) / 4) for key in range(400)]
    df = literal_table(spark, rows, "key int, cost decimal(20,2)")
    ranked = rank_globally(df, [desc("cost"), asc("key")], col("cost"))

    ordered = sorted(rows, key=lambda row: (-row[1], row[0]))
    running_totals = list(accumulate(cost for _, cost in ordered))
    assert set(collect_row_counts(ranked)) == {
        (*row, index + 1, running_totals[index], 400, running_totals[-1])
        for index, row in enumerate(ordered)
    }


@pytest.mark.parametrize("keys", [[], [1], [1, 1, 2], [1, None]])
@pytest.mark.parametrize("as_if_large", [False, True])
def test_any_not_in_follows_sql_null_semantics(spark, request, keys, as_if_large):
    if as_if_large:
        request.getfixturevalue("no_lookup_is_small")
    df = literal_table(
        spark, list(product([1, 2, 3, None], repeat=2)) * 2, "a int, b int"
    )
    lookup_a = literal_table(spark, [(key,) for key in keys], "a int")
    lookup_b = literal_table(spark, [(2,)], "b int")
    query = "FROM {rows} SELECT * WHERE a NOT IN (TABLE {first}) OR b NOT IN (TABLE {second})"
    expected = spark.sql(query, rows=df, first=lookup_a, second=lookup_b)

    unmatched = any_not_in(df, {"a": lookup_a, "b": lookup_b})
    assert_scalable_plan(unmatched)
    assert collect_row_counts(unmatched) == collect_row_counts(expected)


def test_connected_components_on_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        *(tuple(rng.sample(range(2000, 2400), 2)) for _ in range(200)),
        *[(3000, 3001), (3001, 3000), (3000, 3001)],
    ]
    degenerate_edges = [(4000, 4000), (None, 1), (None, None)]
    labels = connected_components(
        literal_table(spark, edges + degenerate_edges, "a int, b int")
    ).collect()

    nodes_by_component = {}
    for node, component in labels:
        nodes_by_component.setdefault(component, []).append(node)
    expected = brute_force.components(edges)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize(
    ("threshold", "tile_size"), [(0.8, 1000), (0.8, 3), (0.7, 3), (1.0, 1000)]
)
def test_similar_pairs_are_found_once_regardless_of_tile_size(
    spark, threshold, tile_size
):
    rng = random.Random(4)
    long_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    texts = [
        *(f"garden tools spring sale leads wave {wave}" for wave in range(40)),
        *["", "ab", "aaa", "aaaa", "😀🌱😀🌱", "🌱😀🌱😀"],
        *["two\nlines two\nlines", "two\nlines two"],
        *(long_text[start:end] for start in range(4) for end in range(8, 34)),
        *[long_text, long_text + "x", long_text[:1500] + long_text[:1500:-1]],
    ]
    df = literal_table(spark, [(text,) for text in (*texts, None)], "text string")
    pairs = find_similar_pairs(
        df, "text", threshold, LshConfig(miss_rate=1e-7, tile_size=tile_size)
    )
    actual = sorted((row.a.text, row.b.text, row.similarity) for row in pairs.collect())
    assert actual == brute_force.similar_pairs(texts, threshold)


def test_templated_texts_generate_few_candidate_pairs(spark):
    suffix = substring(md5(col("id").cast("string")), 1, 6)
    grams = trigrams(concat(lit("spring garden tools leads "), suffix))
    total_pairs = 2000 * 1999 / 2
    candidates = generate_candidate_pairs(
        spark.range(2000).withColumn("grams", grams), 0.8
    )
    assert candidates.count() < 0.01 * total_pairs


def test_sessions_from_time_buckets_match_sessions_from_events(spark):
    rng = random.Random(5)
    max_gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    gap_lengths = [
        timedelta(0),
        epsilon,
        max_gap / 3,
        max_gap - epsilon,
        max_gap,
        max_gap + epsilon,
        max_gap * 9,
    ]
    gaps = rng.choices(gap_lengths, k=300)
    timestamps = list(
        accumulate(gaps, initial=AS_OF.replace(year=1969, month=12, day=25))
    )
    expected = []
    for ts in timestamps:
        if expected and ts - expected[-1][1] <= max_gap:
            expected[-1] = (expected[-1][0], ts, expected[-1][2] + 1)
        else:
            expected.append((ts, ts, 1))

    events = literal_table(
        spark, [(1, ts) for ts in timestamps], "key int, at timestamp_ntz"
    )
    buckets = events.groupBy("key", time_slot(col("at"), max_gap)).agg(
        F.min("at").alias("start"), F.max("at").alias("end"), count("*").alias("n")
    )
    sessions = merge_sessions(buckets, ["key"], "start", "end", max_gap, [F.sum("n")])
    assert sorted(collect_row_counts(sessions.drop("key")).elements()) == expected


def test_kmeans_reseeds_empty_clusters(spark):
    corners = list(product((0, 10), repeat=2))
    rows = [(x + jitter, y, 0) for x, y in corners for jitter in (-0.5, 0.5)]
    points = literal_table(spark, rows, "x double, y double, cluster int")
    clustered = refine_clusters(points, ["x", "y"], k=4).collect()
    assert {row.cluster for row in clustered} == {0, 1, 2, 3}
    assert [row.distance for row in clustered] == [0.5] * 8


def test_kmeans_raises_if_not_converged(spark):
    points = literal_table(
        spark, [(x, int(x > 0)) for x in range(50)], "x double, cluster int"
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        refine_clusters(points, ["x"], k=2, max_passes=2)


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    points = literal_table(
        spark, [(0.1, 0), (0.1, 0), (0.1, 0), (0.1, 1)], "x double, cluster int"
    )
    distances = [row.distance for row in refine_clusters(points, ["x"], k=4).collect()]
    assert distances == pytest.approx([0] * 4)

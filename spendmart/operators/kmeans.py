"""Lloyd's k-means from a given assignment, so results are reproducible and no worse than it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    sqrt,
    struct,
    when,
)

Centroids = dict[int, list[float]]


def refine_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.001,
    max_passes: int = 300,
) -> DataFrame:
    """Refine the ``cluster`` column of ``df`` (0 to k - 1) and add each point's ``distance``.

    Each iteration runs one aggregation that returns k rows, so ``df`` should be materialized. The
    algorithm converges when the fraction of points closer to another centroid than to their own is
    at most ``tolerance``. ``distance`` is the Euclidean distance to the exact centroid of the
    returned cluster.
    """
    assignment = col("cluster")
    centroids, _ = _compute_cluster_stats(df, features, assignment, assignment)
    if not centroids:
        return df.withColumn("distance", lit(None).cast("double"))
    for _ in range(max_passes):
        seeds = _reseed_empty_cluster(df, features, centroids, k)
        new_assignment = _nearest_centroid(features, seeds)["cluster"]
        new_centroids, change_rate = _compute_cluster_stats(
            df, features, new_assignment, assignment
        )
        if change_rate <= tolerance and len(new_centroids) <= len(centroids):
            break
        assignment, centroids = new_assignment, new_centroids
    else:
        raise ArithmeticError(f"the clusters did not settle in {max_passes} passes")

    distances = [
        when(col("cluster") == cluster, sqrt(_squared_distance(features, centroid)))
        for cluster, centroid in centroids.items()
    ]
    return df.withColumn("cluster", assignment).withColumn(
        "distance", coalesce(*distances)
    )


def _compute_cluster_stats(
    df: DataFrame, features: Sequence[str], assignment: Column, prev_assignment: Column
) -> tuple[Centroids, float]:
    """Return the centroids for an assignment and the fraction of points that changed cluster."""
    stats = (
        df.select(*features, assignment.alias("now"), prev_assignment.alias("before"))
        .groupBy("now")
        .agg(
            array(*map(avg, features)).alias("centre"),
            count("*").alias("size"),
            count_if(col("now") != col("before")).alias("moved"),
        )
        .collect()
    )
    change_rate = sum(row.moved for row in stats) / max(
        sum(row.size for row in stats), 1
    )
    return {row.now: row.centre for row in sorted(stats)}, change_rate


def _reseed_empty_cluster(
    df: DataFrame, features: Sequence[str], centroids: Centroids, k: int
) -> Centroids:
    """Reseed one empty cluster with the point farthest from its nearest centroid."""
    empty_ids = set(range(k)) - set(centroids)
    if not empty_ids:
        return centroids
    sq_dist = _nearest_centroid(features, centroids)["squared_distance"]
    farthest, max_sq_dist = df.agg(
        max_by(array(*features), sq_dist), F.max(sq_dist)
    ).first()
    # A distance within floating-point error means there are fewer distinct points than clusters.
    return {**centroids, min(empty_ids): farthest} if max_sq_dist > 1e-24 else centroids


def _nearest_centroid(features: Sequence[str], centroids: Centroids) -> Column:
    candidates = [
        struct(
            _squared_distance(features, centroid).alias("squared_distance"),
            lit(cluster).alias("cluster"),
        )
        for cluster, centroid in centroids.items()
    ]
    return array_min(array(*candidates))


def _squared_distance(features: Sequence[str], centroid: Sequence[float]) -> Column:
    diffs = (
        col(feature) - coordinate for feature, coordinate in zip(features, centroid)
    )
    return sum(diff * diff for diff in diffs)

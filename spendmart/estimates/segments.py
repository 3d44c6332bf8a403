"""K-means segmentation of campaigns by weekday spend profile."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, floor, least, lit, when

from spendmart.estimates.inputs import get_valid_campaign_days
from spendmart.functions.money import ratio
from spendmart.models.star import StarSchema
from spendmart.operators.kmeans import refine_clusters
from spendmart.operators.ranking import rank_globally
from spendmart.sources.scratch import materialize

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def build_weekday_profiles(star: StarSchema, min_days: int = 2) -> DataFrame:
    """Compute each campaign's mean spend per weekday, normalized to sum to 1, and ``weekend_share``.

    Only campaigns with at least ``min_days`` valid days on every weekday have a profile.
    """

    def mean_cost(weekday: int) -> Column:
        cost = when(F.weekday("full_date") == weekday, col("total_ad_cost"))
        return when(count(cost) >= min_days, ratio(F.sum(cost), count(cost)))

    weekday_means = [
        mean_cost(index).alias(name) for index, name in enumerate(WEEKDAYS)
    ]
    weekly_total = sum(map(col, WEEKDAYS))
    return (
        get_valid_campaign_days(star)
        .groupBy("campaign_sk")
        .agg(*weekday_means)
        .dropna()
        .withColumns({day: col(day) / weekly_total for day in WEEKDAYS})
        .withColumn("weekend_share", col("saturday") + col("sunday"))
    )


def segment_campaigns(star: StarSchema, k: int = 4) -> DataFrame:
    """Cluster weekday profiles into ``k`` segments, with each profile's distance to its centroid.

    Clusters are seeded with equal-sized buckets by weekend share, the split an analyst would make
    manually, and k-means can only improve on it. The result is deterministic.
    """
    order = [asc("weekend_share"), asc("campaign_sk")]
    ranked = rank_globally(build_weekday_profiles(star), order, amount=lit(1))
    bucket = _ntile_bucket(col("position") - 1, col("overall_rows"), k).alias("cluster")
    profiles = materialize(
        ranked.select("campaign_sk", "weekend_share", *WEEKDAYS, bucket), "weeks"
    )
    return refine_clusters(profiles, WEEKDAYS, k).select(
        "campaign_sk", "weekend_share", col("cluster").alias("segment"), "distance"
    )


def _ntile_bucket(index: Column, n_rows: Column, k: int) -> Column:
    """Return the ntile bucket (0 to k - 1) of row ``index``; the first buckets get the remainder."""
    size = floor(n_rows / k)
    remainder = n_rows - size * k
    bucket_starts = [
        size * bucket + least(remainder, lit(bucket)) for bucket in range(1, k)
    ]
    return sum(((index >= start).cast("int") for start in bucket_starts), lit(0))

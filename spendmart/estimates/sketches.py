"""Approximate aggregations using bounded-size, mergeable sketches built independently per task."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
)

from spendmart.functions.dates import month_start
from spendmart.models.star import StarSchema

ACTIVITY_TABLE = "campaign_activity_sketches"


def build_activity_sketches(star: StarSchema, precision_bits: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of the campaigns with positive spend per platform and day.

    At 14 bits a sketch takes at most 16 KB and has a standard error of 0.8%.
    """
    return (
        star.campaign_days()
        .where(col("has_id") & (col("total_ad_cost") > 0))
        .groupBy("platform", "full_date")
        .agg(hll_sketch_agg("campaign_sk", precision_bits).alias("sketch"))
    )


def active_campaigns(
    sketches: DataFrame, star: StarSchema, window_days: int = 28
) -> DataFrame:
    """Estimate distinct active campaigns per calendar day and over the trailing ``window_days``.

    Both counts use only the stored daily sketches; only the small dimensions of ``star`` are read.
    """
    daily_col = "active_1d"
    rolling_col = f"active_{window_days}d"
    same_day_sketch = when(col("age") == 0, col("sketch"))
    counts = (
        sketches.withColumn("age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy("platform", date_add("full_date", col("age")).alias("full_date"))
        .agg(
            hll_sketch_estimate(hll_union_agg(same_day_sketch)).alias(daily_col),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(rolling_col),
        )
    )
    spine = star.for_each_platform(star.dates.select("full_date"))
    return spine.join(counts, ["platform", "full_date"], "left").fillna(
        0, [daily_col, rolling_col]
    )


def estimate_cost_quantiles(star: StarSchema, rank_error: float = 0.0005) -> DataFrame:
    """Estimate the p50, p90 and p99 of daily campaign spend per platform and month.

    Each is an actual daily total whose rank is off by at most ``rank_error`` of the group's rows.
    """
    quantiles = percentile_approx(
        "total_ad_cost", [0.5, 0.9, 0.99], math.ceil(1 / rank_error)
    )
    return (
        star.campaign_days()
        .where(isnotnull("total_ad_cost"))
        .groupBy("platform", month_start("full_date").alias("month"))
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p50", "p90", "p99"))
            ),
        )
    )


def find_heavy_hitter_campaigns(
    spend: DataFrame,
    min_share: float = 0.01,
    max_error: float = 0.001,
    tasks_per_merge: int = 500,
) -> DataFrame:
    """Find the campaigns that account for at least ``min_share`` of their platform's spend rows.

    A frequent-items sketch keeps a fixed number of counters per platform. For any input order, an
    estimate is off by less than ``max_error`` of the platform's rows, so every campaign at or above
    ``min_share`` is reported and none below ``min_share - 2 * max_error``. Per-task sketches are
    merged in two stages, because a single task could not merge hundreds of thousands of them.
    """
    top_k = lit(math.ceil(1 / (min_share - 2 * max_error)))
    n_counters = lit(math.ceil(4 / max_error))
    sketch = call_function("approx_top_k_accumulate", col("campaign_sk"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    frequent_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    return (
        spend.withColumn("task_group", floor(spark_partition_id() / tasks_per_merge))
        .groupBy("platform", "task_group")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
        .groupBy("platform")
        .agg(F.sum("n_rows").alias("platform_rows"), merged_sketch.alias("sketch"))
        .select("*", inline(frequent_items).alias("campaign_sk", "estimated_rows"))
        .where(col("estimated_rows") >= col("platform_rows") * (min_share - max_error))
        .select("campaign_sk", "platform", "platform_rows", "estimated_rows")
    )

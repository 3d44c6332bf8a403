"""Time series reports of spend per campaign.

All windows are partitioned by campaign. The fact table is already aggregated to one row per
campaign and day, so partition size is bounded by the number of dates even if a feed is skewed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    explode,
    get,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    to_date,
    unix_date,
    when,
)

from spendmart.functions.money import TOTAL_TYPE, zero_if_null, ratio, total
from spendmart.models.star import StarSchema


def rolling_spend(star: StarSchema, spans: Sequence[int] = (7, 28)) -> DataFrame:
    """Return gap-filled daily spend per campaign with rolling ``spans``-day and lifetime totals."""
    window = Window.partitionBy("campaign_sk").orderBy("full_date")
    fill_end_date = coalesce(date_sub(lead("full_date").over(window), 1), "full_date")
    facts = star.campaign_days().where("has_id").withColumn("until", fill_end_date)
    has_fact = col("days_since_fact") == 0
    daily_spend = facts.select(
        "campaign_sk",
        "total_ad_cost",
        posexplode(sequence("full_date", "until")).alias(
            "days_since_fact", "full_date"
        ),
    ).select(
        "campaign_sk",
        "full_date",
        has_fact.alias("has_fact"),
        zero_if_null(when(has_fact, col("total_ad_cost"))).alias("cost"),
    )
    frame = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative = daily_spend.withColumn(
        "lifetime_cost", F.sum("cost").over(frame).cast(TOTAL_TYPE)
    )

    def rolling_sum(span: int) -> Column:
        # Without gaps, a rolling total is the difference of two running totals.
        cost = col("lifetime_cost") - zero_if_null(
            lag("lifetime_cost", span).over(window)
        )
        return cost.cast(TOTAL_TYPE).alias(f"cost_{span}d")

    return cumulative.select(
        *daily_spend.columns, *map(rolling_sum, spans), "lifetime_cost"
    )


def flights(star: StarSchema, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each campaign's spend into flights (periods of activity between pauses).

    Days with positive spend belong to the same flight if they are at most ``max_gap_days`` apart,
    so by default a weekend without spend does not start a new flight.
    """
    window = Window.partitionBy("campaign_sk").orderBy("full_date")
    gap = col("gap")
    return (
        star.campaign_days()
        .where(col("has_id") & (col("total_ad_cost") > 0))
        .withColumn("gap", datediff("full_date", lag("full_date").over(window)))
        .withColumn(
            "flight", (count_if(gap > max_gap_days).over(window) + 1).cast("int")
        )
        .groupBy("campaign_sk", "flight")
        .agg(
            F.min("full_date").alias("start_date"),
            F.max("full_date").alias("end_date"),
            count("*").alias("active_days"),
            total("total_ad_cost").alias("flight_cost"),
            F.max(when(gap > max_gap_days, gap - 1)).alias("pause_days"),
        )
    )


def spikes(
    star: StarSchema,
    factor: int = 3,
    look_back_days: int = 28,
    min_history_days: int = 7,
) -> DataFrame:
    """Return the days when a campaign's spend exceeded ``factor`` times its trailing median."""
    cost = col("total_ad_cost")
    n = col("history_days")
    look_back_window = (
        Window.partitionBy("campaign_sk")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-look_back_days, -1)
    )
    # Integer cents are as exact as decimals, and several times cheaper to collect and sort.
    cents, history = col("cents"), col("history")
    twice_median = get(history, shiftright(n - 1, 1)) + get(history, shiftright(n, 1))
    median_cost = twice_median / 200
    return (
        star.campaign_days()
        .where(col("has_id") & cost.isNotNull())
        .withColumn("cents", (cost * 100).cast("bigint"))
        .withColumn("history", collect_list(cents).over(look_back_window))
        .withColumn("history_days", size(history))
        .where((n >= min_history_days) & (cents > array_min(history) * factor))
        .withColumn("history", sort_array(history))
        .where((cents * 2 > twice_median * factor) & (twice_median > 0))
        .select(
            "campaign_sk",
            "full_date",
            cost,
            n,
            median_cost.alias("median_cost"),
            ratio(cost, median_cost).alias("ratio"),
        )
    )


def spend_by_name_in_force(star: StarSchema, name_history: DataFrame) -> DataFrame:
    """Aggregate spend by the campaign name in effect at the end of each day.

    ``name_history`` is the output of ``build_name_history``. Spend that predates the first known
    name is attributed to that name. The as-of join unions each day's last rename with the fact
    rows and forward-fills it, which avoids a many-to-many join between versions and days.
    """
    versioned_name = struct("version", "campaign_name")
    # The first version also gets a row with a null date, which sorts before every fact row.
    day = to_date("valid_from")
    start_dates = when(col("version") == 1, array(lit(None), day)).otherwise(array(day))
    renames = (
        name_history.withColumn("full_date", explode(start_dates))
        .groupBy("campaign_sk", "full_date")
        .agg(F.max(versioned_name).alias("name"))
    )
    facts = star.campaign_days().select("campaign_sk", "full_date", "total_ad_cost")
    window = Window.partitionBy("campaign_sk").orderBy("full_date")
    return (
        facts.unionByName(renames, allowMissingColumns=True)
        .withColumn("in_force", F.max("name").over(window))
        .where(isnull("name") & isnotnull("in_force"))
        .groupBy("campaign_sk", "in_force.version", "in_force.campaign_name")
        .agg(
            count("*").alias("n_days"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
            total("total_ad_cost").alias("total_ad_cost"),
        )
    )

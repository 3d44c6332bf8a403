"""Spend aggregations for each dimension of the star schema.

To filter by campaign, platform or date, pass ``star.where(...)``. The campaign dimension grows
with the data, so it is never given a broadcast hint.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lit,
    struct,
    trunc,
    when,
)

from spendmart.functions.dates import month_start
from spendmart.functions.money import ratio
from spendmart.models.fact import FACT_MEASURES
from spendmart.models.spend import rolled_up_measures
from spendmart.models.star import StarSchema

GRAINS = ("day", "week", "month", "year")
SEASONAL_ATTRIBUTES = ("day_name", "is_weekend", "month")


def spend_by_campaign(star: StarSchema) -> DataFrame:
    """Return each campaign's total spend, date range and current name."""
    daily_spend = star.campaign_days()
    totals = daily_spend.groupBy("campaign_sk", "platform").agg(
        *rolled_up_measures(),
        count("*").alias("n_days"),
        F.min("full_date").alias("first_date"),
        F.max("full_date").alias("last_date"),
    )
    dimension_columns = ["campaign_sk", "platform", "campaign_id", "campaign_name"]
    metric_columns = [*FACT_MEASURES, "n_days", "first_date", "last_date"]
    return star.with_campaign_names(totals).select(*dimension_columns, *metric_columns)


def spend_by_platform(star: StarSchema) -> DataFrame:
    """Return each platform's spend, campaign count and share of total spend."""
    totals = star.fact.groupBy("platform_sk").agg(
        *rolled_up_measures(), count_distinct("campaign_sk").alias("n_campaigns")
    )
    grand_total = star.fact.agg(F.sum("total_ad_cost")).scalar()
    return totals.join(broadcast(star.platforms), "platform_sk").select(
        "platform_name",
        *FACT_MEASURES,
        "n_campaigns",
        ratio(col("total_ad_cost"), grand_total).alias("spend_share"),
    )


def spend_by_period(star: StarSchema, grains: Sequence[str] = GRAINS) -> DataFrame:
    """Aggregate spend at each time grain, keyed by period start date. Weeks start on Monday."""
    unknown_grains = set(grains) - {*GRAINS, "quarter"}
    if unknown_grains:
        raise ValueError(f"unknown grains: {sorted(unknown_grains)}")

    def build_period_struct(grain: str) -> Column:
        start = col("full_date") if grain == "day" else trunc("full_date", grain)
        return struct(lit(grain).alias("grain"), start.alias("period_start"))

    # Repartition by campaign so the distinct counts for all grains share a single shuffle.
    return (
        star.campaign_days()
        .repartition("campaign_sk")
        .select("*", inline(array(*map(build_period_struct, grains))))
        .groupBy("grain", "period_start")
        .agg(*rolled_up_measures(), count_distinct("campaign_sk").alias("n_campaigns"))
    )


def spend_seasonality(
    star: StarSchema, attributes: Sequence[str] = SEASONAL_ATTRIBUTES
) -> DataFrame:
    """Aggregate spend by platform and calendar attribute value across all years."""
    platform_days = (
        star.campaign_days(*attributes)
        .groupBy("platform", "full_date", *attributes)
        .agg(*rolled_up_measures())
        .withColumns(
            {attribute: col(attribute).cast("string") for attribute in attributes}
        )
    )
    return (
        platform_days.unpivot(
            ["platform", *FACT_MEASURES], list(attributes), "attribute", "value"
        )
        .groupBy("platform", "attribute", "value")
        .agg(*rolled_up_measures(), count("*").alias("n_days"))
        .withColumn("avg_daily_cost", ratio(col("total_ad_cost"), col("n_days")))
    )


def spend_drilldown(star: StarSchema) -> DataFrame:
    """Return the grand total, platform subtotals and campaign totals, labeled by ``level``."""
    campaign_totals = star.fact.groupBy("campaign_sk").agg(*rolled_up_measures())
    level = (
        when(grouping("platform") == 1, "total")
        .when(grouping("campaign_id") == 1, "platform")
        .otherwise("campaign")
    )
    return (
        campaign_totals.join(star.campaigns, "campaign_sk")
        .rollup("platform", "campaign_id")
        .agg(level.alias("level"), *rolled_up_measures())
        .select(
            "level", "platform", "campaign_id", "total_ad_cost", "number_of_records"
        )
    )


def dashboard_slice(
    star: StarSchema, *, platforms: Column, dates: Column, campaigns: Column
) -> DataFrame:
    """Return monthly spend per platform after applying a filter to each dimension."""
    return (
        star.where(campaigns=campaigns, platforms=platforms, dates=dates)
        .campaign_days()
        .groupBy("platform", month_start("full_date").alias("month"))
        .agg(*rolled_up_measures(), count_distinct("campaign_sk").alias("n_campaigns"))
    )

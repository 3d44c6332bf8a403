"""Campaign return on investment (ROI)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull, when

from spendmart.functions.dates import month_start
from spendmart.functions.money import zero_if_null, ratio_if_positive_base, total
from spendmart.models.star import StarSchema
from spendmart.operators.filters import having_values
from spendmart.reports.rankings import campaign_months


def campaign_roi(star: StarSchema, staged_revenue: DataFrame) -> DataFrame:
    """Compute each campaign's monthly ROI from its cost and attributed revenue.

    Both sides are aggregated to one row per campaign and month before the join to avoid double
    counting. ``coverage`` distinguishes a month without revenue from one whose revenue nets to 0.
    """
    join_keys = ["platform", "campaign_id", "month"]
    monthly_costs = star.with_campaign_names(campaign_months(star)).select(
        *join_keys, "total_ad_cost"
    )
    known_platforms = star.platforms.select(col("platform_name").alias("platform"))
    monthly_revenue = (
        having_values(staged_revenue, "campaign_id", "revenue", "order_date")
        .groupBy("platform", "campaign_id", month_start("order_date").alias("month"))
        .agg(total("revenue").alias("total_revenue"))
        .join(broadcast(known_platforms), "platform", "left_semi")
    )
    cost = zero_if_null("total_ad_cost")
    revenue = zero_if_null("total_revenue")
    coverage = (
        when(isnull("total_revenue"), "spend_only")
        .when(isnull("total_ad_cost"), "revenue_only")
        .otherwise("both")
    )
    return monthly_costs.join(monthly_revenue, join_keys, "full").select(
        *join_keys,
        cost.alias("cost"),
        revenue.alias("revenue"),
        ratio_if_positive_base(revenue - cost, cost).alias("roi"),
        coverage.alias("coverage"),
    )

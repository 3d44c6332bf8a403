"""Budget versus actual spend reports."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from spendmart.functions.dates import date_literal, month_start
from spendmart.functions.money import TOTAL_TYPE, sum_or_zero
from spendmart.models.spend import campaign_key
from spendmart.models.star import StarSchema


def get_effective_budgets(
    budget_lines: DataFrame, platforms: DataFrame, as_of: date
) -> DataFrame:
    """Return the latest ``budget`` per campaign and ``month`` set on or before ``as_of``.

    Months after ``as_of`` are excluded. A valid line has a known platform, a campaign id, a month
    and a non-negative amount. A null ``set_at`` sorts as oldest, and the highest ``budget_id``
    breaks ties.
    """
    month = month_start("budget_month").alias("month")
    cutoff = date_literal(as_of)
    known_platforms = platforms.select(col("platform_name").alias("platform"))
    return (
        budget_lines.where(
            isnotnull("campaign_id") & (col("amount") >= 0) & (month <= cutoff)
        )
        .where(isnull("set_at") | (to_date("set_at") <= cutoff))
        .join(broadcast(known_platforms), "platform", "left_semi")
        .groupBy("platform", "campaign_id", month)
        .agg(F.max(struct("set_at", "budget_id", "amount"))["amount"].alias("budget"))
        .withColumn("campaign_sk", campaign_key(col("campaign_id"), col("platform")))
    )


def budget_pacing(star: StarSchema, budget_lines: DataFrame, as_of: date) -> DataFrame:
    """Compare each campaign's actual and projected monthly spend with its budget at ``as_of``.

    The current month is projected at its month-to-date run rate. ``exceeded_on`` is the first day
    the month's cumulative spend exceeded the budget, even if credits later brought it back under.
    Each budget is unioned with its month's daily rows, so one window partition of at most 32 rows
    covers both spend and budget.
    """
    keys = ["campaign_sk", "month", "platform"]
    cost = col("total_ad_cost")
    budget = col("budget")
    daily_spend = (
        star.campaign_days()
        .where(cost.isNotNull() & (col("full_date") <= date_literal(as_of)))
        .withColumn("month", month_start("full_date"))
        .select(*keys, "full_date", cost)
    )
    month_window = Window.partitionBy(*keys)
    is_over_budget = F.sum(cost).over(month_window.orderBy("full_date")) > F.max(
        budget
    ).over(month_window)
    monthly_spend = (
        daily_spend.unionByName(
            get_effective_budgets(budget_lines, star.platforms, as_of),
            allowMissingColumns=True,
        )
        .withColumn("is_above", is_over_budget)
        .groupBy(*keys)
        .agg(
            F.max("campaign_id").alias("budgeted_id"),
            F.max(budget).alias("budget"),
            sum_or_zero(cost).alias("spent"),
            F.min(when(col("is_above"), col("full_date"))).alias("exceeded_on"),
        )
    )

    spent = col("spent")
    is_current_month = col("month") == date_literal(as_of.replace(day=1))
    run_rate_cost = (spent * monthrange(as_of.year, as_of.month)[1] / as_of.day).cast(
        TOTAL_TYPE
    )
    projected = when(is_current_month, run_rate_cost).otherwise(spent)
    status = (
        when(budget.isNull(), "unbudgeted")
        .when(spent > budget, "over")
        .when(projected > budget, "at_risk")
        .otherwise("within")
    )
    campaign_ids = star.campaigns.select("campaign_sk", "campaign_id")
    return monthly_spend.join(campaign_ids, "campaign_sk", "left").select(
        *keys,
        coalesce("campaign_id", "budgeted_id").alias("campaign_id"),
        budget,
        spent,
        projected.alias("projected_cost"),
        "exceeded_on",
        status.alias("status"),
    )

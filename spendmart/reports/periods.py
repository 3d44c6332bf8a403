"""Platform spend compared across weeks, months and holidays.

These reports have a row for every period in the date dimension, with or without spend. The fact
table is aggregated to platform totals first, so window sizes are bounded by the date dimension.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    day,
    explode,
    lag,
    lit,
    struct,
    weekday,
    when,
    year,
)

from spendmart.functions.dates import month_start, week_start
from spendmart.functions.money import (
    TOTAL_TYPE,
    zero_if_null,
    ratio,
    ratio_if_positive_base,
    sum_or_zero,
)
from spendmart.models.dimensions import mark_holidays
from spendmart.models.star import StarSchema


def platform_costs(star: StarSchema, period: Column, alias: str) -> DataFrame:
    """Return ``(platform, <alias>, cost)`` for every platform and period, filling gaps with 0.

    ``period`` maps ``full_date`` to the calendar period that contains it.
    """
    costs = (
        star.campaign_days()
        .groupBy("platform", period.alias(alias))
        .agg(F.sum("total_ad_cost").alias("cost"))
    )
    date_spine = star.for_each_platform(
        star.dates.select(period.alias(alias)).distinct()
    )
    return date_spine.join(costs, ["platform", alias], "left").withColumn(
        "cost", zero_if_null("cost")
    )


def platform_mix_by_week(
    star: StarSchema, platform_columns: Mapping[str, str]
) -> DataFrame:
    """Pivot weekly spend by platform and add each week's total and top-spending platform.

    ``platform_columns`` maps platform names to output column names.
    """
    cost, platform = col("cost"), col("platform")
    platform_aggs = [
        sum_or_zero(when(platform == name, cost)).alias(column)
        for name, column in platform_columns.items()
    ]
    leading_platform = F.min(when(cost > 0, struct(-cost, platform)))["platform"]
    return (
        platform_costs(star, week_start("full_date"), "week_start")
        .groupBy("week_start")
        .agg(
            *platform_aggs,
            sum_or_zero(cost).alias("total_ad_cost"),
            leading_platform.alias("leading_platform"),
        )
    )


def spend_growth(star: StarSchema) -> DataFrame:
    """Compute month-over-month and year-over-year growth and year-to-date spend per platform."""
    platform_window = Window.partitionBy("platform").orderBy("month")
    ytd_window = Window.partitionBy("platform", year("month")).orderBy("month")
    prior_month = lag("cost", 1).over(platform_window)
    prior_year = lag("cost", 12).over(platform_window)
    return platform_costs(star, month_start("full_date"), "month").withColumns(
        {
            "prior_month_cost": prior_month,
            "prior_year_cost": prior_year,
            "mom_growth": ratio_if_positive_base(
                col("cost") - prior_month, prior_month
            ),
            "yoy_growth": ratio_if_positive_base(col("cost") - prior_year, prior_year),
            "ytd_cost": F.sum("cost").over(ytd_window).cast(TOTAL_TYPE),
        }
    )


def spend_change_bridge(star: StarSchema) -> DataFrame:
    """Break down monthly spend changes by campaigns that started, stopped, increased or decreased.

    ``opening_cost + started + stopped + increased + decreased = closing_cost``.
    """
    prior_cost = col("before")
    current_cost = col("now")

    def sum_cost_at_lag(months_back: int) -> Column:
        return F.sum(when(col("months_back") == months_back, col("total_ad_cost")))

    # Explode each cost into its own month and the next (as opening cost) to avoid a self-join.
    month = add_months(month_start("full_date"), col("months_back")).alias("month")
    campaign_months = (
        star.campaign_days()
        .withColumn("months_back", explode(lit([0, 1])))
        .groupBy("campaign_sk", "platform", month)
        .agg(sum_cost_at_lag(1).alias("before"), sum_cost_at_lag(0).alias("now"))
    )
    components = {
        "opening_cost": prior_cost,
        "started": when(prior_cost.isNull(), current_cost),
        "stopped": when(current_cost.isNull(), -prior_cost),
        "increased": when(current_cost > prior_cost, current_cost - prior_cost),
        "decreased": when(current_cost < prior_cost, current_cost - prior_cost),
        "closing_cost": current_cost,
    }
    bridge = campaign_months.groupBy("platform", "month").agg(
        *(F.sum(amount).alias(name) for name, amount in components.items())
    )

    # The date dimension contains day 1 of every month after its first.
    min_date = star.dates.agg(F.min("full_date")).scalar()
    later_months = star.dates.where(
        (day("full_date") == 1) & (col("full_date") > min_date)
    )
    date_spine = star.for_each_platform(
        later_months.select(col("full_date").alias("month"))
    )
    zero_filled = {name: zero_if_null(name) for name in components}
    return date_spine.join(bridge, ["platform", "month"], "left").withColumns(
        zero_filled
    )


def holiday_spend_effect(
    star: StarSchema, holidays: DataFrame, weeks: int = 4
) -> DataFrame:
    """Compare each platform's spend on national holidays with non-holidays of the same weekday.

    The baseline covers up to ``weeks`` weeks before and after the holiday.
    """
    daily_spend = mark_holidays(
        platform_costs(star, col("full_date"), "full_date"), holidays
    )
    weekday_window = Window.partitionBy("platform", weekday("full_date")).orderBy(
        "full_date"
    )
    baseline_window = weekday_window.rowsBetween(-weeks, weeks)
    non_holiday_cost = when(~col("is_holiday"), col("cost"))
    baseline_days = count(non_holiday_cost).over(baseline_window)
    with_baseline = daily_spend.withColumns(
        {
            "baseline_days": baseline_days.cast("int"),
            "baseline_cost": ratio(
                F.sum(non_holiday_cost).over(baseline_window), baseline_days
            ),
        }
    )
    return with_baseline.where("is_holiday").select(
        "platform",
        col("full_date").alias("holiday_date"),
        col("cost").alias("holiday_cost"),
        "baseline_days",
        "baseline_cost",
        ratio_if_positive_base(col("cost"), col("baseline_cost")).alias("lift"),
    )

"""Campaign spend rankings, spend concentration and launch cohort analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, isnotnull, months_between, when

from spendmart.functions.dates import month_start
from spendmart.functions.money import TOTAL_TYPE, ratio, ratio_if_positive_base, total
from spendmart.models.star import StarSchema
from spendmart.operators.ranking import rank_globally, top_n_per_key


def campaign_months(star: StarSchema) -> DataFrame:
    """Sum ``total_ad_cost`` per campaign and month, excluding null campaign ids and null costs."""
    return (
        star.campaign_days()
        .where(col("has_id") & isnotnull("total_ad_cost"))
        .groupBy("campaign_sk", "platform", month_start("full_date").alias("month"))
        .agg(total("total_ad_cost").alias("total_ad_cost"))
    )


def top_campaigns_by_month(star: StarSchema, n: int = 10) -> DataFrame:
    """Return the top ``n`` campaigns by spend per platform and month, with their spend share."""
    keys = ["platform", "month"]
    costs = campaign_months(star)
    top_campaigns = top_n_per_key(
        costs, keys, [desc("total_ad_cost"), asc("campaign_sk")], n
    )
    group_costs = costs.groupBy(*keys).agg(F.sum("total_ad_cost").alias("group_cost"))
    return star.with_campaign_names(top_campaigns.join(group_costs, keys)).select(
        *keys,
        "position",
        "campaign_sk",
        "campaign_name",
        "total_ad_cost",
        ratio_if_positive_base(col("total_ad_cost"), col("group_cost")).alias(
            "spend_share"
        ),
    )


def spend_concentration(
    star: StarSchema, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank campaigns with positive spend, largest first, with cumulative share and an ABC tier.

    Campaigns go in tier A until the cumulative share reaches ``a_percent``, then in tier B until
    it reaches ``b_percent``.
    """
    cost = col("total_ad_cost")
    campaign_totals = (
        star.campaign_days()
        .where("has_id")
        .groupBy("campaign_sk")
        .agg(total(cost).alias("total_ad_cost"))
        .where(cost > 0)
    )
    ranked = rank_globally(campaign_totals, [cost.desc(), asc("campaign_sk")], cost)
    running_total = col("running_amount").cast(TOTAL_TYPE)
    grand_total = col("overall_amount").cast(TOTAL_TYPE)
    scaled_preceding_total = (running_total - cost) * 100
    tier = (
        when(scaled_preceding_total < grand_total * a_percent, "A")
        .when(scaled_preceding_total < grand_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "campaign_sk",
        "position",
        cost,
        running_total.alias("running_cost"),
        ratio(running_total, grand_total).alias("running_share"),
        tier.alias("tier"),
    )


def launch_cohorts(star: StarSchema) -> DataFrame:
    """Compute monthly retention and spend for campaign cohorts by platform and launch month.

    A campaign is active in any month with a positive cost, and its launch month is the first such
    month. ``retention`` is the share of a cohort that is active at a given ``age_months``.
    """
    launch_month = F.min("month").over(Window.partitionBy("campaign_sk"))
    age = months_between("month", "launch_month").cast("int").alias("age_months")
    # Every campaign in a cohort is active at age 0, so the maximum count is the cohort size.
    cohort_size = F.max("active_campaigns").over(
        Window.partitionBy("platform", "launch_month")
    )
    return (
        campaign_months(star)
        .where(col("total_ad_cost") > 0)
        .withColumn("launch_month", launch_month)
        .groupBy("platform", "launch_month", age)
        .agg(
            count("*").alias("active_campaigns"),
            total("total_ad_cost").alias("total_ad_cost"),
        )
        .withColumn("retention", ratio(col("active_campaigns"), cohort_size))
    )

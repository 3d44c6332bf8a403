"""Query entry points that run each report against a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendmart.functions.text import ascii_lower
from spendmart.models.history import build_name_history
from spendmart.models.revenue import stage_revenue
from spendmart.reports import budgets, periods, rankings, returns, timelines, totals
from spendmart.snapshot import load_spend_and_star, load_star
from spendmart.sources.feeds import FACEBOOK_ADS, GOOGLE_ADS, TIKTOK_ADS
from spendmart.sources.folders import read_budgets, read_holidays, read_revenue


def spend_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend per campaign, under its current name."""
    return totals.spend_by_campaign(load_star(spark, data_dir, with_names=True))


def spend_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spend and share of spend per platform."""
    return totals.spend_by_platform(load_star(spark, data_dir))


def spend_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per day, week, month and year."""
    return totals.spend_by_period(load_star(spark, data_dir))


def spend_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's spend per weekday, weekend flag and month of the year."""
    return totals.spend_seasonality(load_star(spark, data_dir))


def spend_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a spend rollup with the grand total, platform subtotals and campaign rows."""
    return totals.spend_drilldown(load_star(spark, data_dir, with_names=True))


def dashboard_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 2025 weekday spend on Google and TikTok lead, signup and trial campaigns."""
    return totals.dashboard_slice(
        load_star(spark, data_dir, with_names=True),
        platforms=col("platform_name").isin(GOOGLE_ADS.platform, TIKTOK_ADS.platform),
        dates=(col("year") == 2025) & ~col("is_weekend"),
        campaigns=ascii_lower(col("campaign_name")).rlike("leads|signups|trials"),
    )


def top_campaigns_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by spend per platform and month."""
    return rankings.top_campaigns_by_month(load_star(spark, data_dir, with_names=True))


def spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaigns by spend, with their cumulative share of the total."""
    return rankings.spend_concentration(load_star(spark, data_dir))


def campaign_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly campaign retention and spend for each launch cohort."""
    return rankings.launch_cohorts(load_star(spark, data_dir))


def platform_mix_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly spend pivoted to one column per platform."""
    platform_columns = {
        GOOGLE_ADS.platform: "google_cost",
        FACEBOOK_ADS.platform: "facebook_cost",
        TIKTOK_ADS.platform: "tiktok_cost",
    }
    return periods.platform_mix_by_week(load_star(spark, data_dir), platform_columns)


def spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month and year-over-year spend growth per platform."""
    return periods.spend_growth(load_star(spark, data_dir))


def spend_change_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly spend changes by started, stopped, increased and decreased campaigns."""
    return periods.spend_change_bridge(load_star(spark, data_dir))


def holiday_spend_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each platform's spend on national holidays with non-holidays of the same weekday."""
    return periods.holiday_spend_effect(
        load_star(spark, data_dir), read_holidays(spark, data_dir)
    )


def campaign_rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series per campaign, with 7-day, 28-day and lifetime totals."""
    return timelines.rolling_spend(load_star(spark, data_dir))


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's flights: periods of active spend between pauses."""
    return timelines.flights(load_star(spark, data_dir))


def spend_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a campaign spent more than three times its recent median."""
    return timelines.spikes(load_star(spark, data_dir))


def spend_by_name_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by the campaign name in effect on the spend date."""
    spend, star = load_spend_and_star(spark, data_dir)
    return timelines.spend_by_name_in_force(star, build_name_history(spend))


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly campaign spend with attributed revenue."""
    revenue = stage_revenue(read_revenue(spark, data_dir))
    return returns.campaign_roi(load_star(spark, data_dir, with_names=True), revenue)


def budget_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly campaign spend with budgets as of 2025-12-15 and project month-end spend."""
    star = load_star(spark, data_dir, with_names=True)
    return budgets.budget_pacing(
        star, read_budgets(spark, data_dir), date(2025, 12, 15)
    )

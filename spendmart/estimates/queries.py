"""Query entry points that run the sketches and models on a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spendmart.estimates import lines, predictions, sketches
from spendmart.estimates.accruals import estimate_pending_spend
from spendmart.estimates.seasons import fit_seasonal_indexes
from spendmart.estimates.segments import segment_campaigns
from spendmart.reports.queries import campaign_roi
from spendmart.snapshot import (
    SNAPSHOT_TIME,
    load_spend,
    load_star,
    publish_and_read_back,
)
from spendmart.sources.folders import read_holidays


def approx_active_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and rolling 28-day active campaign counts from stored daily sketches."""
    star = load_star(spark, data_dir)
    daily = publish_and_read_back(
        sketches.ACTIVITY_TABLE, sketches.build_activity_sketches(star)
    )
    return sketches.active_campaigns(daily, star)


def approx_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of daily campaign spend per platform and month."""
    return sketches.estimate_cost_quantiles(load_star(spark, data_dir))


def approx_heavy_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the campaigns that account for at least 1% of their feed's rows."""
    return sketches.find_heavy_hitter_campaigns(load_spend(spark, data_dir))


def campaign_spend_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each campaign's daily spend."""
    return lines.fit_spend_trends(load_star(spark, data_dir))


def revenue_response_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the elasticity of revenue with respect to spend on each platform."""
    return lines.fit_revenue_elasticity(campaign_roi(spark, data_dir))


def seasonal_index_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the month-of-year seasonality of spend, controlling for campaign mix."""
    return fit_seasonal_indexes(load_star(spark, data_dir))


def campaign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster campaigns into four segments by weekday spend profile."""
    return segment_campaigns(load_star(spark, data_dir))


def spend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast spend for the first two weeks of December 2025, with actuals for comparison."""
    return predictions.forecast_spend(
        load_star(spark, data_dir), start=date(2025, 12, 1)
    )


def impute_missing_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute costs for campaign-days without a parseable cost and for holdout test days."""
    return predictions.impute_costs(load_star(spark, data_dir))


def spend_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per campaign-day, adjusted for weekday, seasonality and holidays."""
    return predictions.score_anomalies(
        load_star(spark, data_dir), read_holidays(spark, data_dir)
    )


def pending_spend_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each platform's daily cost for the last four weeks, including late-arriving rows."""
    return estimate_pending_spend(load_spend(spark, data_dir), SNAPSHOT_TIME.date())

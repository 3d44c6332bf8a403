"""Least-squares regressions. Each is one aggregation of moments, with no per-group Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    log,
    regr_r2,
    regr_slope,
    unix_date,
    when,
)

from spendmart.estimates.inputs import get_valid_campaign_days
from spendmart.models.star import StarSchema


def fit_spend_trends(star: StarSchema, min_days: int = 14) -> DataFrame:
    """Fit each campaign's linear trend in USD per day, with the intercept at its first valid day."""
    day = unix_date("full_date")
    aggs = _linear_fit_aggregates(
        day, col("total_ad_cost").cast("double"), origin=F.min(day)
    )
    fits = (
        get_valid_campaign_days(star)
        .groupBy("campaign_sk")
        .agg(count("*").alias("n_days"), *aggs)
    )
    return fits.where(col("n_days") >= min_days)


def fit_revenue_elasticity(roi: DataFrame) -> DataFrame:
    """Estimate each platform's elasticity: the percent change in revenue per 1% increase in spend.

    This is the slope of log revenue on log cost, over ``campaign_roi`` rows where revenue and cost
    are both positive.
    """
    aggs = _linear_fit_aggregates(log("cost"), log("revenue"), origin=lit(0))
    return (
        roi.where((col("cost") > 0) & (col("revenue") > 0))
        .groupBy("platform")
        .agg(
            count("*").alias("n_points"),
            *aggs,
            (F.min("cost") < F.max("cost")).alias("varies"),
        )
        .where("varies")
        .drop("varies")
        .withColumnRenamed("slope", "elasticity")
    )


def _linear_fit_aggregates(x: Column, y: Column, origin: Column) -> list[Column]:
    """Return aggregates for slope, intercept at ``origin`` and R squared (null for constant y)."""
    y_varies = F.min(y) < F.max(y)
    slope = when(y_varies, regr_slope(y, x)).otherwise(0.0)
    return [
        slope.alias("slope"),
        (avg(y) - slope * (avg(x) - origin)).alias("intercept"),
        when(y_varies, regr_r2(y, x)).alias("r_squared"),
    ]

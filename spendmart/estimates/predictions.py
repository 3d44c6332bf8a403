"""Forecasting, imputation and anomaly detection based on expected campaign spend.

Forecasts and imputations include a naive baseline and holdout actuals with each estimate, so that
model accuracy can be evaluated on every run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    date_sub,
    day,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    median,
    sequence,
    sqrt,
    when,
)

from spendmart.estimates.inputs import (
    get_known_campaign_days,
    is_valid_cost,
    get_valid_campaign_days,
)
from spendmart.estimates.normal_spend import fit_calendar_effects, with_baseline_cost
from spendmart.functions.dates import date_literal
from spendmart.functions.money import ratio
from spendmart.models.dimensions import mark_holidays
from spendmart.models.star import StarSchema

# Prior for a campaign's log-scale standard deviation, and the prior's weight in days.
_PRIOR_SPREAD = 0.2
_PRIOR_DAYS = 10
# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826


def forecast_spend(
    star: StarSchema,
    start: date,
    horizon: int = 14,
    lookback_days: int = 28,
    min_days: int = 14,
) -> DataFrame:
    """Forecast the daily spend of active campaigns for ``horizon`` days from ``start``.

    A campaign is active if it has at least ``min_days`` valid days in the ``lookback_days`` before
    ``start``; ``baseline_cost`` is their mean. Spend on or after ``start`` is excluded from
    training and reported as ``actual_cost`` where available.
    """
    start_date = date_literal(start)
    valid_days = get_valid_campaign_days(star).withColumn("is_holiday", lit(False))
    is_future = col("full_date") >= start_date
    history = valid_days.where(~is_future).withColumnRenamed(
        "total_ad_cost", "known_cost"
    )
    active_campaigns = (
        history.where(col("full_date") >= date_sub(start_date, lookback_days))
        .groupBy("campaign_sk")
        .agg(count("*").alias("days"), F.sum("known_cost").alias("cost"))
        .where(col("days") >= min_days)
    )
    future_days = active_campaigns.select(
        "campaign_sk",
        explode(sequence(start_date, date_add(start_date, horizon - 1))).alias(
            "full_date"
        ),
        lit(False).alias("is_holiday"),
        ratio(col("cost"), col("days")).alias("baseline_cost"),
    )
    # Fit seasonality on all campaigns, but compute levels only for the active ones.
    active_history = history.join(active_campaigns, "campaign_sk", "left_semi")
    days = active_history.unionByName(future_days, allowMissingColumns=True)
    return (
        with_baseline_cost(days, fit_calendar_effects(history))
        .where(is_future)
        .join(valid_days.where(is_future), ["campaign_sk", "full_date"], "left")
        .select(
            "campaign_sk",
            col("full_date").alias("forecast_date"),
            "baseline_cost",
            col("total_ad_cost").alias("actual_cost"),
            col("normal_cost").alias("forecast_cost"),
        )
    )


def impute_costs(star: StarSchema, test_day_of_month: int = 15) -> DataFrame:
    """Impute costs for campaign-days with a ``missing`` cost and for one ``test`` day per month.

    Test-day costs are held out from training. ``baseline_cost`` is the campaign's mean.
    """
    cost = col("total_ad_cost")
    is_test = day("full_date") == test_day_of_month
    days = get_known_campaign_days(star).withColumns(
        {
            "kind": when(cost.isNull(), "missing").when(
                is_valid_cost() & is_test, "test"
            ),
            "known_cost": when(is_valid_cost() & ~is_test, cost),
            "is_holiday": lit(False),
        }
    )
    by_campaign = Window.partitionBy("campaign_sk")
    mean = ratio(
        F.sum("known_cost").over(by_campaign), count("known_cost").over(by_campaign)
    )
    return (
        with_baseline_cost(days, fit_calendar_effects(days))
        .withColumn("baseline_cost", mean)
        .where(isnotnull("kind"))
        .select(
            "campaign_sk",
            "full_date",
            "kind",
            cost.alias("actual_cost"),
            "baseline_cost",
            col("normal_cost").alias("estimated_cost"),
        )
    )


def score_anomalies(
    star: StarSchema, holidays: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Score every campaign-day with a known cost by its deviation from the expected cost.

    ``score`` is the log ratio of actual to expected cost, in robust standard deviations of that
    campaign: positive for overspend, negative for underspend. Credits and out-of-range charges are
    scored but excluded from training. A day is flagged if its absolute score exceeds ``threshold``
    and there are at least two other observations on the same weekday to compare it with.
    """
    cost = col("total_ad_cost")
    observed = get_known_campaign_days(star).where(cost.isNotNull())
    days = mark_holidays(observed, holidays).withColumn(
        "known_cost", when(is_valid_cost(), cost)
    )
    deviation = log(greatest(cost.cast("double"), lit(0.01)) / col("normal_cost"))

    by_campaign = Window.partitionBy("campaign_sk")
    n_days = count("*").over(by_campaign)
    robust_std = median(F.abs("deviation")).over(by_campaign) * _MAD_TO_SIGMA
    variance = (robust_std**2 * n_days + _PRIOR_SPREAD**2 * _PRIOR_DAYS) / (
        n_days + _PRIOR_DAYS
    )
    is_anomaly = (F.abs("score") > threshold) & (col("comparable_days") >= 2)
    return (
        with_baseline_cost(days, fit_calendar_effects(days))
        .withColumn("deviation", deviation)
        .withColumn("score", col("deviation") / sqrt(variance))
        .select(
            "campaign_sk",
            "full_date",
            "is_holiday",
            cost,
            col("normal_cost").alias("expected_cost"),
            "score",
            is_anomaly.alias("is_anomaly"),
        )
    )

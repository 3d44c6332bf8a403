"""Filters that select the fact rows used as training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from spendmart.functions.money import MAX_DAILY_COST
from spendmart.models.star import StarSchema


def is_valid_cost() -> Column:
    """Return whether a daily total is non-null, positive and at most ``MAX_DAILY_COST``."""
    return (col("total_ad_cost") > 0) & (col("total_ad_cost") <= MAX_DAILY_COST)


def get_known_campaign_days(star: StarSchema) -> DataFrame:
    """Return ``(campaign_sk, full_date, total_ad_cost)`` for fact rows with a campaign ID."""
    return (
        star.campaign_days()
        .where("has_id")
        .select("campaign_sk", "full_date", "total_ad_cost")
    )


def get_valid_campaign_days(star: StarSchema) -> DataFrame:
    """Return known campaign-days with a valid cost. Credits and billing errors would bias a fit."""
    return get_known_campaign_days(star).where(is_valid_cost())

"""Predefined name-matching queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.matching.names import families, find_similar_names
from spendmart.models.dimensions import (
    build_campaign_dimension,
    get_latest_observations,
)
from spendmart.snapshot import SNAPSHOT_TIME, load_spend


def similar_campaign_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of current campaign names that share at least 80% of their trigrams."""
    observations = get_latest_observations(load_spend(spark, data_dir))
    return find_similar_names(build_campaign_dimension(observations, SNAPSHOT_TIME))


def campaign_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's family (campaigns linked by shared names) and the family's spend."""
    return families(load_spend(spark, data_dir))

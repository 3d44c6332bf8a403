"""Exact and fuzzy matching of campaign names, after normalizing platform naming conventions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_distinct, lit, md5

from spendmart.functions.money import total
from spendmart.functions.text import clean_name
from spendmart.operators.components import connected_components
from spendmart.operators.filters import having_values
from spendmart.operators.lookups import lookup_join
from spendmart.operators.similarity import (
    DEFAULT_LSH_CONFIG,
    LshConfig,
    find_similar_pairs,
)
from spendmart.sources.scratch import materialize


def find_similar_names(
    campaigns: DataFrame,
    threshold: float = 0.8,
    lsh_config: LshConfig = DEFAULT_LSH_CONFIG,
) -> DataFrame:
    """Return pairs of distinct cleaned names that are likely misspellings of each other.

    ``campaigns`` is the campaign dimension. Names are deduplicated and counted first, so each is
    compared only once, however many campaigns share it.
    """
    name_counts = (
        campaigns.dropna(subset=["campaign_id", "campaign_name"])
        .groupBy(clean_name(col("campaign_name")).alias("name"))
        .agg(count("*").alias("campaigns"))
    )
    return find_similar_pairs(name_counts, "name", threshold, lsh_config).select(
        col("a.name").alias("name_a"),
        col("b.name").alias("name_b"),
        "similarity",
        col("a.campaigns").alias("campaigns_a"),
        col("b.campaigns").alias("campaigns_b"),
    )


def families(spend: DataFrame) -> DataFrame:
    """Group campaigns transitively linked by shared names and total each family's spend.

    Families are the connected components of a bipartite graph of campaigns and names, so a name
    used by n campaigns adds n edges rather than n squared. Each family is identified by its
    minimum ``campaign_sk``.
    """
    name_usage = (
        having_values(spend, "campaign_id")
        .groupBy("campaign_sk", "platform", "campaign_name")
        .agg(total("ad_cost").alias("cost"))
    )
    name_usage = materialize(name_usage, "name-usage")
    cleaned_name = clean_name(col("campaign_name"))
    edges = name_usage.where(cleaned_name != "").select(
        col("campaign_sk").alias("a"),
        concat(lit("name:"), md5(cleaned_name)).alias("b"),
    )
    components = connected_components(edges).withColumnRenamed("node", "campaign_sk")
    members = (
        name_usage.groupBy("campaign_sk", "platform")
        .agg(total("cost").alias("cost"))
        .join(components, "campaign_sk", "left")
        .withColumn("component", coalesce("component", "campaign_sk"))
    )
    members = materialize(members, "members")
    family_stats = members.groupBy("component").agg(
        F.min("campaign_sk").alias("family_sk"),
        count("*").alias("family_size"),
        count_distinct("platform").cast("int").alias("n_platforms"),
        total("cost").alias("family_cost"),
    )
    enriched = lookup_join(
        members, materialize(family_stats, "families"), ["component"]
    )
    return enriched.select(
        "campaign_sk", "family_sk", "family_size", "n_platforms", "family_cost"
    )

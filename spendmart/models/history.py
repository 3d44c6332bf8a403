"""Campaign name history (SCD Type 2), which the campaign dimension does not retain."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from spendmart.operators.filters import having_values
from spendmart.operators.ranking import SLICE, assign_range_slices
from spendmart.sources.scratch import materialize


def build_name_history(spend: DataFrame) -> DataFrame:
    """Build one row per campaign and name version, valid from its sync time until the next version.

    Reverting to an earlier name starts a new version. Rows missing an id, name or sync time carry
    no history and are excluded.

    A campaign can have an unbounded number of syncs and renames, so its timeline is split into
    range slices rather than processed in a single task. Name changes are detected within each
    slice, then merged across slices using one summary row per slice.
    """
    runs = materialize(
        _find_run_starts(_deduplicate_names_per_sync(spend)), "name-runs"
    )
    version = col("versions_before") + col("run") - col("continues")
    valid_to = coalesce("next_run_from", "next_slice_from")
    return (
        runs.join(_summarize_slice_boundaries(runs), ["campaign_sk", SLICE])
        .where(col("run") > col("continues"))
        .select(
            "campaign_sk",
            version.cast("int").alias("version"),
            "campaign_name",
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _deduplicate_names_per_sync(spend: DataFrame) -> DataFrame:
    """Keep one name per campaign and sync time, by highest ``raw_id`` and then highest name."""
    latest = F.max(struct("raw_id", "campaign_name"))
    return (
        having_values(spend, "campaign_id", "campaign_name", "synced_timestamp")
        .groupBy("campaign_sk", col("synced_timestamp").alias("valid_from"))
        .agg(latest["campaign_name"].alias("campaign_name"))
    )


def _find_run_starts(names: DataFrame) -> DataFrame:
    """Return the first row of each run of equal names in a slice, numbered from 1 in ``run``."""
    slice_window = Window.partitionBy("campaign_sk", SLICE).orderBy("valid_from")
    return (
        assign_range_slices(names, [col("campaign_sk"), col("valid_from")])
        .withColumn("name_before", lag("campaign_name").over(slice_window))
        .where(~col("campaign_name").eqNullSafe(col("name_before")))
        .drop("name_before")
        .withColumn("run", row_number().over(slice_window))
        .withColumn("next_run_from", lead("valid_from").over(slice_window))
    )


def _summarize_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute the per-slice values needed to merge a campaign's runs across slice boundaries.

    ``continues`` is 1 if the slice starts with the name the previous slice ended on, else 0.
    ``versions_before`` counts the versions in earlier slices, and ``next_slice_from`` is the start
    of the first version in a later slice.
    """
    slices = runs.groupBy("campaign_sk", SLICE).agg(
        count("*").alias("runs"),
        F.min(struct("valid_from", "next_run_from", "campaign_name")).alias("first"),
        max_by("campaign_name", "run").alias("last_name"),
    )
    campaign_window = Window.partitionBy("campaign_sk").orderBy(SLICE)
    preceding_window = campaign_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.partitionBy("campaign_sk").orderBy(desc(SLICE))
    following_window = following_window.rowsBetween(Window.unboundedPreceding, -1)

    continues = col("first.campaign_name").eqNullSafe(
        lag("last_name").over(campaign_window)
    )
    n_new_versions = col("runs") - col("continues")
    first_version_start = when(
        col("continues") == 0, col("first.valid_from")
    ).otherwise(col("first.next_run_from"))
    return slices.withColumn("continues", continues.cast("int")).select(
        "campaign_sk",
        SLICE,
        "continues",
        coalesce(F.sum(n_new_versions).over(preceding_window), lit(0)).alias(
            "versions_before"
        ),
        F.min(first_version_start).over(following_window).alias("next_slice_from"),
    )

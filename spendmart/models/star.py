"""Container for the star schema tables, derived from spend data or read from a warehouse."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, collect_list, explode, lit

from spendmart.models.dimensions import (
    DEFAULT_CALENDAR,
    CalendarOptions,
    get_boundary_dates,
    build_campaign_dimension,
    aggregate_observations,
    build_date_dimension,
    get_latest_observations,
    build_platform_dimension,
)
from spendmart.models.fact import build_campaign_performance
from spendmart.models.spend import (
    CAMPAIGN_PARTS,
    campaign_key,
    clustered_daily_spend,
    daily_spend,
    materialize_spend,
    with_campaign_key,
)
from spendmart.sources.feeds import FeedSpec
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Snapshot

CAMPAIGNS = "dim_campaigns"
PLATFORMS = "dim_platforms"
DATES = "dim_dates"
FACT = "fct_campaign_performance"
STAR_TABLES = (CAMPAIGNS, PLATFORMS, DATES, FACT)


@dataclass(frozen=True)
class StarSchema:
    """The daily spend fact table and its three dimensions."""

    campaigns: DataFrame
    platforms: DataFrame
    dates: DataFrame
    fact: DataFrame

    @classmethod
    def read(cls, snapshot: Snapshot) -> StarSchema:
        """Read all four tables from one snapshot, so they always come from the same build."""
        return cls(*map(snapshot.read, STAR_TABLES))

    def tables(self) -> dict[str, DataFrame]:
        """Return the four DataFrames keyed by table name."""
        return dict(
            zip(STAR_TABLES, (self.campaigns, self.platforms, self.dates, self.fact))
        )

    def dimensions(self) -> dict[str, DataFrame]:
        """Map each foreign key of the fact table to its dimension."""
        return {
            "campaign_sk": self.campaigns,
            "date_sk": self.dates,
            "platform_sk": self.platforms,
        }

    def where(
        self,
        *,
        campaigns: Column | None = None,
        platforms: Column | None = None,
        dates: Column | None = None,
    ) -> StarSchema:
        """Filter each dimension by its predicate and keep only the matching fact rows."""
        conditions = {
            "platform_sk": platforms,
            "date_sk": dates,
            "campaign_sk": campaigns,
        }
        dims, fact_df = self.dimensions(), self.fact
        for key, condition in conditions.items():
            if condition is not None:
                dims[key] = dims[key].where(condition)
                fact_df = fact_df.join(dims[key], key, "left_semi").select(
                    *self.fact.columns
                )
        return StarSchema(
            dims["campaign_sk"], dims["platform_sk"], dims["date_sk"], fact_df
        )

    def campaign_days(self, *date_attributes: str) -> DataFrame:
        """Return fact rows with ``full_date``, ``platform``, ``has_id`` and any date attributes.

        ``has_id`` is false for spend with no campaign ID. The surrogate key for such spend depends
        only on the platform, which avoids a join with the large campaign dimension. The two small
        dimensions are broadcast. The grain is one row per campaign per day, which bounds the size
        of any window partitioned by campaign.
        """
        dates_df = self.dates.select("date_sk", "full_date", *date_attributes)
        platforms_df = self.platforms.select(
            "platform_sk",
            col("platform_name").alias("platform"),
            campaign_key(lit(None), col("platform_name")).alias("no_id_sk"),
        )
        return (
            self.fact.join(broadcast(dates_df), "date_sk")
            .join(broadcast(platforms_df), "platform_sk", "left")
            .withColumn("has_id", ~col("campaign_sk").eqNullSafe(col("no_id_sk")))
            .drop("no_id_sk")
        )

    def with_campaign_names(self, df: DataFrame) -> DataFrame:
        """Join on ``campaign_sk`` to add ``campaign_id`` and the current ``campaign_name``."""
        names_df = self.campaigns.select("campaign_sk", "campaign_id", "campaign_name")
        return df.join(names_df, "campaign_sk")

    def for_each_platform(self, df: DataFrame) -> DataFrame:
        """Repeat calendar rows once per ``platform``, so periods with no spend still have a row."""
        names = self.platforms.agg(collect_list("platform_name")).scalar()
        return df.withColumn("platform", names).withColumn(
            "platform", explode("platform")
        )


def derive_star(
    spend_df: DataFrame,
    specs: Iterable[FeedSpec],
    as_of: datetime,
    *,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
    with_names: bool = True,
    is_stored: bool = False,
    read_once: bool = False,
) -> StarSchema:
    """Derive all four tables from spend data with one parse and one large shuffle of narrow rows.

    The input is materialized to scratch storage unless ``is_stored`` marks it as already stored.
    It is then aggregated by campaign (with the latest name) and by campaign and day (without
    names). Every table is cheap to build from these two aggregates. Set ``with_names=False`` if
    the campaign dimension will not be read: rows are then aggregated as they are parsed, and
    reading that dimension would require a second parse.

    Use ``read_once`` for builds that write all four tables. The fact table is built directly from
    the shuffle output without materializing the daily aggregate, and the date dimension is built
    from each campaign's first and last dates without rescanning the input.
    """
    if with_names:
        spend_df = spend_df if is_stored else materialize_spend(spend_df)
        campaigns_df = aggregate_observations(
            spend_df, CAMPAIGN_PARTS, with_span=read_once
        )
        observations_df = with_campaign_key(materialize(campaigns_df, "campaigns"))
        daily_df = clustered_daily_spend(spend_df, observations_df)
    else:
        daily_df = daily_spend(spend_df)
        observations_df = get_latest_observations(spend_df)
    if read_once:
        date_source_df = get_boundary_dates(observations_df) if with_names else spend_df
    else:
        date_source_df = daily_df = materialize(daily_df, "daily")
    platforms_df = build_platform_dimension(spend_df.sparkSession, specs, as_of)
    dates_df = build_date_dimension(date_source_df, as_of, calendar)
    return StarSchema(
        campaigns=build_campaign_dimension(observations_df, as_of),
        platforms=platforms_df,
        dates=dates_df,
        fact=build_campaign_performance(
            daily_df, dates_df, platforms_df, as_of, sort=read_once
        ),
    )

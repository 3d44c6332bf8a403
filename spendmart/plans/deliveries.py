"""Incrementally update the full star schema from daily deliveries.

The target stores the spend rows alongside the feeds and the star schema. A delivery parses only its
own lines and scans the stored spend rows twice: once for the rows it replaces, and once for those
of the affected campaigns and campaign-days. It recomputes these and writes only the changed rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    every,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from spendmart.functions.dates import CREATED_AT, UPDATED_AT, build_time, date_literal
from spendmart.functions.keys import surrogate_key
from spendmart.functions.money import total
from spendmart.models.dimensions import (
    DEFAULT_CALENDAR,
    CalendarOptions,
    campaign_columns,
    build_campaign_dimension,
    build_date_dimension,
    get_latest_observations,
    sighting,
)
from spendmart.models.fact import FACT_MEASURES, build_campaign_performance
from spendmart.models.spend import daily_spend, spend_rows
from spendmart.models.star import CAMPAIGNS, DATES, FACT, PLATFORMS, derive_star
from spendmart.operators.unions import tagged_union
from spendmart.plans.build import save_build_options, read_calendar_options
from spendmart.plans.raw_tables import merge_lines, write_feeds
from spendmart.session import run_concurrently
from spendmart.sources.feeds import STANDARD_FEEDS, Feeds, FeedSpec
from spendmart.sources.literals import literal_table
from spendmart.sources.patches import IS_NEW
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Snapshot, Warehouse

SPEND_ROWS = "spend_rows"
# The last delivery that inserted or updated each fact row; rows no delivery has changed are absent.
FACT_CHANGES = "fact_changes"

_ROW_KEYS = ("platform", "raw_id")
_DAY_KEYS = ("campaign_sk", "ad_date")
_FACT_KEYS = ("campaign_sk", "date_sk")
_CAMPAIGN_VALUES = ("campaign_id", "campaign_name", "platform")
# Flag columns that record why a delivery needs a stored spend row.
_ON_TOUCHED_DAY = "on_touched_day"
_ON_MOVED_DAY = "on_moved_day"
_MAY_NAME = "may_name"


def initialize_star(
    feeds: Feeds,
    target: Warehouse,
    as_of: datetime | None = None,
    *,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
) -> None:
    """Run the initial load of the feeds, spend rows and star schema that deliveries update."""
    empty_changes = literal_table(
        target.spark, [], "campaign_sk string, date_sk string, day date"
    )
    with target.next_release() as snapshot:
        write_feeds(snapshot, feeds)
        snapshot.write(SPEND_ROWS, spend_rows(feeds))
        spend = snapshot.read(SPEND_ROWS)
        star = derive_star(
            spend,
            feeds,
            build_time(as_of),
            calendar=calendar,
            is_stored=True,
            read_once=True,
        )
        snapshot.write_all({**star.tables(), FACT_CHANGES: empty_changes})
        save_build_options(snapshot, calendar)


def apply_delivery(
    lines: DataFrame,
    target: Warehouse,
    day: date,
    as_of: datetime | None = None,
    specs: Sequence[FeedSpec] = STANDARD_FEEDS,
) -> None:
    """Merge the lines delivered on ``day`` into the stored feeds and update the star schema.

    The four resulting tables match a full rebuild except for build times: a correction may rename a
    campaign, delete a campaign or a fact row, or shift the calendar's date range. The update is
    atomic and idempotent, so an interrupted delivery can be rerun and a repeated one is a no-op.
    """
    as_of = build_time(as_of)
    with target.next_release() as snapshot:
        delivered = lines.where(col("delivery_date") == date_literal(day))
        merged = merge_lines(snapshot, delivered, specs)
        upserts = materialize(spend_rows(merged, keep=["action"]), "added")
        if upserts.isEmpty():
            return
        delta = _patch_spend(snapshot, upserts)
        date_changes = _refresh_calendar(snapshot, delta, as_of)
        affected_campaigns = _find_affected_campaigns(snapshot, delta)

        keys_by_flag = {
            _ON_TOUCHED_DAY: materialize(
                delta.select(*_DAY_KEYS).distinct(), "touched"
            ),
            _ON_MOVED_DAY: date_changes.select("ad_date"),
            _MAY_NAME: affected_campaigns.select("campaign_sk").distinct(),
        }
        spend = materialize(
            snapshot.read_flagged(SPEND_ROWS, keys_by_flag), "concerned"
        )
        refreshes = (
            lambda: _refresh_campaigns(snapshot, spend, affected_campaigns, as_of),
            lambda: _refresh_fact(
                snapshot, _find_changed_days(spend, delta, date_changes), as_of, day
            ),
        )
        run_concurrently(target.spark, lambda refresh: refresh(), refreshes)


def _patch_spend(snapshot: Snapshot, upserts: DataFrame) -> DataFrame:
    """Upsert the spend rows and return the new and replaced rows, distinguished by ``IS_NEW``."""
    updated_keys = upserts.where(col("action") == "updated").select(*_ROW_KEYS)
    replaced_df = snapshot.read_matching(SPEND_ROWS, updated_keys).withColumn(
        IS_NEW, lit(False)
    )
    snapshot.patch(SPEND_ROWS, _ROW_KEYS, upserts)
    new_df = upserts.drop("action").withColumn(IS_NEW, lit(True))
    return materialize(replaced_df.unionByName(new_df), "delta")


def _refresh_calendar(
    snapshot: Snapshot, delta: DataFrame, as_of: datetime
) -> DataFrame:
    """Update the date dimension if needed and return each added or removed ``ad_date``.

    ``drops`` is true for removed dates. The stored dimension is used instead of scanning historical
    spend, unless a correction may have removed the last row on one of its boundary dates.
    """
    options = read_calendar_options(snapshot)
    stored_dates = snapshot.read(DATES)
    source_df = stored_dates.select(col("full_date").alias("ad_date")).unionByName(
        delta.select("ad_date", IS_NEW), allowMissingColumns=True
    )

    def boundary_may_be_empty(agg_fn: Callable[[Column], Column]) -> Column:
        ad_date, is_new = col("ad_date"), col(IS_NEW)
        has_removed_row = agg_fn(when(~is_new, ad_date)).eqNullSafe(agg_fn(ad_date))
        return has_removed_row & ~agg_fn(when(is_new, ad_date)).eqNullSafe(
            agg_fn(ad_date)
        )

    boundary_aggs = (F.min, F.max) if options.days is None else (F.min,)
    if any(source_df.agg(*map(boundary_may_be_empty, boundary_aggs)).first()):
        source_df = snapshot.read(SPEND_ROWS)
    new_dates = materialize(build_date_dimension(source_df, as_of, options), "dates")
    date_changes = (
        tagged_union({"old": stored_dates, "new": new_dates}, "calendar")
        .groupBy(col("full_date").alias("ad_date"))
        .agg(count("*").alias("count"), every(col("calendar") == "old").alias("drops"))
        .where(col("count") == 1)
        .drop("count")
    )
    if date_changes.isEmpty():
        # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins to it.
        return date_changes.limit(0)
    snapshot.write(DATES, new_dates)
    return date_changes


def _find_affected_campaigns(snapshot: Snapshot, delta: DataFrame) -> DataFrame:
    """Find campaigns that a delivery may add, rename or delete, with any stored row as ``before``.

    A campaign is unchanged if its latest delta row is a new row that matches the dimension: either
    that row now supplies the name, or the row that previously supplied it still exists.
    """
    observation = struct(sighting().alias("row"), IS_NEW)
    latest_df = get_latest_observations(delta, observation).select(
        "campaign_sk",
        "platform",
        f"sighting.{IS_NEW}",
        col("sighting.row").alias("sighting"),
    )
    latest_df = materialize(
        latest_df.select(*campaign_columns(), IS_NEW), "touched-campaigns"
    )
    attributes = struct(*_CAMPAIGN_VALUES)
    stored_df = snapshot.read_matching(CAMPAIGNS, latest_df.select("campaign_sk"))
    stored_df = stored_df.select("campaign_sk", attributes.alias("before"))
    is_unchanged = col(IS_NEW) & attributes.eqNullSafe(col("before"))
    affected = latest_df.join(stored_df.hint("merge"), "campaign_sk", "left").where(
        ~is_unchanged
    )
    return materialize(affected.select(*stored_df.columns), "unsettled-campaigns")


def _refresh_campaigns(
    snapshot: Snapshot, spend: DataFrame, affected_campaigns: DataFrame, as_of: datetime
) -> None:
    recomputed_df = build_campaign_dimension(
        get_latest_observations(spend.where(_MAY_NAME)), as_of
    )
    recomputed_df = recomputed_df.withColumn("after", struct(*_CAMPAIGN_VALUES))
    joined_df = affected_campaigns.join(
        recomputed_df.hint("merge"), "campaign_sk", "left"
    )
    changes = joined_df.where(~col("before").eqNullSafe(col("after")))
    _apply_changes(snapshot, CAMPAIGNS, ["campaign_sk"], changes, isnull("after"))


def _find_changed_days(
    spend: DataFrame, delta: DataFrame, date_changes: DataFrame
) -> DataFrame:
    """Find campaign-days whose measures changed, or whose date entered or left the date dimension.

    The previous measures are derived from the unchanged and replaced rows, so a single aggregation
    computes both the old and new values without reading the stored fact table.
    """
    old_columns = {"ad_cost": "old_cost", "raw_id": "old_id"}
    current_df = spend.where(col(_ON_TOUCHED_DAY) | col(_ON_MOVED_DAY)).withColumns(
        {old: when(~col(IS_NEW), col(column)) for column, old in old_columns.items()}
    )
    replaced_df = delta.where(~col(IS_NEW)).drop(IS_NEW).withColumnsRenamed(old_columns)
    daily_totals = daily_spend(
        current_df.unionByName(replaced_df, allowMissingColumns=True),
        total("old_cost").alias("old_total"),
        count("old_id").alias("old_records"),
        count(IS_NEW).alias("n_rows"),
    )
    total_unchanged = col("total_ad_cost").eqNullSafe(col("old_total"))
    count_unchanged = col("number_of_records") == col("old_records")
    return (
        daily_totals.join(broadcast(date_changes), "ad_date", "left")
        .where(~(total_unchanged & count_unchanged) | isnotnull("drops"))
        .withColumn("is_gone", (col("n_rows") == 0) | col("drops").eqNullSafe(True))
        .select(*_DAY_KEYS, "platform", *FACT_MEASURES, "is_gone")
    )


def _refresh_fact(
    snapshot: Snapshot, changed_days: DataFrame, as_of: datetime, day: date
) -> None:
    def build_fact_rows(df: DataFrame) -> DataFrame:
        dates = snapshot.read(DATES)
        platforms = snapshot.read(PLATFORMS)
        return build_campaign_performance(df.drop("date_sk"), dates, platforms, as_of)

    # Compute the surrogate key directly, since removed dates are no longer in the date dimension.
    changes = changed_days.withColumn("date_sk", surrogate_key(col("ad_date")))
    upserts = _apply_changes(
        snapshot, FACT, _FACT_KEYS, changes, col("is_gone"), build_fact_rows
    )
    snapshot.patch(
        FACT_CHANGES, _FACT_KEYS, upserts.withColumn("day", date_literal(day))
    )


def _apply_changes(
    snapshot: Snapshot,
    table: str,
    keys: Sequence[str],
    changes: DataFrame,
    is_deleted: Column,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Delete the rows matching ``is_deleted``, upsert the rest, and return the upserted rows."""
    changes = materialize(changes, table)
    upserts = transform(changes.where(~is_deleted))
    snapshot.patch(table, keys, upserts, gone=changes.where(is_deleted))
    return upserts

"""The three dimensions of the star schema: campaigns, platforms and dates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from spendmart.functions.dates import (
    ISO_WEEK,
    WeekStyle,
    audit_timestamps,
    calendar_attributes,
    time_literal,
)
from spendmart.functions.keys import surrogate_key
from spendmart.sources.feeds import FeedSpec
from spendmart.sources.literals import literal_table

CALENDAR_DAYS = 730
NATIONAL_AREA = "national"

_BELOW_ANY_ID = Decimal(-(2**63) - 1)
_ROOM_FOR_IDS = Decimal(2**65)
_DATE_RANGE_AGGREGATES = {"first_date": F.min, "last_date": F.max}


@dataclass(frozen=True)
class CalendarOptions:
    """Options for building the date dimension; see :func:`calendar` and :func:`mark_holidays`."""

    days: int | None = CALENDAR_DAYS
    style: WeekStyle = ISO_WEEK
    holidays: DataFrame | None = None


DEFAULT_CALENDAR = CalendarOptions()


def sighting(synced: str = "synced_timestamp", raw_id: str = "raw_id") -> Column:
    """Build a spend row's campaign observation: a struct ordered so the maximum is the latest.

    Structs compare field by field with nulls first. The maximum can be computed incrementally (per
    task, day or batch) and does not depend on row order.
    """
    return struct(synced, raw_id, "campaign_name", "campaign_id")


def get_latest_observations(
    rows: DataFrame, observation: Column | None = None
) -> DataFrame:
    """Return each campaign's latest observation as ``(campaign_sk, platform, sighting)``.

    ``rows`` must be spend rows, unless ``observation`` gives a precomputed :func:`sighting` column.
    """
    latest = F.max(sighting() if observation is None else observation).alias("sighting")
    return rows.groupBy("campaign_sk", "platform").agg(latest)


def aggregate_observations(
    spend: DataFrame, keys: Sequence[str], *, with_span: bool = False
) -> DataFrame:
    """Return each campaign's ``n_rows`` and a ``sighting`` struct with its id and current name.

    Taking the maximum of a struct forces a sort aggregate over all rows in a task, names included,
    which spills on large tasks. Numeric columns support hash aggregation, so rows are first
    pre-aggregated to one per campaign and name, and only those are sorted. ``keys`` must include
    ``campaign_id``.

    ``with_span`` adds each campaign's first and last spend date, for :func:`get_boundary_dates`.
    """
    epoch, sort_key = _sync_sort_keys(spend)
    date_aggregates = _DATE_RANGE_AGGREGATES if with_span else {}
    per_name = spend.groupBy(*keys, "campaign_name", epoch.alias("epoch")).agg(
        F.max(sort_key).alias("place"),
        count("*").alias("n_rows"),
        *(agg_fn("ad_date").alias(name) for name, agg_fn in date_aggregates.items()),
    )
    return per_name.groupBy(*keys).agg(
        F.max(sighting("epoch", "place")).alias("sighting"),
        F.sum("n_rows").alias("n_rows"),
        *(agg_fn(name).alias(name) for name, agg_fn in date_aggregates.items()),
    )


def get_boundary_dates(campaigns: DataFrame) -> DataFrame:
    """Return each campaign's first and last ``ad_date``, enough to build the full calendar."""
    return campaigns.select(explode(array(*_DATE_RANGE_AGGREGATES)).alias("ad_date"))


def campaign_columns() -> list[Column]:
    """Return the campaign dimension's descriptive columns for rows with a ``sighting`` struct."""
    return [
        col("campaign_sk"),
        col("sighting.campaign_id"),
        col("sighting.campaign_name"),
        col("platform"),
    ]


def build_campaign_dimension(observations: DataFrame, as_of: datetime) -> DataFrame:
    """Build one row per campaign with its current name, from :func:`get_latest_observations`.

    History is overwritten (SCD Type 1), and the current name is kept even if it is null or empty.
    """
    return observations.select(*campaign_columns()).withColumns(audit_timestamps(as_of))


def build_platform_dimension(
    spark: SparkSession, specs: Iterable[FeedSpec], as_of: datetime
) -> DataFrame:
    """Build one row per feed spec, including feeds that have delivered no data."""
    platforms = literal_table(
        spark,
        [(spec.platform, spec.description) for spec in specs],
        "platform_name string, platform_description string",
    )
    key = surrogate_key(col("platform_name")).alias("platform_sk")
    return platforms.select(key, "*").withColumns(audit_timestamps(as_of))


def calendar(
    spend: DataFrame, days: int | None = CALENDAR_DAYS, style: WeekStyle = ISO_WEEK
) -> DataFrame:
    """Generate consecutive dates from the earliest ``ad_date``, with their key and attributes.

    The calendar covers ``days`` days, or ends at the latest ``ad_date`` if ``days`` is None. It is
    empty if the input has no dates. Years have four digits, which bounds its size in either case.
    """
    if days is not None and days < 1:
        raise ValueError(f"a calendar needs at least one day, not {days}")
    start_date = F.min("ad_date")
    end_date = F.max("ad_date") if days is None else date_add(start_date, days - 1)
    date_range = spend.agg(start_date.alias("first"), end_date.alias("last"))
    full_date = col("full_date")
    return (
        date_range.select(explode(sequence("first", "last")).alias("full_date"))
        .select(surrogate_key(full_date).alias("date_sk"), full_date)
        .withColumns(calendar_attributes(full_date, style))
    )


def build_date_dimension(
    spend: DataFrame, as_of: datetime, options: CalendarOptions = DEFAULT_CALENDAR
) -> DataFrame:
    """Build the date dimension. ``is_holiday`` is always false if no holidays are provided."""
    days = calendar(spend, options.days, options.style).withColumn(
        "is_holiday", lit(False)
    )
    if options.holidays is not None:
        days = mark_holidays(days, options.holidays).drop("holiday_name")
    return days.withColumns(audit_timestamps(as_of))


def mark_holidays(
    days: DataFrame, holidays: DataFrame, area: str = NATIONAL_AREA
) -> DataFrame:
    """Set ``is_holiday`` and ``holiday_name`` on calendar days, using one area's holidays.

    Holidays are deduplicated by date, keeping the name that sorts first, and then broadcast.
    """
    area_holidays = (
        holidays.where(col("area") == area)
        .groupBy("holiday_date")
        .agg(F.min("holiday_name").alias("holiday_name"))
    )
    joined = days.join(
        broadcast(area_holidays), col("full_date") == col("holiday_date"), "left"
    )
    return joined.select(
        *(column for column in days.columns if column != "is_holiday"),
        col("holiday_date").isNotNull().alias("is_holiday"),
        "holiday_name",
    )


def _sync_sort_keys(spend: DataFrame) -> tuple[Column, Column]:
    """Return an epoch and a sort key that together order rows exactly as sync time and id do.

    All timestamps with a four-digit year share one epoch; any other value, including null, is its
    own epoch. The sort key packs the microseconds since the epoch (high-order) and the id
    (low-order) into one decimal. Feeds with non-standard timestamp or id types fall back to struct
    comparison.
    """
    synced = col("synced_timestamp")
    raw_id = col("raw_id")
    dtypes = dict(spend.dtypes)
    if (dtypes["synced_timestamp"], dtypes["raw_id"]) != ("timestamp_ntz", "bigint"):
        return synced.isNotNull(), struct(synced, raw_id)
    min_time = time_literal(datetime.min)
    max_time = time_literal(datetime.max)
    epoch = when(synced.between(min_time, max_time), min_time).otherwise(synced)
    microseconds = ((synced - epoch).cast("decimal(18,6)") * 1_000_000).cast(
        "decimal(18,0)"
    )
    id_sort_key = coalesce(raw_id.cast("decimal(19,0)"), lit(_BELOW_ANY_ID))
    return epoch, coalesce(microseconds, lit(0)) * lit(_ROOM_FOR_IDS) + id_sort_key

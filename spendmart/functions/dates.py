"""Calendar attributes and build timestamp helpers.

Timestamps are timezone-naive and represent UTC. Nothing here depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofweek,
    lit,
    month,
    regexp_extract,
    to_date,
    trunc,
    weekday,
    weekofyear,
    year,
)

CREATED_AT = "dbt_created_at"
UPDATED_AT = "dbt_updated_at"

_SYNC_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


@dataclass(frozen=True)
class WeekStyle:
    """Weekday numbering and naming options. The default is ISO: Monday = 1 to Sunday = 7.

    ``sunday_zero`` numbers days from Sunday = 0 to Saturday = 6, and ``short_names`` abbreviates
    ``Monday`` to ``Mon``, for compatibility with dashboards built on those conventions.
    """

    sunday_zero: bool = False
    short_names: bool = False


ISO_WEEK = WeekStyle()


def calendar_attributes(
    date_col: Column, style: WeekStyle = ISO_WEEK
) -> dict[str, Column]:
    """Return the date attribute expressions used in reports, keyed by column name.

    ``week`` is the ISO week while ``year`` is the calendar year, so 2024-12-30 has year 2024 and
    week 1. Group by :func:`week_start` rather than by ``(year, week)``.
    """
    iso_weekday = weekday(date_col) + 1
    return {
        "year": year(date_col),
        "month": month(date_col),
        "week": weekofyear(date_col),
        "day_of_week": dayofweek(date_col) - 1 if style.sunday_zero else iso_weekday,
        "day_name": date_format(date_col, "EEE" if style.short_names else "EEEE"),
        "is_weekend": iso_weekday >= 6,
    }


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def parse_sync_time(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` timestamp, returning null for any other input."""
    return regexp_extract(text, _SYNC_TIME_PATTERN, 0).try_cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds, as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(19,6)")


def build_time(as_of: datetime | None = None) -> datetime:
    """Return the naive UTC time for a run's audit columns and checks: ``as_of``, or else now."""
    dt = as_of or datetime.now(timezone.utc)
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def date_literal(day: date) -> Column:
    """Build a date literal that is independent of the system time zone and calendar."""
    return lit(day.isoformat()).cast("date")


def time_literal(dt: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``F.lit`` would shift it by the system time zone."""
    return lit(build_time(dt).isoformat()).cast("timestamp_ntz")


def audit_timestamps(as_of: datetime) -> dict[str, Column]:
    """Return the created and updated audit columns for a new table, both set to the build time."""
    return {CREATED_AT: time_literal(as_of), UPDATED_AT: time_literal(as_of)}

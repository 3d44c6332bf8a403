"""The full build: from raw feeds to the four published tables of the star schema."""

from __future__ import annotations

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spendmart.functions.dates import UPDATED_AT, WeekStyle, build_time
from spendmart.functions.money import total
from spendmart.models.changes import diff_totals, diff_rows
from spendmart.models.dimensions import DEFAULT_CALENDAR, CalendarOptions
from spendmart.models.fact import FACT_MEASURES
from spendmart.models.spend import union_staged_feeds
from spendmart.models.staging import register_staged_views
from spendmart.models.star import FACT, StarSchema, derive_star
from spendmart.operators.unions import tagged_union
from spendmart.sources.feeds import Feeds
from spendmart.sources.warehouse import Snapshot, Warehouse

HOLIDAYS_TABLE = "holiday_calendar"

_OPTIONS_TABLE = "build_options"


def build_star(
    source: Feeds,
    target: Warehouse,
    as_of: datetime | None = None,
    *,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
    strict: bool = False,
) -> StarSchema:
    """Build the star schema from the full feeds, publish it, and return the stored tables.

    The staged feeds remain registered as temporary views. All four tables share one build time and
    are replaced atomically. An interrupted build publishes nothing, so readers still see the
    previous tables and the build can simply be rerun.

    Data quality checks do not gate this build; see ``spendmart.plans.publish`` for that variant.
    """
    with target.next_release() as snapshot:
        spend = union_staged_feeds(
            register_staged_views(source, strict=strict).values()
        )
        star = derive_star(
            spend, source, build_time(as_of), calendar=calendar, read_once=True
        )
        snapshot.write_all(star.tables())
        save_build_options(snapshot, calendar, strict)
    return StarSchema.read(snapshot)


def rebuild_star(
    source: Feeds,
    target: Warehouse,
    as_of: datetime | None = None,
    *,
    calendar: CalendarOptions | None = None,
    strict: bool | None = None,
) -> DataFrame:
    """Run the scheduled full refresh and return the stored fact rows that it changed.

    The feeds are reread in full, so late-arriving rows update their original spend date. Omitted
    options default to those of the target's last build.
    """
    previous = target.current()
    strict = was_strict(previous) if strict is None else strict
    calendar = calendar or read_calendar_options(previous)
    new = build_star(
        source, target, as_of, calendar=calendar, strict=strict
    ).campaign_days()
    old = (
        StarSchema.read(previous).campaign_days()
        if FACT in previous.tables
        else new.limit(0)
    )
    keys = ["campaign_sk", "full_date"]
    totals = (df.select(*keys, *FACT_MEASURES) for df in (old, new))
    return diff_totals(*diff_rows(*totals, stored_by="campaign_sk"), keys)


def save_build_options(
    snapshot: Snapshot, calendar: CalendarOptions, strict: bool = False
) -> None:
    """Save the build options in the snapshot so later builds and deliveries can reuse them."""
    snapshot.notes[_OPTIONS_TABLE] = {
        "days": calendar.days,
        "style": asdict(calendar.style),
        "holidays": calendar.holidays is not None,
        "strict": strict,
    }
    if calendar.holidays is not None:
        snapshot.write(HOLIDAYS_TABLE, calendar.holidays)


def read_calendar_options(snapshot: Snapshot) -> CalendarOptions:
    """Return the last build's calendar options, or the defaults if there was no build."""
    options = snapshot.notes.get(_OPTIONS_TABLE)
    if not options:
        return DEFAULT_CALENDAR
    holidays = snapshot.read(HOLIDAYS_TABLE) if options["holidays"] else None
    return CalendarOptions(options["days"], WeekStyle(**options["style"]), holidays)


def was_strict(snapshot: Snapshot) -> bool:
    """Whether the last build stopped on unreadable values."""
    return snapshot.notes.get(_OPTIONS_TABLE, {}).get("strict", False)


def describe_star(target: Warehouse) -> DataFrame:
    """Return each published table's row count and build time, plus the fact table's total cost."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        cost = col("total_ad_cost") if name == FACT else lit(None)
        return df.agg(
            count("*").alias("n_rows"),
            total(cost).alias("total_ad_cost"),
            F.min(UPDATED_AT).alias("built_at"),
        )

    tables = StarSchema.read(target.current()).tables()
    return tagged_union(
        {name: describe_table(name, tables[name]) for name in tables}, "table_name"
    )

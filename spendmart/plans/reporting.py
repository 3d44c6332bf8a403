"""Scheduled refresh of the reporting extract from the raw feeds."""

from __future__ import annotations

from datetime import datetime

from spendmart.models.dimensions import CalendarOptions
from spendmart.plans.build import build_star, read_calendar_options, was_strict
from spendmart.plans.export import export_extract
from spendmart.sources.feeds import Feeds
from spendmart.sources.warehouse import Warehouse


def refresh_reporting(
    feeds: Feeds,
    target: Warehouse,
    extract_path: str,
    as_of: datetime | None = None,
    *,
    calendar: CalendarOptions | None = None,
) -> str:
    """Rebuild the star schema, replace the extract at a fixed path, and return its directory.

    If ``calendar`` is omitted, the previous build's calendar length, week style and holidays are
    reused. ``extract_path`` can be any directory and is all that consumers need:
    ``read_extract(Warehouse(spark, extract_path))`` returns only the latest extract.
    """
    previous = target.current()
    calendar = calendar or read_calendar_options(previous)
    star = build_star(
        feeds, target, as_of, calendar=calendar, strict=was_strict(previous)
    )
    return export_extract(
        star, Warehouse(target.spark, extract_path), with_holidays=True
    )

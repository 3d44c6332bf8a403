"""Build and report on a validated star schema from advertising-spend JSON feeds using Spark."""

from spendmart.models.dimensions import CalendarOptions
from spendmart.models.spend import spend_rows
from spendmart.models.star import StarSchema
from spendmart.plans.build import build_star, rebuild_star
from spendmart.plans.publish import publish_if_sound
from spendmart.quality.quarantine import quarantine_feeds
from spendmart.quality.suite import check_target
from spendmart.session import create_session
from spendmart.sources.feeds import (
    STANDARD_FEEDS,
    FeedSpec,
    read_catalog_feeds,
    read_feeds,
    read_stored_feeds,
)
from spendmart.sources.warehouse import Warehouse

__all__ = [
    "STANDARD_FEEDS",
    "CalendarOptions",
    "FeedSpec",
    "StarSchema",
    "Warehouse",
    "build_star",
    "check_target",
    "create_session",
    "publish_if_sound",
    "quarantine_feeds",
    "read_catalog_feeds",
    "read_feeds",
    "read_stored_feeds",
    "rebuild_star",
    "spend_rows",
]

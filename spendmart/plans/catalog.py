"""Build from a catalog's raw tables into a database whose views point to the latest build."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from spendmart.models.dimensions import CalendarOptions
from spendmart.models.staging import create_staged_views
from spendmart.plans.build import build_star, read_calendar_options
from spendmart.plans.publish import publish_if_sound
from spendmart.quality.report import QualityReport
from spendmart.sources.feeds import STANDARD_FEEDS, FeedSpec, read_catalog_feeds
from spendmart.sources.warehouse import Warehouse


def get_database_warehouse(spark: SparkSession, database: str) -> Warehouse:
    """Return the warehouse at the database's location, creating the database if needed."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    details = dict(
        spark.sql("DESCRIBE DATABASE IDENTIFIER(:name)", {"name": database}).collect()
    )
    return Warehouse(spark, details["Location"])


def refresh_catalog(
    spark: SparkSession,
    source_database: str,
    target_database: str,
    as_of: datetime | None = None,
    *,
    specs: Sequence[FeedSpec] = STANDARD_FEEDS,
    calendar: CalendarOptions | None = None,
    gated: bool = False,
) -> QualityReport | None:
    """Build the star schema and register its tables and the staged feeds as persistent views.

    The staging views always reflect the current source data; the star views reflect the last build.
    ``calendar`` defaults to that of the last build. A ``gated`` build returns its quality report,
    and publishes nothing if any check reports an error.
    """
    for spec in specs:
        # The session caches file listings and would miss files added by other writers.
        spark.catalog.refreshTable(f"{source_database}.{spec.raw_table}")
    feeds = read_catalog_feeds(spark, source_database, specs)
    target = get_database_warehouse(spark, target_database)
    calendar = calendar or read_calendar_options(target.current())

    report = None
    if gated:
        report = publish_if_sound(feeds, target, as_of, calendar=calendar).report
    else:
        build_star(feeds, target, as_of, calendar=calendar)
    if report is None or report.passed:
        create_staged_views(spark, source_database, target_database, specs)
        target.register_views(target_database)
    return report

"""Write-audit-publish: publish a build only if it passes the data quality checks."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from spendmart.functions.dates import build_time
from spendmart.models.dimensions import DEFAULT_CALENDAR, CalendarOptions
from spendmart.models.spend import materialize_spend, spend_rows, split_spend_by_feed
from spendmart.models.star import StarSchema, derive_star
from spendmart.operators.unions import union_all
from spendmart.plans.build import save_build_options
from spendmart.quality.checks import ERROR
from spendmart.quality.report import QualityReport
from spendmart.quality.suite import HAS_PAYLOAD, check_star, mark_payloads
from spendmart.sources.feeds import Feeds
from spendmart.sources.warehouse import Snapshot, Warehouse


@dataclass(frozen=True)
class PublishResult:
    """Result of a gated build. ``built`` stays readable in this session, even if unpublished."""

    built: StarSchema
    report: QualityReport
    # Snapshot of the target immediately after the publish attempt.
    release: Snapshot

    @property
    def published(self) -> bool:
        """Whether the built tables were published to the target."""
        return self.report.passed

    def summary(self) -> DataFrame:
        """Return each table's publish status and built and stored row counts, for a run log."""

        def summarize_table(table: str, df: DataFrame) -> DataFrame:
            stored_count = lit(0)
            if table in self.release.tables:
                stored_count = self.release.read(table).agg(count("*")).scalar()
            return df.agg(count("*").alias("built_rows")).select(
                lit(table).alias("table_name"),
                lit(self.report.totals[ERROR]).cast("bigint").alias("error_checks"),
                lit(self.published).alias("published"),
                "built_rows",
                stored_count.cast("bigint").alias("stored_rows"),
            )

        return union_all(
            summarize_table(table, df) for table, df in self.built.tables().items()
        )


def publish_if_sound(
    source: Feeds,
    target: Warehouse,
    as_of: datetime | None = None,
    *,
    calendar: CalendarOptions = DEFAULT_CALENDAR,
) -> PublishResult:
    """Build the star schema in a temporary warehouse and publish it if the standard checks pass.

    If no check reports an error, the table directories are moved into the target and replace all
    four tables atomically; warnings never block publishing. Otherwise the target is left untouched.
    """
    as_of = build_time(as_of)
    with Warehouse.temporary(target.spark).next_release() as temp_snapshot:
        # The build and the feed checks both read the spend rows; materialize to read payloads once.
        spend = materialize_spend(spend_rows(mark_payloads(source), keep=[HAS_PAYLOAD]))
        star = derive_star(
            spend, source, as_of, calendar=calendar, is_stored=True, read_once=True
        )
        temp_snapshot.write_all(star.tables())
        built_star = StarSchema.read(temp_snapshot)
        report = check_star(
            source,
            split_spend_by_feed(spend, source, keep=[HAS_PAYLOAD]),
            built_star,
            as_of,
        )
    if not report.passed:
        return PublishResult(built_star, report, target.current())
    with target.next_release() as snapshot:
        snapshot.adopt(temp_snapshot)
        save_build_options(snapshot, calendar)
    return PublishResult(StarSchema.read(snapshot), report, snapshot)

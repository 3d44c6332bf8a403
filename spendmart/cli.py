"""Build, check and maintain the advertising-spend star schema.

The exit status is 1 if a check ended as an error, so that a scheduler can stop what follows.
"""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import SparkSession

from spendmart.models.dimensions import CalendarOptions
from spendmart.models.star import StarSchema
from spendmart.plans import daily_spend, deliveries, raw_tables
from spendmart.plans.build import build_star, read_calendar_options
from spendmart.plans.catalog import get_database_warehouse, refresh_catalog
from spendmart.plans.export import export_extract
from spendmart.plans.layout import publish_for_lookups
from spendmart.plans.publish import publish_if_sound
from spendmart.plans.reporting import refresh_reporting
from spendmart.quality.checks import PASS
from spendmart.quality.quarantine import quarantine_feeds
from spendmart.quality.replay import replay_quarantine
from spendmart.quality.report import QualityReport
from spendmart.quality.suite import check_target
from spendmart.reports import budgets, periods, rankings, timelines, totals
from spendmart.session import create_session
from spendmart.sources.feeds import (
    STANDARD_FEEDS,
    Feeds,
    FeedSpec,
    read_feeds,
    read_stored_feeds,
)
from spendmart.sources.folders import HOLIDAY_SCHEMA, read_budgets, read_inbox
from spendmart.sources.warehouse import ENVIRONMENTS, Warehouse
from spendmart.streaming import rows, summaries
from spendmart.streaming.runner import stream_feeds

_REPORTS = {
    "spend_by_campaign": totals.spend_by_campaign,
    "spend_by_platform": totals.spend_by_platform,
    "spend_by_period": totals.spend_by_period,
    "spend_seasonality": totals.spend_seasonality,
    "spend_drilldown": totals.spend_drilldown,
    "spend_growth": periods.spend_growth,
    "spend_change_bridge": periods.spend_change_bridge,
    "top_campaigns_by_month": rankings.top_campaigns_by_month,
    "spend_concentration": rankings.spend_concentration,
    "campaign_cohorts": rankings.launch_cohorts,
    "campaign_rolling_spend": timelines.rolling_spend,
    "campaign_flights": timelines.flights,
    "spend_spikes": timelines.spikes,
}
_FEED_STREAMS = {
    "daily_spend": summaries.track_daily_spend,
    "campaigns": summaries.track_campaigns,
    "defects": summaries.monitor_defects,
    "sync_runs": summaries.track_sync_runs,
    "first_deliveries": rows.append_first_deliveries,
}


@dataclass(frozen=True)
class _RunContext:
    """The Spark session, parsed arguments, inputs and target of one CLI invocation."""

    spark: SparkSession
    args: argparse.Namespace

    @property
    def specs(self) -> tuple[FeedSpec, ...]:
        return (*STANDARD_FEEDS, *self.args.add_feed)

    @property
    def target(self) -> Warehouse:
        return Warehouse.for_environment(
            self.spark, self.args.warehouse, self.args.target
        )

    @property
    def star(self) -> StarSchema:
        return StarSchema.read(self.target.current())

    @property
    def feeds(self) -> Feeds:
        source_warehouse = Warehouse(self.spark, self.args.source)
        if source_warehouse.current().tables:
            return read_stored_feeds(source_warehouse, self.specs)
        return read_feeds(self.spark, self.args.source, self.specs)

    @property
    def today(self) -> date | None:
        return self.args.as_of.date() if self.args.as_of else None

    def calendar(self, target: Warehouse | None = None) -> CalendarOptions:
        """Return the calendar options of the target's last build, with CLI overrides applied."""
        options = read_calendar_options((target or self.target).current())
        if self.args.days:
            days = None if self.args.days == "all" else int(self.args.days)
            options = replace(options, days=days)
        if self.args.holidays:
            holidays = self.spark.read.schema(HOLIDAY_SCHEMA).parquet(
                self.args.holidays
            )
            options = replace(options, holidays=holidays)
        return options


def _land(run: _RunContext) -> None:
    """Replace the raw tables with the delivered lines."""
    raw_tables.land_lines(read_inbox(run.spark, run.args.source), run.target, run.specs)


def _upsert(run: _RunContext) -> None:
    """Merge the delivered lines into the raw tables, and into daily spend if that is stored."""
    has_daily_spend = daily_spend.DAILY_SPEND.name in run.target.current().tables
    job = daily_spend.apply_corrections if has_daily_spend else raw_tables.upsert_lines
    job(read_inbox(run.spark, run.args.source), run.target, run.specs)


def _compact(run: _RunContext) -> None:
    """Store the feeds reduced to the latest version of each row id."""
    raw_tables.compact_feeds(run.feeds, run.target)


def _quarantine(run: _RunContext) -> None:
    """Split the feeds into clean raw tables and a quarantine."""
    quarantine_feeds(run.feeds, run.target, run.today)


def _replay(run: _RunContext) -> None:
    """Retest the quarantine with alternative payload keys, and release the rows that now pass."""
    alternatives = dict(pair.split("=", 1) for pair in run.args.alternative)
    fallback_keys = {
        spec: {
            key: alternatives[key] for key in spec.payload_keys if key in alternatives
        }
        for spec in run.specs
    }
    outcomes = (
        replay_quarantine(run.target, fallback_keys, run.today)
        .groupBy("outcome")
        .count()
    )
    print(
        ", ".join(f"{count} {outcome}" for outcome, count in sorted(outcomes.collect()))
    )


def _build(run: _RunContext) -> None:
    """Build and publish the star schema, without checks."""
    args = run.args
    build_star(
        run.feeds, run.target, args.as_of, calendar=run.calendar(), strict=args.strict
    )


def _check(run: _RunContext) -> int:
    """Run the standard checks on the published star schema."""
    return _summarize_checks(check_target(run.feeds, run.target, run.args.as_of))


def _publish(run: _RunContext) -> int:
    """Build and check the star schema, and publish it only if no check ends as an error."""
    attempt = publish_if_sound(
        run.feeds, run.target, run.args.as_of, calendar=run.calendar()
    )
    return _summarize_checks(attempt.report)


def _catalog(run: _RunContext) -> int:
    """Build from a database of raw tables into one whose views follow every build."""
    args = run.args
    calendar = run.calendar(get_database_warehouse(run.spark, args.target_database))
    report = refresh_catalog(
        run.spark,
        args.source_database,
        args.target_database,
        args.as_of,
        specs=run.specs,
        calendar=calendar,
        gated=args.gated,
    )
    return _summarize_checks(report) if report else 0


def _refresh(run: _RunContext) -> None:
    """Rebuild the star schema, replace the CSV extract at a fixed address, and print its folder."""
    extract_path = run.args.address
    as_of = run.args.as_of
    print(
        refresh_reporting(
            run.feeds, run.target, extract_path, as_of, calendar=run.calendar()
        )
    )


def _start(run: _RunContext) -> None:
    """Store the feeds with their star schema, ready for daily deliveries."""
    deliveries.initialize_star(
        run.feeds, run.target, run.args.as_of, calendar=run.calendar()
    )


def _deliver(run: _RunContext) -> None:
    """Apply one day's delivered lines to the stored feeds and their star schema."""
    lines = read_inbox(run.spark, run.args.source)
    deliveries.apply_delivery(
        lines, run.target, run.args.day, run.args.as_of, run.specs
    )


def _merge(run: _RunContext) -> None:
    """Add a numbered batch of newly synced rows to the daily spend table."""
    if not daily_spend.merge_batch(run.feeds, run.target, run.args.batch):
        print(f"batch {run.args.batch} was applied before")


def _backfill(run: _RunContext) -> None:
    """Recompute a range of dates in the daily spend table."""
    daily_spend.backfill(run.feeds, run.target, run.args.first, run.args.last)


def _stream(run: _RunContext) -> None:
    """Keep a table current from the raw files that arrive."""
    feed_streams = stream_feeds(run.spark, run.args.source, run.specs)
    _FEED_STREAMS[run.args.job](
        feed_streams, run.target, run.args.every
    ).awaitTermination()


def _report(run: _RunContext) -> None:
    """Store a report over the published star schema as a table beside it."""
    run.target.publish({run.args.name: _REPORTS[run.args.name](run.star)})


def _pacing(run: _RunContext) -> None:
    """Store each campaign's spend against its budget, as of a reporting day."""
    lines = read_budgets(run.spark, run.args.source)
    run.target.publish(
        {"budget_pacing": budgets.budget_pacing(run.star, lines, run.args.day)}
    )


def _views(run: _RunContext) -> None:
    """Give a catalog database views of the tables, which every later job refreshes."""
    run.target.register_views(run.args.database)


def _cluster(run: _RunContext) -> None:
    """Rewrite the published star schema for fast lookups by its keys."""
    publish_for_lookups(run.star, run.target)


def _export(run: _RunContext) -> None:
    """Export the published star schema as monthly CSV folders, and print where."""
    print(export_extract(run.star, run.target))


def _fold(run: _RunContext) -> None:
    """Rewrite the tables that upserts have patched, so that they are read without a join."""
    run.target.fold_patches()


def _unused(run: _RunContext) -> None:
    """List the folders that the current tables no longer use."""
    print(*run.target.unused_folders(), sep="\n")


def _summarize_checks(report: QualityReport) -> int:
    for result in report.results:
        if result.status != PASS:
            qualified_column = f"{result.relation}.{result.column_name}"
            print(
                f"{result.status}: {result.check_name} on {qualified_column} ({result.failures})"
            )
    print(", ".join(f"{count} {status}" for status, count in report.totals.items()))
    return 0 if report.passed else 1


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, ...]:
    """Build the parent parsers for options shared by several subcommands."""
    target, source, feeds, time, calendar = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    target.add_argument(
        "--warehouse", required=True, help="base folder of the stored tables"
    )
    target.add_argument("--target", choices=ENVIRONMENTS, default="development")
    source.add_argument(
        "--source", required=True, help="folder of input tables, or a warehouse"
    )
    feeds.add_argument(
        "--add-feed",
        action="append",
        default=[],
        type=lambda text: FeedSpec(**json.loads(text)),
        metavar="JSON",
        help="a further feed, as an object with the fields of FeedSpec",
    )
    time.add_argument(
        "--as-of", type=datetime.fromisoformat, help="the run's time (default: now)"
    )
    calendar.add_argument(
        "--days",
        type=lambda text: text if text == "all" else str(int(text)),
        help="length of the calendar, or 'all' to reach the latest spend date (default: as before)",
    )
    calendar.add_argument(
        "--holidays", help="Parquet table of holidays (default: as before)"
    )
    return target, source, feeds, time, calendar


def _build_parser() -> argparse.ArgumentParser:
    target, source, feeds, time, calendar = _build_parent_parsers()
    source_parents = (target, source, feeds)
    build_parents = (*source_parents, time, calendar)
    parser = argparse.ArgumentParser(prog="spendmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    add("land", _land, *source_parents)
    add("upsert", _upsert, *source_parents)
    add("compact", _compact, *source_parents)
    add("quarantine", _quarantine, *source_parents, time)
    add("replay", _replay, target, feeds, time).add_argument(
        "alternative",
        nargs="*",
        metavar="KEY=OTHER",
        help="read OTHER where a payload lacks KEY",
    )
    build = add("build", _build, *build_parents)
    build.add_argument(
        "--strict", action="store_true", help="stop on the first unreadable value"
    )
    add("check", _check, *source_parents, time)
    add("publish", _publish, *build_parents)
    catalog = add("catalog", _catalog, feeds, time, calendar)
    catalog.add_argument("source_database")
    catalog.add_argument("target_database")
    catalog.add_argument(
        "--gated", action="store_true", help="publish only if the checks pass"
    )
    add("refresh", _refresh, *build_parents).add_argument(
        "address", help="folder of the extract"
    )
    add("start", _start, *build_parents)
    add("deliver", _deliver, *source_parents, time).add_argument(
        "day", type=date.fromisoformat
    )
    add("merge", _merge, *source_parents).add_argument("batch", type=int)
    backfill = add("backfill", _backfill, *source_parents)
    backfill.add_argument("first", type=date.fromisoformat)
    backfill.add_argument("last", type=date.fromisoformat)
    stream = add("stream", _stream, *source_parents)
    stream.add_argument("job", choices=_FEED_STREAMS)
    stream.add_argument(
        "--every", help="such as '5 minutes' (default: stop when caught up)"
    )
    add("report", _report, target).add_argument("name", choices=_REPORTS)
    add("pacing", _pacing, target, source).add_argument("day", type=date.fromisoformat)
    add("views", _views, target).add_argument("database")
    add("cluster", _cluster, target)
    add("export", _export, target)
    add("fold", _fold, target)
    add("unused", _unused, target)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    return args.action(_RunContext(spark or create_session(), args)) or 0

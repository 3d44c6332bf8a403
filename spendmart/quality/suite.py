"""The standard data quality suite for the raw feeds, the staged feeds and the star schema.

It has 77 checks for the three standard feeds; each additional feed adds 13.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from spendmart.functions.dates import UPDATED_AT, build_time, time_literal
from spendmart.models.fact import FACT_KEYS, FACT_MEASURES
from spendmart.models.staging import STAGED_COLUMNS, stage_feeds
from spendmart.models.star import CAMPAIGNS, DATES, FACT, PLATFORMS, StarSchema
from spendmart.operators.membership import ANY_NOT_IN, is_unmatched, look_up_keys
from spendmart.quality import checks
from spendmart.quality.report import Check, QualityReport, Relations, run_checks
from spendmart.sources.feeds import Feeds, FeedSpec, platform_names
from spendmart.sources.folders import RAW_SCHEMA
from spendmart.sources.warehouse import Warehouse

HAS_PAYLOAD = "has_payload"

_DATE_ATTRIBUTES = (
    "year",
    "month",
    "week",
    "day_of_week",
    "day_name",
    "is_weekend",
    "is_holiday",
)


def check_target(
    feeds: Feeds, target: Warehouse, as_of: datetime | None = None
) -> QualityReport:
    """Validate an existing warehouse and its source feeds. Nothing is written."""
    return check_star(
        feeds, stage_feeds(feeds), StarSchema.read(target.current()), as_of
    )


def check_star(
    feeds: Feeds, staged: Relations, star: StarSchema, as_of: datetime | None = None
) -> QualityReport:
    """Run the standard suite over all three layers, whether or not they are published."""
    raw = {spec.raw_table: df for spec, df in feeds.items()}
    payloads_marked = bool(staged) and all(
        HAS_PAYLOAD in df.columns for df in staged.values()
    )
    suite = standard_checks(
        list(feeds), build_time(as_of), payloads_marked=payloads_marked
    )
    return run_checks(star.fact.sparkSession, {**raw, **staged, **star.tables()}, suite)


def mark_payloads(feeds: Feeds) -> Feeds:
    """Add the ``HAS_PAYLOAD`` flag. If staging preserves it, no check has to read raw payloads."""
    has_payload = isnotnull("raw_payload")
    return {
        spec: raw_df.withColumn(HAS_PAYLOAD, has_payload)
        for spec, raw_df in feeds.items()
    }


def standard_checks(
    specs: Sequence[FeedSpec], as_of: datetime, *, payloads_marked: bool = False
) -> list[Check]:
    """Return the checks for a star schema built from the given feeds."""
    return [
        *(check for spec in specs for check in _feed_checks(spec, payloads_marked)),
        _cross_feed_check(specs, "negative_costs", checks.has_negative_cost()),
        _cross_feed_check(specs, "future_dates", checks.has_future_date(as_of.date())),
        *_dimension_checks(platform_names(specs)),
        *_fact_checks(as_of),
    ]


def not_null(relation: str, columns: Iterable[str]) -> list[Check]:
    """Build one check per column that counts its null values."""
    return [
        Check(
            relation, "not_null", column, tallies={relation: count_if(isnull(column))}
        )
        for column in columns
    ]


def unique(relation: str, column: str) -> Check:
    """Build a check that counts the distinct non-null values occurring more than once."""
    return Check(
        relation,
        "unique",
        column,
        violations=lambda tables: checks.check_unique(tables[relation], column),
    )


def accepted_values(relation: str, column: str, accepted: Sequence[str]) -> Check:
    """Build a check that counts the distinct non-null values not in ``accepted``."""
    return Check(
        relation,
        "accepted_values",
        column,
        violations=lambda tables: checks.check_accepted_values(
            tables[relation], column, accepted
        ),
    )


def _feed_checks(spec: FeedSpec, payloads_marked: bool) -> list[Check]:
    def find_duplicate_ids(tables: Relations):
        return checks.check_unique(tables[spec.raw_table], "id")

    # Staging preserves every id, so one count covers both layers without reading payloads.
    duplicate_id_aggs = {find_duplicate_ids: count("*")}
    return [
        *not_null(spec.staged_view, STAGED_COLUMNS),
        Check(spec.staged_view, "unique", "raw_id", tallies=duplicate_id_aggs),
        accepted_values(spec.staged_view, "platform", [spec.platform]),
        *_raw_not_null_checks(spec, payloads_marked),
        Check(spec.raw_table, "unique", "id", tallies=duplicate_id_aggs),
    ]


def _raw_not_null_checks(spec: FeedSpec, payloads_marked: bool) -> list[Check]:
    """Build the not-null checks for a raw feed.

    Raw and staged rows map one-to-one, so the checks share the staged feed's scan when it has
    the ``HAS_PAYLOAD`` flag.
    """
    if not payloads_marked:
        return not_null(spec.raw_table, RAW_SCHEMA.names)
    null_conditions = {
        "id": isnull("raw_id"),
        "synced_timestamp": isnull("synced_timestamp"),
        "raw_payload": ~col(HAS_PAYLOAD),
    }
    return [
        Check(
            spec.raw_table,
            "not_null",
            column,
            tallies={spec.staged_view: count_if(is_null)},
        )
        for column, is_null in null_conditions.items()
    ]


def _cross_feed_check(
    specs: Sequence[FeedSpec], name: str, is_invalid: Column
) -> Check:
    """Build a check that counts the staged feeds with at least one invalid row."""
    return Check(
        "staging",
        name,
        tallies={spec.staged_view: bool_or(is_invalid) for spec in specs},
    )


def _dimension_checks(platforms: Sequence[str]) -> list[Check]:
    def find_platform_mismatches(tables: Relations):
        return checks.check_expected_platforms(
            tables[PLATFORMS], "platform_name", platforms
        )

    return [
        *not_null(
            CAMPAIGNS, ("campaign_sk", "campaign_id", "campaign_name", "platform")
        ),
        unique(CAMPAIGNS, "campaign_sk"),
        accepted_values(CAMPAIGNS, "platform", platforms),
        *not_null(PLATFORMS, ("platform_sk", "platform_name", "platform_description")),
        unique(PLATFORMS, "platform_sk"),
        unique(PLATFORMS, "platform_name"),
        accepted_values(PLATFORMS, "platform_name", platforms),
        Check(PLATFORMS, "expected_platforms", violations=find_platform_mismatches),
        *not_null(DATES, ("date_sk", "full_date", *_DATE_ATTRIBUTES)),
        unique(DATES, "date_sk"),
        unique(DATES, "full_date"),
    ]


def _fact_checks(as_of: datetime) -> list[Check]:
    def find_duplicate_keys(tables: Relations):
        candidates = checks.find_duplicate_candidates(tables[FACT], FACT_KEYS)
        return checks.check_no_duplicates(candidates, FACT_KEYS)

    def get_unaggregated_fact(tables: Relations):
        return tables[FACT].withColumn("n_rows", lit(1))

    def count_rows(condition: Column) -> Column:
        return F.sum(when(condition, col("n_rows")))

    def build_check(
        name: str, column: str, agg_expr: Column, severity: str = checks.ERROR
    ) -> Check:
        return Check(
            FACT,
            name,
            column,
            severity,
            {_aggregate_fact_for_checks: agg_expr},
            fallback=get_unaggregated_fact,
        )

    def count_orphans(is_orphan: Column):
        return {_aggregate_fact_for_checks: count_rows(is_orphan)}

    too_many_null_costs = (
        checks.not_null_proportion("total_ad_cost", "n_rows")
        < checks.MIN_NOT_NULL_PROPORTION
    )
    is_stale = F.max(UPDATED_AT) < time_literal(as_of - checks.MAX_AGE)
    return [
        *(
            build_check("not_null", c, count_rows(isnull(c)))
            for c in (*FACT_KEYS, *FACT_MEASURES)
        ),
        *(
            Check(FACT, "relationships", k, tallies=count_orphans(is_unmatched(k)))
            for k in FACT_KEYS
        ),
        build_check("not_null_proportion", "total_ad_cost", too_many_null_costs),
        build_check("recency", UPDATED_AT, is_stale, severity=checks.WARN),
        Check(FACT, "no_duplicates", violations=find_duplicate_keys),
        Check(
            FACT,
            "foreign_keys",
            severity=checks.WARN,
            tallies=count_orphans(col(ANY_NOT_IN)),
        ),
    ]


def _aggregate_fact_for_checks(tables: Relations) -> DataFrame:
    """Look up foreign keys and count fact rows (``n_rows``) per campaign and set of violations.

    The small date and platform dimensions are looked up first, without shuffling the fact table.
    Values are then reduced to not-null flags and grouped, so only a few rows per campaign are
    joined to the large campaign dimension.
    """
    fact = look_up_keys(
        tables[FACT], {"date_sk": tables[DATES], "platform_sk": tables[PLATFORMS]}
    )
    other_columns = fact.drop("campaign_sk", ANY_NOT_IN, UPDATED_AT).columns
    not_null_flags = (
        when(isnotnull(column), True).alias(column) for column in other_columns
    )
    recency_aggs = (
        [F.max(UPDATED_AT).alias(UPDATED_AT)] if UPDATED_AT in fact.columns else []
    )
    grouped = fact.groupBy(
        "campaign_sk", col(ANY_NOT_IN).alias("_other_not_in"), *not_null_flags
    )
    row_counts = grouped.agg(count("*").alias("n_rows"), *recency_aggs)
    joined = look_up_keys(row_counts, {"campaign_sk": tables[CAMPAIGNS]})
    return joined.withColumn(ANY_NOT_IN, col(ANY_NOT_IN) | col("_other_not_in"))

"""Jobs that load and maintain the raw tables: landing, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    lit,
    parse_json,
    struct,
    to_json,
    when,
)

from spendmart.models.deliveries import (
    filter_valid_lines,
    lines_to_feeds,
    latest_lines,
    rejected,
    validate_lines,
)
from spendmart.operators.lookups import sparse_lookup_join
from spendmart.quality.checks import check_unique
from spendmart.session import run_concurrently
from spendmart.sources.feeds import STANDARD_FEEDS, Feeds, FeedSpec, has_parsed_payload
from spendmart.sources.folders import RAW_SCHEMA
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Snapshot, Warehouse

REJECTS = MonthlyTable(
    "rejects", keys=("line_id", "delivery_date"), month_of="delivery_date"
)


def land_lines(
    lines: DataFrame, target: Warehouse, specs: Sequence[FeedSpec] = STANDARD_FEEDS
) -> Snapshot:
    """Overwrite each feed's raw table with its valid lines, and the rejects table with the rest.

    Payloads are stored parsed, so downstream builds can read individual fields without reparsing.
    """
    validated = validate_lines(lines, specs)
    feeds = lines_to_feeds(filter_valid_lines(validated), specs, parsed=True)
    tables = {spec.raw_table: raw for spec, raw in feeds.items()}
    return target.publish({**tables, REJECTS.name: rejected(validated)})


def get_latest_versions(raw: DataFrame) -> DataFrame:
    """Return the latest row per id with ``n_versions``, breaking ties by greatest payload text.

    Duplicates are detected from the id column alone, so only their payloads are shuffled. Partial
    aggregation before the shuffle keeps heavily skewed ids cheap. All rows with a null id are kept.
    """
    df = raw.select(*RAW_SCHEMA.names)
    duplicate_ids = materialize(check_unique(df, "id").select("id"), "repeated-ids")
    encode, decode = (to_json, parse_json) if has_parsed_payload(raw) else (col, col)
    version = struct("synced_timestamp", encode("raw_payload").alias("text"))
    latest = (
        sparse_lookup_join(df, duplicate_ids, ["id"], "semi")
        .groupBy("id")
        .agg(F.max(version).alias("latest"), count("*").alias("n_versions"))
        .withColumn("raw_payload", decode("latest.text"))
        .select("id", "latest.synced_timestamp", "raw_payload", "n_versions")
    )
    non_duplicates = sparse_lookup_join(df, duplicate_ids, ["id"], "anti")
    return latest.unionByName(non_duplicates.withColumn("n_versions", lit(1)))


def compact_feeds(feeds: Feeds, target: Warehouse) -> Snapshot:
    """Publish each feed deduplicated to the latest version per id. The input is not modified."""
    return target.publish(
        {spec.raw_table: get_latest_versions(raw) for spec, raw in feeds.items()}
    )


def store_feeds(feeds: Feeds, target: Warehouse) -> None:
    """Copy raw feeds into a warehouse, partitioned by sync month and ready for upserts."""
    with target.next_release() as release:
        write_feeds(release, feeds)


def write_feeds(release: Snapshot, feeds: Feeds) -> None:
    """Write raw feeds within an open release. See :func:`store_feeds`."""
    run_concurrently(
        release.spark, lambda spec: _store_feed(release, spec, feeds[spec]), feeds
    )


def upsert_lines(
    lines: DataFrame, target: Warehouse, specs: Sequence[FeedSpec] = STANDARD_FEEDS
) -> None:
    """Upsert delivered lines into the stored feeds, and append invalid ones to the rejects table.

    New ids are inserted. A line newer than all existing rows with its id replaces them; any other
    is skipped as stale, so the upsert is idempotent. The ``action`` column records how each row
    was written: ``kept`` from the initial load, ``inserted`` or ``updated``.
    """
    with target.next_release() as release:
        merge_lines(release, lines, specs)


def merge_lines(
    release: Snapshot, lines: DataFrame, specs: Sequence[FeedSpec]
) -> Feeds:
    """Upsert lines within an open release and return the rows written. See :func:`upsert_lines`."""
    validated = validate_lines(lines, specs, require_id=True)
    _add_rejects(release, rejected(validated))
    updates = lines_to_feeds(
        materialize(latest_lines(filter_valid_lines(validated)), "lines"), specs
    )
    upserted = run_concurrently(
        release.spark, lambda spec: _merge_feed(release, spec, updates[spec]), specs
    )
    return dict(zip(specs, upserted))


def get_replaced_rows(previous: Snapshot, upserted: Feeds) -> Feeds:
    """Return the rows in ``previous`` that :func:`merge_lines` replaced with ``upserted``."""

    def read_replaced(spec: FeedSpec) -> DataFrame:
        return previous.read_matching(spec.raw_table, upserted[spec].select("id"))

    return dict(
        zip(upserted, run_concurrently(previous.spark, read_replaced, upserted))
    )


def _add_rejects(release: Snapshot, lines: DataFrame) -> None:
    if REJECTS.name in release.tables:
        lines = lines.join(release.read(REJECTS.name), list(REJECTS.keys), "left_anti")
    REJECTS.append(release, lines)


def _store_feed(release: Snapshot, spec: FeedSpec, raw: DataFrame) -> None:
    _raw_table(spec).replace(
        release, raw.select(*RAW_SCHEMA.names, lit("kept").alias("action"))
    )


def _merge_feed(release: Snapshot, spec: FeedSpec, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (one row per id) into a raw table, writing only new rows as a patch."""
    table = _raw_table(spec)
    # Landed or compacted tables are migrated to the upsert layout on their first upsert.
    if "action" not in release.read_unpatched(table.name).columns:
        _store_feed(release, spec, release.read(table.name))
    base_df = release.read_unpatched(table.name)
    existing = release.read_matching(
        table.name, updates.select("id"), columns=["id", "synced_timestamp"]
    )
    if has_parsed_payload(base_df):
        updates = updates.withColumn("raw_payload", parse_json("raw_payload"))
    upserted = materialize(
        _drop_stale_rows(updates, existing).select(*base_df.columns), "upserts"
    )
    if not upserted.isEmpty():
        release.patch(table.name, table.keys, upserted)
    return upserted


def _drop_stale_rows(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Drop updates that are no newer than the ``existing`` rows for their id; add ``action``."""
    stored_times = existing.groupBy("id").agg(
        F.max("synced_timestamp").alias("stored_time"), lit(True).alias("replaces")
    )
    return (
        updates.join(stored_times.hint("merge"), "id", "left")
        .where(isnull("stored_time") | (col("synced_timestamp") > col("stored_time")))
        .withColumn("action", when(col("replaces"), "updated").otherwise("inserted"))
    )


def _raw_table(spec: FeedSpec) -> MonthlyTable:
    return MonthlyTable(
        spec.raw_table, keys=("id",), month_of="synced_timestamp", rebalance=False
    )

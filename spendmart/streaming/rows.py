"""Row-level streaming ingestion: append, deduplicated append, and upsert."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, sha2, to_json, unhex, xxhash64
from pyspark.sql.streaming import StreamingQuery

from spendmart.models.deliveries import (
    filter_valid_lines,
    latest_lines,
    rejected,
    validate_lines,
)
from spendmart.models.spend import spend_rows
from spendmart.operators.lookups import prefilter_matches, sparse_lookup_join
from spendmart.operators.spreading import spread
from spendmart.sources.feeds import STANDARD_FEEDS, Feeds, FeedSpec
from spendmart.sources.folders import RAW_SCHEMA
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.scratch import cached, materialize
from spendmart.sources.warehouse import Snapshot, Warehouse
from spendmart.streaming.runner import start_foreach_batch, build_stream_writer

FIRST_DELIVERIES = MonthlyTable(
    "first_deliveries",
    keys=("fingerprint", "synced_timestamp"),
    month_of="synced_timestamp",
    rebalance=False,
    order=("campaign_sk", "synced_timestamp"),
)
LATEST_LINES = MonthlyTable(
    "latest_lines", keys=("platform", "id"), month_of="synced_timestamp"
)
LINES_SET_ASIDE = MonthlyTable(
    "lines_set_aside", keys=("line_id",), month_of="delivery_date"
)


def append_spend_rows(
    feeds: Feeds, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stage and union the raw feeds, appending rows to Parquet at ``folder`` exactly once.

    The query is stateless and needs no shuffle. Spark's file sink hides uncommitted batch files.
    """
    writer = build_stream_writer(spend_rows(feeds), f"{folder}/_checkpoint", every)
    return writer.format("parquet").start(folder)


def append_first_deliveries(
    feeds: Feeds, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append raw rows as spend rows, dropping duplicates no matter how late they arrive.

    The deduplication key is a SHA-256 of platform, ID, sync time and payload text, which avoids
    shuffling payloads. Duplicates share the original's sync time, so each batch is checked only
    against the fingerprints in its own month partitions.
    """

    def add_fingerprint(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
        string_cols = [raw_df[column].cast("string") for column in RAW_SCHEMA.names]
        row_json = to_json(array(lit(spec.platform), *string_cols))
        return raw_df.withColumn("fingerprint", unhex(sha2(row_json, 256)))

    def append_new_rows(release: Snapshot, batch: DataFrame) -> None:
        with cached(batch) as df:
            existing_df = None
            if FIRST_DELIVERIES.name in release.tables:
                existing_df = release.read(
                    FIRST_DELIVERIES.name, FIRST_DELIVERIES.months_of(df)
                )
            FIRST_DELIVERIES.append(release, _deduplicate_batch(df, existing_df))

    fingerprinted_feeds = {
        spec: add_fingerprint(raw_df, spec) for spec, raw_df in feeds.items()
    }
    spend_df = spend_rows(fingerprinted_feeds, keep=["fingerprint"])
    return start_foreach_batch(
        spend_df, target, FIRST_DELIVERIES.name, append_new_rows, every
    )


def upsert_latest_lines(
    lines_df: DataFrame,
    target: Warehouse,
    every: str | None = None,
    specs: Sequence[FeedSpec] = STANDARD_FEEDS,
) -> StreamingQuery:
    """Upsert the latest delivered line per platform and ID, and quarantine invalid lines."""

    def upsert(release: Snapshot, batch: DataFrame) -> None:
        with cached(batch) as df:
            LINES_SET_ASIDE.append(release, rejected(df))
            LATEST_LINES.accumulate(
                release, latest_lines(filter_valid_lines(df)), latest_lines
            )

    validated_df = validate_lines(lines_df, specs, require_id=True).drop("payload")
    return start_foreach_batch(validated_df, target, LATEST_LINES.name, upsert, every)


def _deduplicate_batch(batch: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Deduplicate a batch and drop rows whose fingerprint is already in ``existing_df``.

    Rows with a unique short hash are known to be new and skip the shuffle. Only the remaining
    candidate duplicates are shuffled and compared by full fingerprint.
    """
    df = _with_short_hash(batch)
    counts = df.groupBy("_hash").count()
    duplicate_hashes = counts.where(col("count") > 1).select("_hash")
    if existing_df is not None:
        existing_hashes = _with_short_hash(existing_df.select("fingerprint"))
        # This join order lets Spark broadcast a small batch and avoid shuffling existing rows.
        duplicate_hashes = duplicate_hashes.union(
            existing_hashes.select("_hash").join(counts, "_hash", "left_semi")
        )
    duplicate_hashes = materialize(duplicate_hashes, "shared-hashes")

    unique_df = sparse_lookup_join(
        df, duplicate_hashes, ["_hash"], "anti", recurring=True
    )
    candidates_df = sparse_lookup_join(
        df, duplicate_hashes, ["_hash"], "semi", recurring=True
    ).distinct()
    if existing_df is not None:
        existing_matches = prefilter_matches(existing_hashes, duplicate_hashes).hint(
            "merge"
        )
        candidates_df = candidates_df.join(existing_matches, "fingerprint", "left_anti")
    return unique_df.unionByName(
        spread(candidates_df, duplicate_hashes.count(), "_hash")
    ).select(*batch.columns)


def _with_short_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_hash", xxhash64("fingerprint"))

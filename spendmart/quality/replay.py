"""Recover quarantined rows by applying fallback payload keys and deduplicating by id."""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    instr,
    lit,
    monotonically_increasing_id,
    overlay,
    parse_json,
    struct,
    to_json,
    when,
)

from spendmart.models.spend import campaign_key
from spendmart.models.staging import (
    get_payload_reader,
    with_parsed_payload,
    with_payload_fields,
)
from spendmart.operators.lookups import lookup_join
from spendmart.quality.quarantine import QUARANTINE_TABLE, defect_reasons
from spendmart.sources.feeds import (
    FeedSpec,
    has_parsed_payload,
    split_feeds,
    union_feeds,
)
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Warehouse

REPLAY_TABLE = "quarantine_replay"
RELEASED = "released"
HELD = "held"
SUPERSEDED = "superseded"


def replay_quarantine(
    target: Warehouse,
    fallback_keys: Mapping[FeedSpec, Mapping[str, str]],
    today: date | None = None,
) -> DataFrame:
    """Revalidate the quarantined rows of the given feeds, and return each row's outcome.

    ``fallback_keys`` maps, per feed, each payload key to the key to read when it is missing. Of
    the rows that share an id, all but the latest are ``superseded``. The rest are ``held`` if they
    still fail validation, or ``released``: appended to the feed's raw table with the missing keys
    filled in, so that any build can read them.

    Released rows are removed from the quarantine in the same commit, so no row is released twice.
    The other rows stay quarantined with their original payloads and their ``outcome``.
    """
    with target.next_release() as release:
        stored = release.read(QUARANTINE_TABLE)
        if "outcome" not in stored.columns:
            stored = stored.withColumn("outcome", lit(HELD))
        platforms = [spec.platform for spec in fallback_keys]
        is_pending = (col("outcome") == HELD) & col("platform").isin(platforms)
        pending = _mark_superseded(stored.where(is_pending))
        revalidated = {
            spec: _revalidate(
                pending.where(col("platform") == spec.platform), spec, keys, today
            )
            for spec, keys in fallback_keys.items()
        }
        df = materialize(union_feeds(revalidated), "retested")

        is_released = col("outcome") == RELEASED
        released = df.where(is_released).withColumn(
            "raw_payload", col("mended_payload")
        )
        for spec, raw in split_feeds(released, fallback_keys).items():
            release.write_months(spec.raw_table, raw, "synced_timestamp", replacing=())
        remaining = (
            df.where(~is_released)
            .select(*stored.columns)
            .union(stored.where(~is_pending))
        )
        release.write_all(
            {QUARANTINE_TABLE: remaining, REPLAY_TABLE: _build_replay_report(df)}
        )
    return release.read(REPLAY_TABLE)


def _mark_superseded(df: DataFrame) -> DataFrame:
    """Add ``is_superseded``. A materialized row number breaks ties between exact duplicates."""
    numbered = materialize(
        df.withColumn("number", monotonically_increasing_id()), "numbered"
    )
    json_text = to_json("raw_payload") if has_parsed_payload(df) else col("raw_payload")
    latest_row_number = F.max(struct("synced_timestamp", json_text, "number"))[
        "number"
    ].alias("winner")
    duplicates = numbered.where(col("reasons").contains("repeated_id"))
    latest = materialize(
        duplicates.groupBy("platform", "id").agg(latest_row_number), "winners"
    )
    joined = lookup_join(numbered, latest, ["platform", "id"])
    return joined.withColumn("is_superseded", col("number") != col("winner"))


def _revalidate(
    df: DataFrame, spec: FeedSpec, fallback_keys: Mapping[str, str], today: date | None
) -> DataFrame:
    repaired = _fill_missing_keys(
        df.withColumn("original", col("raw_payload")), fallback_keys
    )
    is_superseded = col("is_superseded")
    reasons = defect_reasons(lit(False), today)
    outcome = (
        when(is_superseded, SUPERSEDED).when(reasons != "", HELD).otherwise(RELEASED)
    )
    return with_payload_fields(repaired, spec).select(
        "id",
        "synced_timestamp",
        col("original").alias("raw_payload"),
        col("raw_payload").alias("mended_payload"),
        campaign_key(col("campaign_id"), lit(spec.platform)).alias("campaign_sk"),
        "ad_cost",
        "ad_date",
        outcome.alias("outcome"),
        when(is_superseded, col("reasons")).otherwise(reasons).alias("reasons"),
    )


def _fill_missing_keys(raw: DataFrame, fallback_keys: Mapping[str, str]) -> DataFrame:
    """Prepend each missing key to the JSON payload, using the value of its fallback key."""
    reader = get_payload_reader(raw)
    is_parsed = has_parsed_payload(raw)
    entries = (
        when(
            expr(reader.value(key)).isNull(),
            concat(lit(f"{json.dumps(key)}:"), expr(reader.token(fallback)), lit(",")),
        )
        for key, fallback in fallback_keys.items()
    )
    json_text = to_json("raw_payload") if is_parsed else col("raw_payload")
    repaired_json = overlay(
        json_text, concat_ws("", *entries), instr(json_text, "{") + 1, 0
    )
    repaired_payload = parse_json(repaired_json) if is_parsed else repaired_json
    return (
        with_parsed_payload(raw)
        .withColumn("raw_payload", repaired_payload)
        .drop("payload")
    )


def _build_replay_report(df: DataFrame) -> DataFrame:
    return df.select(
        "platform",
        col("id").alias("raw_id"),
        "synced_timestamp",
        "campaign_sk",
        "ad_cost",
        "ad_date",
        "outcome",
        when(col("outcome") == HELD, col("reasons")).alias("reasons"),
    )

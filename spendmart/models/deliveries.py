"""Validate delivered lines and split them into raw feed rows and rejects with a reason."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, when

from spendmart.functions.dates import parse_sync_time
from spendmart.functions.payload import parse_payload_once
from spendmart.sources.feeds import (
    STANDARD_FEEDS,
    Feeds,
    FeedSpec,
    platform_names,
    split_feeds,
)
from spendmart.sources.folders import INBOX_SCHEMA


def validate_lines(
    lines: DataFrame,
    specs: Iterable[FeedSpec] = STANDARD_FEEDS,
    *,
    require_id: bool = False,
) -> DataFrame:
    """Add the typed ``synced_timestamp``, the parsed ``payload`` and a rejection ``reason``.

    The reason names the first failed check: ``platform``, ``sync_time``, ``payload`` or, for jobs
    that match lines by id, ``null_id``. It is null for valid lines.
    """
    typed = lines.select(
        "*",
        parse_sync_time(col("synced_text")).alias("synced_timestamp"),
        expr(parse_payload_once("payload_text")).alias("payload"),
    )
    is_known = col("platform").isNotNull() & col("platform").isin(platform_names(specs))
    reason = (
        when(~is_known, "platform")
        .when(col("synced_timestamp").isNull(), "sync_time")
        .when(col("payload").isNull(), "payload")
        .when(lit(require_id) & col("id").isNull(), "null_id")
    )
    return typed.withColumn("reason", reason)


def filter_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return validated.where(col("reason").isNull())


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid lines as delivered, with the reason, so they can be fixed and resent."""
    return validated.where(col("reason").isNotNull()).select(
        *INBOX_SCHEMA.names, "reason"
    )


def lines_to_feeds(
    lines: DataFrame, specs: Iterable[FeedSpec], *, parsed: bool = False
) -> Feeds:
    """Split valid lines into raw feeds. The payload stays as text unless ``parsed`` is set."""
    payload = col("payload" if parsed else "payload_text")
    return split_feeds(lines.withColumn("raw_payload", payload), specs)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate by platform and id, keeping the latest sync time, then the highest ``line_id``.

    ``n_lines`` counts the input lines per key. The result can be passed back in with newer lines,
    in which case the counts accumulate.
    """
    n_lines = col("n_lines") if "n_lines" in lines.columns else lit(1)
    latest = lines.groupBy("id", "platform").agg(
        F.max(struct("synced_timestamp", "line_id", "payload_text")).alias("line"),
        F.sum(n_lines).alias("n_lines"),
    )
    return latest.select(
        "platform",
        "id",
        "line.line_id",
        "line.synced_timestamp",
        "line.payload_text",
        "n_lines",
    )

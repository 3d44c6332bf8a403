"""Builders for small test feeds, inboxes and star schemas. All data is synthetic."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendmart.models.spend import spend_rows
from spendmart.models.star import StarSchema, derive_star
from spendmart.sources.feeds import (
    FACEBOOK_ADS,
    GOOGLE_ADS,
    PODCAST_ADS,
    STANDARD_FEEDS,
    TIKTOK_ADS,
    Feeds,
)
from spendmart.sources.folders import (
    BUDGET_SCHEMA,
    HOLIDAY_SCHEMA,
    INBOX_SCHEMA,
    RAW_SCHEMA,
)
from spendmart.sources.literals import literal_table

AS_OF = datetime(2026, 1, 1)

_TABLE_SCHEMAS = {
    **{spec.raw_table: RAW_SCHEMA for spec in (*STANDARD_FEEDS, PODCAST_ADS)},
    "raw_revenue": RAW_SCHEMA,
    "sync_inbox": INBOX_SCHEMA,
    "holiday_calendar": HOLIDAY_SCHEMA,
    "campaign_budgets": BUDGET_SCHEMA,
}


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def payload(
    spec=GOOGLE_ADS, campaign=7, name="Seeds", cost=10, day="2025-03-03"
) -> str:
    """Serialize one charge as JSON using the feed's payload keys."""
    return json.dumps(
        dict(zip(spec.payload_keys, (campaign, name, cost, day))), default=str
    )


def raw_row(
    row_id: int | None, synced_at: str | None = "2025-03-04 08:00:00", **fields
) -> tuple:
    """Build a raw feed row; ``fields`` are passed to :func:`payload`."""
    return (
        row_id,
        datetime.fromisoformat(synced_at) if synced_at else None,
        payload(**fields),
    )


def line(
    line_id: int, row_id: int | None, synced_at: str, platform="Google Ads", **fields
) -> tuple:
    """Build an inbox row; ``fields`` are passed to :func:`payload`."""
    return line_id, date(2026, 1, 2), platform, row_id, synced_at, payload(**fields)


def make_feeds(
    spark: SparkSession,
    google: Sequence = (),
    facebook: Sequence = (),
    tiktok: Sequence = (),
) -> Feeds:
    rows_by_feed = {GOOGLE_ADS: google, FACEBOOK_ADS: facebook, TIKTOK_ADS: tiktok}
    return {
        spec: literal_table(spark, rows_by_feed[spec], RAW_SCHEMA)
        for spec in STANDARD_FEEDS
    }


def make_inbox(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return literal_table(spark, rows, INBOX_SCHEMA)


def make_star(spark: SparkSession, charges: Iterable[tuple]) -> StarSchema:
    """Build a star schema from Google Ads charges given as ``(campaign, day, cost)``."""
    rows = [
        raw_row(row_id, campaign=campaign, day=day, cost=cost)
        for row_id, (campaign, day, cost) in enumerate(charges)
    ]
    return derive_star(spend_rows(make_feeds(spark, rows)), STANDARD_FEEDS, AS_OF)


def write_file(path: Path, rows: Sequence[tuple], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write all input tables to ``data_dir``. Unspecified tables are written empty."""
    for name, schema in _TABLE_SCHEMAS.items():
        write_file(data_dir / f"{name}.parquet", tables.get(name, ()), schema)
    return str(data_dir)


def get_file_mtimes(root: str) -> dict[str, int]:
    """Map every file under ``root`` to its modification time."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def count_parquet_rows(root: str) -> int:
    """Count the rows in all Parquet files under ``root``, including stale files."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(root).rglob("*.parquet")
    )

"""Shared helpers for the predefined queries.

Each package has a ``queries`` module whose functions take a session and a folder of input tables
and return a DataFrame. They run as of a fixed timestamp and write any tables to a temporary
warehouse, so results are reproducible and published tables are never modified. Scheduled pipelines
call the underlying jobs directly, with their own run timestamp and warehouse.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spendmart.models.spend import spend_rows
from spendmart.models.star import StarSchema, derive_star
from spendmart.sources.feeds import STANDARD_FEEDS, read_feeds
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Warehouse

# The end-of-2025 snapshot time, and the time at which the next five daily deliveries are applied.
SNAPSHOT_TIME = datetime(2026, 1, 1)
DELIVERY_TIME = datetime(2026, 1, 6)


def load_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spend rows from the standard feeds in ``data_dir``."""
    return spend_rows(read_feeds(spark, data_dir))


def load_star(
    spark: SparkSession, data_dir: str, *, with_names: bool = False
) -> StarSchema:
    """Build the star schema from the standard feeds. See ``derive_star`` for ``with_names``."""
    spend = load_spend(spark, data_dir)
    return derive_star(spend, STANDARD_FEEDS, SNAPSHOT_TIME, with_names=with_names)


def load_spend_and_star(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StarSchema]:
    """Return both the spend rows and their star schema, parsing the feeds only once."""
    spend = materialize(load_spend(spark, data_dir), "spend")
    return spend, derive_star(spend, STANDARD_FEEDS, SNAPSHOT_TIME, with_names=False)


def publish_and_read_back(table: str, df: DataFrame) -> DataFrame:
    """Publish ``df`` as a table in a temporary warehouse and read it back."""
    return Warehouse.temporary(df.sparkSession).publish({table: df}).read(table)

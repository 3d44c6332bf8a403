"""Revenue attributed to campaigns, parsed with the same type rules as spend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spendmart.models.staging import get_payload_reader, with_parsed_payload


def stage_revenue(raw: DataFrame) -> DataFrame:
    """Parse each raw revenue row into typed columns. Missing or malformed values become null."""
    reader = get_payload_reader(raw)
    return with_parsed_payload(raw).select(
        expr(reader.text("platform")).alias("platform"),
        expr(reader.text("campaign_id")).alias("campaign_id"),
        expr(reader.money("revenue")).alias("revenue"),
        expr(reader.date("order_date")).alias("order_date"),
    )

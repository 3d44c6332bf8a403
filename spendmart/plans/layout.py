"""Cluster the star schema tables so that lookups by any key benefit from data skipping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring

from spendmart.models.star import StarSchema
from spendmart.sources.warehouse import Warehouse


def cluster_by_keys(df: DataFrame, date_digits: int = 1) -> DataFrame:
    """Cluster a table by whichever of the three surrogate keys it has, without changing its data.

    Parquet skips row groups using min/max statistics, but a plain sort only benefits its leading
    column. Rows are therefore sorted by platform, then into 16 ** ``date_digits`` buckets by date
    key prefix, then by campaign. A platform lookup reads one contiguous range, a date lookup one
    bucket per platform, and a campaign lookup one row group per bucket. Use two digits once a
    bucket is much larger than a file. Range partitions are balanced by size, so a dominant platform
    spans many tasks.
    """
    sort_exprs = [
        ("platform_sk", col("platform_sk")),
        ("date_sk", substring("date_sk", 1, date_digits)),
        ("campaign_sk", col("campaign_sk")),
        ("date_sk", col("date_sk")),
    ]
    sort_cols = [expr for key, expr in sort_exprs if key in df.columns]
    return (
        df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if sort_cols
        else df
    )


def publish_for_lookups(
    star: StarSchema, target: Warehouse, date_digits: int = 1
) -> StarSchema:
    """Replace the target's star tables with clustered versions and return the stored tables."""
    clustered = {
        name: cluster_by_keys(df, date_digits) for name, df in star.tables().items()
    }
    return StarSchema.read(target.publish(clustered))

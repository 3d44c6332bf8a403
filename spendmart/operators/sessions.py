"""Sessionization without sorting individual events.

If a time bucket is as long as the maximum session gap, all its events belong to one session.
Callers first aggregate by :func:`time_slot`, which is cheap and evenly distributed, then merge the
buckets. The window size in the merge step is bounded by the time range, not the event count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count_if, lit

from spendmart.functions.dates import time_literal


def time_slot(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the fixed-duration bucket containing ``timestamp``, aliased ``slot``."""
    since_origin = timestamp - time_literal(datetime.min)
    return call_function("div", since_origin, lit(duration)).alias("slot")


def merge_sessions(
    intervals_df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: timedelta,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy(start_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn("_opens", col(start_col) - prev_max_end > lit(max_gap))
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min(start_col).alias(start_col),
            F.max(end_col).alias(end_col),
            *aggregates,
        )
        .drop("_session")
    )

"""Incrementally maintain a table of daily campaign spend.

The table is not limited to the calendar's date range. Batches and corrections write only the rows
they change; a backfill or a very large batch rewrites only the affected monthly partitions. Besides
its two measures, each row stores counts of its spend rows and their non-null costs, so a correction
can detect when a day's last cost or last row has been retracted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from spendmart.functions.dates import date_literal
from spendmart.models.changes import diff_totals
from spendmart.models.spend import daily_spend, rolled_up_measures, spend_rows
from spendmart.operators.filters import filter_without_pushdown, having_values
from spendmart.plans.raw_tables import merge_lines, get_replaced_rows
from spendmart.sources.feeds import STANDARD_FEEDS, Feeds, FeedSpec
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Warehouse, get_partition_months

DAILY_SPEND = MonthlyTable(
    "daily_spend", keys=("campaign_sk", "ad_date"), month_of="ad_date"
)
CHANGES_TABLE = "daily_spend_changes"

_APPLIED_BATCHES = "daily_spend_batches"
_ADDITIVE_COLUMNS = ("total_ad_cost", "number_of_records", "n_rows", "n_costs")


def load_daily_spend(feeds: Feeds, target: Warehouse) -> None:
    """Load the table from the full feeds, overwriting any existing data."""
    with target.next_release() as snapshot:
        DAILY_SPEND.replace(snapshot, _aggregate_daily_entries(spend_rows(feeds)))


def merge_batch(new_rows: Feeds, target: Warehouse, batch: int) -> bool:
    """Merge a numbered batch of newly synced raw rows, including late-arriving ones of any age.

    The batch number is committed atomically with the data, so a replay or restart cannot
    double-count a batch. Returns False, without reading the rows, if the batch was already applied.
    """
    with target.next_release() as snapshot:
        applied_batches = snapshot.notes.get(_APPLIED_BATCHES, [])
        if batch not in applied_batches:
            DAILY_SPEND.accumulate(
                snapshot,
                _aggregate_daily_entries(spend_rows(new_rows), batch=batch),
                _roll_up,
            )
            snapshot.notes[_APPLIED_BATCHES] = [*applied_batches, batch]
    return batch not in applied_batches


def backfill(feeds: Feeds, target: Warehouse, start_date: date, end_date: date) -> None:
    """Recompute spend from ``start_date`` to ``end_date``, inclusive, using the full feeds.

    Rows for all other dates are preserved, even within the same monthly partitions.
    """
    if end_date < start_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    in_range = col("ad_date").between(date_literal(start_date), date_literal(end_date))
    recomputed_df = _aggregate_daily_entries(
        filter_without_pushdown(spend_rows(feeds), in_range), backfilled=True
    )
    months = get_partition_months(start_date, end_date)
    with target.next_release() as snapshot:
        unchanged_df = snapshot.read(DAILY_SPEND.name, months).where(~in_range)
        DAILY_SPEND.replace(snapshot, unchanged_df.unionByName(recomputed_df), months)


def apply_corrections(
    lines: DataFrame, target: Warehouse, specs: Sequence[FeedSpec] = STANDARD_FEEDS
) -> DataFrame:
    """Upsert delivered lines into the stored feeds and propagate the changes to daily spend.

    Only the replaced and new raw rows are staged: the old values are retracted and the new ones
    added, which also handles a row that moves to another campaign or day. The feeds, totals and
    returned change log of inserts, updates and deletes are published atomically. Replaying
    previously applied lines changes nothing.
    """
    keys = list(DAILY_SPEND.keys)
    with target.next_release() as snapshot:
        previous = target.current()
        added = merge_lines(snapshot, lines, specs)
        removed = get_replaced_rows(previous, added)
        retractions = _aggregate_daily_entries(spend_rows(removed)).withColumns(
            {column: -col(column) for column in _ADDITIVE_COLUMNS}
        )
        delta = materialize(
            _aggregate_daily_entries(spend_rows(added)).unionByName(retractions),
            "delta",
        )

        old_df = materialize(DAILY_SPEND.matching(snapshot, delta), "old-totals")
        new_df = materialize(_roll_up(old_df.unionByName(delta)), "new-totals")
        snapshot.patch(
            DAILY_SPEND.name, keys, new_df, gone=old_df.join(new_df, keys, "left_anti")
        )
        changes = diff_totals(
            old_df,
            new_df,
            keys,
            only_new="insert",
            only_old="delete",
            different="update",
        )
        snapshot.write(CHANGES_TABLE, changes)
    return snapshot.read(CHANGES_TABLE)


def _aggregate_daily_entries(
    spend: DataFrame, batch: int | None = None, backfilled: bool = False
) -> DataFrame:
    """Aggregate spend rows by campaign and day into the table's schema."""
    return daily_spend(
        having_values(spend, "ad_date"),
        count("*").alias("n_rows"),
        count("ad_cost").alias("n_costs"),
        lit(batch).cast("int").alias("last_batch"),
        lit(backfilled).alias("backfilled"),
    )


def _roll_up(entries: DataFrame) -> DataFrame:
    """Sum the entries for each campaign and day, including any retractions."""
    totals = entries.groupBy("campaign_sk", "ad_date", "platform").agg(
        *rolled_up_measures(),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_costs").alias("n_costs"),
        F.max("last_batch").alias("last_batch"),
        bool_or("backfilled").alias("backfilled"),
    )
    cost_or_null = when(col("n_costs") > 0, col("total_ad_cost"))
    return totals.where(col("n_rows") > 0).withColumn("total_ad_cost", cost_or_null)

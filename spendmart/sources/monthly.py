"""Month-partitioned tables updated incrementally, at a cost proportional to the changes."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from spendmart.operators.lookups import can_broadcast
from spendmart.operators.spreading import spread
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Snapshot, stored_month

MAX_FOLDERS_PER_MONTH = 100
# Rewrite partitions instead of patching when a large batch reaches this fraction of their rows.
MIN_SHARE_TO_REWRITE = 0.25


@dataclass(frozen=True)
class MonthlyTable:
    """A table partitioned by the month of the ``month_of`` column, with ``keys`` as merge keys.

    Before a write, ``rebalance`` splits large partitions across tasks and coalesces each small one
    into a single file. Disable it to skip that shuffle if the input is nearly sorted by month.
    Rows within files are sorted by ``order`` so that long, repeated values compress well.
    """

    name: str
    keys: tuple[str, ...]
    month_of: str
    rebalance: bool = True
    order: tuple[str, ...] = ()

    def replace(
        self, snapshot: Snapshot, rows: DataFrame, months: Collection[str] | None = None
    ) -> None:
        """Overwrite the given month partitions, or by default the whole table, with ``rows``."""
        if self.rebalance:
            with_month = rows.withColumn("_month", stored_month(self.month_of))
            rows = with_month.hint("rebalance", "_month").drop("_month")
        snapshot.write_months(
            self.name, rows, self.month_of, replacing=months, order=self.order
        )

    def append(self, snapshot: Snapshot, rows: DataFrame) -> None:
        """Append ``rows``, compacting only the partitions fragmented by repeated appends."""
        fragmented_months = snapshot.months_with_folders(
            self.name, at_least=MAX_FOLDERS_PER_MONTH
        )
        if fragmented_months:
            rows = snapshot.read(self.name, fragmented_months).unionByName(rows)
        self.replace(snapshot, rows, fragmented_months)

    def merge(
        self,
        snapshot: Snapshot,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``changes``, which must have one row per key. Only affected rows are written.

        ``merge_fn`` takes the existing rows with matching keys and the changes, and returns the
        replacement rows.
        """
        changes = materialize(changes, "changes")
        snapshot.patch(
            self.name, self.keys, merge_fn(self.matching(snapshot, changes), changes)
        )

    def matching(self, snapshot: Snapshot, changes: DataFrame) -> DataFrame:
        """Read rows matching the keys in ``changes``. Prune partitions if ``month_of`` is a key."""
        months = self.months_of(changes) if self.month_of in self.keys else None
        return snapshot.read_matching(self.name, changes.select(*self.keys), months)

    def accumulate(
        self,
        snapshot: Snapshot,
        batch_agg: DataFrame,
        agg_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Merge a batch's partial aggregate into the table; ``agg_fn`` returns one row per key.

        A patch nearly as large as the affected partitions would slow down every later read, which
        has to process its keys. Those partitions are rewritten instead, which costs a small
        multiple of the batch size and needs no key lookup.
        """
        if self.name not in snapshot.tables:
            self.replace(snapshot, batch_agg)
            return
        changes = materialize(batch_agg, "changes")
        n_changes = changes.count()
        if self.month_of in self.keys and not can_broadcast(n_changes, recurring=True):
            months = self.months_of(changes)
            n_existing = snapshot.read_unpatched(self.name, months).count()
            if n_changes >= n_existing * MIN_SHARE_TO_REWRITE:
                combined_df = snapshot.read(self.name, months).unionByName(changes)
                non_partition_keys = (key for key in self.keys if key != self.month_of)
                rows = agg_fn(
                    spread(combined_df, n_existing + n_changes, *non_partition_keys)
                )
                snapshot.write_months(
                    self.name, rows, self.month_of, months, order=self.keys
                )
                return
        existing_df = self.matching(snapshot, changes)
        snapshot.patch(self.name, self.keys, agg_fn(existing_df.unionByName(changes)))

    def months_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct month partition values in ``rows``."""
        months = rows.select(stored_month(self.month_of)).distinct()
        return {month for (month,) in months.collect()}

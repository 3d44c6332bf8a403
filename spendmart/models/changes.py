"""Change detection between two snapshots of a spend totals table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from spendmart.operators.spreading import spread
from spendmart.sources.scratch import materialize


def diff_rows(
    old: DataFrame, new: DataFrame, stored_by: str
) -> tuple[DataFrame, DataFrame]:
    """Return the rows found only in ``old`` and the rows found only in ``new``.

    Neither input may contain duplicates. Both are repartitioned by the ``stored_by`` column alone,
    so rows that were clustered in storage stay together and compress well.
    """
    combined = old.withColumn("_sign", lit(-1)).unionByName(
        new.withColumn("_sign", lit(1))
    )
    grouped = spread(combined, combined.count(), stored_by).groupBy(*old.columns)
    sign = col("_sign")
    diff = materialize(
        grouped.agg(F.sum(sign).alias("_sign")).where(sign != 0), "unshared"
    )
    return diff.where(sign < 0).drop("_sign"), diff.where(sign > 0).drop("_sign")


def diff_totals(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    *,
    only_new: str = "added",
    only_old: str = "removed",
    different: str = "changed",
) -> DataFrame:
    """Return old and new values and a ``change`` label per key whose cost or record count differs.

    The comparison is null-safe. If a key is missing from one side, that side's measures are null.
    """
    measures = struct("total_ad_cost", "number_of_records")
    before, after = col("before"), col("after")
    change = (
        when(before.isNull(), only_new)
        .when(after.isNull(), only_old)
        .otherwise(different)
    )
    return (
        old.select(*keys, measures.alias("before"))
        .join(new.select(*keys, measures.alias("after")), list(keys), "full")
        .where(~before.eqNullSafe(after))
        .select(
            *keys,
            change.alias("change"),
            before["total_ad_cost"].alias("old_total"),
            after["total_ad_cost"].alias("new_total"),
            before["number_of_records"].alias("old_records"),
            after["number_of_records"].alias("new_records"),
        )
    )

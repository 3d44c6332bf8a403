"""Exact money arithmetic. Costs are decimals throughout; only ratios are doubles."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

CHARGE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"

# Maximum expected daily spend for a single campaign.
MAX_DAILY_COST = Decimal("9999999.99")


def total(cost: Column | str) -> Column:
    """Sum the non-null costs, returning null if there are none."""
    return F.sum(cost).cast(TOTAL_TYPE)


def sum_or_zero(cost: Column | str) -> Column:
    """Sum the non-null costs, returning 0 if there are none."""
    return zero_if_null(F.sum(cost))


def zero_if_null(cost: Column | str) -> Column:
    """Replace a null cost with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(cost, lit(0)).cast(TOTAL_TYPE)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null if the denominator is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def ratio_if_positive_base(numerator: Column, base: Column) -> Column:
    """Return :func:`ratio` if ``base`` is positive, else null, as growth and lift metrics require."""
    return when(base > 0, ratio(numerator, base))

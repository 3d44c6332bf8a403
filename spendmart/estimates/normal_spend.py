"""Model of expected daily campaign spend, used for forecasting, imputation and anomaly detection.

On a log scale, expected spend is the sum of three components:

* the calendar effect of the month and of holidays, fitted across all campaigns;
* the campaign's weekday level, a median over neighbouring weeks that is robust to spikes;
* local drift, the deviation of the surrounding days from their own weekday levels.

A day's level and drift come from other days, so observed and unobserved days are treated similarly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    exp,
    get,
    isnotnull,
    lag,
    least,
    lit,
    log,
    month,
    percentile,
    percentile_approx,
    shiftright,
    signum,
    size,
    sort_array,
    struct,
    unix_date,
    weekday,
    when,
)

_WEEKS_EACH_SIDE = 8
_DRIFT_DAYS_EACH_SIDE = 6
# Drift is shrunk by a prior of this many zero-drift days, and each day's log deviation is clipped.
_DRIFT_PRIOR_DAYS = 6
_MAX_DEVIATION = 0.4
# Ridge penalty on each calendar effect, equivalent to this many comparisons showing no effect.
_EFFECT_PRIOR = 1.0
_MIN_FLAT_FEE_DAYS = 5


@dataclass(frozen=True)
class CalendarEffects:
    """Log-scale month (January to December) and holiday effects, and the mean log daily spend."""

    months: list[float]
    holiday: float
    typical_level: float

    def of_day(self) -> Column:
        """Return the combined effect for a row's ``full_date`` and ``is_holiday``."""
        month_effect = element_at(lit(self.months), month("full_date"))
        return month_effect + when(col("is_holiday"), self.holiday).otherwise(0.0)


def fit_calendar_effects(days: DataFrame) -> CalendarEffects:
    """Fit the calendar effects on ``(campaign_sk, full_date, is_holiday, known_cost)`` rows.

    Differencing each day against the campaign's previous observation on the same weekday removes
    campaign size and weekly seasonality. Spark aggregates the differences to a median per pair of
    day types (at most 600 rows), and a small weighted regression on the medians yields 13 effects.
    """
    by_weekday = Window.partitionBy("campaign_sk", weekday("full_date")).orderBy(
        "full_date"
    )
    day_type = struct(month("full_date").alias("month"), "is_holiday")
    log_cost = log("known_cost")
    comparisons = (
        days.where(isnotnull("known_cost"))
        .select(
            day_type.alias("kind"),
            lag(day_type).over(by_weekday).alias("kind_before"),
            log_cost.alias("level"),
            (log_cost - lag(log_cost).over(by_weekday)).alias("change"),
        )
        .groupBy("kind", "kind_before")
        .agg(
            count("*").alias("n"),
            percentile_approx("change", 0.5, accuracy=1000).alias("change"),
            F.sum("level").alias("levels"),
        )
        .collect()
    )

    def encode_features(day) -> np.ndarray:
        return np.append(np.eye(12)[day.month - 1], day.is_holiday)

    gram = np.eye(13) * _EFFECT_PRIOR
    moments = np.zeros(13)
    for row in comparisons:
        if row.kind_before is not None:
            contrast = encode_features(row.kind) - encode_features(row.kind_before)
            gram += row.n * np.outer(contrast, contrast)
            moments += row.n * row.change * contrast
    *months, holiday = np.linalg.solve(gram, moments).tolist()
    n_days = sum(row.n for row in comparisons)
    return CalendarEffects(
        months, holiday, sum(row.levels for row in comparisons) / max(n_days, 1)
    )


def with_baseline_cost(days: DataFrame, effects: CalendarEffects) -> DataFrame:
    """Add ``normal_cost`` (always finite and positive) and its sample size, ``comparable_days``.

    ``days`` has one row per campaign and day, with ``is_holiday`` and ``known_cost``. The cost is
    positive on training rows and null on rows to predict. All windows are partitioned by campaign
    and share a single shuffle.
    """
    by_campaign = Window.partitionBy("campaign_sk")
    log_cost = log("known_cost")

    # Seasonal and holiday effects do not apply to campaigns on a flat daily fee.
    quartiles = percentile(log_cost, [0.25, 0.75]).over(by_campaign)
    is_flat = (quartiles[0] == quartiles[1]) & (
        count(log_cost).over(by_campaign) >= _MIN_FLAT_FEE_DAYS
    )
    adjusted = days.withColumn("effect", when(is_flat, 0.0).otherwise(effects.of_day()))
    adjusted = adjusted.withColumn("own_level", log_cost - col("effect"))

    with_levels = _with_weekday_level(adjusted, effects.typical_level)
    expected_cost = exp(col("effect") + col("weekday_level") + _drift())
    return with_levels.select(
        *days.columns, expected_cost.alias("normal_cost"), "comparable_days"
    )


def _with_weekday_level(days: DataFrame, fallback: float) -> DataFrame:
    """Add the median ``own_level`` of the same weekday in the weeks around each day."""
    campaign_level = F.median("own_level").over(Window.partitionBy("campaign_sk"))
    by_weekday = Window.partitionBy("campaign_sk", weekday("full_date")).orderBy(
        "full_date"
    )
    preceding = collect_list("own_level").over(
        by_weekday.rowsBetween(-_WEEKS_EACH_SIDE, -1)
    )
    following = collect_list("own_level").over(
        by_weekday.rowsBetween(1, _WEEKS_EACH_SIDE)
    )
    with_peers = days.withColumns(
        {
            "campaign_level": coalesce(campaign_level, lit(fallback)),
            "peers": concat(preceding, following),
        }
    )
    # If the peer count is even or zero, append the campaign's overall level as a tie-breaker.
    peers, n_peers = col("peers"), size("peers")
    is_odd = n_peers.bitwiseAND(1) == 1
    samples = when(is_odd, peers).otherwise(array_append(peers, col("campaign_level")))
    median = get(sort_array(samples), shiftright(n_peers, 1))
    return with_peers.withColumns({"weekday_level": median, "comparable_days": n_peers})


def _drift() -> Column:
    """Return the surrounding days' mean deviation from their weekday levels, shrunk towards zero."""
    deviation = col("own_level") - col("weekday_level")
    clipped = signum(deviation) * least(F.abs(deviation), lit(_MAX_DEVIATION))
    window = (
        Window.partitionBy("campaign_sk")
        .orderBy(unix_date("full_date"))
        .rangeBetween(-_DRIFT_DAYS_EACH_SIDE, _DRIFT_DAYS_EACH_SIDE)
    )
    peer_sum = coalesce(F.sum(clipped).over(window), lit(0.0)) - coalesce(
        clipped, lit(0.0)
    )
    return peer_sum / (count(clipped).over(window) + _DRIFT_PRIOR_DAYS)

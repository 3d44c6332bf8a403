"""Month-of-year seasonality, controlling for the changing mix of large and small campaigns.

Each daily total is modelled as its campaign's level times its month's index, such that modelled
and actual spend have equal sums for every campaign and every month. This is a Poisson regression
with campaign fixed effects. Given the indexes, each level has a closed form, leaving a concave
problem in twelve parameters. Newton's method converges in a few passes, whereas alternating
between levels and indexes can take hundreds. Spark aggregates over campaigns, and each pass
collects at most 144 rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    element_at,
    explode,
    inline,
    lit,
    log,
    month,
    size,
    struct,
)

from spendmart.estimates.inputs import get_valid_campaign_days
from spendmart.functions.money import total
from spendmart.models.star import StarSchema
from spendmart.sources.scratch import materialize

_MONTHS = 12
# Maximum change in a log index per pass, because Newton steps overshoot far from the solution.
_MAX_STEP = 2.0


class _LikelihoodState(NamedTuple):
    """The log-likelihood, gradient and negative Hessian at a given set of log indexes."""

    likelihood: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_seasonal_indexes(
    star: StarSchema, tolerance: float = 1e-5, max_passes: int = 200
) -> DataFrame:
    """Fit a seasonal index for each month of the year with valid spend; 1 is an average month.

    Months not linked through shared campaigns cannot be compared, so each connected component is
    normalized to a mean of 1.
    """
    monthly = (
        get_valid_campaign_days(star)
        .groupBy("campaign_sk", month("full_date").alias("month"))
        .agg(count("*").alias("days"), total("total_ad_cost").alias("cost"))
    )
    months = collect_list(struct("month", "days", "cost")).alias("months")
    campaigns = materialize(
        monthly.groupBy("campaign_sk").agg(months).select("months"), "seasons"
    )
    indexes = _solve_log_indexes(
        campaigns.where(size("months") > 1), tolerance, max_passes
    )
    return (
        campaigns.select(inline("months"))
        .groupBy("month")
        .agg(F.sum("days").alias("n_rows"), total("cost").alias("total_ad_cost"))
        .withColumn("seasonal_index", element_at(lit(indexes.tolist()), col("month")))
    )


def _solve_log_indexes(
    campaigns: DataFrame, tolerance: float, max_passes: int
) -> np.ndarray:
    """Take damped Newton steps until every log index update is below ``tolerance``."""
    log_index = np.zeros(_MONTHS)
    state = _evaluate_likelihood(campaigns, log_index)
    adjacency = (state.curvature != 0) | np.eye(_MONTHS, dtype=bool)
    same_component = np.linalg.matrix_power(adjacency, _MONTHS)
    # Only differences within a connected component are identifiable, so hold its first month fixed.
    free = np.tril(same_component, -1).any(axis=1)

    step_limit = _MAX_STEP
    for _ in range(max_passes):
        step = np.zeros(_MONTHS)
        step[free] = np.linalg.solve(
            state.curvature[np.ix_(free, free)], state.gradient[free]
        )
        step_size = np.abs(step).max()
        if min(step_size, step_limit) < tolerance:
            indexes = np.exp(log_index)
            return indexes * same_component.sum(axis=1) / (same_component @ indexes)
        trial_index = log_index + step * min(1.0, step_limit / step_size)
        trial_state = _evaluate_likelihood(campaigns, trial_index)
        if (
            trial_state.likelihood >= state.likelihood
            or trial_state.gradient @ step >= 0
        ):
            log_index = trial_index
            state = trial_state
            step_limit = _MAX_STEP
        else:
            step_limit = min(step_size, step_limit) / 2
    raise ArithmeticError(f"the seasonal indexes did not settle in {max_passes} passes")


def _evaluate_likelihood(
    campaigns: DataFrame, log_index: np.ndarray
) -> _LikelihoodState:
    """Compute the log-likelihood and its derivatives in one pass, aggregating by month pair."""
    indexes = lit(np.exp(log_index).tolist())

    def weight(entry):
        return entry["days"] * element_at(indexes, entry["month"])

    def sum_over_months(term):
        return aggregate("months", lit(0.0), lambda acc, entry: acc + term(entry))

    a, b = col("a"), col("b")
    # Each month's expected share of the campaign's spend.
    share_a = weight(a) / col("all_weight")
    share_b = weight(b) / col("all_weight")
    cost_a = a["cost"].cast("double")
    pair_sums = (
        campaigns.withColumn("all_weight", sum_over_months(weight))
        .withColumn(
            "all_cost", sum_over_months(lambda entry: entry["cost"].cast("double"))
        )
        .withColumn("a", explode("months"))
        .withColumn("b", explode("months"))
        .groupBy(a["month"] - 1, b["month"] - 1)
        .agg(
            F.sum(cost_a * share_b * log(share_a)),
            F.sum(cost_a * share_b),
            F.sum(col("all_cost") * share_a * share_b),
        )
    )
    terms = np.zeros((3, _MONTHS, _MONTHS))
    for month_a, month_b, *values in pair_sums.collect():
        terms[:, month_a, month_b] = values
    grad_terms, hess_terms = terms[1:] * ~np.eye(_MONTHS, dtype=bool)
    return _LikelihoodState(
        terms[0].sum(),
        (grad_terms - grad_terms.T).sum(axis=1),
        np.diag(hess_terms.sum(axis=1)) - hess_terms,
    )

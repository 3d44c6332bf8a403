"""Tests comparing sketches with exact results, and models with brute force and holdout data."""

from __future__ import annotations

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spendmart.estimates import queries
from spendmart.estimates.accruals import estimate_pending_spend
from spendmart.estimates.predictions import (
    score_anomalies,
    forecast_spend,
    impute_costs,
)
from spendmart.estimates.seasons import fit_seasonal_indexes
from spendmart.estimates.sketches import find_heavy_hitter_campaigns
from spendmart.models.spend import spend_rows
from spendmart.snapshot import load_spend, load_star
from spendmart.sources.folders import HOLIDAY_SCHEMA
from spendmart.sources.literals import literal_table
from tests.builders import make_feeds, make_star, md5, raw_row
from tests.compare import assert_scalable_plan

DECEMBER = date(2025, 12, 1)


def to_pandas(df) -> pd.DataFrame:
    """Assert that the plan is scalable, then collect to pandas with decimals cast to floats."""
    assert_scalable_plan(df)
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    pdf = pd.DataFrame(df.collect(), columns=df.columns)
    return pdf.astype(dict.fromkeys(decimal_columns, float))


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def fact(spark, data_dir) -> pd.DataFrame:
    return to_pandas(load_star(spark, data_dir).campaign_days("month", "day_of_week"))


def filter_valid_rows(fact: pd.DataFrame) -> pd.DataFrame:
    return fact[fact.has_id & fact.total_ad_cost.between(0.01, 9999999.99)]


def mean_absolute_log_error(estimates: pd.Series, actuals: pd.Series) -> float:
    return np.log(estimates / actuals).abs().mean()


def make_seasonal_charges(holidays=()) -> dict[tuple[int, date], float]:
    """Generate autumn spend that triples on one weekday per campaign and doubles on holidays."""
    rng = random.Random(6)
    days = [date(2025, 9, 1) + timedelta(offset) for offset in range(110)]
    return {
        (campaign, day): round(
            (10 + campaign)
            * (3 if day.weekday() == campaign else 1)
            * (2 if day in holidays else 1)
            * rng.uniform(0.95, 1.05),
            2,
        )
        for campaign in range(6)
        for day in days
    }


def make_star_from_charges(spark, charges: dict):
    return make_star(spark, [(*key, cost) for key, cost in charges.items()])


def test_active_campaigns(spark, data_dir, fact):
    active = fact[fact.has_id & (fact.total_ad_cost > 0)]
    active_by_day = (
        active.groupby(["platform", "full_date"]).campaign_sk.agg(set).to_dict()
    )
    estimates = queries.approx_active_campaigns(spark, data_dir).collect()
    assert len(estimates) == 3 * 730
    for platform, day, n_daily, n_rolling in estimates:
        window = [
            active_by_day.get((platform, day - timedelta(lag)), set())
            for lag in range(28)
        ]
        for estimate, exact in (
            (n_daily, len(window[0])),
            (n_rolling, len(set().union(*window))),
        ):
            assert abs(estimate - exact) <= 0.05 * exact


def test_cost_quantiles(spark, data_dir, fact):
    non_null = fact.dropna(subset="total_ad_cost")
    groups = non_null.groupby(
        ["platform", non_null.full_date.map(lambda day: day.replace(day=1))]
    )
    estimates = to_pandas(queries.approx_cost_quantiles(spark, data_dir))
    assert len(estimates) == groups.ngroups
    for row in estimates.itertuples():
        costs = groups.get_group((row.platform, row.month)).total_ad_cost
        assert row.n_rows == len(costs)
        tolerance = 0.002 * len(costs) + 1
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in costs.values
            rank = quantile * len(costs)
            assert (
                (costs < value).sum() - tolerance
                <= rank
                <= (costs <= value).sum() + tolerance
            )


def assert_heavy_campaigns(result_df, spend_df):
    counts = to_pandas(spend_df.groupBy("platform", "campaign_sk").count()).set_index(
        "campaign_sk"
    )
    counts["all"] = counts.groupby("platform")["count"].transform("sum")
    share = counts["count"] / counts["all"]
    actual = to_pandas(result_df).set_index("campaign_sk")
    assert (
        set(share[share >= 0.01].index)
        <= set(actual.index)
        <= set(share[share >= 0.008].index)
    )
    exact = counts.loc[actual.index]
    assert (actual.platform_rows == exact["all"]).all()
    assert (
        (actual.estimated_rows - exact["count"]).abs() <= 0.001 * exact["all"]
    ).all()


def test_heavy_hitter_campaigns(spark, data_dir):
    result_df = queries.approx_heavy_campaigns(spark, data_dir)
    assert_heavy_campaigns(result_df, load_spend(spark, data_dir))


def test_finds_heavy_hitters_among_many_single_row_campaigns(spark):
    row_id = col("id")
    singletons_df = spark.range(300_000, 350_000).select(
        lit("TikTok Ads"), row_id.cast("string")
    )
    campaign = (
        when(row_id < 2000, -1)
        .when(row_id < 3599, -2)
        .when(row_id > 130_000, -3)
        .otherwise(row_id)
    )
    spend_df = spark.range(200_000, numPartitions=3).select(
        lit("Google Ads").alias("platform"),
        campaign.cast("string").alias("campaign_sk"),
    )
    spend_df = spend_df.union(singletons_df)
    assert_heavy_campaigns(
        find_heavy_hitter_campaigns(spend_df, tasks_per_merge=2), spend_df
    )


def test_seasonal_indexes_reproduce_monthly_totals(spark, data_dir, fact):
    fitted = (
        to_pandas(queries.seasonal_index_fit(spark, data_dir))
        .set_index("month")
        .sort_index()
    )
    rows = filter_valid_rows(fact)
    index = rows.month.map(fitted.seasonal_index)
    campaign_cost = rows.groupby("campaign_sk").total_ad_cost.transform("sum")
    modelled = campaign_cost * index / index.groupby(rows.campaign_sk).transform("sum")
    actual = rows.groupby("month").total_ad_cost
    assert list(modelled.groupby(rows.month).sum()) == pytest.approx(
        list(actual.sum()), rel=1e-4
    )
    assert list(fitted.total_ad_cost) == pytest.approx(list(actual.sum()))
    assert list(fitted.n_rows) == list(actual.size())
    assert fitted.seasonal_index.mean() == pytest.approx(1)


def test_seasonal_indexes_with_weakly_linked_and_disconnected_months(spark):
    costs = {
        1: {1: 4_000_000, 2: 8_000_000},
        2: {2: 0.01, 3: 0.03},
        3: {3: 9_000_000, 4: 9},
        4: {7: 10, 8: 30},
        5: {11: 500},
    }
    charges = [
        (c, date(2025, month, 1), cost)
        for c in costs
        for month, cost in costs[c].items()
    ]
    fitted_df = fit_seasonal_indexes(make_star(spark, charges))
    ratios = np.array([1, 2, 6, 6e-6])
    expected = {
        **dict(zip((1, 2, 3, 4), ratios / ratios.mean())),
        7: 0.5,
        8: 1.5,
        11: 1,
    }
    actual = dict(fitted_df.select("month", "seasonal_index").collect())
    assert actual == pytest.approx(expected, rel=1e-4)


def test_segments(spark, data_dir, fact):
    by_weekday = (
        filter_valid_rows(fact).groupby(["campaign_sk", "day_of_week"]).total_ad_cost
    )
    means = by_weekday.mean()[by_weekday.size() >= 2].unstack().dropna()
    profiles = means.div(means.sum(axis=1), axis=0)
    result = (
        to_pandas(queries.campaign_segments(spark, data_dir))
        .set_index("campaign_sk")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert list(result.weekend_share) == pytest.approx(list(profiles[6] + profiles[7]))
    assert set(result.segment) == {0, 1, 2, 3}

    centroids = profiles.groupby(result.segment).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_dist = distances[np.arange(len(result)), result.segment]
    assert list(result.distance) == pytest.approx(list(assigned_dist))
    assert np.isclose(assigned_dist, distances.min(axis=1)).mean() >= 0.98

    quartiles = np.array_split(
        profiles.values[np.argsort(result.weekend_share, kind="stable")], 4
    )
    assert (assigned_dist**2).sum() <= sum(
        ((q - q.mean(axis=0)) ** 2).sum() for q in quartiles
    )


def test_forecast_rows_and_baseline(spark, data_dir, fact):
    rows = filter_valid_rows(fact)
    recent = rows[rows.full_date.between(date(2025, 11, 3), date(2025, 11, 30))]
    costs = recent.groupby("campaign_sk").total_ad_cost
    baselines = costs.mean()[costs.size() >= 14]
    actuals = rows.set_index(["campaign_sk", "full_date"]).total_ad_cost

    result = to_pandas(queries.spend_forecast(spark, data_dir))
    keys = list(zip(result.campaign_sk, result.forecast_date))
    horizon = [DECEMBER + timedelta(offset) for offset in range(14)]
    assert sorted(keys) == [
        (campaign, day) for campaign in baselines.index for day in horizon
    ]
    assert list(result.baseline_cost) == pytest.approx(
        list(baselines[result.campaign_sk])
    )
    np.testing.assert_array_equal(result.actual_cost, actuals.reindex(keys))
    assert np.isfinite(np.log(result.forecast_cost)).all()


def test_imputed_rows_and_baseline(spark, data_dir, fact):
    rows = filter_valid_rows(fact)
    is_test = rows.full_date.map(lambda day: day.day == 15)
    missing = fact[fact.has_id & fact.total_ad_cost.isna()]
    expected = pd.concat(
        [missing.assign(kind="missing"), rows[is_test].assign(kind="test")]
    )
    baselines = rows[~is_test].groupby("campaign_sk").total_ad_cost.mean()

    keys = ["campaign_sk", "full_date", "kind"]
    result = to_pandas(queries.impute_missing_costs(spark, data_dir)).sort_values(keys)
    expected = expected.sort_values(keys)
    assert result[keys].values.tolist() == expected[keys].values.tolist()
    np.testing.assert_array_equal(result.actual_cost, expected.total_ad_cost)
    np.testing.assert_allclose(
        result.baseline_cost, baselines.reindex(result.campaign_sk)
    )
    assert np.isfinite(np.log(result.estimated_cost)).all()


@pytest.mark.parametrize(
    ("query", "estimate"),
    [
        (queries.spend_forecast, "forecast_cost"),
        (queries.impute_missing_costs, "estimated_cost"),
    ],
)
def test_models_outperform_baseline_on_held_out_days(
    spark, medium_dir, query, estimate
):
    scored = to_pandas(query(spark, medium_dir)).dropna()
    assert len(scored) >= 200
    baseline_error = mean_absolute_log_error(scored.baseline_cost, scored.actual_cost)
    assert (
        mean_absolute_log_error(scored[estimate], scored.actual_cost)
        <= 0.6 * baseline_error
    )


@pytest.mark.parametrize(
    ("predict", "is_held_out"),
    [
        (lambda star: forecast_spend(star, DECEMBER), lambda day: day >= DECEMBER),
        (impute_costs, lambda day: day.day == 15),
    ],
    ids=["forecast", "imputation"],
)
def test_held_out_costs_do_not_leak_into_model(spark, predict, is_held_out):
    charges = make_seasonal_charges()
    perturbed = {
        key: cost * 50 if is_held_out(key[1]) else cost for key, cost in charges.items()
    }

    def collect_predictions(costs: dict) -> dict:
        return {
            (row[0], row[1]): row[-1]
            for row in predict(make_star_from_charges(spark, costs)).collect()
        }

    assert collect_predictions(perturbed) == pytest.approx(collect_predictions(charges))


@pytest.mark.parametrize(
    "today", [date(2024, 5, 1), date(2025, 8, 1), date(2025, 10, 4)]
)
def test_pending_spend_estimate_is_more_accurate_than_known_cost(
    spark, medium_dir, today
):
    spend_df = load_spend(spark, medium_dir)
    final_df = spend_df.groupBy("platform", "ad_date").agg(
        F.sum("ad_cost").alias("final_cost")
    )
    result = to_pandas(
        estimate_pending_spend(spend_df, today).join(
            final_df, ["platform", "ad_date"], "left"
        )
    )
    assert result.groupby("platform").ad_date.nunique().tolist() == [28, 28, 28]
    known, estimated, actual = result[
        ["known_cost", "estimated_cost", "final_cost"]
    ].sum()
    assert abs(estimated - actual) < abs(known - actual)


def test_pending_spend_estimates_every_day_despite_short_history_and_outage(spark):
    # Each day costs 40: three charges sync on the day and one two days later, until 10 March.
    rows = [
        raw_row(1, f"2025-03-{day + lag:02} 23:00", day=date(2025, 3, day))
        for day in range(1, 11)
        for lag in (0, 0, 0, 2)
        if day + lag <= 10
    ]
    estimates_df = estimate_pending_spend(
        spend_rows(make_feeds(spark, rows)), date(2025, 3, 14)
    )
    result = to_pandas(estimates_df).sort_values("ad_date")
    assert result.known_cost.tolist() == [0] * 15 + [40] * 8 + [30, 30, 0, 0, 0]
    assert result.completeness.tolist() == [1] * 23 + [0.75, 0.75, 0, 0, 0]
    assert result.estimated_cost.tolist() == [0] * 15 + [40] * 13


def test_imputes_cost_without_training_data(spark):
    (row,) = impute_costs(make_star(spark, [(1, DECEMBER, None)])).collect()
    assert row.baseline_cost is None
    assert 0 < row.estimated_cost < float("inf")


def test_flags_injected_anomalies_but_not_weekday_or_holiday_effects(spark):
    holidays = [date(2025, 10, 7), date(2025, 11, 13)]
    flat_fee = {(9, date(2025, 10, 1) + timedelta(offset)): 20 for offset in range(60)}
    injected = {
        (1, date(2025, 10, 20)): 150,
        (2, date(2025, 11, 5)): 1,
        (3, date(2025, 9, 9)): -12,
    }
    star = make_star_from_charges(
        spark, make_seasonal_charges(holidays) | flat_fee | injected
    )
    holidays_df = literal_table(
        spark, [(day, "national", None) for day in holidays], HOLIDAY_SCHEMA
    )
    scores = to_pandas(score_anomalies(star, holidays_df)).set_index(
        ["campaign_sk", "full_date"]
    )

    flagged = np.sign(scores[scores.is_anomaly].score).to_dict()
    keys = [(md5(f"{campaign}-Google Ads"), day) for campaign, day in injected]
    assert flagged == dict(zip(keys, (1, -1, -1)))
    inliers = scores[~scores.is_anomaly]
    assert np.log(inliers.total_ad_cost / inliers.expected_cost).abs().max() < 0.15


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_campaigns,
        queries.approx_cost_quantiles,
        queries.approx_heavy_campaigns,
        queries.seasonal_index_fit,
        queries.campaign_segments,
        queries.spend_forecast,
        queries.impute_missing_costs,
        queries.spend_anomaly_scores,
    ],
)
def test_empty_feeds_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

"""Test each predefined query against its DuckDB SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, assert_scalable_plan

_JOB_MODULES = [
    f"spendmart.{package}.queries"
    for package in ("models", "quality", "audits", "reports", "plans", "estimates")
]
_EXPLORE_MODULES = [
    f"spendmart.explore.{module}" for module in ("raw", "staged", "keys", "dates")
]

# Not expressible in SQL. test_estimates.py tests these by brute force and on held-out days.
_WITHOUT_SQL = {
    "approx_active_campaigns",
    "approx_cost_quantiles",
    "approx_heavy_campaigns",
    "campaign_segments",
    "impute_missing_costs",
    "seasonal_index_fit",
    "spend_anomaly_scores",
    "spend_forecast",
}


class Case(NamedTuple):
    query: Callable
    sql: str
    folder: str


def _discover_cases(dataset: str, module_names: list[str]) -> list:
    """Pair each public function in the modules with its package's SQL constant of the same name."""
    cases = []
    for module in map(import_module, module_names):
        sql_module = import_module(f"{module.__package__}.sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            is_public_query = (
                query.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_public_query and name not in _WITHOUT_SQL:
                case = Case(query, getattr(sql_module, name.upper()), dataset)
                cases.append(pytest.param(case, id=f"{name}-{dataset}"))
    return cases


@pytest.fixture(scope="module")
def comparisons(
    request, spark, small_dir, awkward_dir, empty_dir
) -> Iterator[dict[Case, Future]]:
    """Run all selected cases concurrently, since a single case leaves most cores idle.

    The plans of a query's intermediate writes get the same scalability check as its final plan.
    """
    original_parquet = DataFrameWriter.parquet
    dataset_dirs = {"sample": small_dir, "awkward": awkward_dir, "empty": empty_dir}

    def check_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        assert_scalable_plan(writer._df)
        original_parquet(writer, *args, **kwargs)

    def run_comparison(case: Case) -> None:
        session = spark.newSession()
        # Some edge-case sync timestamps do not exist in this time zone; results must not change.
        session.conf.set("spark.sql.session.timeZone", "America/New_York")
        result = case.query(session, dataset_dirs[case.folder])
        assert_scalable_plan(result)
        assert_matches_sql(result, case.sql, dataset_dirs[case.folder])

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [test.callspec.params["case"] for test in tests]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield {case: pool.submit(run_comparison, case) for case in cases}


@pytest.mark.parametrize(
    "case",
    [
        *_discover_cases("sample", _JOB_MODULES + _EXPLORE_MODULES),
        *_discover_cases("awkward", _JOB_MODULES + _EXPLORE_MODULES),
        *_discover_cases("empty", _JOB_MODULES),
    ],
)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()

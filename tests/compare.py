"""Helpers for comparing Spark results with DuckDB or each other and inspecting query plans."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect a DataFrame and count the occurrences of each row tuple."""
    return Counter(map(tuple, df.collect()))


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the DuckDB result, allowing rounding error in doubles."""
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual_df.columns == expected_columns
    is_double = [data_type == "double" for _, data_type in actual_df.dtypes]

    def select_values(row: tuple, doubles: bool) -> tuple:
        return tuple(value for value, flag in zip(row, is_double) if flag == doubles)

    actual_rows = actual_df.collect()
    actual_counts = Counter(select_values(row, False) for row in actual_rows)
    expected_counts = Counter(select_values(row, False) for row in expected_rows)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"surplus: {extra[:3]}, missing: {missing[:3]}"

    expected_doubles = {
        select_values(row, False): select_values(row, True) for row in expected_rows
    }
    for row in actual_rows:
        for actual, expected in zip(
            select_values(row, True), expected_doubles[select_values(row, False)]
        ):
            assert _is_close(actual, expected), f"{row}: {actual} is not {expected}"


def get_formatted_plan(df: DataFrame) -> str:
    """Return the ``explain("formatted")`` text. Capturing stdout would not be thread-safe."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian products, nested loop joins or Python UDFs."""
    plan = get_formatted_plan(df)
    for operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "EvalPython",
        "InPandas",
    ):
        assert operator not in plan


def _is_close(actual: float | None, expected: float | None) -> bool:
    if actual is None or expected is None:
        return actual is expected
    return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)

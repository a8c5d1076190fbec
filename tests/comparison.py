"""Helpers for comparing a Spark result with a DuckDB query or with expected rows."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection.sql(sql)


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows are equal, ignoring order. Doubles use a tolerance to allow for summation order."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert (
        result_df.columns == expected.columns
    ), f"found {result_df.columns}, expected {expected.columns}"
    assert_rows(result_df, expected.fetchall())


def run_comparisons_concurrently(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    data_dir: str,
    sql_by_query: Mapping[Callable, str],
) -> dict[Callable, Future]:
    """Compare the ``query`` of each selected test using the requesting fixture with its SQL; return a future per query.

    Jobs on tiny tables are dominated by single-threaded query planning, so several run concurrently.
    """

    def compare(query: Callable) -> None:
        assert_matches_sql(query(spark, data_dir), sql_by_query[query], data_dir)

    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    queries = [
        test.callspec.params["query"] for test in tests if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {query: pool.submit(compare, query) for query in queries}

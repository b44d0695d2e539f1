"""Helpers for running queries and comparing their results as multisets of rows."""

import math
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, SparkSession

from itemflow.plans import inputs

TABLES = (inputs.QUEUE, inputs.LINES, inputs.RAW, inputs.ITEM_TABLE, inputs.BACKFILL)

Query = Callable[[SparkSession, str], DataFrame]


class Result(NamedTuple):
    columns: list[str]
    rows: list[tuple]


def run_concurrently(
    spark: SparkSession, data_dir: str, queries: Iterable[Query]
) -> Callable[[Query], Result]:
    """Run the queries once per data directory and return a function that gets a query's result or raises its error.

    Queries run concurrently because a single query on small tables leaves most cores idle.
    """
    futures = _outcomes(spark, data_dir, tuple(queries))
    return lambda query: futures[query].result()


def run_sql(sql: str, data_dir: str) -> Result:
    """Run a DuckDB query against the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(inputs.table_path(data_dir, name))
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = connection.sql(sql)
        return Result(result.columns, result.fetchall())


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(sql, data_dir).rows


def assert_matches_sql(actual: Result, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.columns
    assert_same_rows(actual.rows, expected.rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance and treating NaNs as equal."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_equal, got, want)
        ), f"got\n{got}\ninstead of\n{want}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows instead of {len(expected)}"


@cache
def _outcomes(
    spark: SparkSession, data_dir: str, queries: tuple[Query, ...]
) -> dict[Query, Future]:
    def run_query(query: Query) -> Result:
        df = query(spark, data_dir)
        return Result(df.columns, df.collect())

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {query: pool.submit(run_query, query) for query in queries}


def _sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6e}" for value in row if isinstance(value, float)
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(one) and math.isnan(other)
        )
    return type(one) is type(other) and one == other

"""Helpers for comparing a query's result with its reference SQL, row by row."""

import math
import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest


def get_extract_dir(scale_factor: str) -> str:
    """Return the extract directory for a scale factor: sf0.001, sf0.01 or sf0.1."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@cache
def table_rows(data_dir: str, table: str) -> list[dict]:
    """Read all rows of an extract table without Spark."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection in UTC, with a view for every table in the extract."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            f"{path}/*.parquet" if path.is_dir() else str(path)
        ).create_view(path.stem)
    return connection


def assert_matches_sql(result: pa.Table, reference_sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the reference SQL in columns, column order and rows, including duplicates.

    Only floating-point values have a tolerance. ``error_message`` is excluded because its wording is unspecified.
    """
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "result",
            result.select([c for c in result.column_names if c != "error_message"]),
        )
        actual = connection.sql("FROM result ORDER BY ALL").to_arrow_table()
        expected = connection.sql(
            f"FROM ({reference_sql}) ORDER BY ALL"
        ).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if not actual_col.equals(expected_col):
            values_match = (
                _is_close if pa.types.is_floating(actual_col.type) else _is_equal
            )
            for row_index, pair in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert values_match(
                    *pair
                ), f"{_get_row(actual, row_index)} should be {_get_row(expected, row_index)}"


def run_concurrently(
    request: pytest.FixtureRequest, run_query: Callable
) -> Iterator[dict[str, Future]]:
    """Submit ``run_query`` for the ``name`` of each selected test using the calling fixture, and yield the futures.

    On small data, job scheduling dominates query time, so several concurrent queries take little longer than one.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in dependent_tests)
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


def _is_equal(ours: object, theirs: object) -> bool:
    return ours == theirs


def _is_close(ours: float | None, theirs: float | None) -> bool:
    return ours == theirs or (
        None not in (ours, theirs) and math.isclose(ours, theirs, abs_tol=1e-12)
    )


def _get_row(table: pa.Table, row_index: int) -> dict:
    return table.slice(row_index, 1).to_pylist()[0]

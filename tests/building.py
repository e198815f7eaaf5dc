"""Helpers for building small test inputs and collecting results as plain Python values."""

from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tellerlake.schemas import Columns
from tellerlake.session import build_local_session
from tellerlake.sources.literals import create_local_df


def create_test_session() -> SparkSession:
    """Create a session tuned for small inputs, with a non-UTC time zone to expose zone-dependent results."""
    settings = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.driver.memory": "6g",
        # Enlarge the code cache to fit the generated classes of thousands of query plans.
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
    }
    spark = build_local_session(settings=settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def at(text: str) -> datetime:
    """Parse an ISO date or datetime string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_df(
    spark: SparkSession, schema: Columns, column_names: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from values for the space-separated ``column_names``. Other schema columns are null."""
    return create_local_df(
        spark,
        [dict(zip(column_names.split(), row, strict=True)) for row in rows],
        schema,
    )


def make_payload(**overrides: str | None) -> bytes:
    """Build a valid synthetic payload. Override a field with raw JSON text, or pass None to omit it."""
    defaults = {
        "event_id": '"evt_1"',
        "transaction_id": '"txn_1"',
        "account_id": "10",
        "customer_id": "1",
        "amount": "12.5",
        "currency": '"INR"',
        "transaction_type": '"DEBIT"',
        "channel": '"UPI"',
        "merchant": '"MART"',
        "event_ts": '"2025-07-01T10:00:00Z"',
    }
    pairs = (
        f'"{name}": {raw_json}'
        for name, raw_json in (defaults | overrides).items()
        if raw_json is not None
    )
    return f"{{{', '.join(pairs)}}}".encode()


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode=mode)
    return stdout.getvalue()


def collect_records(df: DataFrame) -> list[dict[str, Any]]:
    """Collect the rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def count_row_occurrences(df: DataFrame, column_names: str = "*") -> Counter:
    """Count the occurrences of each combination of values in the named columns."""
    return Counter(
        tuple(record.values())
        for record in collect_records(df.select(*column_names.split()))
    )


def assert_rows(df: DataFrame, column_names: str, expected: Iterable[tuple]) -> None:
    """Assert that the named columns contain exactly the expected rows, in any order."""
    actual_counts = count_row_occurrences(df, column_names)
    expected_counts = Counter(expected)
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)}, missing: {list(expected_counts - actual_counts)}"

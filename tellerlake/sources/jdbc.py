"""Parallel JDBC reads from the core banking database."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql.types import IntegralType

from tellerlake.functions.clock import EPOCH

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", re.ASCII)


@dataclass(frozen=True)
class JdbcSource:
    """Reads the table named in a ``cdc_config`` row. Filters are pushed down to the database.

    ``options`` are passed through to Spark's JDBC reader: user, password, fetch size and so on.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def __call__(self, config: Row) -> DataFrame:
        """Read the full table, range-partitioned by its key if that is an integer, otherwise by the watermark.

        Bounds are based on changed rows only. Every other row, nulls included, still falls in exactly one partition.
        """
        table = _validate_identifier(config.table_name)
        watermark = _validate_identifier(config.watermark_column)
        key = (
            _validate_identifier(config.primary_key.split(",")[0])
            if config.primary_key
            else watermark
        )
        changed_rows_sql = f"{table} WHERE {watermark} > {_to_jdbc_literal(config.last_success_ts or EPOCH)}"
        partition_column, bounds_df = key, self._bounds(key, changed_rows_sql)
        if not isinstance(bounds_df.schema[0].dataType, IntegralType):
            partition_column, bounds_df = watermark, self._bounds(
                watermark, changed_rows_sql
            )
        low, high = (bound[0].as_py() for bound in bounds_df.toArrow().columns)
        if predicates := _build_partition_predicates(
            partition_column, low, high, self.connections
        ):
            return self._reader().jdbc(self.url, table, predicates=predicates)
        # Fall back to a single connection, then repartition to parallelize downstream work.
        df = self._reader().option("dbtable", table).load()
        return df.repartition(self.connections, *df.columns)

    def _bounds(self, column: str, from_clause: str) -> DataFrame:
        return (
            self._reader()
            .option(
                "query",
                f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {from_clause}",
            )
            .load()
        )

    def _reader(self) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": "10000", **self.options}
        return self.spark.read.format("jdbc").options(**options)


def _build_partition_predicates(
    column: str, low: object, high: object, num_partitions: int
) -> list[str]:
    """Split an integer or timestamp range evenly so each row matches one predicate. Return [] if it can't be split."""
    if not isinstance(low, int | datetime) or low == high or num_partitions < 2:
        return []
    if isinstance(low, datetime):
        low, high = low.astimezone(UTC), high.astimezone(UTC)
    boundaries = list(
        dict.fromkeys(
            _to_jdbc_literal(high - (high - low) * i // num_partitions)
            for i in range(num_partitions - 1, 0, -1)
        )
    )
    inner_predicates = [
        f"{column} >= {start} AND {column} < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"({column} < {boundaries[0]} OR {column} IS NULL)",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]


def _to_jdbc_literal(value: int | datetime) -> str:
    """Format a SQL literal. Timestamps use the portable JDBC escape syntax, truncated to seconds."""
    return (
        f"{{ts '{value.astimezone(UTC):%Y-%m-%d %H:%M:%S}'}}"
        if isinstance(value, datetime)
        else str(value)
    )


def _validate_identifier(name: str) -> str:
    # Guard against SQL injection: identifiers come from configuration rows and are interpolated into queries.
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a plain table or column name")
    return name

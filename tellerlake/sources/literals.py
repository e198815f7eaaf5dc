"""Small DataFrames built from driver-side data, such as settings, audit entries and run reports."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.schemas import Columns, to_ddl


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], columns: Columns
) -> DataFrame:
    """Create a local relation from the records. Missing keys become null and extra keys are ignored."""
    schema = StructType.fromDDL(to_ddl(columns))
    rows = [{name: _to_utc(record.get(name)) for name in columns} for record in records]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create an empty relation that Catalyst can optimize out of joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _to_utc(value: Any) -> Any:
    # PySpark returns naive timestamps in local time, which Arrow would interpret as UTC.
    return value.astimezone(UTC) if isinstance(value, datetime) else value

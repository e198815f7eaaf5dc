"""The landing area: plain files in ``<table>/ingestion_date=<date>/capture=<id>/``.

Each capture has its own folder under the date partition, which allows multiple captures per day
and makes retries idempotent.
"""

from collections.abc import Collection, Mapping
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tellerlake.schemas import SourceTable, to_ddl
from tellerlake.sources import files
from tellerlake.sources.literals import create_empty_df

# Partition columns that identify a capture's folder.
CAPTURE_PARTITION_COLUMNS = {"ingestion_date": "date", "capture": "string"}

# Reader options for each supported file format.
_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {"mode": "FAILFAST"},
    "csv": {"mode": "FAILFAST", "header": "true", "enforceSchema": "false"},
}


def land(rows: DataFrame, path: str, ingestion_date: date, capture: str) -> DataFrame:
    """Atomically write a capture unless it already exists, and return the stored rows."""
    spark = rows.sparkSession
    capture_path = f"{path}/ingestion_date={ingestion_date}/capture={capture}"
    if not files.exists(spark, capture_path):
        # Readers skip folders whose name starts with a dot.
        staging_path = f"{path}/.draft-{uuid4().hex}"
        rows.write.parquet(staging_path)
        files.publish(spark, staging_path, capture_path)
    return spark.read.schema(rows.schema).parquet(capture_path)


def land_history(rows: DataFrame, path: str, capture: str) -> None:
    """Backfill externally captured rows, partitioned by their own ``ingestion_date``."""
    history_df = rows.withColumn("capture", lit(capture)).hint(
        "rebalance", "ingestion_date"
    )
    history_df.write.mode("append").partitionBy(*CAPTURE_PARTITION_COLUMNS).parquet(
        path
    )


def replace_captures(rows: DataFrame, path: str) -> None:
    """Replace captures with rows from ``read_captures``. The old folders appear in ``list_superseded_paths``."""
    staging_path = f"{path}/.draft-{uuid4().hex}"
    rows.hint("rebalance", *CAPTURE_PARTITION_COLUMNS).write.partitionBy(
        *CAPTURE_PARTITION_COLUMNS
    ).parquet(staging_path)
    files.publish(rows.sparkSession, staging_path, f"{path}/.replacing-{uuid4().hex}")
    commit_replacements(rows.sparkSession, path)


def commit_replacements(spark: SparkSession, path: str) -> None:
    """Move fully written replacements into place, including any left by an interrupted job."""
    for name in files.glob_names(
        spark, f"{path}/.replacing-*/ingestion_date=*/capture=*", depth=3
    ):
        capture_path = f"{path}/{name.partition('/')[2]}"
        if files.exists(spark, capture_path):
            files.publish(spark, capture_path, f"{path}/.superseded-{uuid4().hex}")
        files.publish(spark, f"{path}/{name}", capture_path)


def list_superseded_paths(spark: SparkSession, path: str) -> list[str]:
    """List replaced captures and uncommitted staging folders, hidden from readers, for a retention job to delete."""
    return [
        f"{path}/{name}"
        for name in files.glob_names(spark, f"{path}/.{{superseded,draft}}-*")
    ]


def read_captures(spark: SparkSession, path: str, source: SourceTable) -> DataFrame:
    """Read all landed rows, including the ``CAPTURE_PARTITION_COLUMNS``."""
    return spark.read.schema(
        to_ddl({**source.columns, **CAPTURE_PARTITION_COLUMNS})
    ).parquet(path)


def list_capture_ids(spark: SparkSession, path: str) -> set[str]:
    """Return the capture IDs under the path, using only the folder names."""
    return set(_list_capture_folders(spark, path).values())


def read_landing(
    spark: SparkSession,
    path: str,
    source: SourceTable,
    file_format: str = "parquet",
    captures: Collection[str] | None = None,
) -> DataFrame:
    """Read landed rows with the declared schema, or return an empty DataFrame if there are none.

    If ``captures`` is given, files of other captures are neither read nor listed.
    """
    options = _FORMAT_OPTIONS.get(file_format.lower())
    if options is None:
        raise ValueError(f"unsupported file format {file_format!r}")
    if captures is None:
        folders = [path] if files.exists(spark, path) else []
    else:
        requested_ids = set(captures)
        folders = [
            folder
            for folder, capture in _list_capture_folders(spark, path).items()
            if capture in requested_ids
        ]
    if not folders:
        return create_empty_df(spark, source.columns)
    return spark.read.load(
        folders, file_format.lower(), to_ddl(source.columns), **options
    ).select(*source.columns)


def read_with_schema_drift(
    spark: SparkSession, file_sets: Mapping[str, str], source: SourceTable
) -> DataFrame:
    """Read named Parquet file sets with the declared schema and report each set's schema drift.

    Columns are matched by name. Missing columns are filled with null and listed in
    ``missing_columns``; undeclared ones are dropped and listed in ``extra_columns``.
    """

    def read_file_set(name: str, path: str) -> DataFrame:
        actual_columns = spark.read.parquet(
            path, mergeSchema=True, recursiveFileLookup=True
        ).columns
        # Compare names case-insensitively to match Spark's column resolution.
        columns_by_lower_name = {column.lower(): column for column in actual_columns}
        missing = [
            column for column in source.columns if column not in columns_by_lower_name
        ]
        extra = [
            column
            for lower_name, column in columns_by_lower_name.items()
            if lower_name not in source.columns
        ]
        return read_landing(spark, path, source).withColumns(
            {
                "file_set": lit(name),
                "missing_columns": lit(",".join(missing)),
                "extra_columns": lit(",".join(extra)),
            }
        )

    return reduce(
        DataFrame.unionByName,
        (read_file_set(*file_set) for file_set in file_sets.items()),
    )


def _list_capture_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each capture folder to its capture ID. A capture may span several date partitions."""
    root = path.rstrip("/")
    names = files.glob_names(spark, f"{root}/ingestion_date=*/capture=*", depth=2)
    return {f"{root}/{name}": name.partition("/capture=")[2] for name in names}

"""Warehouse layout: one root folder containing the landing area, tables and streaming checkpoints."""

from dataclasses import dataclass
from datetime import date
from threading import Lock
from urllib.parse import quote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tellerlake.schemas import SOURCES, TableSpec, to_ddl
from tellerlake.sources.table import FILE_COLUMN, Table

_LOG_COMMIT_LOCK = Lock()

_LANDED_SOURCES = {source.landing.name: source for source in SOURCES.values()}


@dataclass(frozen=True)
class Warehouse:
    """Resolves tables and paths under ``root``, which may be on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    def table(self, spec: TableSpec) -> Table:
        """Open the table at its latest version."""
        return Table(
            self.spark,
            self.resolve(f"{spec.layer}/{_encode_folder_name(spec.name)}"),
            spec,
        )

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a table's latest version, or a source's landing folder."""
        if source := _LANDED_SOURCES.get(spec.name):
            landing_df = self.spark.read.schema(to_ddl(spec.columns)).parquet(
                self.landing_path(source.name)
            )
            return landing_df.select(*spec.columns)
        return self.table(spec).read()

    def read_days(self, spec: TableSpec, start_date: date, end_date: date) -> DataFrame:
        """Read an inclusive date range from a date-partitioned table, pruning all other partitions."""
        return (
            self.table(spec)
            .located()
            .filter(col(spec.partition).between(start_date, end_date))
            .select(*spec.columns)
        )

    def create_view(self, spec: TableSpec) -> None:
        """Register the current snapshot as a temp view named after the table, with its partition column for pruning."""
        self.table(spec).located().drop(FILE_COLUMN).createOrReplaceTempView(spec.name)

    def log(self, spec: TableSpec, df: DataFrame) -> None:
        """Append to a table that a job's steps write to concurrently, such as the audit log."""
        staged = self.table(spec).stage(df)
        with _LOG_COMMIT_LOCK:
            self.table(spec).commit([staged])

    def landing_path(self, table_name: str) -> str:
        """Return the landing folder for a source table's changes."""
        return self.resolve(f"landing/{_encode_folder_name(table_name)}")

    def checkpoint_path(self, job_name: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return self.resolve(f"checkpoints/{_encode_folder_name(job_name)}")

    def resolve(self, path: str) -> str:
        """Resolve a relative path against the root. Absolute paths are returned unchanged."""
        is_absolute = path.startswith("/") or urlparse(path).scheme
        return path if is_absolute else f"{self.root.rstrip('/')}/{path}"


def _encode_folder_name(name: str) -> str:
    # Names come from configuration rows, so escape them to prevent path traversal.
    return quote(name, safe="").replace(".", "%2E")

"""Read extracts: read-only directories with one Parquet dataset per table, ``<table>.parquet``.

Each package's ``queries`` module runs its jobs against an extract. Jobs that write use a
scratch warehouse, so existing data is never modified. Read-only jobs also accept a warehouse as input.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tellerlake.functions.clock import DAY, shift_timestamp, start_of_day
from tellerlake.schemas import RUN_LOG, SOURCES, TableSpec, to_ddl
from tellerlake.sources import files
from tellerlake.sources.queue import read_parquet_stream
from tellerlake.sources.scratch import scratch_folder
from tellerlake.sources.warehouse import Warehouse

# Dates for the sample extracts: the next scheduled run and the quarter that has landed since the last
# Silver load. The ``queries`` functions use them as defaults; jobs and the CLI never do.
RUN_TS = datetime(2025, 7, 1, 10, tzinfo=UTC)
RUN_DATE = RUN_TS.date()
QUARTER_START = date(2025, 4, 1)
QUARTER_END = date(2025, 6, 30)


@dataclass(frozen=True)
class Extract:
    """Reads the tables in ``folder`` using their declared schemas."""

    spark: SparkSession
    folder: str

    def path(self, spec: TableSpec) -> str:
        """Return the table's fully qualified path."""
        return files.qualify_path(self.spark, f"{self.folder}/{spec.name}.parquet")

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of the table."""
        return self.spark.read.schema(to_ddl(spec.columns)).parquet(self.path(spec))

    def read_days(self, spec: TableSpec, start_date: date, end_date: date) -> DataFrame:
        """Read the rows whose ``partition_from`` timestamp falls within the inclusive date range."""
        ts = col(spec.partition_from)
        return self.read(spec).filter(
            (ts >= start_of_day(start_date))
            & (ts < shift_timestamp(lit(start_of_day(end_date)), DAY))
        )

    def stream(self, spec: TableSpec) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        return read_parquet_stream(self.spark, self.path(spec), spec)

    def warehouse(self, *seed_specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse with the given tables seeded from the extract.

        An extract has no Bronze copy of the core tables, so their landing data is used instead.
        """
        warehouse = Warehouse(self.spark, scratch_folder(self.spark))
        bronze_to_landing = {
            source.bronze.name: source.landing for source in SOURCES.values()
        }
        for spec in seed_specs:
            warehouse.table(spec).create(
                adopt=self.path(bronze_to_landing.get(spec.name, spec))
            )
        return warehouse


def open_tables(spark: SparkSession, data_dir: str) -> Warehouse | Extract:
    """Open ``data_dir`` for reading: as a warehouse if it has a run log, otherwise as an extract."""
    warehouse = Warehouse(spark, data_dir)
    return warehouse if warehouse.table(RUN_LOG).exists else Extract(spark, data_dir)


def read_landed_tables(tables: Warehouse | Extract) -> dict[str, DataFrame]:
    """Read all landed versions, keyed by source table name."""
    return {name: tables.read(source.landing) for name, source in SOURCES.items()}

"""Version history of landed records, partitioned by ingestion date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tellerlake.operators.latest import get_latest_records
from tellerlake.schemas import Columns, SourceTable, TableSpec
from tellerlake.sources.table import Table, is_in_partitions
from tellerlake.sources.warehouse import Warehouse


def append_new_dates(
    warehouse: Warehouse, source: SourceTable, landing_df: DataFrame
) -> Table:
    """Append the latest record per key for each ingestion date not yet in the Bronze history.

    Dates that already have a partition are skipped, so the load is idempotent. Each date is loaded
    only once, so load it after its final capture. ``load_no`` numbers the loads starting at 1.
    """
    history = warehouse.table(
        _build_ingestion_date_spec(source, "bronze", "history", {"load_no": "int"})
    )
    new_records = landing_df.filter(
        ~is_in_partitions(col("ingestion_date"), history.partitions())
    )
    latest = get_latest_records(
        new_records, source, keys=["ingestion_date", source.key]
    )
    history.append(latest.withColumn("load_no", lit(history.version + 1)))
    return history


def compact_landing(
    warehouse: Warehouse, source: SourceTable, landing_df: DataFrame
) -> Table:
    """Deduplicate landed versions and write each with its earliest ingestion date and occurrence count."""
    compacted = warehouse.table(
        _build_ingestion_date_spec(source, "landing", "compacted", {"copies": "bigint"})
    )
    versions = landing_df.groupBy(*source.columns).agg(
        F.min("ingestion_date").alias("ingestion_date"), count("*").alias("copies")
    )
    compacted.replace_all(versions)
    return compacted


def _build_ingestion_date_spec(
    source: SourceTable, layer: str, suffix: str, extra_columns: Columns
) -> TableSpec:
    return TableSpec(
        layer,
        f"{layer}_{source.name}_{suffix}",
        {**source.landing.columns, **extra_columns},
        partition="ingestion_date",
        cluster_by=(source.key,),
    )

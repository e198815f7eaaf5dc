"""Register CDC source tables for Bronze ingestion."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, lit, when, zeroifnull

from tellerlake.plans.bronze import BRONZE_DATASET
from tellerlake.schemas import CDC_CONFIG, INGESTION_CONFIG
from tellerlake.sources.table import missing_fields
from tellerlake.sources.warehouse import Warehouse

_SOURCE_KEYS = ["source_system", "source_table"]


def register_sources(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Add a load config for each unregistered ``cdc_config`` table and return the outcome per row.

    A row is REFUSED if a required field is missing, since a null ``is_active`` would silently disable
    the load. Otherwise it is KNOWN if already registered, or ADDED. The operation is idempotent.
    """
    config_table = warehouse.table(INGESTION_CONFIG)
    registered = (
        config_table.read()
        .select(*_SOURCE_KEYS, lit(True).alias("is_known"))
        .distinct()
    )
    outcome = (
        when(col("missing_fields") != "", "REFUSED")
        .when(col("is_known"), "KNOWN")
        .otherwise("ADDED")
    )
    classified = (
        _build_load_configs(warehouse.read(CDC_CONFIG), now)
        .join(registered, _SOURCE_KEYS, "left")
        .withColumn("missing_fields", missing_fields(INGESTION_CONFIG))
        .withColumn("outcome", outcome)
    )
    config_table.append(classified.filter("outcome = 'ADDED'").distinct())
    with_counts = classified.join(
        config_table.read().groupBy(*_SOURCE_KEYS).count(), _SOURCE_KEYS, "left"
    )
    return with_counts.select(
        *_SOURCE_KEYS,
        "is_active",
        "missing_fields",
        "outcome",
        zeroifnull("count").alias("stored_rows")
    )


def _build_load_configs(cdc_config: DataFrame, now: datetime) -> DataFrame:
    return cdc_config.select(
        col("source").alias("source_system"),
        lit(None).cast("string").alias("source_db"),
        col("table_name").alias("source_table"),
        lit(BRONZE_DATASET).alias("target_dataset"),
        format_string("bronze_%s", "table_name").alias("target_table"),
        lit("INCREMENTAL").alias("load_type"),
        "primary_key",
        "watermark_column",
        format_string("landing/%s/", "table_name").alias("source_path"),
        lit("parquet").alias("file_format"),
        "is_active",
        lit(None).cast("string").alias("expected_frequency"),
        lit(now).alias("created_at"),
        lit(now).alias("updated_at"),
    )

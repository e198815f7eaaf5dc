"""Create the warehouse tables and seed the configuration."""

from datetime import UTC, datetime
from typing import Any

from tellerlake.functions.clock import EPOCH
from tellerlake.plans.bronze import BRONZE_DATASET
from tellerlake.schemas import (
    CDC_CONFIG,
    INGESTION_CONFIG,
    QUALITY_RULES,
    SOURCES,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    TableSpec,
    to_ddl,
)
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.warehouse import Warehouse

_SOURCE_SYSTEM = "corebank"

# Default data quality rules for a new warehouse: (table, column, rule type, rule value).
_DEFAULT_QUALITY_RULES = [
    ("customers", "customer_id", "NOT_NULL", None),
    ("customers", "customer_id", "UNIQUE", None),
    ("transactions", "amount", "RANGE", "amount > 0"),
]


def create_missing_tables(warehouse: Warehouse) -> list[str]:
    """Create any missing tables and return their names. Existing tables are left unchanged."""
    defaults = _build_default_config(datetime.now(UTC))
    missing_tables = [
        table for table in map(warehouse.table, WAREHOUSE_TABLES) if not table.exists
    ]
    for table in missing_tables:
        if table.spec.name in defaults:
            table.append(
                create_local_df(
                    warehouse.spark, defaults[table.spec.name], table.spec.columns
                )
            )
        else:
            table.create()
    return [table.spec.name for table in missing_tables]


def replace_config_table(warehouse: Warehouse, spec: TableSpec, path: str) -> None:
    """Overwrite a config table from a JSON file, failing if any record is malformed or incomplete."""
    reader = warehouse.spark.read.schema(to_ddl(spec.columns)).option("timeZone", "UTC")
    warehouse.table(spec).replace_all(
        reader.json(path, multiLine=True, mode="FAILFAST")
    )


def _build_default_config(now: datetime) -> dict[str, list[dict[str, Any]]]:
    """Build the default CDC, ingestion and data quality config rows, with watermarks at the epoch."""
    cdc_rows = [
        {
            "source": _SOURCE_SYSTEM,
            "table_name": source.name,
            "primary_key": source.key,
            "watermark_column": "updated_at",
            "is_active": True,
            "last_success_ts": EPOCH,
        }
        for source in SOURCES.values()
    ]
    ingestion_rows = [
        {
            "source_system": _SOURCE_SYSTEM,
            "source_table": source.name,
            "target_dataset": BRONZE_DATASET,
            "target_table": source.bronze.name,
            "load_type": "INCREMENTAL",
            "primary_key": source.key,
            "watermark_column": "updated_at",
            "source_path": f"landing/{source.name}/",
            "file_format": "parquet",
            "is_active": True,
            "expected_frequency": "HOURLY" if source is TRANSACTIONS else "DAILY",
            "created_at": now,
            "updated_at": now,
        }
        for source in SOURCES.values()
    ]
    rule_rows = [
        dict(zip(QUALITY_RULES.columns, (*rule, "ERROR", True, now)))
        for rule in _DEFAULT_QUALITY_RULES
    ]
    return {
        CDC_CONFIG.name: cdc_rows,
        INGESTION_CONFIG.name: ingestion_rows,
        QUALITY_RULES.name: rule_rows,
    }

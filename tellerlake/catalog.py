"""Registry of the stored tables and queries that can be referenced by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerlake.analytics import queries as analytics
from tellerlake.analytics.sketches import DAILY_CUSTOMER_SKETCHES
from tellerlake.fraud import queries as fraud
from tellerlake.governance import queries as governance
from tellerlake.models import queries as models
from tellerlake.plans import queries as plans
from tellerlake.plans.backfills import BALANCE_HISTORY, FRAUD_HISTORY
from tellerlake.quality import queries as quality
from tellerlake.quality.screens import violations_of
from tellerlake.schemas import DIMENSIONS, SOURCES, WAREHOUSE_TABLES
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming import queries as streaming
from tellerlake.streaming.accounts import (
    ACCOUNT_SESSIONS,
    ACCOUNT_STATE,
    HIGH_VALUE_ALERTS,
)
from tellerlake.streaming.event_log import event_log_of
from tellerlake.streaming.settlement import CONFIRMATIONS, SETTLEMENTS
from tellerlake.streaming.upserts import KEY_INDEXES, UNIQUE_EVENTS
from tellerlake.streaming.windows import (
    CLOSED_MINUTES,
    LATENESS,
    MINUTE_TOTALS,
    UNTIMELY_EVENTS,
    VELOCITY_WINDOWS,
)

TABLES = (
    *WAREHOUSE_TABLES,
    *map(violations_of, SOURCES.values()),
    *(dimension.history for dimension in DIMENSIONS),
    BALANCE_HISTORY,
    FRAUD_HISTORY,
    DAILY_CUSTOMER_SKETCHES,
    UNIQUE_EVENTS,
    ACCOUNT_STATE,
    ACCOUNT_SESSIONS,
    HIGH_VALUE_ALERTS,
    SETTLEMENTS,
    MINUTE_TOTALS,
    CLOSED_MINUTES,
    VELOCITY_WINDOWS,
    LATENESS,
    UNTIMELY_EVENTS,
    CONFIRMATIONS,
    *KEY_INDEXES.values(),
    *(dimension.versions for dimension in DIMENSIONS),
    *map(
        event_log_of, (ACCOUNT_STATE, ACCOUNT_SESSIONS, MINUTE_TOTALS, VELOCITY_WINDOWS)
    ),
)

# The public functions of the ``queries`` modules. Each takes a SparkSession and an extract directory.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, governance, quality, streaming, analytics, fraud, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def list_stored_tables(warehouse: Warehouse) -> list[Table]:
    """Return the tables that exist in the warehouse."""
    return [table for table in map(warehouse.table, TABLES) if table.exists]


def create_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each stored table as a Spark SQL view of the same name."""
    for table in list_stored_tables(warehouse):
        warehouse.create_view(table.spec)

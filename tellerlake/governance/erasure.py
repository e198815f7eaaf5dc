"""PII erasure for churned customers across all layers, from landing to Gold."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, lit, when

from tellerlake.concurrency import run_in_parallel
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.narrowing import semi_join_on_key
from tellerlake.quality.screens import violations_of
from tellerlake.schemas import ACCOUNTS, CUSTOMER_360, CUSTOMERS, DIM_CUSTOMER
from tellerlake.sources import landing
from tellerlake.sources.scratch import materialize, scratch_scope
from tellerlake.sources.table import FILE_COLUMN, Table
from tellerlake.sources.warehouse import Warehouse

PII_COLUMNS = (
    "first_name",
    "last_name",
    "full_name",
    "date_of_birth",
    "email",
    "phone",
)

_PII_TABLES = (
    CUSTOMERS.bronze,
    violations_of(CUSTOMERS),
    DIM_CUSTOMER.table,
    DIM_CUSTOMER.history,
    DIM_CUSTOMER.versions,
    CUSTOMER_360,
)


def find_churned_customers(accounts: DataFrame) -> DataFrame:
    """Return the ``customer_id`` of each account owner whose accounts are all closed in their latest version."""
    latest = get_latest_records(accounts, ACCOUNTS, ["customer_id", "status"]).filter(
        "customer_id IS NOT NULL"
    )
    owners = latest.groupBy("customer_id").agg(
        bool_and(col("status").eqNullSafe("CLOSED")).alias("has_left")
    )
    return owners.filter("has_left").select("customer_id")


def erase_customers(warehouse: Warehouse, customers: DataFrame) -> list[str]:
    """Set the given customers' PII columns to null in every row, including historical versions.

    Idempotent: no rows are deleted, and only files that still contain their PII are rewritten.
    Do not run concurrently with other writers. Returns the paths of all superseded copies and
    earlier table versions, which the caller must delete to complete the erasure.
    """
    with scratch_scope():
        ids = materialize(customers.select("customer_id").distinct())
        tables = [table for table in map(warehouse.table, _PII_TABLES) if table.exists]
        tasks = [
            partial(_erase_landing_pii, warehouse, ids),
            *(partial(_erase_table_pii, table, ids) for table in tables),
        ]
        return [
            path for paths in run_in_parallel(warehouse.spark, tasks) for path in paths
        ]


def _erase_table_pii(table: Table, ids: DataFrame) -> list[str]:
    if file_names := [
        name
        for (name,) in _find_rows_with_pii(table.located(), ids)
        .select(FILE_COLUMN)
        .distinct()
        .collect()
    ]:
        table.commit(
            [table.stage(_nullify_pii(table.located_in(file_names), ids))],
            replaced_files=file_names,
        )
    return table.expired_paths()


def _erase_landing_pii(warehouse: Warehouse, ids: DataFrame) -> list[str]:
    spark = warehouse.spark
    path = warehouse.landing_path(CUSTOMERS.name)
    landing.commit_replacements(spark, path)
    if landing.list_capture_ids(spark, path):
        captures = landing.read_captures(spark, path, CUSTOMERS)
        pii_partitions = materialize(
            _find_rows_with_pii(captures, ids)
            .select(*landing.CAPTURE_PARTITION_COLUMNS)
            .distinct()
        )
        if not pii_partitions.isEmpty():
            landing.replace_captures(
                _nullify_pii(
                    captures.join(pii_partitions, pii_partitions.columns, "semi"), ids
                ),
                path,
            )
    return landing.list_superseded_paths(spark, path)


def _get_pii_columns(df: DataFrame) -> list[str]:
    return [name for name in df.columns if name in PII_COLUMNS]


def _find_rows_with_pii(df: DataFrame, ids: DataFrame) -> DataFrame:
    return semi_join_on_key(
        df.dropna(how="all", subset=_get_pii_columns(df)), col("customer_id"), ids
    )


def _nullify_pii(df: DataFrame, ids: DataFrame) -> DataFrame:
    flagged = df.join(ids.withColumn("has_left", lit(True)), "customer_id", "left")
    redacted_columns = {
        name: when(col("has_left").isNull(), col(name)) for name in _get_pii_columns(df)
    }
    return flagged.withColumns(redacted_columns).drop("has_left")

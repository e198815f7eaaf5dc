"""Queries that run governance jobs on an extract in a scratch warehouse and return the results."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date
from tellerlake.governance.erasure import (
    PII_COLUMNS,
    erase_customers,
    find_churned_customers,
)
from tellerlake.governance.registration import register_sources
from tellerlake.plans import gold
from tellerlake.plans.audit import raise_on_failure
from tellerlake.plans.bronze import BronzeLoader, Load
from tellerlake.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    CDC_CONFIG,
    CUSTOMER_360,
    CUSTOMERS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    INGESTION_CONFIG,
    QUALITY_RULES,
)
from tellerlake.sources.extract import RUN_TS, Extract
from tellerlake.sources.landing import land_history
from tellerlake.sources.scratch import temporary_folder
from tellerlake.sources.warehouse import Warehouse


def metadata_register_sources(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TS
) -> DataFrame:
    """Register a Bronze load per CDC table and report it as added, already known or refused as incomplete."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(CDC_CONFIG)
    metadata_specs = (INGESTION_CONFIG, QUALITY_RULES, AUDIT_LOG)
    run_in_parallel(
        spark,
        [
            partial(warehouse.table(spec).append, extract.read(spec))
            for spec in metadata_specs
        ],
    )
    return register_sources(warehouse, now)


def customer_erasure_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Erase churned customers' PII, delete superseded copies and return the customer rows from every layer."""
    folder = temporary_folder(spark)
    extract = Extract(spark, data_dir)
    warehouse = Warehouse(spark, folder.path)
    _store_customers(extract, warehouse, run_ts)
    folder.remove_inside(
        erase_customers(
            warehouse, find_churned_customers(extract.read(ACCOUNTS.landing))
        )
    )

    specs = (CUSTOMERS.landing, CUSTOMERS.bronze, DIM_CUSTOMER.table, CUSTOMER_360)
    layer_dfs = (
        warehouse.read(spec).withColumn("table_name", lit(spec.name)) for spec in specs
    )
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), layer_dfs
    )
    return combined.select("table_name", "customer_id", "kyc_status", *PII_COLUMNS)


def _store_customers(extract: Extract, warehouse: Warehouse, run_ts: datetime) -> None:
    load = Load.of(CUSTOMERS, extract.path(CUSTOMERS.landing))
    inputs = map(
        extract.read,
        (DIM_CUSTOMER.table, DIM_ACCOUNT.table, ACCOUNTS.landing, FACT_TRANSACTIONS),
    )
    tasks = [
        partial(
            land_history,
            extract.read(CUSTOMERS.landing),
            warehouse.landing_path(CUSTOMERS.name),
            "history",
        ),
        lambda: raise_on_failure(
            BronzeLoader(warehouse, run_ts, allow_empty=True).load_all([load])
        ),
        partial(
            warehouse.table(DIM_CUSTOMER.table).append, extract.read(DIM_CUSTOMER.table)
        ),
        partial(
            warehouse.table(CUSTOMER_360).append,
            gold.customer_360(*inputs, run_date(run_ts)),
        ),
    ]
    run_in_parallel(warehouse.spark, tasks)

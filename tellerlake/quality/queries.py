"""Entry points for running the data quality checks against an extract."""

from dataclasses import asdict
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tellerlake.plans.audit import raise_on_failure
from tellerlake.plans.bronze import BronzeLoader, Load, get_extract_loads
from tellerlake.quality import (
    health,
    integrity,
    profiles,
    reconciliation,
    rules,
    screens,
)
from tellerlake.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    BRONZE_EVENTS,
    DIMENSIONS,
    INGESTION_CONFIG,
    QUALITY_RULES,
    TRANSACTIONS,
)
from tellerlake.sources.extract import RUN_TS, Extract, read_landed_tables, open_tables
from tellerlake.sources.literals import create_local_df


def dq_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the latest records that violate each active rule."""
    tables = open_tables(spark, data_dir)
    return rules.build_rule_report(
        tables.read(QUALITY_RULES), read_landed_tables(tables)
    )


def dq_gated_bronze_load(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the Bronze load gated on ERROR-severity rules and report each table's outcome."""
    extract = Extract(spark, data_dir)
    quality_gate = screens.QualityGate(
        rules.get_active_rules(extract.read(QUALITY_RULES))
    )
    loader = BronzeLoader(
        extract.warehouse(), run_ts, screen=quality_gate, allow_empty=True
    )
    attempts = loader.load_all(get_extract_loads(extract))
    default_counts = {"rows_checked": 0, "bad_rows": 0}
    outcomes = [
        asdict(attempt)
        | quality_gate.findings.get(attempt.source_table, default_counts)
        for attempt in attempts
    ]
    columns = {
        "source_table": "string",
        "rows_checked": "bigint",
        "bad_rows": "bigint",
        "status": "string",
        "records_written": "bigint",
    }
    return create_local_df(spark, outcomes, columns)


def dq_quarantine_transactions(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load transactions and return those that violated a rule, with their quarantine status."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    quarantine = screens.Quarantine(
        warehouse, rules.get_active_rules(extract.read(QUALITY_RULES))
    )
    load = Load.of(TRANSACTIONS, extract.path(TRANSACTIONS.landing))
    raise_on_failure(
        BronzeLoader(warehouse, run_ts, quarantine, allow_empty=True).load_all([load])
    )
    violations_df = warehouse.read(screens.violations_of(TRANSACTIONS))
    return violations_df.select(
        "transaction_id", "account_id", "amount", "failed_rules", "quarantined"
    )


def dq_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed column for nulls, distinct values, blank or long strings and invalid amounts."""
    return profiles.profile_columns(read_landed_tables(open_tables(spark, data_dir)))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that landed more than once as exact duplicates, distinct versions or versions with tied timestamps."""
    return profiles.find_duplicate_keys(
        read_landed_tables(open_tables(spark, data_dir))
    )


def landing_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and duplicate changes per day, to help size the CDC look-back window."""
    return profiles.profile_arrival_lag(
        read_landed_tables(open_tables(spark, data_dir))
    )


def dq_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account and customer foreign keys that have no match in the parent table."""
    read = open_tables(spark, data_dir).read
    orphan_dfs = [
        integrity.find_orphan_keys(read(child), column, read(parent)).select(
            lit(child.name).alias("child_table"), lit(column).alias("child_column"), "*"
        )
        for child, column, parent in integrity.FOREIGN_KEYS
    ]
    return reduce(DataFrame.union, orphan_dfs)


def dim_interval_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and accounts with an invalid SCD Type 2 history."""
    read = open_tables(spark, data_dir).read
    invalid_history_dfs = [
        integrity.find_invalid_histories(read(dimension.table), dimension).select(
            lit(dimension.name).alias("table_name"), "*"
        )
        for dimension in DIMENSIONS
    ]
    return reduce(DataFrame.union, invalid_history_dfs)


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the core system with the event stream for every transaction ID."""
    read = open_tables(spark, data_dir).read
    return reconciliation.reconcile_batch_and_stream(
        read(TRANSACTIONS.landing), read(BRONZE_EVENTS)
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find balance changes that the account's successful transactions don't explain."""
    read = open_tables(spark, data_dir).read
    return reconciliation.find_unexplained_balance_changes(
        read(ACCOUNTS.landing), read(TRANSACTIONS.landing)
    )


def event_owner_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize streaming events whose customer didn't own the account at event time."""
    read = open_tables(spark, data_dir).read
    return reconciliation.find_owner_mismatches(
        read(BRONZE_EVENTS), read(ACCOUNTS.landing)
    )


def audit_load_health(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TS
) -> DataFrame:
    """Report failures and freshness for every active load."""
    read = open_tables(spark, data_dir).read
    return health.compute_load_health(read(INGESTION_CONFIG), read(AUDIT_LOG), now)

"""Backfill daily snapshots for a date range in one job, instead of one run per day."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from tellerlake.functions.clock import start_of_day, utc_date
from tellerlake.functions.money import MONEY, is_high_value, parse_money
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.periods import forward_fill
from tellerlake.schemas import ACCOUNTS, TableSpec
from tellerlake.sources.warehouse import Warehouse

BALANCE_HISTORY = TableSpec(
    "gold",
    "account_balance_history",
    {
        "account_id": "bigint",
        "balance_date": "date",
        "customer_id": "bigint",
        "status": "string",
        "balance": MONEY,
    },
    partition="balance_date",
    cluster_by=("account_id",),
)

FRAUD_HISTORY = TableSpec(
    "gold",
    "fraud_indicator_history",
    {
        "snapshot_date": "date",
        "account_id": "bigint",
        "suspicious_txn_count": "bigint",
        "suspicious_amount": MONEY,
        "newly_flagged": "boolean",
    },
    partition="snapshot_date",
    cluster_by=("account_id",),
)


def end_of_day_states(accounts_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return each account's end-of-day owner, status and balance for every day it changed.

    ``first_day`` holds the effective date, clamped to ``start`` for versions before the range.
    """
    as_of_df = accounts_df.filter(
        col("updated_at") < start_of_day(end + timedelta(days=1))
    )
    df = as_of_df.withColumn("first_day", greatest(utc_date("updated_at"), lit(start)))
    states_df = get_latest_records(
        df, ACCOUNTS, ["customer_id", "status", "balance"], ["account_id", "first_day"]
    )
    return states_df.withColumn("balance", parse_money("balance"))


def backfill_balances(
    warehouse: Warehouse, accounts_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Write each account's balance for every day in the range and return the written rows."""
    daily_df = forward_fill(
        end_of_day_states(accounts_df, start, end), ["account_id"], end, "balance_date"
    )
    return (
        warehouse.table(BALANCE_HISTORY)
        .replace_partitions(daily_df, _date_range(start, end))
        .rows
    )


def backfill_fraud_indicators(
    warehouse: Warehouse, fact_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Write a snapshot of the high-value mart for every day in the range and return the written rows.

    Transactions count from their load date for point-in-time correctness: they weren't visible earlier.
    """
    as_of_df = fact_df.filter(
        is_high_value()
        & (col("silver_load_ts") < start_of_day(end + timedelta(days=1)))
    )
    load_date = utc_date("silver_load_ts")
    increments_df = as_of_df.groupBy(
        "account_id", greatest(load_date, lit(start)).alias("first_day")
    ).agg(
        count("*").alias("count"),
        F.sum("amount").alias("amount"),
        F.min(load_date).alias("loaded_on"),
    )
    cumulative_window = Window.partitionBy("account_id").orderBy("first_day")
    states_df = increments_df.select(
        "account_id",
        "first_day",
        F.sum("count").over(cumulative_window).alias("suspicious_txn_count"),
        F.sum("amount").over(cumulative_window).alias("suspicious_amount"),
        F.min("loaded_on").over(cumulative_window).alias("flagged_on"),
    )
    daily_df = forward_fill(states_df, ["account_id"], end, "snapshot_date")
    daily_df = daily_df.withColumn(
        "newly_flagged", col("flagged_on") == col("snapshot_date")
    )
    return (
        warehouse.table(FRAUD_HISTORY)
        .replace_partitions(daily_df, _date_range(start, end))
        .rows
    )


def _date_range(start: date, end: date) -> set[date]:
    return {start + timedelta(days=offset) for offset in range((end - start).days + 1)}

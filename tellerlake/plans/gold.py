"""Gold layer: build and publish the four marts. A rerun overwrites only its own date partitions."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, count, explode, lit

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import utc_date
from tellerlake.functions.money import HIGH_VALUE_THRESHOLD, is_high_value, parse_money
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.plans.fact import prepare_core_transactions
from tellerlake.schemas import (
    ACCOUNTS,
    CUSTOMER_360,
    DAILY_ACCOUNT_BALANCE,
    DAILY_TRANSACTION_SUMMARY,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    FRAUD_INDICATORS,
    TableSpec,
)
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import Partition
from tellerlake.sources.warehouse import Warehouse

HIGH_VALUE_REASON = "HIGH_VALUE_TXNS"


def customer_360(
    dim_customer: DataFrame,
    dim_account: DataFrame,
    accounts: DataFrame,
    fact: DataFrame,
    snapshot_date: date,
) -> DataFrame:
    """Return each current customer's name, KYC status, account count, balance and last transaction time.

    Accounts and transactions are aggregated to one row per customer before the join. Joining them
    first would fan out and count each balance once per transaction.
    """
    account_balances = (
        dim_account.filter("is_current")
        .groupBy("account_id", "customer_id")
        .agg(count("*").alias("current_rows"))
        .join(_get_latest_balances(accounts), "account_id", "left")
    )
    activity = fact.select("customer_id", "transaction_ts")
    totals = (
        account_balances.unionByName(activity, allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.sum("current_rows").alias("total_accounts"),
            F.sum("balance").alias("total_balance"),
            F.max("transaction_ts").alias("last_transaction_ts"),
        )
    )
    customers = dim_customer.filter("is_current")
    return salted_join(
        customers, totals, HotKeys.find(customers, "customer_id"), ["customer_sk"]
    ).select(
        "customer_sk",
        "customer_id",
        concat("first_name", lit(" "), "last_name").alias("full_name"),
        "kyc_status",
        coalesce("total_accounts", lit(0)).alias("total_accounts"),
        "total_balance",
        "last_transaction_ts",
        lit(snapshot_date).alias("snapshot_date"),
    )


def daily_account_balance(
    dim_account: DataFrame, accounts: DataFrame, balance_date: date
) -> DataFrame:
    """Return the latest balance of each current account."""
    current_df = dim_account.filter("is_current")
    hot_keys = HotKeys.find(current_df, "account_id")
    return salted_join(
        current_df, _get_latest_balances(accounts), hot_keys, ["account_sk"], "inner"
    ).select(
        "account_sk",
        "account_id",
        "customer_id",
        "balance",
        lit(balance_date).alias("balance_date"),
    )


def daily_transaction_summary(fact: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per UTC date and channel, regardless of status."""
    return fact.groupBy(
        utc_date("transaction_ts").alias("transaction_date"), "channel"
    ).agg(count("*").alias("total_transactions"), F.sum("amount").alias("total_amount"))


def fraud_indicators(
    fact: DataFrame, snapshot_date: date, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Return the count and total amount of transactions above the threshold, per account."""
    return (
        fact.filter(is_high_value(threshold))
        .groupBy("account_id")
        .agg(
            count("*").alias("suspicious_txn_count"),
            F.sum("amount").alias("suspicious_amount"),
        )
        .withColumns(
            {"flag_reason": lit(HIGH_VALUE_REASON), "snapshot_date": lit(snapshot_date)}
        )
    )


def run_gold(warehouse: Warehouse, day: date) -> None:
    """Build all four marts for ``day`` from the warehouse tables and publish them in parallel."""
    customers, accounts, balances, fact = map(
        warehouse.read,
        (DIM_CUSTOMER.table, DIM_ACCOUNT.table, ACCOUNTS.bronze, FACT_TRANSACTIONS),
    )
    snapshots = [
        (CUSTOMER_360, customer_360(customers, accounts, balances, fact, day)),
        (DAILY_ACCOUNT_BALANCE, daily_account_balance(accounts, balances, day)),
        (FRAUD_INDICATORS, fraud_indicators(fact, day)),
    ]
    tasks = [
        partial(publish_snapshot, warehouse, mart, df, day) for mart, df in snapshots
    ]
    run_in_parallel(warehouse.spark, [*tasks, partial(publish_summary, warehouse)])


def publish_snapshot(
    warehouse: Warehouse, mart: TableSpec, rows: DataFrame, day: date
) -> DataFrame:
    """Overwrite the mart's partition for ``day``, even if ``rows`` is empty, and return the written rows."""
    return warehouse.table(mart).replace_partitions(rows, [day]).rows


def publish_summary(warehouse: Warehouse) -> None:
    """Refresh the daily summary from the fact table, recomputing only changed partitions where possible."""
    fact = warehouse.table(FACT_TRANSACTIONS)
    summary = warehouse.table(DAILY_TRANSACTION_SUMMARY)
    processed_version = summary.marks.get("fact_version")
    commit_metadata = {"fact_version": fact.version}
    if not fact.remembers(processed_version):
        summary.replace_all(daily_transaction_summary(fact.read()), commit_metadata)
    elif changed_dates := fact.changed_partitions(since=processed_version):
        summary.replace_partitions(
            daily_transaction_summary(fact.read(changed_dates)),
            changed_dates,
            commit_metadata,
        )


def correct_summary(
    warehouse: Warehouse, transactions: DataFrame
) -> Collection[Partition]:
    """Update the summary with landed corrections to existing transactions, ahead of the next fact merge.

    Returns the recomputed partitions: the old and new dates of every corrected transaction.
    """
    fact = warehouse.table(FACT_TRANSACTIONS)
    existing_dates = fact.read().select(
        "transaction_id", fact.partition().alias("old_day")
    )
    batch_df = prepare_core_transactions(
        transactions, ("amount", "transaction_ts", "channel")
    )
    with cached(batch_df.join(existing_dates, "transaction_id")) as corrections:
        old_and_new_dates = corrections.select(
            explode(array("old_day", fact.partition()))
        )
        dates = {day for (day,) in old_and_new_dates.distinct().collect()}
        unchanged = fact.read(dates).join(corrections, "transaction_id", "anti")
        corrected = unchanged.unionByName(corrections, allowMissingColumns=True)
        warehouse.table(DAILY_TRANSACTION_SUMMARY).replace_partitions(
            daily_transaction_summary(corrected), dates
        )
    return dates


def _get_latest_balances(accounts: DataFrame) -> DataFrame:
    return get_latest_records(accounts, ACCOUNTS, ["balance"]).withColumn(
        "balance", parse_money("balance")
    )

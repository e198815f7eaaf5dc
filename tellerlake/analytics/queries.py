"""Entry points for running the analytics reports on an extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tellerlake.analytics import accounts, customers, sketches, transactions
from tellerlake.schemas import (
    ACCOUNTS,
    BRONZE_EVENTS,
    CUSTOMERS,
    DIM_ACCOUNT,
    FACT_TRANSACTIONS,
    TRANSACTIONS,
)
from tellerlake.sources.extract import QUARTER_END, QUARTER_START, Extract, open_tables


def account_running_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posted transaction with its account's running net movement."""
    return accounts.build_running_ledger(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def account_monthly_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly credits, debits and cumulative net movement per account."""
    return accounts.build_monthly_statement(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def average_daily_balance(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Return the average and minimum end-of-day balance per account and month, for interest and fees."""
    return accounts.compute_average_daily_balance(
        open_tables(spark, data_dir).read(ACCOUNTS.landing), first, last
    )


def dormant_accounts(
    spark: SparkSession, data_dir: str, report_date: date = QUARTER_START
) -> DataFrame:
    """Return active accounts with no transactions in the 60 days before the report date."""
    read_table = open_tables(spark, data_dir).read
    return accounts.dormant_accounts(
        read_table(DIM_ACCOUNT.table), read_table(FACT_TRANSACTIONS), report_date
    )


def customer_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level change log for customer records."""
    return customers.build_change_log(
        open_tables(spark, data_dir).read(CUSTOMERS.landing)
    )


def customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly retention for customer cohorts defined by the week of their first transaction."""
    return customers.compute_cohort_retention(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value (RFM) scores, from 1 to 5."""
    return customers.compute_rfm_scores(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def transaction_summary_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by month, channel and type, with all subtotals and the grand total."""
    return transactions.compute_summary_subtotals(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def channel_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, week-over-week change and rolling seven-day failure rate per channel."""
    return transactions.compute_channel_trend(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def top_merchants_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by customer spend for each month."""
    return transactions.get_top_merchants(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def transaction_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and durations of transaction status transitions per channel."""
    return transactions.compute_status_transitions(
        open_tables(spark, data_dir).read(TRANSACTIONS.landing)
    )


def audit_sample_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible audit sample: all high-value transactions and one percent of the rest."""
    return transactions.sample_for_audit(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active accounts per day and channel."""
    return sketches.estimate_active_accounts(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def approx_rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active customers from stored daily sketches."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    sketches.store_customer_sketches(warehouse, extract.read(FACT_TRANSACTIONS))
    return sketches.estimate_rolling_active_customers(
        warehouse.read(sketches.DAILY_CUSTOMER_SKETCHES)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and channel, for tuning the high-value threshold."""
    return sketches.estimate_amount_quantiles(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent accounts and merchants in event traffic."""
    return sketches.find_heavy_hitters(open_tables(spark, data_dir).read(BRONZE_EVENTS))

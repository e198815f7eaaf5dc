"""Tests for building and republishing the gold marts."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from tellerlake.operators.merge import merge
from tellerlake.plans import gold
from tellerlake.schemas import (
    ACCOUNTS,
    DAILY_TRANSACTION_SUMMARY,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    FRAUD_INDICATORS,
)
from tests.building import assert_rows, at, make_df

TODAY = date(2025, 7, 1)
TOMORROW = date(2025, 7, 2)
MAY = at("2025-05-01")
JUNE = at("2025-06-01")
JULY = at("2025-07-01")


def test_customer_360_does_not_double_count_balances(spark):
    # Customer names are fictional.
    customers = [
        ("a", 1, "Asha", "Rao", True),
        ("b", 2, "Dev", None, True),
        ("c", 3, "Old", "Row", False),
    ]
    customer_columns = "customer_sk customer_id first_name last_name is_current"
    accounts = [(10, 1, True), (11, 1, True), (12, 1, False)]
    balances = [
        (10, "5.00", MAY),
        (10, "7.00", JUNE),
        (11, "0.50", MAY),
        (12, "99.00", MAY),
    ]

    result = gold.customer_360(
        make_df(spark, DIM_CUSTOMER.table.columns, customer_columns, customers),
        make_df(
            spark,
            DIM_ACCOUNT.table.columns,
            "account_id customer_id is_current",
            accounts,
        ),
        make_df(spark, ACCOUNTS.columns, "account_id balance updated_at", balances),
        make_df(
            spark,
            FACT_TRANSACTIONS.columns,
            "customer_id transaction_ts",
            [(1, MAY), (1, JUNE)],
        ),
        TODAY,
    )

    expected = [("Asha Rao", 2, Decimal("7.50"), JUNE), (None, 0, None, None)]
    assert_rows(
        result, "full_name total_accounts total_balance last_transaction_ts", expected
    )


def test_empty_rerun_clears_only_its_own_snapshot(warehouse):
    amounts = [(1, Decimal("100000.01")), (2, Decimal(100000)), (3, None)]
    fact = make_df(
        warehouse.spark, FACT_TRANSACTIONS.columns, "account_id amount", amounts
    )
    for day in (TODAY, TOMORROW):
        gold.publish_snapshot(
            warehouse, FRAUD_INDICATORS, gold.fraud_indicators(fact, day), day
        )

    gold.publish_snapshot(
        warehouse, FRAUD_INDICATORS, gold.fraud_indicators(fact, TODAY, 10**6), TODAY
    )

    assert_rows(
        warehouse.read(FRAUD_INDICATORS), "account_id snapshot_date", [(1, TOMORROW)]
    )


def test_summary_refreshes_both_partitions_when_transaction_date_changes(warehouse):
    def make_transactions(*rows):
        return make_df(
            warehouse.spark,
            FACT_TRANSACTIONS.columns,
            "transaction_id transaction_ts",
            rows,
        )

    fact = warehouse.table(FACT_TRANSACTIONS)
    fact.append(make_transactions(("1", MAY), ("2", JUNE)))
    gold.publish_summary(warehouse)
    merge(fact, make_transactions(("2", JULY), ("3", JULY)), col("transaction_id"))

    gold.publish_summary(warehouse)

    summary = warehouse.table(DAILY_TRANSACTION_SUMMARY)
    assert_rows(
        summary.read(),
        "transaction_date total_transactions",
        [(MAY.date(), 1), (JULY.date(), 2)],
    )
    assert summary.changed_partitions(since=1) == {JUNE.date(), JULY.date()}

"""Tests for initial and incremental merges into the silver dimension and fact tables."""

from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, monotonically_increasing_id

from tellerlake.functions.clock import END_OF_TIME
from tellerlake.operators.scd2 import DEFERRED, IMMEDIATE
from tellerlake.plans.dimensions import merge_dimension
from tellerlake.plans.fact import find_input_issues, merge_fact, unify_transactions
from tellerlake.plans.silver import merge_fact_from_bronze, run_silver
from tellerlake.schemas import (
    ACCOUNTS,
    BRONZE_EVENTS,
    DIM_ACCOUNT,
    FACT_MERGE_ISSUES,
    FACT_TRANSACTIONS,
    TRANSACTIONS,
)
from tellerlake.sources.extract import Extract
from tests.building import assert_rows, at, count_row_occurrences, make_df

MONDAY = at("2025-06-02 10:00")
TUESDAY = at("2025-06-03 10:00")
WEDNESDAY = at("2025-06-04 10:00")


def merge_accounts(warehouse, run_ts, policy, *rows):
    accounts_df = make_df(
        warehouse.spark, ACCOUNTS.columns, "account_id status currency", rows
    )
    return merge_dimension(warehouse, DIM_ACCOUNT, accounts_df, run_ts, policy)


def append(warehouse, spec, column_names, *rows):
    warehouse.table(spec).append(
        make_df(warehouse.spark, spec.columns, column_names, rows)
    )


@pytest.mark.parametrize(
    ("policy", "counts", "current"),
    [
        (IMMEDIATE, [(2, 2), (0, 0)], [(1, "CLOSED", TUESDAY), (2, None, TUESDAY)]),
        (DEFERRED, [(0, 1), (1, 0)], [(1, "CLOSED", WEDNESDAY), (2, "ACTIVE", MONDAY)]),
    ],
    ids=["immediate", "deferred"],
)
def test_scd2_policy_controls_null_handling_and_new_version_timing(
    warehouse, policy, counts, current
):
    merge_accounts(
        warehouse,
        MONDAY,
        policy,
        *((account_id, "ACTIVE", "INR") for account_id in (1, 2, 3, 4))
    )
    changes = [(1, "CLOSED", "INR"), (2, None, "INR"), (3, "ACTIVE", "USD")]

    assert [
        merge_accounts(warehouse, run_ts, policy, *changes)
        for run_ts in (TUESDAY, WEDNESDAY)
    ] == counts

    dim_df = warehouse.read(DIM_ACCOUNT.table)
    unchanged = [(3, "ACTIVE", MONDAY), (4, "ACTIVE", MONDAY)]
    assert_rows(
        dim_df.filter("is_current"),
        "account_id status effective_start_ts",
        current + unchanged,
    )
    assert_rows(
        dim_df.filter("account_id = 1"),
        "effective_end_ts",
        [(TUESDAY,), (END_OF_TIME,)],
    )


def test_rerun_with_newer_input_keeps_surrogate_keys_unique(warehouse):
    for status in ("ACTIVE", "CLOSED"):
        merge_accounts(warehouse, MONDAY, IMMEDIATE, (1, status, "INR"))

    assert list(
        count_row_occurrences(warehouse.read(DIM_ACCOUNT.table), "account_sk").values()
    ) == [1, 1]


def test_incremental_fact_merge_upserts_only_affected_rows(warehouse):
    transaction_cols = "transaction_id account_id amount transaction_ts updated_at"
    account_cols = "account_id customer_id updated_at"
    event_cols = "transaction_id customer_id amount event_ts"
    old_ts, amount = at("2025-05-01"), Decimal(5)
    append(warehouse, ACCOUNTS.bronze, account_cols, (1, 100, MONDAY), (2, 200, MONDAY))
    append(
        warehouse,
        TRANSACTIONS.bronze,
        transaction_cols,
        (10, 1, "1.00", old_ts, MONDAY),
        (11, 1, "N/A", MONDAY, MONDAY),
        (12, 2, "2.00", MONDAY, MONDAY),
        (13, 3, "3.00", MONDAY, MONDAY),
        (15, 1, "6.00", MONDAY, MONDAY),
    )
    append(warehouse, BRONZE_EVENTS, event_cols, ("14", 900, amount, MONDAY))
    assert merge_fact_from_bronze(warehouse, MONDAY) == (5, 0)

    append(
        warehouse, ACCOUNTS.bronze, account_cols, (2, 201, TUESDAY), (3, 300, TUESDAY)
    )
    corrections = [(11, 1, "1.10", TUESDAY, TUESDAY), (14, 1, "4.00", MONDAY, TUESDAY)]
    append(
        warehouse,
        TRANSACTIONS.bronze,
        transaction_cols,
        *corrections,
        (15, 1, "0.01", MONDAY, old_ts)
    )
    append(
        warehouse,
        BRONZE_EVENTS,
        event_cols,
        ("15", 900, amount, TUESDAY),
        (None, 900, amount, TUESDAY),
    )
    assert merge_fact_from_bronze(warehouse, TUESDAY) == (1, 3)

    fact_table = warehouse.table(FACT_TRANSACTIONS)
    expected = {
        "untouched": ("10", 100, Decimal("1.00"), MONDAY),
        "corrected": ("11", 100, Decimal("1.10"), TUESDAY),
        "account changed hands": ("12", 201, Decimal("2.00"), TUESDAY),
        "account came late": ("13", 300, Decimal("3.00"), TUESDAY),
        "booked after it was streamed": ("14", 100, Decimal("4.00"), TUESDAY),
        "neither an older version nor an event wins": (
            "15",
            100,
            Decimal("6.00"),
            MONDAY,
        ),
    }
    assert_rows(
        fact_table.read(),
        "transaction_id customer_id amount silver_load_ts",
        expected.values(),
    )
    assert old_ts.date() not in fact_table.changed_partitions(since=1)
    expected_issues = [
        ("UNREADABLE_AMOUNT", "11"),
        ("UNKNOWN_ACCOUNT", "13"),
        ("NO_TRANSACTION_ID", None),
    ]
    assert set(
        count_row_occurrences(warehouse.read(FACT_MERGE_ISSUES), "issue transaction_id")
    ) == set(expected_issues)


def test_merge_with_restamp_does_not_cache_full_transaction_rows(
    warehouse, monkeypatch
):
    spark, cached_cols = warehouse.spark, set()
    txns_df = make_df(
        spark,
        TRANSACTIONS.columns,
        "transaction_id account_id amount",
        [(1, 7, "?"), (2, 8, "2.00")],
    )
    accounts_df = make_df(spark, ACCOUNTS.columns, "account_id", [(7,)])
    events_df = make_df(spark, BRONZE_EVENTS.columns, "transaction_id", [("txn_a",)])
    append(
        warehouse,
        FACT_TRANSACTIONS,
        "transaction_id silver_load_ts",
        ("1", MONDAY),
        ("3", MONDAY),
    )
    persist = type(txns_df).persist
    monkeypatch.setattr(
        type(txns_df),
        "persist",
        lambda df: cached_cols.update(df.columns) or persist(df),
    )

    assert merge_fact(
        warehouse, txns_df, accounts_df, events_df, TUESDAY, restamp=True
    ) == (1, 1)

    expected_load_times = [("1", TUESDAY), ("3", MONDAY), ("txn_a", TUESDAY)]
    assert_rows(
        warehouse.read(FACT_TRANSACTIONS),
        "transaction_id silver_load_ts",
        expected_load_times,
    )
    expected_issues = [("UNREADABLE_AMOUNT", "1"), ("UNKNOWN_ACCOUNT", "2")]
    assert_rows(
        warehouse.read(FACT_MERGE_ISSUES), "issue transaction_id", expected_issues
    )
    assert not cached_cols & {"transaction_ts", "channel", "merchant"}


def test_issue_amounts_avoid_scientific_notation_with_ansi_mode_off(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    events_df = make_df(session, BRONZE_EVENTS.columns, "amount", [(Decimal("1e-9"),)])

    issues_df = find_input_issues(
        *(
            make_df(session, source.columns, "", [])
            for source in (TRANSACTIONS, ACCOUNTS)
        ),
        events_df
    )

    assert_rows(issues_df, "issue amount", [("NO_TRANSACTION_ID", "0.000000001")])


def test_incremental_merges_match_full_merge(warehouse, odd_dir):
    read = Extract(warehouse.spark, odd_dir).read
    inputs = [
        (source.bronze, read(source.landing)) for source in (TRANSACTIONS, ACCOUNTS)
    ]
    for batch_index, run_ts in enumerate((MONDAY, TUESDAY)):
        for spec, df in [*inputs, (BRONZE_EVENTS, read(BRONZE_EVENTS))]:
            batch_df = df.filter(monotonically_increasing_id() % 2 == batch_index)
            warehouse.table(spec).append(
                batch_df.withColumn("bronze_load_ts", lit(run_ts))
            )
        merge_fact_from_bronze(warehouse, run_ts)
    incremental_df = warehouse.read(FACT_TRANSACTIONS)

    assert merge_fact_from_bronze(warehouse, WEDNESDAY, incremental=False) == (0, 0)

    assert count_row_occurrences(
        warehouse.read(FACT_TRANSACTIONS)
    ) == count_row_occurrences(incremental_df)


def test_input_issues_use_latest_version_and_include_all_dropped_transactions(spark):
    versions = [
        (1, 7, "N/A", MONDAY),
        (1, 7, "1.00", TUESDAY),
        (2, 7, "2.00", MONDAY),
        (2, 7, "?", TUESDAY),
    ]
    versions += [
        (3, 7, "3.00", MONDAY),
        (3, 8, "3.00", TUESDAY),
        (4, None, "?", MONDAY),
        (5, 7, None, MONDAY),
    ]
    inputs = [
        make_df(
            spark,
            TRANSACTIONS.columns,
            "transaction_id account_id amount updated_at",
            versions,
        ),
        make_df(spark, ACCOUNTS.columns, "account_id", [(7,)]),
        make_df(spark, BRONZE_EVENTS.columns, "transaction_id", [("txn_a",)]),
    ]

    expected_issues = [
        ("UNREADABLE_AMOUNT", "2", "?"),
        ("UNKNOWN_ACCOUNT", "3", "3.00"),
        ("UNKNOWN_ACCOUNT", "4", "?"),
    ]
    assert_rows(
        find_input_issues(*inputs), "issue transaction_id amount", expected_issues
    )
    assert_rows(
        unify_transactions(*inputs), "transaction_id", zip(["1", "2", "5", "txn_a"])
    )


@pytest.mark.parametrize("history", ["known", "ignored", "expired"])
def test_noop_run_does_not_rewrite_files(warehouse, history):
    for run_ts in (MONDAY, TUESDAY):
        files_before = [
            warehouse.read(spec).inputFiles()
            for spec in (DIM_ACCOUNT.table, FACT_TRANSACTIONS)
        ]
        append(
            warehouse,
            ACCOUNTS.bronze,
            "account_id customer_id updated_at",
            (1, 100, run_ts),
        )
        append(
            warehouse,
            TRANSACTIONS.bronze,
            "transaction_id account_id updated_at",
            (10, 1, run_ts),
        )
        if history == "expired" and run_ts == TUESDAY:
            Path(warehouse.table(ACCOUNTS.bronze).expired_paths()[0]).unlink()
        counts = run_silver(warehouse, run_ts, incremental=history != "ignored")

    assert set(counts.values()) == {(0, 0)}
    assert [
        warehouse.read(spec).inputFiles()
        for spec in (DIM_ACCOUNT.table, FACT_TRANSACTIONS)
    ] == files_before
    assert all(files_before)


def test_dimension_merge_rewrites_only_partitions_with_closed_versions(warehouse):
    merge_accounts(warehouse, MONDAY, IMMEDIATE, (1, "ACTIVE", "INR"))
    merge_accounts(warehouse, TUESDAY, IMMEDIATE, (2, "ACTIVE", "INR"))

    merge_accounts(
        warehouse, WEDNESDAY, IMMEDIATE, (1, "ACTIVE", "INR"), (2, "CLOSED", "INR")
    )

    assert warehouse.table(DIM_ACCOUNT.table).changed_partitions(since=2) == {
        TUESDAY.date(),
        WEDNESDAY.date(),
    }

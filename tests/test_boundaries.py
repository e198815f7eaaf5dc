"""Test time window boundaries, ratio thresholds and empty tables against hand-computed results."""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from tellerlake.fraud import patterns
from tellerlake.quality.profiles import profile_columns
from tellerlake.schemas import ACCOUNTS, BRONZE_EVENTS, FACT_TRANSACTIONS
from tellerlake.streaming.accounts import sessions_job
from tellerlake.streaming.ingest import is_within_allowed_lateness
from tellerlake.streaming.job import replay_deliveries
from tests.building import assert_rows, at, make_df

START, TICK = at("2025-02-01 23:30"), 1e-6


def timestamp_after(seconds):
    return START + timedelta(seconds=seconds)


def make_postings_df(spark, *rows):
    """Build successful transactions from (id, account id, type, amount, seconds after START) tuples."""
    column_names = "transaction_id account_id transaction_type amount transaction_ts status source_system"
    fact_rows = [
        (*head, Decimal(amount), timestamp_after(seconds), "SUCCESS", "BATCH")
        for *head, amount, seconds in rows
    ]
    return make_df(spark, FACT_TRANSACTIONS.columns, column_names, fact_rows)


def test_velocity_burst_lookback_is_exactly_600_seconds(spark):
    history = [
        (f"{account_id}-{n}", account_id, "DEBIT", 1, n)
        for account_id in (1, 2)
        for n in range(4)
    ]
    fact_df = make_postings_df(
        spark, *history, ("in", 1, "DEBIT", 1, 600), ("out", 2, "DEBIT", 1, 600 + TICK)
    )

    assert_rows(
        patterns.velocity_bursts(fact_df),
        "transaction_id span_transactions span_amount",
        [("in", 5, 5)],
    )


def test_outlier_requires_five_prior_amounts_within_720_hours_and_exceeds_ten_times_their_mean(
    spark,
):
    history = [
        (f"{account_id}-{n}", account_id, "DEBIT", 10, n)
        for account_id in (1, 2, 3)
        for n in range(5)
    ]
    outlier_amount = "100.000000001"
    lookback = 720 * 3600
    latest = [
        ("in", 1, "DEBIT", outlier_amount, lookback),
        ("late", 2, "DEBIT", outlier_amount, lookback + TICK),
        ("equal", 3, "DEBIT", 100, lookback),
    ]

    outliers_df = patterns.amount_outliers(make_postings_df(spark, *history, *latest))

    assert_rows(
        outliers_df, "transaction_id history_count history_mean", [("in", 5, 10)]
    )


def test_pass_through_requires_90_percent_debited_within_one_day_after_credit(spark):
    debits = [
        (180_000, 86_400),
        ("179999.999999999", 1),
        (180_000, 86_400 + TICK),
        (180_000, 0),
    ]
    rows = [
        (f"d{account_id}", account_id, "DEBIT", *debit)
        for account_id, debit in enumerate(debits)
    ]
    rows += [
        (f"c{account_id}", account_id, "CREDIT", 200_000, 0)
        for account_id in range(len(debits))
    ]

    assert_rows(
        patterns.pass_through(make_postings_df(spark, *rows)),
        "transaction_id debit_amount",
        [("c0", 180_000)],
    )


def test_duplicate_charge_window_is_exactly_60_seconds(spark):
    fact_df = make_postings_df(
        spark,
        *(
            (txn_id, 1, "DEBIT", 5, seconds)
            for txn_id, seconds in zip("abc", (0, 60, 120 + TICK))
        ),
    )

    assert_rows(
        patterns.duplicate_charges(fact_df),
        "transaction_id previous_transaction_id",
        [("b", "a")],
    )


def test_session_allows_gap_of_exactly_1800_seconds_across_batches(warehouse):
    times = [timestamp_after(seconds) for seconds in (0, 3600 + TICK, 1800)]
    batches = [
        make_df(
            warehouse.spark, BRONZE_EVENTS.columns, "account_id event_ts", [(1, ts)]
        )
        for ts in times
    ]

    sessions_df = replay_deliveries(
        batches, BRONZE_EVENTS, partial(sessions_job, warehouse)
    )

    assert_rows(
        sessions_df,
        "session_start session_end event_count",
        [(times[0], times[2], 2), (times[1], times[1], 1)],
    )


def test_event_becomes_late_300_seconds_after_its_minute_window_ends(spark):
    rows = [
        ("in", timestamp_after(59), timestamp_after(360 - TICK)),
        ("out", timestamp_after(59), timestamp_after(360)),
    ]

    events_df = make_df(
        spark, BRONZE_EVENTS.columns, "event_id event_ts ingest_ts", rows
    )

    assert_rows(events_df.filter(is_within_allowed_lateness()), "event_id", [("in",)])


def test_empty_tables_yield_all_column_profiles_and_no_fraud_findings(spark):
    profile_df = profile_columns(
        {"accounts": make_df(spark, ACCOUNTS.landing.columns, "", [])}
    )

    expected = [
        (name, 0, 0, 0, 0 if name == "balance" else None)
        for name in ACCOUNTS.landing.columns
    ]
    assert_rows(
        profile_df,
        "column_name row_count null_count distinct_count unreadable_count",
        expected,
    )
    checks = (
        patterns.velocity_bursts,
        patterns.amount_outliers,
        patterns.pass_through,
        patterns.duplicate_charges,
    )
    assert all(check(make_postings_df(spark)).isEmpty() for check in checks)

"""Tests that streaming jobs produce the same tables regardless of input order, batching and replays."""

from dataclasses import replace
from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from tellerlake.expected import load_expected_sql
from tellerlake.schemas import (
    BRONZE_EVENTS,
    CUSTOMERS,
    DEAD_LETTERS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    MESSAGES,
    TRANSACTIONS,
)
from tellerlake.sources.extract import Extract
from tellerlake.sources.queue import read_parquet_stream
from tellerlake.sources.scratch import scratch_folder
from tellerlake.streaming import accounts, ingest, settlement, upserts, windows
from tellerlake.streaming.job import replay_deliveries
from tests.building import assert_rows, at, make_df, make_payload
from tests.comparing import assert_matches_sql, connect_duckdb, run_concurrently

EXPECTED_SQL = load_expected_sql()


def customer_history_job(warehouse, landed):
    return upserts.history_job(warehouse, DIM_CUSTOMER, landed)


# Maps each query name to its job factory and source table specs.
JOBS = {
    "stream_ingest_transactions": (ingest.ingest_job, MESSAGES),
    "stream_fact_upsert": (upserts.fact_upsert_job, BRONZE_EVENTS),
    "stream_settlement_match": (
        settlement.settlement_job,
        BRONZE_EVENTS,
        TRANSACTIONS.landing,
    ),
    "stream_landing_customer_history": (customer_history_job, CUSTOMERS.landing),
    "stream_sliding_velocity": (windows.velocity_job, BRONZE_EVENTS),
    "stream_high_value_alerts": (accounts.alerts_job, BRONZE_EVENTS),
    "stream_account_sessions": (accounts.sessions_job, BRONZE_EVENTS),
    "stream_account_state": (accounts.account_state_job, BRONZE_EVENTS),
    "stream_minute_channel_totals": (windows.minute_totals_job, BRONZE_EVENTS),
    "stream_lateness_monitor": (windows.lateness_job, BRONZE_EVENTS),
    "stream_dedupe_events": (upserts.unique_events_job, BRONZE_EVENTS),
}


def crashing_after(process, batch, *tables):
    process(batch, *tables)
    raise RuntimeError("crashed before the progress was saved")


@pytest.fixture(scope="module")
def disturbed_results(request, spark, odd_dir):
    """Yield each job's outputs after splitting its input into two arbitrary batches and replaying the second."""
    extract = Extract(spark, odd_dir)

    def run_job(name):
        make_job, *specs = JOBS[name]
        warehouse = extract.warehouse(
            FACT_TRANSACTIONS, DIM_ACCOUNT.table, DIM_CUSTOMER.table
        )
        warehouse.table(BRONZE_EVENTS).create()
        sources = [(spec, scratch_folder(spark)) for spec in specs]
        job = make_job(
            warehouse,
            *(
                read_parquet_stream(spark, input_dir, spec)
                for spec, input_dir in sources
            ),
        )

        def write_batch(batch_index):
            for spec, input_dir in sources:
                batch_df = extract.read(spec).filter(
                    monotonically_increasing_id() % 2 == batch_index
                )
                batch_df.write.mode("append").parquet(input_dir)

        write_batch(0)
        job.drain()
        write_batch(1)
        with pytest.raises(StreamingQueryException, match="crashed before"):
            replace(job, process=partial(crashing_after, job.process)).drain()
        job.drain()
        return [warehouse.read(spec).toArrow() for spec in job.outputs]

    yield from run_concurrently(request, run_job)


def assert_matches_expected_sql(actual, name, odd_dir):
    with connect_duckdb(odd_dir) as connection:
        expected_cols = connection.sql(EXPECTED_SQL[name]).columns
    assert_matches_sql(actual.select(expected_cols), EXPECTED_SQL[name], odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_output_is_independent_of_order_batching_and_replays(
    name, disturbed_results, odd_dir
):
    assert_matches_expected_sql(disturbed_results[name].result()[0], name, odd_dir)


@pytest.mark.parametrize("name", ["stream_ingest_transactions"])
def test_replays_do_not_duplicate_late_events_or_dead_letters(
    name, disturbed_results, odd_dir
):
    _, late_events, dead_letters = disturbed_results[name].result()

    assert_matches_expected_sql(late_events, "stream_late_events", odd_dir)
    assert_matches_expected_sql(dead_letters, "stream_dead_letters", odd_dir)


def test_crash_between_logging_and_aggregation_loses_no_events(
    warehouse, tmp_path, monkeypatch
):
    spark = warehouse.spark
    input_dir = str(tmp_path / "inbox")
    make_df(
        spark, BRONZE_EVENTS.columns, "account_id event_ts", [(1, at("2025-07-01"))]
    ).write.parquet(input_dir)
    job = accounts.account_state_job(
        warehouse, read_parquet_stream(spark, input_dir, BRONZE_EVENTS)
    )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="merge"
    ):
        patch.delattr(accounts, "merge")
        job.drain()

    assert_rows(job.drain().read(), "account_id event_count", [(1, 1)])


def test_too_late_and_future_events_are_quarantined_without_affecting_counts(warehouse):
    def make_events(*rows):
        events = [
            (event_id, at(f"2025-07-01 {event_time}"), at(f"2025-07-01 {ingest_time}"))
            for event_id, event_time, ingest_time in rows
        ]
        return make_df(
            warehouse.spark,
            BRONZE_EVENTS.columns,
            "event_id event_ts ingest_ts",
            events,
        )

    duplicates = [
        ("a", event_time, "10:01")
        for event_time in ("10:00:10", "10:00:20", "10:01:05")
    ]
    batches = [
        make_events(*duplicates, ("ahead", "23:00", "10:01")),
        make_events(("b", "10:07:30", "10:06:30")),
        make_events(
            ("too late", "10:00:30", "10:06:40"),
            ("late", "10:01:30", "10:06:59"),
            ("a", "10:01:06", "10:06:59"),
        ),
    ]

    counts_df = replay_deliveries(
        batches, BRONZE_EVENTS, partial(windows.closed_minutes_job, warehouse)
    )

    expected = [("10:00", 1, True), ("10:01", 2, False), ("10:07", 1, False)]
    assert_rows(
        counts_df,
        "window_start event_count is_closed",
        [(at(f"2025-07-01 {t}"), *rest) for t, *rest in expected],
    )
    assert_rows(
        warehouse.read(windows.UNTIMELY_EVENTS), "event_id", [("ahead",), ("too late",)]
    )


@pytest.mark.parametrize(
    "make_job",
    [
        windows.minute_totals_job,
        partial(windows.velocity_job, minutes=1, min_events=1),
        accounts.sessions_job,
        accounts.account_state_job,
    ],
)
def test_sum_overflow_is_flagged_without_failing_stream(warehouse, make_job):
    noon = at("2025-07-01 12:00")
    column_names = "event_id amount account_id transaction_type event_ts ingest_ts"
    rows = [
        (event_id, Decimal(amount), 1, "DEBIT", noon, noon)
        for event_id, amount in zip("abc", ("9e28", "9e28", "1"))
    ]
    batches = [
        make_df(warehouse.spark, BRONZE_EVENTS.columns, column_names, batch)
        for batch in (rows[:2], rows[2:])
    ]

    result_df = replay_deliveries(batches, BRONZE_EVENTS, partial(make_job, warehouse))

    totals_df = result_df.withColumnRenamed("debits", "total_amount")
    assert_rows(totals_df, "event_count total_amount overflowed", [(3, None, True)])


def test_ingestion_accepts_valid_json_beyond_parser_nesting_limit(warehouse):
    nested_json = "[" * 1100 + "]" * 1100
    payloads = [
        make_payload(event_id='"plain"'),
        make_payload(event_id='"deep"', extra=nested_json),
        make_payload(extra=nested_json[:-1]),
    ]
    rows = [
        (message_id, at("2025-07-01 10:00"), payload)
        for message_id, payload in enumerate(payloads)
    ]
    messages_df = make_df(
        warehouse.spark, MESSAGES.columns, "message_id publish_ts payload", rows * 2
    )
    warehouse.table(BRONZE_EVENTS).create()

    ingested_df = replay_deliveries(
        [messages_df], MESSAGES, partial(ingest.ingest_job, warehouse)
    )

    assert_rows(ingested_df, "event_id", [("plain",), ("deep",)])
    assert_rows(
        warehouse.read(DEAD_LETTERS), "payload reason", [(payloads[2], "BAD_JSON")]
    )


def test_boundary_timestamps_do_not_fail_streams(warehouse):
    boundary_times = [at("0001-01-01 00:05"), at("9999-12-31 23:50")]
    rows = [
        (i, at("2025-07-01"), make_payload(event_ts=f'"{ts.isoformat()}"'))
        for i, ts in enumerate(boundary_times)
    ]
    messages_df = make_df(
        warehouse.spark, MESSAGES.columns, "message_id publish_ts payload", rows
    )
    warehouse.table(BRONZE_EVENTS).create()

    def make_velocity_job(stream):
        return windows.velocity_job(
            warehouse, ingest.parse_valid_events(stream), minutes=1, min_events=1
        )

    ingested_df = replay_deliveries(
        [messages_df, messages_df], MESSAGES, partial(ingest.ingest_job, warehouse)
    )
    velocity_df = replay_deliveries([messages_df], MESSAGES, make_velocity_job)

    assert_rows(ingested_df, "event_ts", zip(boundary_times[1:]))
    assert_rows(velocity_df, "window_start", zip(boundary_times))


def test_ingestion_fails_when_target_table_is_missing(warehouse, odd_dir):
    with pytest.raises(FileNotFoundError, match="has not been created"):
        ingest.ingest_job(warehouse, Extract(warehouse.spark, odd_dir).stream(MESSAGES))


def test_dead_letter_replay_is_idempotent_and_retains_invalid_messages(warehouse):
    publish_ts = at("2025-07-01 10:00")
    messages = [
        (1, make_payload(currency=None, merchant=None)),
        (2, make_payload(event_id='"other"', amount=None)),
    ]
    rows = [(*message, publish_ts, "MISSING_FIELD") for message in messages]
    column_names = "message_id payload publish_ts reason"
    warehouse.table(DEAD_LETTERS).append(
        make_df(warehouse.spark, DEAD_LETTERS.columns, column_names, rows)
    )

    assert [ingest.replay_dead_letters(warehouse).count() for _ in range(2)] == [1, 0]

    assert_rows(
        warehouse.read(BRONZE_EVENTS),
        "message_id currency merchant",
        [(1, "INR", None)],
    )
    assert_rows(warehouse.read(DEAD_LETTERS), "message_id payload", messages[1:])

"""Run each streaming job to completion on an extract and read its output from a scratch warehouse."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tellerlake.schemas import (
    BRONZE_EVENTS,
    CUSTOMERS,
    DAILY_TRANSACTION_SUMMARY,
    DEAD_LETTERS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    LATE_EVENTS,
    MESSAGES,
    TRANSACTIONS,
    TableSpec,
)
from tellerlake.sources.extract import RUN_TS, Extract
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming import accounts, ingest, settlement, upserts, windows
from tellerlake.streaming.catch_up import catch_up
from tellerlake.streaming.job import StreamJob, replay_deliveries


def stream_ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested events: valid, within allowed lateness, and the first per event id and minute."""
    return _ingest(Extract(spark, data_dir)).read(BRONZE_EVENTS).drop("message_id")


def stream_run_end_to_end(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Process the queue through Bronze, the fact table and the marts, and return the daily summary."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(FACT_TRANSACTIONS)
    warehouse.table(BRONZE_EVENTS).create()
    catch_up(warehouse, extract.stream(MESSAGES), run_ts)
    return warehouse.read(DAILY_TRANSACTION_SUMMARY)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages rejected by ingestion, with their raw payload and rejection reason."""
    return _ingest(Extract(spark, data_dir)).read(DEAD_LETTERS)


def stream_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events routed to ``late_events`` because they arrived after their window closed."""
    return _ingest(Extract(spark, data_dir)).read(LATE_EVENTS)


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, replay the dead letters, and return the events the replay adds to Bronze."""
    return ingest.replay_dead_letters(_ingest(Extract(spark, data_dir))).drop(
        "ingest_ts"
    )


def stream_minute_channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and total amounts per minute and channel, allowing five minutes of lateness."""
    return _run_event_job(Extract(spark, data_dir), windows.minute_totals_job).drop(
        "overflowed"
    )


def stream_closed_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's count of distinct timely event ids, and whether the watermark has closed it."""
    return _run_event_job(Extract(spark, data_dir), windows.closed_minutes_job)


def stream_lateness_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts of on-time, late-but-allowed and too-late events per ingestion hour."""
    return _run_event_job(Extract(spark, data_dir), windows.lateness_job)


def stream_sliding_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute sliding windows in which an account has five or more events."""
    return _run_event_job(Extract(spark, data_dir), windows.velocity_job).drop(
        "overflowed"
    )


def stream_account_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sessions, split on inactivity gaps longer than 30 minutes."""
    return _run_event_job(Extract(spark, data_dir), accounts.sessions_job).drop(
        "overflowed"
    )


def stream_account_state(
    spark: SparkSession,
    data_dir: str,
    restart_at: datetime = datetime(2025, 6, 1, tzinfo=UTC),
) -> DataFrame:
    """Return running totals and last activity per account, with state preserved across a job restart."""
    extract = Extract(spark, data_dir)
    deliveries = _split_at_boundaries(
        extract.read(BRONZE_EVENTS), "ingest_ts", [restart_at]
    )
    make_job = partial(accounts.account_state_job, extract.warehouse())
    return replay_deliveries(deliveries, BRONZE_EVENTS, make_job).drop("overflowed")


def stream_high_value_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per high-value event, enriched with current account and customer attributes."""
    extract = Extract(spark, data_dir)
    alerts = _run_event_job(
        extract, accounts.alerts_job, DIM_ACCOUNT.table, DIM_CUSTOMER.table
    )
    return alerts.drop("currency", "transaction_type", "channel", "merchant")


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event id across the full history, with its delivery count."""
    return _run_event_job(Extract(spark, data_dir), upserts.unique_events_job)


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after upserting the event stream into it."""
    return _run_event_job(
        Extract(spark, data_dir), upserts.fact_upsert_job, FACT_TRANSACTIONS
    )


def stream_settlement_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment event with its core system confirmation time, if confirmed within a day."""
    extract = Extract(spark, data_dir)
    streams = map(extract.stream, (BRONZE_EVENTS, TRANSACTIONS.landing))
    return settlement.settlement_job(extract.warehouse(), *streams).drain().read()


def stream_landing_customer_history(
    spark: SparkSession,
    data_dir: str,
    cuts: Sequence[date] = (date(2025, 5, 1), date(2025, 6, 1)),
) -> DataFrame:
    """Return the customer history after loading the landing files in order, in batches split at ``cuts``."""
    extract = Extract(spark, data_dir)
    deliveries = _split_at_boundaries(
        extract.read(CUSTOMERS.landing), "ingestion_date", cuts
    )
    make_job = partial(upserts.history_job, extract.warehouse(), DIM_CUSTOMER)
    return replay_deliveries(deliveries, CUSTOMERS.landing, make_job)


def _ingest(extract: Extract) -> Warehouse:
    warehouse = extract.warehouse()
    warehouse.table(BRONZE_EVENTS).create()
    ingest.ingest_job(warehouse, extract.stream(MESSAGES)).drain()
    return warehouse


def _run_event_job(
    extract: Extract,
    make_job: Callable[[Warehouse, DataFrame], StreamJob],
    *adopted: TableSpec
) -> DataFrame:
    return (
        make_job(extract.warehouse(*adopted), extract.stream(BRONZE_EVENTS))
        .drain()
        .read()
    )


def _split_at_boundaries(
    df: DataFrame, time_col: str, cuts: Sequence[date]
) -> list[DataFrame]:
    """Split ``df`` into half-open ranges of ``time_col``. The column must be non-null and ``cuts`` ascending."""
    lower_bounds = [lit(True), *(col(time_col) >= boundary for boundary in cuts)]
    upper_bounds = [*(col(time_col) < boundary for boundary in cuts), lit(True)]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]

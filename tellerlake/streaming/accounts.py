"""Live views per account: running totals, sessions, and alerts on high-value events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from tellerlake.functions.clock import DAY, MINUTE, floor_timestamp, shift_timestamp
from tellerlake.functions.money import MONEY, overflow_safe_sums, is_high_value
from tellerlake.functions.postings import is_credit, is_debit
from tellerlake.operators.merge import (
    combine_with,
    insert_missing,
    merge,
    same_partitions,
    replace_rows,
)
from tellerlake.operators.scd2 import get_current_versions
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.schemas import (
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    EVENT_FIELDS,
    TableSpec,
    bucketed_spec,
)
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.event_log import (
    event_dedup_key,
    event_log_of,
    deduplicate_batch,
)
from tellerlake.streaming.job import MicroBatch, StreamJob

ACCOUNT_STATE = bucketed_spec(
    "live",
    "account_state",
    {
        "account_id": "bigint",
        "event_count": "bigint",
        "credits": MONEY,
        "debits": MONEY,
        "high_value_count": "bigint",
        "last_event_ts": "timestamp",
        "last_channel": "string",
        "overflowed": "boolean",
    },
    key="account_id",
)

ACCOUNT_SESSIONS = TableSpec(
    "live",
    "account_sessions",
    {
        "account_id": "bigint",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "event_count": "bigint",
        "total_amount": MONEY,
        "overflowed": "boolean",
    },
    partition="end_date",
    partition_from="session_end",
    cluster_by=("account_id", "session_start"),
)

HIGH_VALUE_ALERTS = TableSpec(
    "live",
    "high_value_alerts",
    {
        **EVENT_FIELDS,
        "account_type": "string",
        "account_status": "string",
        "kyc_status": "string",
    },
    partition="event_date",
    partition_from="event_ts",
    cluster_by=("account_id",),
)


def account_state_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that upserts one row per account with its totals, high-value count and last activity."""
    outputs = [ACCOUNT_STATE, event_log_of(ACCOUNT_STATE)]

    def process_batch(batch: MicroBatch, state_table: Table, event_log: Table) -> None:
        if batch.is_in(state_table):
            return
        increments_df = deduplicate_batch(event_log, batch).rows.select(
            "account_id",
            lit(1).alias("event_count"),
            when(is_credit(), zeroifnull("amount")).otherwise(0).alias("credits"),
            when(is_debit(), zeroifnull("amount")).otherwise(0).alias("debits"),
            when(is_high_value(), 1).otherwise(0).alias("high_value_count"),
            col("event_ts").alias("last_event_ts"),
            col("channel").alias("last_channel"),
            lit(False).alias("overflowed"),
        )
        merge(
            state_table,
            _aggregate_states(increments_df),
            col("account_id"),
            combine_with(_aggregate_states),
            same_partitions,
            batch.marks,
        )

    return StreamJob(
        warehouse, outputs, events.filter(col("account_id").isNotNull()), process_batch
    )


def sessions_job(
    warehouse: Warehouse, events: DataFrame, gap: int = 30 * MINUTE
) -> StreamJob:
    """Build a job that groups each account's events at most ``gap`` apart into sessions, including open ones.

    ``session_window`` would emit sessions only once the watermark closes them, and drop a late event
    that bridges two sessions. Instead, new events are merged with the stored sessions within ``gap`` of them.
    """
    outputs = [ACCOUNT_SESSIONS, event_log_of(ACCOUNT_SESSIONS)]

    def process_batch(
        batch: MicroBatch, sessions_table: Table, event_log: Table
    ) -> None:
        new_events = deduplicate_batch(event_log, batch)
        if batch.is_in(sessions_table) or not new_events.partitions:
            return
        time_bounds_df = new_events.rows.groupBy("account_id").agg(
            shift_timestamp(F.min("event_ts"), -gap).alias("earliest"),
            shift_timestamp(F.max("event_ts"), gap).alias("latest"),
        )
        first_day = min(new_events.partitions)
        overlapping_df = (
            sessions_table.located(
                {
                    day
                    for day in sessions_table.partitions()
                    if (first_day - day).days <= gap // DAY + 1
                }
            )
            .join(time_bounds_df, "account_id")
            .filter("session_end >= earliest AND session_start <= latest")
            .drop("earliest", "latest")
        )
        merged_df = _merge_sessions(
            _build_partial_sessions(new_events.rows, gap).unionByName(
                sessions_table.conform(overlapping_df)
            ),
            gap,
        )
        replace_rows(
            sessions_table,
            overlapping_df,
            merged_df,
            struct("account_id", "session_start"),
            batch.marks,
        )

    return StreamJob(
        warehouse, outputs, events.filter(col("account_id").isNotNull()), process_batch
    )


def alerts_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Build a job that appends one alert per high-value event, enriched from Silver dimensions at processing time."""
    dimension_lookups = [
        (DIM_ACCOUNT, ["account_type", "status"]),
        (DIM_CUSTOMER, ["kyc_status"]),
    ]

    def process_batch(batch: MicroBatch, alerts_table: Table) -> None:
        with cached(batch.rows.select(*EVENT_FIELDS).distinct()) as alerts_df:
            enriched_df = alerts_df
            for dimension, attributes in dimension_lookups:
                hot_keys, join_keys_df = (
                    HotKeys.find(alerts_df, dimension.key),
                    alerts_df.select(dimension.key).distinct(),
                )
                # Semi-join first, so that a small batch doesn't shuffle the whole dimension.
                versions_df = warehouse.read(dimension.table).join(
                    join_keys_df, dimension.key, "semi"
                )
                current_df = get_current_versions(versions_df, dimension, *attributes)
                enriched_df = salted_join(
                    enriched_df, current_df, hot_keys, alerts_df.columns
                )
            enriched_df = enriched_df.withColumnRenamed("status", "account_status")
            insert_missing(alerts_table, enriched_df, event_dedup_key())

    return StreamJob(
        warehouse, [HIGH_VALUE_ALERTS], events.filter(is_high_value()), process_batch
    )


def _aggregate_states(states: DataFrame) -> DataFrame:
    last_activity = F.max(struct("last_event_ts", "last_channel"))
    counts = (F.sum(name).alias(name) for name in ("event_count", "high_value_count"))
    totals = [*counts, *overflow_safe_sums("credits", "debits")]
    return (
        states.groupBy("account_id")
        .agg(*totals, last_activity.alias("last"))
        .select("*", "last.*")
        .drop("last")
    )


def _build_partial_sessions(events: DataFrame, gap: int) -> DataFrame:
    """Pre-aggregate by account and tumbling window of length ``gap``, whose events always share a session.

    This reduces even the busiest account to a few dozen rows per day.
    """
    increments_df = events.withColumns(
        {"total_amount": col("amount"), "overflowed": lit(False)}
    )
    partial_sessions_df = increments_df.groupBy(
        "account_id", floor_timestamp("event_ts", gap)
    ).agg(
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        count("*").alias("event_count"),
        *overflow_safe_sums("total_amount"),
    )
    return partial_sessions_df.select(*ACCOUNT_SESSIONS.columns)


def _merge_sessions(partial_sessions_df: DataFrame, gap: int) -> DataFrame:
    account_window = Window.partitionBy("account_id").orderBy(
        unix_micros("session_start")
    )
    max_previous_end = F.max("session_end").over(
        account_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions_df.withColumn(
            "follows_pause",
            col("session_start") > shift_timestamp(max_previous_end, gap),
        )
        .withColumn("session", count_if("follows_pause").over(account_window))
        .groupBy("account_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
            *overflow_safe_sums("total_amount"),
        )
        .drop("session")
    )

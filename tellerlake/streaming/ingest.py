"""Ingest queue messages into Bronze, with dead-letter routing, allowed lateness and deduplication.

Lateness is measured by the queue's publish time, and duplicates are checked against the stored table.
A watermark would make both depend on micro-batch boundaries, so a replay could give different results.
"""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_sum,
    when,
)

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import HOUR, MINUTE, floor_timestamp, shift_timestamp
from tellerlake.operators.latest import get_min_row_per_key
from tellerlake.operators.merge import (
    select_fields,
    insert_missing,
    merge,
    replace_if,
    replace_rows,
)
from tellerlake.operators.narrowing import near_in_time
from tellerlake.schemas import BRONZE_EVENTS, DEAD_LETTERS, LATE_EVENTS, MESSAGES
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.job import MicroBatch, StreamJob
from tellerlake.streaming.messages import parse_messages, payload_text
from tellerlake.streaming.oversized import may_be_oversized

log = logging.getLogger(__name__)

WINDOW = MINUTE
ALLOWED_LATENESS = 5 * MINUTE

# Default values for missing fields, applied when dead letters are replayed.
REPAIR_DEFAULTS = {"currency": "INR", "merchant": None}

_ARRIVAL_ORDER = ["ingest_ts", "message_id"]

# Route for messages that the JVM parser may have rejected only because of their size.
_SECOND_PASS = "second reading"


def window_end() -> Column:
    """Return the end of the one-minute window containing the row's ``event_ts``."""
    return shift_timestamp(floor_timestamp("event_ts", WINDOW), WINDOW)


def is_within_allowed_lateness() -> Column:
    """Return whether the row arrived before its window's allowed lateness expired."""
    return col("ingest_ts") < shift_timestamp(window_end(), ALLOWED_LATENESS)


def parse_valid_events(messages: DataFrame) -> DataFrame:
    """Parse all valid messages into events for the live views, including late events and duplicates."""
    parsed_df = parse_messages(messages).withColumnRenamed("publish_ts", "ingest_ts")
    # Avoid a filter: Spark would push it below the parsing step and reparse for every predicate.
    event_if_valid = when(col("reason").isNull(), array(struct(*BRONZE_EVENTS.columns)))
    return parsed_df.select(inline(event_if_valid))


def ingest_job(warehouse: Warehouse, messages: DataFrame) -> StreamJob:
    """Route each message to Bronze, ``late_events`` or ``dead_letters``. Bronze must exist.

    Bronze keeps the first message per event id and window, falling back to the message id if the event id is null.
    """
    target = warehouse.table(BRONZE_EVENTS)
    if not target.exists:
        raise FileNotFoundError(f"the target table {target.path} has not been created")
    message_key = col("message_id")
    keep_earliest = replace_if(
        lambda new, old: select_fields(new, _ARRIVAL_ORDER)
        < select_fields(old, _ARRIVAL_ORDER)
    )

    def write_routed(
        routed_df: DataFrame, bronze: Table, late_events: Table, dead_letters: Table
    ) -> None:
        # Counting materializes the cache, so the writes below do not parse the messages again.
        route_counts = dict(routed_df.groupBy("route").count().collect())
        if _SECOND_PASS in route_counts:
            needs_reparse = col("route") == _SECOND_PASS
            reparsed_df = _route_messages(
                routed_df.filter(needs_reparse).select(*MESSAGES.columns), any_size=True
            )
            with cached(
                routed_df.filter(~needs_reparse).union(reparsed_df)
            ) as rerouted_df:
                write_routed(rerouted_df, bronze, late_events, dead_letters)
            return
        log.info("messages in this batch, by table: %s", route_counts)

        def select_for(table: Table) -> DataFrame:
            return routed_df.filter(col("route") == table.spec.name).select(
                *table.spec.columns
            )

        deduped_df = get_min_row_per_key(
            select_for(bronze), _dedup_keys(), _ARRIVAL_ORDER
        )
        merge_key = struct(*_dedup_keys())
        writes = {
            bronze.spec.name: partial(
                merge, bronze, deduped_df, merge_key, keep_earliest, near_in_time
            ),
            late_events.spec.name: partial(
                insert_missing,
                late_events,
                select_for(late_events).distinct(),
                message_key,
            ),
            dead_letters.spec.name: partial(
                insert_missing,
                dead_letters,
                select_for(dead_letters).distinct(),
                message_key,
            ),
        }
        run_in_parallel(warehouse.spark, [writes[route] for route in route_counts])

    def process_batch(batch: MicroBatch, *tables: Table) -> None:
        with cached(
            _route_messages(batch.on_idle_cores(), any_size=False)
        ) as routed_df:
            write_routed(routed_df, *tables)

    return StreamJob(
        warehouse, [BRONZE_EVENTS, LATE_EVENTS, DEAD_LETTERS], messages, process_batch
    )


def replay_dead_letters(warehouse: Warehouse) -> DataFrame:
    """Move dead letters missing only a currency or merchant into Bronze, and return the inserted rows.

    Events already in Bronze or ``late_events`` are skipped, so the replay is idempotent.
    Run it while ingestion is stopped, since both write to the same tables.
    """
    bronze = warehouse.table(BRONZE_EVENTS)
    dead_letters = warehouse.table(DEAD_LETTERS)
    incomplete_df = dead_letters.located().filter(col("reason") == "MISSING_FIELD")
    with cached(
        parse_messages(incomplete_df, REPAIR_DEFAULTS).drop("payload")
    ) as parsed_df:
        repaired_df = parsed_df.filter("reason IS NULL AND event_id IS NOT NULL")
        deduped_df = get_min_row_per_key(
            repaired_df.withColumnRenamed("publish_ts", "ingest_ts"),
            ["event_id"],
            _ARRIVAL_ORDER,
        )
        existing_ids = (
            bronze.read()
            .union(warehouse.read(LATE_EVENTS))
            .select("event_id")
            .distinct()
        )
        inserted = bronze.append(deduped_df.join(existing_ids, "event_id", "anti"))
    # Match against Bronze itself to also clean up after an earlier replay that failed at this point.
    replayed_df = incomplete_df.join(bronze.read(), "message_id", "semi")
    replace_rows(dead_letters, replayed_df, replayed_df.limit(0), col("message_id"))
    return inserted.rows


def compute_hourly_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals of the stored events and dead letters per publish hour."""
    events = warehouse.read(BRONZE_EVENTS).selectExpr(
        "ingest_ts AS publish_ts", "amount"
    )
    dead_letters = warehouse.read(DEAD_LETTERS).select("publish_ts", "reason")
    combined_df = events.unionByName(dead_letters, allowMissingColumns=True)
    return combined_df.groupBy(
        floor_timestamp("publish_ts", HOUR).alias("publish_hour")
    ).agg(
        count_if(col("reason").isNull()).alias("events_written"),
        try_sum("amount").alias("amount_written"),
        count("reason").alias("dead_letters"),
    )


def _route_messages(messages: DataFrame, any_size: bool) -> DataFrame:
    """Parse messages and add the destination table as ``route``. Only dead letters keep their payload."""
    is_invalid = col("reason").isNotNull()
    needs_reparse = (
        lit(not any_size)
        & (col("reason") == "BAD_JSON")
        & may_be_oversized(payload_text())
    )
    route = (
        when(needs_reparse, _SECOND_PASS)
        .when(is_invalid, DEAD_LETTERS.name)
        .when(is_within_allowed_lateness(), BRONZE_EVENTS.name)
    )
    return (
        parse_messages(messages, any_size=any_size)
        .withColumns(
            {
                "ingest_ts": col("publish_ts"),
                "payload": when(is_invalid, col("payload")),
            }
        )
        .withColumn("route", route.otherwise(LATE_EVENTS.name))
    )


def _dedup_keys() -> list[Column]:
    """Return the deduplication keys: event id (or message id if it is null) and window start."""
    return [
        col("event_id"),
        when(col("event_id").isNull(), col("message_id")),
        floor_timestamp("event_ts", WINDOW),
    ]

"""Streaming upserts into keyed tables: unique events, the fact table and dimension histories."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tellerlake.operators.latest import deduplicate_versions, get_max_row_per_key
from tellerlake.operators.merge import (
    combine_with,
    select_fields,
    merge,
    replace_if,
    replace_rows,
)
from tellerlake.operators.scd2 import build_history
from tellerlake.operators.skew import salted_join
from tellerlake.operators.timeline import Timeline
from tellerlake.plans.fact import BATCH, prepare_stream_events
from tellerlake.schemas import EVENT_FIELDS, FACT_TRANSACTIONS, Dimension, TableSpec
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.job import MicroBatch, StreamJob
from tellerlake.streaming.key_index import index_scope, key_index_spec

UNIQUE_EVENTS = TableSpec(
    "silver",
    "unique_events",
    {**EVENT_FIELDS, "ingest_ts": "timestamp", "deliveries": "bigint"},
    partition="ingest_date",
    partition_from="ingest_ts",
    cluster_by=("event_id",),
)

KEY_INDEXES = {
    UNIQUE_EVENTS.name: key_index_spec(UNIQUE_EVENTS, "event_id"),
    FACT_TRANSACTIONS.name: key_index_spec(FACT_TRANSACTIONS, "transaction_id"),
}

_RECENCY_COLUMNS = ["transaction_ts", "silver_load_ts"]
_FACT_ORDER_COLUMNS = [
    *_RECENCY_COLUMNS,
    *(
        name
        for name in FACT_TRANSACTIONS.columns
        if name not in ("transaction_id", *_RECENCY_COLUMNS)
    ),
]


def unique_events_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Deduplicate by event id with no time limit, keeping the first arrival and counting deliveries."""

    def process_batch(batch: MicroBatch, table: Table, index: Table) -> None:
        if not batch.is_in(table):
            deduped_df = _deduplicate_deliveries(
                batch.rows.withColumn("deliveries", lit(1))
            )
            merge(
                table,
                deduped_df,
                col("event_id"),
                combine_with(_deduplicate_deliveries),
                index_scope(index),
                batch.marks,
            )

    outputs = [UNIQUE_EVENTS, KEY_INDEXES[UNIQUE_EVENTS.name]]
    return StreamJob(
        warehouse, outputs, events.filter(col("event_id").isNotNull()), process_batch
    )


def fact_upsert_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Upsert events into the fact table without overwriting rows from the core system or newer events."""

    def should_update(new: Column, old: Column) -> Column:
        return (old.source_system != BATCH) & (
            select_fields(new, _FACT_ORDER_COLUMNS)
            > select_fields(old, _FACT_ORDER_COLUMNS)
        )

    def process_batch(batch: MicroBatch, fact_table: Table, index: Table) -> None:
        latest_df = get_max_row_per_key(
            batch.rows, ["transaction_id"], _FACT_ORDER_COLUMNS
        )
        merge(
            fact_table,
            latest_df,
            col("transaction_id"),
            replace_if(should_update),
            index_scope(index),
        )

    candidates = prepare_stream_events(events).withColumn(
        "silver_load_ts", col("ingest_ts")
    )
    return StreamJob(
        warehouse,
        [FACT_TRANSACTIONS, KEY_INDEXES[FACT_TRANSACTIONS.name]],
        candidates,
        process_batch,
    )


def history_job(
    warehouse: Warehouse, dimension: Dimension, landed: DataFrame
) -> StreamJob:
    """Maintain a dimension's SCD Type 2 history as landing files arrive.

    A late-arriving version can turn a no-op version into a real change, so all versions are retained
    and the history is rebuilt for each key in the batch. Reads of both tables are pruned to the batch's buckets.
    """
    key, source = dimension.key, dimension.source

    def process_batch(batch: MicroBatch, history: Table, versions: Table) -> None:
        if not batch.is_in(versions):
            versions.append(deduplicate_versions(batch.rows, source), batch.marks)
        affected_keys = batch.rows.select(key).distinct()
        buckets = history.partitions_of(affected_keys)
        stored_versions = versions.read(buckets)
        timeline = Timeline.over([key], stored_versions, "updated_at")
        old_history = salted_join(
            history.located(buckets),
            affected_keys,
            timeline.hot,
            ["effective_start_ts"],
            "semi",
        )
        affected_versions = salted_join(
            stored_versions, affected_keys, timeline.hot, ["updated_at"], "semi"
        )
        new_history = build_history(affected_versions, dimension, timeline)
        replace_rows(
            history, old_history, new_history, struct(key, "effective_start_ts")
        )

    return StreamJob(
        warehouse, [dimension.history, dimension.versions], landed, process_batch
    )


def _deduplicate_deliveries(rows: DataFrame) -> DataFrame:
    first_arrival = F.min(
        struct("ingest_ts", *(name for name in EVENT_FIELDS if name != "event_id"))
    )
    aggregated_df = rows.groupBy("event_id").agg(
        first_arrival.alias("first"), F.sum("deliveries").alias("deliveries")
    )
    return aggregated_df.select("event_id", "first.*", "deliveries")

"""Match streaming payments to confirmations from the core system.

A stream-stream outer join emits an unconfirmed payment only after the watermark has passed. This job
writes each payment immediately and updates it once confirmed. Either record may arrive first.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, timestamp_micros, unix_micros, when

from tellerlake.functions.clock import DAY, MINUTE, shift_timestamp
from tellerlake.operators.as_of import AsOfJoin
from tellerlake.operators.merge import merge, replace_if_changed
from tellerlake.operators.narrowing import (
    prefilter_with_bloom,
    near_in_time,
    filter_to_range,
)
from tellerlake.schemas import TableSpec
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.job import MicroBatch, StreamJob

# How long before and after the event time a confirmation can still match.
_MATCH_WINDOW_BEFORE = 5 * MINUTE
_MATCH_WINDOW_AFTER = DAY

SETTLEMENTS = TableSpec(
    "live",
    "settlements",
    {
        "transaction_id": "string",
        "event_ts": "timestamp",
        "confirmed_ts": "timestamp",
        "is_confirmed": "boolean",
    },
    partition="event_date",
    partition_from="event_ts",
    cluster_by=("transaction_id",),
)

CONFIRMATIONS = TableSpec(
    "state",
    "confirmations",
    {"transaction_id": "string", "confirmed_ts": "timestamp"},
    partition="confirmed_date",
    partition_from="confirmed_ts",
    cluster_by=("transaction_id",),
)


def settlement_job(
    warehouse: Warehouse, events: DataFrame, transactions: DataFrame
) -> StreamJob:
    """Match each event that has a core transaction id to its earliest confirmation within a day."""
    payment_keys = ["transaction_id", "event_ts"]

    def process_batch(
        batch: MicroBatch, settlements: Table, confirmations: Table
    ) -> None:
        new_payments = batch.rows.dropna(subset="event_ts")
        new_confirmations = batch.rows.dropna(subset="confirmed_ts")
        if not batch.is_in(confirmations):
            confirmations.append(new_confirmations, batch.marks)
        affected_df = _read_candidate_rows(
            settlements,
            new_confirmations,
            "confirmed_ts",
            before=_MATCH_WINDOW_AFTER,
            after=_MATCH_WINDOW_BEFORE,
        )
        with cached(
            new_payments.select(payment_keys)
            .union(affected_df.select(payment_keys))
            .distinct()
        ) as payments:
            in_range_df = _read_candidate_rows(
                confirmations,
                payments,
                "event_ts",
                before=_MATCH_WINDOW_BEFORE,
                after=_MATCH_WINDOW_AFTER,
            )
            with cached(in_range_df.distinct()) as candidates:
                matches = _join_earliest_confirmations(payments, candidates)
                merge(
                    settlements,
                    matches,
                    struct(*payment_keys),
                    replace_if_changed(["confirmed_ts"]),
                    near_in_time,
                )

    payment_stream = events.filter(col("transaction_id").rlike(r"\A[0-9]+\z")).select(
        payment_keys
    )
    confirmation_stream = transactions.filter(
        "status = 'SUCCESS' AND updated_at IS NOT NULL"
    ).selectExpr(
        "string(transaction_id) AS transaction_id", "updated_at AS confirmed_ts"
    )
    combined_stream = payment_stream.unionByName(
        confirmation_stream, allowMissingColumns=True
    )
    return StreamJob(
        warehouse, [SETTLEMENTS, CONFIRMATIONS], combined_stream, process_batch
    )


def _read_candidate_rows(
    table: Table, probe_df: DataFrame, time_col: str, before: int, after: int
) -> DataFrame:
    """Read the stored rows that may match ``probe_df`` on transaction id and time range."""
    if table.is_blank:
        return table.read()
    in_range_df = near_in_time(
        table,
        probe_df.select(col(time_col).alias(table.spec.partition_from)),
        before,
        after,
    )
    ids = probe_df.select("transaction_id")
    return table.conform(
        prefilter_with_bloom(
            filter_to_range(in_range_df, "transaction_id", ids),
            col("transaction_id"),
            ids,
        )
    )


def _join_earliest_confirmations(
    payments: DataFrame, confirmations: DataFrame
) -> DataFrame:
    """Join each payment to the earliest confirmation in its window, using an as-of join on negated timestamps."""
    as_of_join = AsOfJoin.on("transaction_id", payments, confirmations, "confirmed_ts")
    negated_df = confirmations.withColumn("reversed", -unix_micros("confirmed_ts"))
    negated_window_start = -(unix_micros("event_ts") - _MATCH_WINDOW_BEFORE)
    joined_df = as_of_join.greatest_so_far(
        payments, negated_window_start, negated_df, col("reversed"), "reversed"
    )
    earliest_ts = timestamp_micros(-col("reversed"))
    confirmed_ts = when(
        earliest_ts <= shift_timestamp("event_ts", _MATCH_WINDOW_AFTER), earliest_ts
    )
    return joined_df.withColumns(
        {"confirmed_ts": confirmed_ts, "is_confirmed": confirmed_ts.isNotNull()}
    )

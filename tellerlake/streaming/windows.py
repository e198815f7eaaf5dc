"""Streaming aggregations over time windows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    unix_micros,
    window,
)

from tellerlake.functions.clock import HOUR, MINUTE, floor_timestamp, shift_timestamp
from tellerlake.functions.money import MONEY, overflow_safe_sums
from tellerlake.operators.merge import insert_missing, merge, replace_if_changed
from tellerlake.operators.narrowing import near_in_time
from tellerlake.schemas import EVENT_FIELDS, TableSpec
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import Table
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.event_log import event_log_of, deduplicate_batch
from tellerlake.streaming.ingest import (
    ALLOWED_LATENESS,
    WINDOW,
    is_within_allowed_lateness,
    window_end,
)
from tellerlake.streaming.job import MicroBatch, StreamJob

# Maximum tolerated clock skew: how far a producer's clock may run ahead of the queue's.
CLOCK_SKEW = MINUTE

_WINDOW_COLUMNS = {"window_start": "timestamp", "window_end": "timestamp"}

MINUTE_TOTALS = TableSpec(
    "live",
    "minute_channel_totals",
    {
        **_WINDOW_COLUMNS,
        "channel": "string",
        "event_count": "bigint",
        "total_amount": MONEY,
        "overflowed": "boolean",
    },
    partition="window_date",
    partition_from="window_start",
    cluster_by=("window_start", "channel"),
    small_days=True,
)

CLOSED_MINUTES = TableSpec(
    "live",
    "closed_minute_counts",
    {**_WINDOW_COLUMNS, "event_count": "bigint", "is_closed": "boolean"},
    partition="window_month",
    partition_from="window_start",
    cluster_by=("window_start",),
    monthly=True,
)

UNTIMELY_EVENTS = TableSpec(
    "live",
    "untimely_events",
    {**EVENT_FIELDS, "ingest_ts": "timestamp"},
    partition="ingest_month",
    partition_from="ingest_ts",
    monthly=True,
)

VELOCITY_WINDOWS = TableSpec(
    "live",
    "velocity_windows",
    {
        "account_id": "bigint",
        **_WINDOW_COLUMNS,
        "event_count": "bigint",
        "total_amount": MONEY,
        "max_amount": MONEY,
        "overflowed": "boolean",
    },
    partition="window_date",
    partition_from="window_start",
    cluster_by=("account_id", "window_start"),
)

LATENESS = TableSpec(
    "live",
    "hourly_lateness",
    {
        "ingest_hour": "timestamp",
        "on_time": "bigint",
        "late_allowed": "bigint",
        "too_late": "bigint",
        "max_delay_micros": "bigint",
    },
)


def minute_totals_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain the count and total amount of distinct events per minute and channel, within allowed lateness."""
    outputs = [MINUTE_TOTALS, event_log_of(MINUTE_TOTALS)]

    def process_batch(batch: MicroBatch, totals: Table, event_log: Table) -> None:
        if batch.is_in(totals):
            return
        new_events = deduplicate_batch(event_log, batch)
        increments = new_events.rows.select(
            floor_timestamp("event_ts", WINDOW).alias("window_start"),
            window_end().alias("window_end"),
            "channel",
            lit(1).alias("event_count"),
            col("amount").alias("total_amount"),
            lit(False).alias("overflowed"),
        )
        grouped = increments.unionByName(totals.read(new_events.partitions)).groupBy(
            *_WINDOW_COLUMNS, "channel"
        )
        agg_exprs = F.sum("event_count").alias("event_count"), *overflow_safe_sums(
            "total_amount"
        )
        totals.replace_partitions(
            grouped.agg(*agg_exprs), new_events.partitions, batch.marks
        )

    return StreamJob(
        warehouse, outputs, events.filter(is_within_allowed_lateness()), process_batch
    )


def closed_minutes_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain each minute's count of distinct event ids, and whether the watermark has closed it.

    A cheaper alternative to ``minute_totals_job``: state is kept in Spark's state store for seven minutes.
    Events that are too late or future-dated are routed to ``untimely_events`` and never advance the
    watermark. As a result, it drops no other events, provided the queue is read in order.
    """
    watermark_delay = ALLOWED_LATENESS + CLOCK_SKEW
    events_with_id = events.filter(col("event_id").isNotNull())
    is_timely = is_within_allowed_lateness() & (
        col("event_ts") <= shift_timestamp("ingest_ts", CLOCK_SKEW)
    )
    counts_stream = (
        events_with_id.filter(is_timely)
        .withWatermark("event_ts", f"{watermark_delay} microseconds")
        .select("event_id", window("event_ts", f"{WINDOW} microseconds"))
        .dropDuplicates()
        .groupBy("window")
        .count()
        .selectExpr(
            "window.start AS window_start",
            "window.end AS window_end",
            "count AS event_count",
        )
    )
    untimely_stream = events_with_id.filter(~is_timely).select(*UNTIMELY_EVENTS.columns)

    def process_batch(batch: MicroBatch, minutes: Table, untimely_table: Table) -> None:
        with cached(batch.rows) as batch_df:
            untimely_df = untimely_table.conform(
                batch_df.filter("window_start IS NULL")
            ).distinct()
            insert_missing(
                untimely_table, untimely_df, struct(*UNTIMELY_EVENTS.columns)
            )
            open_windows = minutes.read().filter("NOT is_closed")
            window_counts = batch_df.filter("window_start IS NOT NULL").unionByName(
                open_windows, allowMissingColumns=True
            )
            max_window_start = window_counts.agg(
                F.max(unix_micros("window_start"))
            ).first()[0]
            latest_counts = window_counts.groupBy(*_WINDOW_COLUMNS).agg(
                F.max("event_count").alias("event_count")
            )
            updates = latest_counts.withColumn(
                "is_closed",
                unix_micros("window_end") + watermark_delay <= lit(max_window_start),
            )
            merge(minutes, updates, col("window_start"), scope=near_in_time)

    combined_stream = counts_stream.unionByName(
        untimely_stream, allowMissingColumns=True
    )
    return StreamJob(
        warehouse,
        [CLOSED_MINUTES, UNTIMELY_EVENTS],
        combined_stream,
        process_batch,
        output_mode="update",
    )


def velocity_job(
    warehouse: Warehouse, events: DataFrame, minutes: int = 5, min_events: int = 5
) -> StreamJob:
    """Maintain the sliding windows (one-minute slide) in which an account has at least ``min_events`` events.

    Windows below the threshold are not stored. Instead, the hours a batch affects are recomputed from the event log.
    """
    outputs = [VELOCITY_WINDOWS, event_log_of(VELOCITY_WINDOWS)]

    def process_batch(batch: MicroBatch, table: Table, event_log: Table) -> None:
        new_events = deduplicate_batch(event_log, batch)
        affected_keys = (
            _explode_by_window_start_hour(new_events.rows, minutes)
            .select("account_id", "hour")
            .distinct()
        )
        time_margin = HOUR + minutes * MINUTE
        logged_events = _explode_by_window_start_hour(
            near_in_time(
                event_log, new_events.rows, before=time_margin, after=time_margin
            ),
            minutes,
        )
        velocity_windows = _aggregate_velocity_windows(
            logged_events.join(affected_keys, ["account_id", "hour"], "semi"),
            minutes,
            min_events,
        )
        merge(
            table,
            velocity_windows,
            struct("account_id", "window_start"),
            replace_if_changed(["event_count"]),
            near_in_time,
        )

    return StreamJob(
        warehouse, outputs, events.filter(col("account_id").isNotNull()), process_batch
    )


def lateness_job(warehouse: Warehouse, events: DataFrame) -> StreamJob:
    """Maintain the counts of on-time, late-but-allowed and too-late rows per ingestion hour.

    The state is one small row per hour, so it needs no watermark.
    """
    is_on_time = col("ingest_ts") < window_end()
    hourly_stats = events.groupBy(
        floor_timestamp("ingest_ts", HOUR).alias("ingest_hour")
    ).agg(
        count_if(is_on_time).alias("on_time"),
        count_if(~is_on_time & is_within_allowed_lateness()).alias("late_allowed"),
        count_if(~is_within_allowed_lateness()).alias("too_late"),
        F.max(unix_micros("ingest_ts") - unix_micros("event_ts")).alias(
            "max_delay_micros"
        ),
    )

    def process_batch(batch: MicroBatch, table: Table) -> None:
        merge(table, batch.rows, col("ingest_hour"))

    return StreamJob(
        warehouse, [LATENESS], hourly_stats, process_batch, output_mode="update"
    )


def _explode_by_window_start_hour(events: DataFrame, minutes: int) -> DataFrame:
    """Explode each event into one row per ``hour`` in which one of its sliding windows starts."""
    first_hour = floor_timestamp(
        shift_timestamp("event_ts", -(minutes - 1) * MINUTE), HOUR
    )
    hours = sequence(unix_micros(first_hour), unix_micros("event_ts"), lit(HOUR))
    return events.withColumn("hour", explode(hours))


def _aggregate_velocity_windows(
    events: DataFrame, minutes: int, min_events: int
) -> DataFrame:
    """Pre-aggregate by minute, then build sliding windows only for hours that reach ``min_events``."""
    increments = events.withColumns(
        {"total_amount": col("amount"), "overflowed": lit(False)}
    )
    minute_totals = increments.groupBy(
        "account_id", "hour", floor_timestamp("event_ts", MINUTE).alias("minute")
    ).agg(
        count("*").alias("count"),
        *overflow_safe_sums("total_amount"),
        F.max("amount").alias("max"),
    )
    return (
        minute_totals.withColumn(
            "in_hour", F.sum("count").over(Window.partitionBy("account_id", "hour"))
        )
        .filter(col("in_hour") >= min_events)
        .withColumn("window", window("minute", f"{minutes} minutes", "1 minute"))
        .selectExpr("*", "window.start AS window_start", "window.end AS window_end")
        .filter(unix_micros(floor_timestamp("window_start", HOUR)) == col("hour"))
        .groupBy("account_id", "hour", *_WINDOW_COLUMNS)
        .agg(
            F.sum("count").alias("event_count"),
            *overflow_safe_sums("total_amount"),
            F.max("max").alias("max_amount"),
        )
        .filter(col("event_count") >= min_events)
    )

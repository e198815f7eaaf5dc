"""SCD Type 2 dimensions: incremental merges, rebuilds from a change log, and interval repair."""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    struct,
    substring,
    unix_micros,
)

from tellerlake.functions.clock import END_OF_TIME
from tellerlake.operators.latest import deduplicate_versions, get_max_row_per_key
from tellerlake.operators.narrowing import prefilter_with_bloom
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.timeline import Timeline
from tellerlake.schemas import Dimension


@dataclass(frozen=True)
class MergePolicy:
    """Controls whether change detection is null-safe and when a closed version's successor is inserted."""

    nulls_count: bool
    successor_in_same_run: bool


IMMEDIATE = MergePolicy(nulls_count=True, successor_in_same_run=True)

# Matches a single SQL MERGE that compares with <>: a changed key has no current row until the next run.
DEFERRED = MergePolicy(nulls_count=False, successor_in_same_run=False)


def detect_changes(
    dimension_df: DataFrame,
    latest_df: DataFrame,
    dimension: Dimension,
    policy: MergePolicy,
) -> DataFrame:
    """Return the current versions of the keys in ``latest_df`` (one row per key), with a ``changed`` flag."""
    key = dimension.key
    current_df = dimension_df.filter("is_current")
    incoming_df = latest_df.select(key, struct(*dimension.tracked).alias("incoming"))
    candidates_df = prefilter_with_bloom(current_df, col(key), latest_df.select(key))
    compared_df = salted_join(
        candidates_df,
        incoming_df,
        HotKeys.find(current_df, key),
        [dimension.surrogate_key],
        "inner",
    )
    return compared_df.withColumn(
        "changed", _tracked_columns_differ(dimension, "incoming", policy.nulls_count)
    ).drop("incoming")


def close_changed_versions(compared_df: DataFrame, run_ts: datetime) -> DataFrame:
    """Return the changed versions, end-dated at ``run_ts`` and marked as no longer current."""
    return compared_df.filter("changed").withColumns(
        {"effective_end_ts": lit(run_ts), "is_current": lit(False)}
    )


def open_new_versions(
    compared_df: DataFrame,
    latest_df: DataFrame,
    same_day_df: DataFrame,
    dimension: Dimension,
    run_ts: datetime,
    policy: MergePolicy,
) -> DataFrame:
    """Return the new versions to insert at ``run_ts``. ``same_day_df`` holds existing versions that start that day."""
    key, start_ts = dimension.key, lit(run_ts)
    excluded_df = (
        compared_df.filter("NOT changed")
        if policy.successor_in_same_run
        else compared_df
    )
    new_versions_df = latest_df.filter(col(key).isNotNull()).join(
        excluded_df.select(key).distinct(), key, "anti"
    )
    return _with_surrogate_keys(
        new_versions_df, same_day_df, dimension, start_ts
    ).withColumns(
        {
            "effective_start_ts": start_ts,
            "effective_end_ts": lit(END_OF_TIME),
            "is_current": lit(True),
        }
    )


def build_history(
    versions_df: DataFrame, dimension: Dimension, timeline: Timeline | None = None
) -> DataFrame:
    """Build a gapless history from all source versions, using ``updated_at`` as the effective start.

    A row is created for each key's first version and for every version that changes a tracked column.
    """
    timeline = timeline or Timeline.over([dimension.key], versions_df, "updated_at")
    deduplicated_df = deduplicate_versions(
        timeline.gather(versions_df), dimension.source, dimension.attributes
    )
    with_previous_df = timeline.with_previous(
        deduplicated_df, "updated_at", dimension.tracked
    )
    changes_df = with_previous_df.filter(
        col("previous").isNull() | _tracked_columns_differ(dimension, "previous", True)
    )
    return (
        timeline.with_next_time(changes_df.drop("previous"), "updated_at", "next_start")
        .withColumns(
            {
                "effective_start_ts": col("updated_at"),
                "effective_end_ts": coalesce("next_start", lit(END_OF_TIME)),
                "is_current": col("next_start").isNull(),
            }
        )
        .select(*dimension.history.columns)
    )


def repair_intervals(dimension_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Remove duplicate versions, gaps and overlaps from the dimension.

    Keeps the longest of any versions with the same start, and ends each version where the next begins.
    """
    timeline = Timeline.over([dimension.key], dimension_df, "effective_start_ts")
    order_cols = ["effective_end_ts", dimension.surrogate_key]
    deduplicated_df = get_max_row_per_key(
        timeline.gather(dimension_df), [dimension.key, "effective_start_ts"], order_cols
    )
    is_open = col("next_start").isNull() & (col("effective_end_ts") == lit(END_OF_TIME))
    return (
        timeline.with_next_time(deduplicated_df, "effective_start_ts", "next_start")
        .withColumns(
            {
                "effective_end_ts": coalesce("next_start", "effective_end_ts"),
                "is_current": is_open,
            }
        )
        .select(*dimension.table.columns)
    )


def get_current_versions(
    dimension_df: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Return ``attributes`` from each key's current version, using the latest if several are current."""
    order_cols = ["effective_start_ts", dimension.surrogate_key]
    current_df = get_max_row_per_key(
        dimension_df.filter("is_current"), [dimension.key], order_cols
    )
    return current_df.select(dimension.key, *attributes)


def _tracked_columns_differ(
    dimension: Dimension, struct_col: str, null_safe: bool
) -> Column:
    """Return whether any tracked column differs from the same field of ``struct_col``. Never null."""
    column_pairs = [
        (col(name), col(f"{struct_col}.{name}")) for name in dimension.tracked
    ]
    predicates = [
        ~left.eqNullSafe(right) if null_safe else left != right
        for left, right in column_pairs
    ]
    return coalesce(reduce(or_, predicates), lit(False))


def _with_surrogate_keys(
    new_versions_df: DataFrame,
    existing_df: DataFrame,
    dimension: Dimension,
    start_ts: Column,
) -> DataFrame:
    """Add hash-based surrogate keys, which unlike random ids are deterministic across task retries.

    The hash includes the number of existing versions with the same start, so reruns do not reuse a key.
    """
    key = dimension.key
    same_start_counts_df = (
        existing_df.filter(col("effective_start_ts") == start_ts).groupBy(key).count()
    )
    hash_input = concat_ws(
        "~", lit(dimension.name), key, unix_micros(start_ts), "count"
    )
    digest = substring(sha2(hash_input, 256), 1, 32)
    return new_versions_df.join(same_start_counts_df, key, "left").withColumn(
        dimension.surrogate_key, digest
    )

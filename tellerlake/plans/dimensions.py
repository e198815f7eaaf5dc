"""Maintain the SCD Type 2 customer and account dimensions in Silver."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date
from tellerlake.operators import scd2
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.merge import (
    MergeCounts,
    count_rows_per_file,
    replace_rows_in_files,
)
from tellerlake.schemas import Dimension
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import CommitMetadata
from tellerlake.sources.warehouse import Warehouse


def merge_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    source_df: DataFrame,
    run_ts: datetime,
    policy: scd2.MergePolicy = scd2.IMMEDIATE,
    metadata: CommitMetadata | None = None,
) -> MergeCounts:
    """Merge the latest source record per business key and return the counts of opened and closed versions.

    Keys missing from the source are left unchanged. Source and dimension are compared once, only files
    containing a newly closed version are rewritten, and updates and inserts are committed atomically.
    """
    table = warehouse.table(dimension.table)
    with (
        cached(
            get_latest_records(source_df, dimension.source, dimension.attributes)
        ) as latest_df,
        cached(
            scd2.detect_changes(table.located(), latest_df, dimension, policy)
        ) as diff_df,
    ):
        closed_df = scd2.close_changed_versions(diff_df, run_ts)
        new_df = scd2.open_new_versions(
            diff_df,
            latest_df,
            table.read([run_date(run_ts)]),
            dimension,
            run_ts,
            policy,
        )
        upserts_df = table.conform(closed_df).union(table.conform(new_df))
        # Counting first populates both caches before the steps run in parallel.
        file_counts = count_rows_per_file(closed_df)
        key = col(dimension.surrogate_key)
        steps = [
            new_df.count,
            lambda: replace_rows_in_files(
                table, file_counts, closed_df, upserts_df, key, metadata
            ),
        ]
        return MergeCounts(
            run_in_parallel(warehouse.spark, steps)[0], sum(file_counts.values())
        )


def backfill_history(
    warehouse: Warehouse, dimension: Dimension, source_df: DataFrame
) -> None:
    """Rebuild the history table from all source versions, including intermediate versions between runs."""
    warehouse.table(dimension.history).replace_all(
        scd2.build_history(source_df, dimension)
    )


def repair_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    """Rewrite the dimension to remove duplicate versions and fix gaps or overlaps in validity intervals."""
    table = warehouse.table(dimension.table)
    table.replace_all(scd2.repair_intervals(table.read(), dimension))

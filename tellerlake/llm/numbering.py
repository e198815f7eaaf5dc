"""Distributed prefix sums over a few very large groups, without shuffling a whole group to one task."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, shiftright, xxhash64

from tellerlake.llm.arrays import lengths_to_offsets
from tellerlake.llm.columns import bigint_array_literal, get_unused_column_names
from tellerlake.operators.skew import get_shuffle_partitions

# Use more slices than tasks; otherwise hash partitioning gives some tasks several slices and others none.
_SLICES_PER_TASK = 8


def add_shuffled_prefix_sums(
    df: DataFrame,
    group_col: str,
    group_sizes: Sequence[int],
    sort_keys: Sequence[str],
    sum_exprs: Mapping[str, Column],
    seed: int = 0,
) -> DataFrame:
    """Add a per-group exclusive prefix sum column for each entry in ``sum_exprs``.

    Each group is ordered by a seeded hash of ``sort_keys`` and then by the keys themselves,
    regardless of input partitioning. ``group_col`` holds indexes into ``group_sizes``, the
    approximate row counts. Each group is split into hash ranges (slices) in proportion to its size.
    Only the slice totals are collected and broadcast: one per group plus eight per shuffle task.
    The input is scanned twice.
    """
    hash_col, slice_col, offsets_col = get_unused_column_names(
        df, "order", "slice", "before"
    )
    slice_budget = _SLICES_PER_TASK * get_shuffle_partitions(df)
    total_rows = max(sum(group_sizes), 1)
    num_slices = bigint_array_literal(
        1 + slice_budget * size // total_rows for size in group_sizes
    )[col(group_col)]
    sliced_df = df.withColumn(hash_col, xxhash64(lit(seed), *sort_keys))
    sliced_df = sliced_df.withColumn(
        slice_col, shiftright((shiftright(hash_col, 32) + 2**31) * num_slices, 32)
    )

    slice_sums = (
        sliced_df.groupBy(group_col, slice_col)
        .agg(*map(F.sum, sum_exprs.values()))
        .toArrow()
    )
    slice_sums = slice_sums.rename_columns([group_col, slice_col, *sum_exprs]).sort_by(
        [(group_col, "ascending"), (slice_col, "ascending")]
    )
    group_ids = slice_sums[group_col].to_numpy()
    prefix_sums = {
        name: lengths_to_offsets(slice_sums[name].to_numpy()) for name in sum_exprs
    }
    slice_offsets = {
        name: sums[:-1] - sums[np.searchsorted(group_ids, group_ids)]
        for name, sums in prefix_sums.items()
    }
    slice_offsets = slice_sums.select([group_col, slice_col]).append_column(
        offsets_col, pa.record_batch(slice_offsets).to_struct_array()
    )

    window = (
        Window.partitionBy(group_col, slice_col)
        .orderBy(hash_col, *sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sliced_df.withColumns(
            {name: F.sum(expr).over(window) - expr for name, expr in sum_exprs.items()}
        )
        .join(
            broadcast(df.sparkSession.createDataFrame(slice_offsets)),
            [group_col, slice_col],
        )
        .withColumns({name: col(name) + col(offsets_col)[name] for name in sum_exprs})
        .drop(hash_col, slice_col, offsets_col)
    )

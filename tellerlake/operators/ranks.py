"""Exact order statistics per group, without a full sort of any group."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    desc,
    floor,
    lit,
    log1p,
    posexplode,
    signum,
    sort_array,
    struct,
)

from tellerlake.sources.scratch import materialize, release


def log_bucket(value: Column) -> Column:
    """Assign a non-negative value to a logarithmic bucket about 0.1% wide."""
    return floor(log1p(value.cast("double")) * 1000)


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Return the ceiling of ``dividend / divisor`` for positive integers."""
    return call_function("div", dividend + (divisor - 1), lit(divisor))


def values_at_ranks(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    bucket: Column,
    ranks_fn: Callable[[Column], Sequence[Column]],
) -> DataFrame:
    """Return each group's ``size`` and an array of its ``values`` at the 1-based ranks ``ranks_fn(size)``.

    ``value`` must be non-null and ``bucket`` non-decreasing in it. The first pass builds a histogram
    to find the bucket containing each rank; the second examines only those buckets' distinct values.
    """
    bucketed_df = df.select(
        struct(*group_cols).alias("group"), bucket.alias("bucket"), value.alias("value")
    )
    rank_values_df = (
        bucketed_df.join(_locate_ranks(bucketed_df, ranks_fn), ["group", "bucket"])
        .groupBy("group", "size", "slot", "rank", "value")
        .count()
        .transform(_with_preceding_count, ["group", "slot"], "value")
        .transform(_filter_containing_rank)
    )
    ordered_values = sort_array(collect_list(struct("slot", "value")))["value"]
    return (
        rank_values_df.groupBy("group", "size")
        .agg(ordered_values.alias("values"))
        .select("group.*", "size", "values")
    )


def take_lowest_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    bucket: Column,
    limit_fn: Callable[[Column], Column],
) -> DataFrame:
    """Return each group's ``limit_fn(size)`` rows with the lowest ``value``, along with the group ``size``.

    ``value`` must be unique. Buckets below the cutoff bucket are kept in full, so a group is never
    ranked in a single task, however large its limit.
    """
    bucketed_df = df.withColumns(
        {"group": struct(*group_cols), "bucket": bucket, "value": value}
    )
    cutoffs_df = _locate_ranks(
        bucketed_df, lambda size: [limit_fn(size)]
    ).withColumnRenamed("bucket", "last_bucket")
    row_number = F.row_number().over(
        Window.partitionBy("group", "bucket").orderBy("value")
    )
    return (
        bucketed_df.join(cutoffs_df, "group")
        .filter("bucket <= last_bucket")
        .withColumn("place", row_number)
        .filter("bucket < last_bucket OR place <= rank")
        .select(*df.columns, "size")
    )


def with_rank(df: DataFrame, score_col: str, rank_col: str) -> DataFrame:
    """Add a 1-based global rank by descending score. Scores must be finite, and ties share a rank.

    Distinct scores are sorted within logarithmic buckets. Only the bucket counts go through a single
    task, and the range of a double bounds their number. The input is scanned twice.
    """
    descending_bucket = (
        (-signum(score_col) * log_bucket(F.abs(score_col)))
        .cast("bigint")
        .alias("bucket")
    )
    counts_df = materialize(
        df.groupBy(col(score_col).alias("value"), descending_bucket).count()
    )
    buckets_df = _with_preceding_count(
        counts_df.groupBy("bucket").agg(F.sum("count").alias("count")), [], "bucket"
    )
    score_ranks_df = (
        _with_preceding_count(counts_df, ["bucket"], desc("value"))
        .join(buckets_df.select("bucket", col("before").alias("above")), "bucket")
        .select(
            col("value").alias(score_col),
            (col("above") + col("before") + 1).alias(rank_col),
        )
    )
    ranked_df = df.join(materialize(score_ranks_df), score_col).select(
        *df.columns, rank_col
    )
    release(counts_df)
    return ranked_df


def _locate_ranks(
    bucketed_df: DataFrame, ranks_fn: Callable[[Column], Sequence[Column]]
) -> DataFrame:
    """For each group and requested rank (indexed by ``slot``), find its bucket and its ``rank`` within that bucket."""
    return materialize(
        bucketed_df.groupBy("group", "bucket")
        .count()
        .withColumn("size", F.sum("count").over(Window.partitionBy("group")))
        .transform(_with_preceding_count, ["group"], "bucket")
        .select("*", posexplode(array(*ranks_fn(col("size")))).alias("slot", "rank"))
        .transform(_filter_containing_rank)
        .select("group", "bucket", "size", "slot", "rank")
    )


def _with_preceding_count(
    counts: DataFrame, keys: Sequence[str], order: str | Column
) -> DataFrame:
    cumulative_count = F.sum("count").over(Window.partitionBy(*keys).orderBy(order))
    return counts.withColumn("before", cumulative_count - col("count"))


def _filter_containing_rank(counts: DataFrame) -> DataFrame:
    """Keep the rows whose cumulative count range contains ``rank``, and make ``rank`` relative to that range."""
    relative_df = counts.withColumn("rank", col("rank") - col("before"))
    return relative_df.filter(col("rank").between(1, col("count")))

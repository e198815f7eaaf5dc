"""Point-in-time joins against versioned dimensions.

Validity intervals, which may overlap or have gaps, are converted to change points, each recording the
version (if any) valid from that instant. Rows are then as-of joined to the change points, so the cost
per row does not depend on the length of the history.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    length,
    struct,
    unix_micros,
    zeroifnull,
)

from tellerlake.operators.as_of import AsOfJoin
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.timeline import Timeline
from tellerlake.schemas import Dimension
from tellerlake.sources.scratch import materialize

# Added to epoch microseconds so that every instant since the year 1 is positive.
_EPOCH_OFFSET_MICROS = 2**60


def point_in_time_join(
    df: DataFrame,
    time_col: str,
    versions_df: DataFrame,
    dimension: Dimension,
    columns: Mapping[str, str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add the surrogate key and ``columns`` (alias: attribute) valid at each row's time, or nulls.

    If several versions are valid, the one with the latest start is used, with ties broken by the
    greatest surrogate key. ``hot_keys`` are the skewed join keys in ``df``.
    """
    aliased_cols = [col(attribute).alias(name) for name, attribute in columns.items()]
    intervals_df = versions_df.filter("effective_start_ts < effective_end_ts").select(
        dimension.key,
        _to_offset_micros("effective_start_ts").alias("first"),
        (_to_offset_micros("effective_end_ts") - 1).alias("last"),
        struct("effective_start_ts", dimension.surrogate_key, *aliased_cols).alias(
            "version"
        ),
    )
    joined_df = _join_change_points(df, time_col, intervals_df, hot_keys)
    return joined_df.select(
        *df.columns,
        *(f"version.{name}" for name in (dimension.surrogate_key, *columns)),
    )


def _to_offset_micros(time_col: str) -> Column:
    return unix_micros(time_col) + _EPOCH_OFFSET_MICROS


def _join_change_points(
    df: DataFrame, time_col: str, intervals_df: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    change_points_df = materialize(
        _build_change_points(intervals_df, *hot_keys.keys)
    ).withColumn("step", struct("instant", "version"))
    as_of_join = AsOfJoin(
        Timeline(hot_keys.keys, HotKeys.find(change_points_df, *hot_keys.keys)),
        crowded=hot_keys,
    )
    # Rows with a null timestamp sort before every change point.
    position = zeroifnull(_to_offset_micros(time_col))
    return as_of_join.greatest_so_far(
        df, position, change_points_df, col("instant"), "step"
    ).select("*", "step.version")


def _build_change_points(intervals_df: DataFrame, key: str) -> DataFrame:
    """Return the greatest ``version`` valid at each of a key's interval boundaries.

    Each interval crosses the midpoint of the smallest aligned block of 2**level microseconds that
    contains it. It therefore covers an instant in the block's first half if it has started, and one in
    the second half if it has not ended. Both cases are running maxima, the second in reverse time order.
    """
    hot_keys = HotKeys.find(intervals_df, key)
    intervals_df = intervals_df.withColumn(
        "level", length(F.bin(col("first").bitwiseXOR(col("last"))))
    )
    half_intervals_df = intervals_df.selectExpr(
        key,
        "level",
        "version",
        "stack(2, 2 * shiftright(first, level), first, 2 * shiftright(first, level) + 1, -last)"
        " AS (half, reach)",
    )
    boundaries_df = intervals_df.selectExpr(
        key, "explode(array(first, last + 1)) AS instant"
    ).distinct()
    levels_df = intervals_df.groupBy(key).agg(collect_set("level").alias("levels"))
    probe_df = (
        salted_join(boundaries_df, levels_df, hot_keys, ["instant"])
        .selectExpr(key, "instant", "explode(levels) AS level")
        .withColumn("half", expr("shiftright(instant, level - 1)"))
    )
    position = expr("IF(half % 2 = 0, instant, -instant)")
    half_block_join = AsOfJoin(
        Timeline((key, "level", "half"), hot_keys), crowded=HotKeys(hot_keys.keys)
    )
    candidates_df = half_block_join.greatest_so_far(
        probe_df, position, half_intervals_df, col("reach"), "version"
    )
    return candidates_df.groupBy(key, "instant").agg(F.max("version").alias("version"))

"""Scan-time pruning: filter a large table to the rows relevant to a batch before any shuffle."""

from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    floor,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from tellerlake.functions.clock import DAY, EPOCH, HOUR, MINUTE, floor_timestamp
from tellerlake.sources.table import Table

# The Bloom filter has at most 2**20 64-bit words, enough for about ten million keys.
_WORD_BITS = 20

# Maximum number of time ranges pushed down to a scan. Beyond this, the closest ranges are merged.
_MAX_RANGES = 16


def semi_join_on_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is in the single-column ``keys_df``, shuffling very few non-matching rows."""
    return prefilter_with_bloom(df, key, keys_df).join(
        keys_df.toDF("_wanted"), key == col("_wanted"), "semi"
    )


def prefilter_with_bloom(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key passes a Bloom filter built from the single-column ``keys_df``.

    The filter is broadcast. Its size is bounded, so a very large key set only raises the false positive rate.
    """
    return _join_bloom_filter(df, key, keys_df, "semi")


def anti_join_on_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose key is not in the single-column ``keys_df``.

    Scans ``df`` twice so that only rows passing the Bloom filter need to be shuffled.
    """
    candidates_df = prefilter_with_bloom(df, key, keys_df)
    false_positives_df = candidates_df.join(
        keys_df.toDF("_unwanted"), key == col("_unwanted"), "anti"
    )
    return _join_bloom_filter(df, key, keys_df, "anti").union(false_positives_df)


def filter_to_range(df: DataFrame, column: str, values_df: DataFrame) -> DataFrame:
    """Filter to the min/max range of ``column`` in ``values_df``, enabling data skipping on sorted files."""
    min_value, max_value = values_df.agg(F.min(column), F.max(column)).first()
    return df.filter(col(column).between(lit(min_value), lit(max_value)))


def near_in_time(
    table: Table, rows: DataFrame, before: int = 0, after: int = 0
) -> DataFrame:
    """Return the ``located`` rows of a date-partitioned table around the minutes covered by ``rows``.

    ``before`` and ``after`` are margins in microseconds. A micro-batch yields only a few short
    ranges, so Parquet statistics allow most of the day to be skipped.
    """
    time_col = table.spec.partition_from
    if table.is_blank:
        return table.located()
    if not time_col:
        return table.located(table.partitions_of(rows))
    minute_micros = unix_micros(floor_timestamp(time_col, MINUTE))
    hourly_bounds_df = rows.groupBy(floor(minute_micros / HOUR)).agg(
        F.min(minute_micros) - before, F.max(minute_micros) + (MINUTE + after - 1)
    )
    ranges = [(start, end) for _, start, end in hourly_bounds_df.collect()]
    non_null_ranges = sorted(bounds for bounds in ranges if None not in bounds)
    ordinals = {
        EPOCH.toordinal() + day
        for start, end in non_null_ranges
        for day in range(start // DAY, end // DAY + 1)
    }
    days = {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
    partitions = {day.replace(day=1) for day in days} if table.spec.monthly else days
    predicates = [
        col(time_col).between(*(timestamp_micros(lit(bound)) for bound in bounds))
        for bounds in _coalesce_ranges(non_null_ranges)
    ]
    if len(non_null_ranges) < len(ranges):
        partitions = {*partitions, None}
        predicates = [*predicates, col(time_col).isNull()]
    return table.located(partitions).filter(reduce(or_, predicates, lit(False)))


def _join_bloom_filter(
    df: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    def word_index(value: Column) -> Column:
        return shiftrightunsigned(xxhash64(value), 64 - _WORD_BITS)

    def bit_mask(value: Column) -> Column:
        positions = (
            pmod(shiftright(xxhash64(value), shift), lit(64)).cast("int")
            for shift in (0, 6, 12)
        )
        first, second, third = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    build_key = col("_wanted").cast(df.select(key).schema[0].dataType)
    bloom_df = (
        keys_df.toDF("_wanted")
        .groupBy(word_index(build_key).alias("_word"))
        .agg(bit_or(bit_mask(build_key)).alias("_bits"))
    )
    might_contain = (word_index(key) == col("_word")) & (
        col("_bits").bitwiseAND(bit_mask(key)) == bit_mask(key)
    )
    return df.join(broadcast(bloom_df), might_contain, how)


def _coalesce_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most ``_MAX_RANGES``, splitting only at the widest gaps."""
    gaps = {i: ranges[i][0] - ranges[i - 1][1] for i in range(1, len(ranges))}
    splits = sorted(
        i for i in sorted(gaps, key=gaps.get)[1 - _MAX_RANGES :] if gaps[i] > 1
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(ranges)])
        if end
    ]

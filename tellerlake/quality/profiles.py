"""Data profiling for the landing layer. Each function takes landed DataFrames keyed by source table name."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    date_diff,
    length,
    lit,
    posexplode,
    struct,
    trim,
    unix_date,
    unix_micros,
    when,
    zeroifnull,
)

from tellerlake.functions.clock import DAY, HOUR, utc_date
from tellerlake.functions.money import is_valid_amount
from tellerlake.schemas import SOURCES, SourceTable

LandedTables = Mapping[str, DataFrame]

# Encode non-string values as numbers so that all columns can be profiled in one aggregation.
_NUMERIC_CONVERTERS = {"bigint": col, "date": unix_date, "timestamp": unix_micros}


def profile_columns(landed_tables: LandedTables) -> DataFrame:
    """Compute each column's null, exact distinct, blank and invalid amount counts, and its maximum string length."""
    return _profile_each_table(landed_tables, _profile_table_columns)


def find_duplicate_keys(landed_tables: LandedTables) -> DataFrame:
    """Find keys that landed more than once, flagging those whose latest versions tie on the watermark column."""
    return _profile_each_table(landed_tables, _find_table_duplicate_keys)


def profile_arrival_lag(
    landed_tables: LandedTables, capture_hour: int = 10
) -> DataFrame:
    """Count new versions per ingestion date, and the late arrivals that a strict watermark would miss.

    ``capture_hour`` is the UTC hour of the daily capture.
    """
    daily_df = _profile_each_table(
        landed_tables,
        lambda rows, source: _profile_table_arrival_lag(rows, source, capture_hour),
    )
    # A table's first ingestion date is a full load, so it has no late arrivals.
    is_initial_load = col("ingestion_date") == F.min("ingestion_date").over(
        Window.partitionBy("source_table")
    )
    return daily_df.withColumn(
        "late_versions", when(is_initial_load, 0).otherwise(col("late_versions"))
    )


def _profile_each_table(
    landed_tables: LandedTables,
    profile_fn: Callable[[DataFrame, SourceTable], DataFrame],
) -> DataFrame:
    profile_dfs = [
        profile_fn(rows, SOURCES[name]).select(lit(name).alias("source_table"), "*")
        for name, rows in landed_tables.items()
    ]
    return reduce(DataFrame.union, profile_dfs)


def _profile_table_columns(rows: DataFrame, source: SourceTable) -> DataFrame:
    columns = source.landing.columns

    def to_value_struct(name: str) -> Column:
        is_string = columns[name] == "string"
        text = col(name) if is_string else lit(None)
        number = lit(None) if is_string else _NUMERIC_CONVERTERS[columns[name]](name)
        return struct(
            text.cast("string").alias("text"), number.cast("bigint").alias("number")
        )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    unpivoted_df = rows.select(
        posexplode(array(*map(to_value_struct, columns))).alias("position", "cell")
    )
    # A zero-count null placeholder gives every column an output row, even if the table is empty.
    placeholder_df = rows.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "NULL", "0"
    )
    value_counts_df = (
        unpivoted_df.groupBy("position", "cell.text", "cell.number")
        .count()
        .union(placeholder_df)
    )
    column_name = col("column_name")
    is_null = col("text").isNull() & col("number").isNull()
    is_string = column_name.isin(
        [column for column, data_type in columns.items() if data_type == "string"]
    )
    return (
        value_counts_df.withColumn("column_name", lit(list(columns))[col("position")])
        .groupBy(column_name)
        .agg(
            F.sum("count").alias("row_count"),
            count_rows_where(is_null).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
            when(is_string, count_rows_where(trim("text") == "")).alias("blank_count"),
            F.max(length("text")).alias("max_length"),
            when(
                column_name == source.money, count_rows_where(~is_valid_amount("text"))
            ).alias("unreadable_count"),
        )
    )


def _find_table_duplicate_keys(rows: DataFrame, source: SourceTable) -> DataFrame:
    timestamp_counts_df = (
        rows.groupBy(*source.columns)
        .count()
        .groupBy(source.key, "updated_at")
        .agg(F.sum("count").alias("copies"), count("*").alias("versions"))
    )
    is_tied = col("versions") > 1
    latest_ts = F.max("updated_at")
    latest_tied_ts = F.max(when(is_tied, col("updated_at")))
    return (
        timestamp_counts_df.groupBy(col(source.key).alias("key_value"))
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum("versions").alias("versions"),
            latest_ts.alias("last_updated_at"),
            (bool_or(is_tied) & latest_ts.eqNullSafe(latest_tied_ts)).alias(
                "ambiguous"
            ),
        )
        .filter("row_count > 1")
    )


def _profile_table_arrival_lag(
    rows: DataFrame, source: SourceTable, capture_hour: int
) -> DataFrame:
    ingestion_date = col("ingestion_date")
    first_seen_df = rows.groupBy(*source.columns).agg(
        F.min(ingestion_date).alias("ingestion_date")
    )
    previous_capture_micros = (
        unix_date(ingestion_date) - 1
    ) * DAY + capture_hour * HOUR
    version_stats_df = first_seen_df.groupBy(ingestion_date).agg(
        count("*").alias("new"),
        count_if(unix_micros("updated_at") <= previous_capture_micros).alias("late"),
        count_if(col("updated_at").isNull()).alias("undated"),
        F.max(date_diff(ingestion_date, utc_date("updated_at"))).alias("max_lag_days"),
    )
    daily_df = (
        rows.groupBy(ingestion_date)
        .agg(count("*").alias("row_count"))
        .join(version_stats_df, "ingestion_date", "left")
    )
    return daily_df.select(
        ingestion_date,
        "row_count",
        zeroifnull("new").alias("new_versions"),
        zeroifnull("late").alias("late_versions"),
        zeroifnull("undated").alias("undated_versions"),
        "max_lag_days",
    )

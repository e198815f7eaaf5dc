"""Integrity checks for constraints a database would enforce: foreign keys and valid SCD2 histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, unix_micros

from tellerlake.functions.clock import END_OF_TIME
from tellerlake.operators.timeline import RunningAggregate, Timeline
from tellerlake.schemas import (
    ACCOUNTS,
    BRONZE_EVENTS,
    CUSTOMERS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    TRANSACTIONS,
    Dimension,
)

# Each entry is (child table, join key, parent table).
FOREIGN_KEYS = (
    (ACCOUNTS.landing, "customer_id", CUSTOMERS.landing),
    (TRANSACTIONS.landing, "account_id", ACCOUNTS.landing),
    (BRONZE_EVENTS, "account_id", ACCOUNTS.landing),
    (FACT_TRANSACTIONS, "account_id", DIM_ACCOUNT.table),
    (FACT_TRANSACTIONS, "customer_id", DIM_CUSTOMER.table),
)


def find_orphan_keys(child: DataFrame, join_key: str, parent: DataFrame) -> DataFrame:
    """Return the non-null child keys that are missing from the parent, with the row count for each."""
    key_counts = child.filter(col(join_key).isNotNull()).groupBy(join_key).count()
    orphans = key_counts.join(parent.select(join_key).distinct(), join_key, "anti")
    return orphans.toDF("missing_id", "child_rows")


def find_invalid_histories(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys with gaps, overlaps, invalid intervals, or zero or multiple current versions."""
    start = col("effective_start_ts")
    end = col("effective_end_ts")
    versions = dim_df.select(
        dimension.key, dimension.surrogate_key, start, end, "is_current"
    )
    with_coverage = Timeline.over(
        [dimension.key], dim_df, "effective_start_ts"
    ).running(
        versions,
        unix_micros(start),
        {"covered_until": RunningAggregate(F.max, end)},
        ties=["effective_end_ts", dimension.surrogate_key],
        exclusive=True,
    )
    is_invalid = (end <= start) | (col("is_current") != (end == lit(END_OF_TIME)))
    return (
        with_coverage.groupBy(col(dimension.key).alias("key_value"))
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_rows"),
            count_if(start > col("covered_until")).alias("gap_count"),
            count_if(start < col("covered_until")).alias("overlap_count"),
            count_if(is_invalid).alias("bad_rows"),
        )
        .filter("current_rows != 1 OR gap_count + overlap_count + bad_rows > 0")
    )

"""Forward filling and gap filling for daily or monthly time series.

The input has one row per key and period, so window partitions are bounded by the number of calendar periods.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)


def with_last_day(
    states_df: DataFrame, keys: Sequence[str], end_date: date
) -> DataFrame:
    """Add ``last_day``: the day before the key's next ``first_day``, or ``end_date`` if there is none."""
    next_first_day = lead("first_day").over(
        Window.partitionBy(*keys).orderBy("first_day")
    )
    return states_df.withColumn(
        "last_day", coalesce(date_sub(next_first_day, 1), lit(end_date))
    )


def forward_fill(
    states_df: DataFrame, keys: Sequence[str], end_date: date, date_col: str
) -> DataFrame:
    """Expand each state to daily rows, dated in ``date_col``, from ``first_day`` until the next state or ``end_date``."""
    days = sequence(unix_date("first_day"), unix_date("last_day"))
    daily_df = with_last_day(states_df, keys, end_date).withColumn(
        date_col, explode(days)
    )
    return daily_df.withColumn(date_col, date_from_unix_date(date_col)).drop("last_day")


def fill_gaps(
    totals_df: DataFrame, keys: Sequence[str], period_col: str, unit: str
) -> DataFrame:
    """Add zero-filled rows for missing periods between each key's first and last period.

    ``period_col`` is a date column and ``unit`` is DAY or MONTH. All other non-key columns are measures.
    """
    step = expr(f"INTERVAL 1 {unit}")
    next_period = lead(period_col).over(Window.partitionBy(*keys).orderBy(period_col))
    bounded_df = totals_df.withColumn(
        "_until", coalesce(next_period - step, period_col)
    )
    filled_df = bounded_df.withColumn(
        "_period", explode(sequence(period_col, "_until", step))
    )
    is_original = col("_period") == col(period_col)
    measures = [
        when(is_original, col(name)).otherwise(lit(0).cast(data_type)).alias(name)
        for name, data_type in totals_df.dtypes
        if name not in (*keys, period_col)
    ]
    return filled_df.select(*keys, col("_period").alias(period_col), *measures)

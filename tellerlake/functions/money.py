"""Parsing and exact arithmetic for monetary amounts, preserving all nine decimal places."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    floor,
    lit,
    pmod,
    regexp_like,
    signum,
    try_sum,
    when,
)

MONEY = "decimal(38,9)"
CORE_MONEY = "decimal(15,2)"

# String format of a CORE_MONEY value in the landing area.
MONEY_PATTERN = r"-?[0-9]{1,13}(?:[.][0-9]{1,2})?"

# Amounts strictly above this are high-value.
HIGH_VALUE_THRESHOLD = 100_000


def is_valid_amount(text: Column | str) -> Column:
    """Check whether the entire string is a valid amount. Returns null for null input."""
    return regexp_like(text, lit(rf"\A{MONEY_PATTERN}\z"))


def parse_money(text_col: str, data_type: str = MONEY) -> Column:
    """Parse a string column as a decimal without going through double. Invalid values become null."""
    return when(is_valid_amount(text_col), col(text_col).try_cast(data_type))


def is_high_value(threshold: int = HIGH_VALUE_THRESHOLD) -> Column:
    """Check whether ``amount`` exceeds the threshold, in a form that allows Parquet predicate pushdown."""
    return col("amount") > lit(threshold).cast(MONEY)


def overflow_safe_sums(*columns: str) -> list[Column]:
    """Build a sum per column and an ``overflowed`` flag per group, without raising on overflow.

    Input rows must also have the flag. If any row has it set or any sum overflows, all the group's sums are null.
    """
    overflowed = bool_or("overflowed")
    for name in columns:
        overflowed |= try_sum(name).isNull() & (count(name) > 0)
    return [
        *(when(~overflowed, try_sum(name)).alias(name) for name in columns),
        overflowed.alias("overflowed"),
    ]


def subtract_money(left: Column, right: Column) -> Column:
    """Return ``left - right`` at full scale. On MONEY operands Spark would drop a decimal place for the carry."""
    return left.cast("decimal(37,9)") - right.cast("decimal(37,9)")


def compare_multiples(
    left: Column, left_factor: Column | int, right: Column, right_factor: Column | int
) -> Column:
    """Return the exact sign of ``left * left_factor - right * right_factor`` for integer factors.

    Spark reduces MONEY products to six decimal places, so this compares doubles when the difference
    is large enough and falls back to integer billionths for near ties.
    """
    left_product = left.cast("double") * left_factor
    approx_diff = left_product - right.cast("double") * right_factor
    exact_diff = (
        _to_billionths(left) * left_factor - _to_billionths(right) * right_factor
    )
    return when(
        F.abs(approx_diff) > F.abs(left_product) * 1e-12, signum(approx_diff)
    ).otherwise(signum(exact_diff))


def _to_billionths(amount: Column) -> Column:
    fraction = pmod(amount, lit(1).cast("decimal(1,0)"))
    return floor(amount) * 10**9 + (fraction * 10**9).cast("bigint")

"""Column helpers that let operators pass through arbitrary input columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_count,
    split,
)


def get_unused_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + name in existing_names for name in base_names):
        prefix += "_"
    return [prefix + name for name in base_names]


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    (temp_col,) = get_unused_column_names(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({name: col(temp_col)[name] for name in fields}).drop(temp_col)


def bigint_array_literal(numbers: Iterable[int]) -> Column:
    """Build a bigint array literal from a single string, since ``lit`` makes one JVM call per element."""
    text = ",".join(map(str, numbers))
    return (split(lit(text), ",") if text else array()).cast("array<bigint>")


def word_count(text_col: str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text_col, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def byte_count(text_col: str) -> Column:
    """Return the length in UTF-8 bytes, or 0 for null."""
    return coalesce(octet_length(text_col), lit(0)).cast("bigint")

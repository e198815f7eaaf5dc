"""Deduplication to one complete row per key.

Spark plans a ``row_number() = 1`` filter as a limit on both sides of the shuffle (``WindowGroupLimit``),
so each task emits at most one row per key regardless of the number of duplicates. Nulls sort lowest,
and strings sort by code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, desc_nulls_last

from tellerlake.schemas import SourceTable

Keys = Sequence[Column | str]


def get_max_row_per_key(
    df: DataFrame, keys: Keys, order_cols: Sequence[str]
) -> DataFrame:
    """Return the highest row per key by ``order_cols``, which must break all ties."""
    return _get_first_row_per_key(
        df, keys, [desc_nulls_last(name) for name in order_cols]
    )


def get_min_row_per_key(
    df: DataFrame, keys: Keys, order_cols: Sequence[str]
) -> DataFrame:
    """Return the lowest row per key by ``order_cols``, which must break all ties."""
    return _get_first_row_per_key(
        df, keys, [asc_nulls_first(name) for name in order_cols]
    )


def version_order_columns(
    source: SourceTable, keys: Sequence[str] = (), watermark: str = "updated_at"
) -> list[str]:
    """Return the non-key columns that order a key's versions: the watermark, then the rest in table order."""
    order_cols = dict.fromkeys([watermark, *source.columns])
    return [name for name in order_cols if name not in (keys or [source.key])]


def get_latest_records(
    versions_df: DataFrame,
    source: SourceTable,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] | None = None,
    watermark: str = "updated_at",
) -> DataFrame:
    """Return the latest version per key, as ordered by ``version_order_columns``.

    ``keys`` defaults to the source's key. Selecting fewer ``columns`` reads and shuffles less data,
    because tie-breakers after the last selected column cannot affect the result.
    """
    keys = list(keys or [source.key])
    value_cols = [name for name in columns or source.columns if name not in keys]
    order_cols = version_order_columns(source, keys, watermark)
    required_order_cols = order_cols[: max(map(order_cols.index, value_cols)) + 1]
    return get_max_row_per_key(versions_df, keys, required_order_cols).select(
        *keys, *value_cols
    )


def deduplicate_versions(
    versions_df: DataFrame, source: SourceTable, columns: Sequence[str] | None = None
) -> DataFrame:
    """Keep one version per key and non-null ``updated_at``, so each key's versions are strictly ordered."""
    timestamped_df = versions_df.filter(col("updated_at").isNotNull())
    return get_latest_records(
        timestamped_df, source, columns, keys=[source.key, "updated_at"]
    )


def _get_first_row_per_key(
    df: DataFrame, keys: Keys, order_cols: Sequence[Column]
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")

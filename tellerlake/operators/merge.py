"""Copy-on-write merges that commit once and rewrite only the files with updated or deleted rows.

A merge first scans just the target's keys to find the affected files, then reads full rows from
those files only. For a composite key, pass a struct; its fields are compared null-safely.
"""

from collections.abc import Callable, Collection, Sequence
from contextlib import nullcontext
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from tellerlake.concurrency import run_in_parallel
from tellerlake.operators.narrowing import (
    prefilter_with_bloom,
    near_in_time,
    semi_join_on_key,
    anti_join_on_key,
)
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import FILE_COLUMN, CommitMetadata, Part, Table

# Conflict resolution: (source rows, matched target rows, merge key) -> rows to write.
Resolver = Callable[[DataFrame, DataFrame, Column], DataFrame]

# Target pruning: (table, source rows) -> ``located`` target rows, which must include every key match.
Scope = Callable[[Table, DataFrame], DataFrame]

# Row count at which a smaller shuffle is worth the extra Spark jobs.
_BULK_ROWS = 1_000_000

# In a bulk merge, prefiltering target keys only pays off if the target is this many times larger than the source.
_TARGET_TO_SOURCE_RATIO = 4

# Sentinel used in place of the file name to flag a duplicate source key in a bulk merge.
_DUPLICATE_MARKER = "repeated"


class MergeCounts(NamedTuple):
    """The number of rows inserted and updated by a merge."""

    inserted: int
    updated: int


class DuplicateKeyError(ValueError):
    """The merge source has duplicate keys, so nothing was committed. ``keys`` is the number of such keys."""

    def __init__(self, table: str, keys: int) -> None:
        super().__init__(f"the rows for {table} repeat {keys} keys")
        self.keys = keys


def anywhere(table: Table, rows: DataFrame) -> DataFrame:
    """Scope that scans the whole table, for keys that do not determine a partition."""
    return table.located()


def same_partitions(table: Table, rows: DataFrame) -> DataFrame:
    """Scope for when equal keys share a partition. If they also share a minute, use ``near_in_time``."""
    return table.located(table.partitions_of(rows))


def merge(
    table: Table,
    rows: DataFrame | Part,
    key: Column,
    resolve: Resolver | None = None,
    scope: Scope = anywhere,
    marks: CommitMetadata | None = None,
) -> MergeCounts:
    """Upsert ``rows`` into ``table``. Matched target rows are replaced unless ``resolve`` decides otherwise.

    Raises ``DuplicateKeyError`` if ``rows`` has duplicate keys. A DataFrame is cached during the merge. Pass a
    large batch that will be written in full as ``table.stage(rows)``, so that only its keys are read back.
    """
    staged = rows if isinstance(rows, Part) else None
    with nullcontext(staged.rows) if staged else cached(table.conform(rows)) as rows:
        source_count = rows.count()
        if source_count < _BULK_ROWS or table.is_blank:
            _raise_on_duplicate_keys(table, rows, key)
        if table.is_blank:
            table.commit([staged or table.stage(rows)], marks=marks)
            return MergeCounts(source_count, 0)
        target_df = scope(table, rows)
        matches_df, file_names = _find_matches(
            table, target_df, rows, key, source_count
        )
        # Spark caches a struct as is, which avoids a wasted attempt to compress the key column.
        with cached(matches_df.select(struct("*").alias("match"))) as packed_df:
            matched_keys_df = packed_df.select("match.*")
            replaced_per_file = _count_rows_per_file_name(matched_keys_df, file_names)
            if _DUPLICATE_MARKER in replaced_per_file:
                _raise_on_duplicate_keys(table, rows, key)
            if resolve and replaced_per_file:
                conflicts_df = _filter_by_keys(
                    target_df.filter(col(FILE_COLUMN).isin(*replaced_per_file)),
                    matched_keys_df,
                    key,
                    "semi",
                )
                incoming_part = table.stage(
                    resolve(rows, table.conform(conflicts_df), key)
                )
                replaced_keys_df = matched_keys_df.join(
                    _select_keys(incoming_part.rows, key), "_key", "semi"
                )
                matched_count, replaced_per_file = sum(
                    replaced_per_file.values()
                ), _count_rows_per_file_name(replaced_keys_df, file_names)
                retained_part = _stage_retained_rows(
                    table, replaced_keys_df, replaced_per_file, key
                )
            else:
                staging_tasks = [
                    lambda: staged or table.stage(rows),
                    partial(
                        _stage_retained_rows,
                        table,
                        matched_keys_df,
                        replaced_per_file,
                        key,
                    ),
                ]
                matched_count, (incoming_part, retained_part) = sum(
                    replaced_per_file.values()
                ), run_in_parallel(table.spark, staging_tasks)
    table.commit(
        [incoming_part, retained_part], replaced_files=replaced_per_file, marks=marks
    )
    return MergeCounts(source_count - matched_count, sum(replaced_per_file.values()))


def find_matching_keys(target_df: DataFrame, rows: DataFrame, key: Column) -> DataFrame:
    """Return the ``_key`` and file of each ``located`` target row whose key appears in ``rows``."""
    return semi_join_on_key(
        target_df.select(key.alias("_key"), FILE_COLUMN),
        col("_key"),
        _select_keys(rows, key),
    )


def insert_missing(
    table: Table, rows: DataFrame, key: Column, marks: CommitMetadata | None = None
) -> None:
    """Append the rows whose key is not yet in the table. Equal keys must fall in the same minute."""
    if table.is_blank:
        table.append(rows, marks)
        return
    with cached(table.conform(rows)) as rows:
        table.append(
            _filter_by_keys(
                rows,
                find_matching_keys(near_in_time(table, rows), rows, key),
                key,
                "anti",
            ),
            marks,
        )


def replace_rows(
    table: Table,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: Column,
    marks: CommitMetadata | None = None,
) -> None:
    """Delete the ``located`` rows in ``deletes_df`` and insert ``inserts_df`` in one commit."""
    if table.is_blank:
        table.append(inserts_df, marks)
        return
    with cached(deletes_df) as deletes_df:
        replace_rows_in_files(
            table, count_rows_per_file(deletes_df), deletes_df, inserts_df, key, marks
        )


def replace_rows_in_files(
    table: Table,
    affected_files: Collection[str],
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    key: Column,
    marks: CommitMetadata | None,
) -> None:
    """Like ``replace_rows``, for callers that already know which files contain ``deletes_df``."""
    output_df = table.conform(inserts_df)
    if affected_files:
        output_df = _read_excluding_keys(
            table, affected_files, _select_keys(deletes_df, key), key
        ).union(output_df)
    table.commit([table.stage(output_df)], replaced_files=affected_files, marks=marks)


def count_rows_per_file(located_df: DataFrame) -> dict[str, int]:
    """Count the given ``located`` rows by file."""
    return dict(located_df.groupBy(FILE_COLUMN).count().collect())


def replace_if(condition: Callable[[Column, Column], Column]) -> Resolver:
    """Return a resolver that updates a row only if ``condition(source, target)`` holds, given both rows as structs."""

    def resolve(rows: DataFrame, target_df: DataFrame, key: Column) -> DataFrame:
        old_df = target_df.select(key.alias("_key"), struct("*").alias("old"))
        new_df = rows.select(key.alias("_key"), struct("*").alias("new"))
        should_write = col("old").isNull() | condition(col("new"), col("old"))
        return new_df.join(old_df, "_key", "left").filter(should_write).select("new.*")

    return resolve


def replace_if_changed(columns: Sequence[str]) -> Resolver:
    """Return a resolver that updates a row only if any of ``columns`` differs."""
    return replace_if(
        lambda new, old: select_fields(new, columns) != select_fields(old, columns)
    )


def combine_with(aggregate: Callable[[DataFrame], DataFrame]) -> Resolver:
    """Return a resolver that treats source and target rows as partial results and combines them with ``aggregate``."""
    return lambda rows, target_df, _: aggregate(rows.unionByName(target_df))


def select_fields(struct_col: Column, field_names: Sequence[str]) -> Column:
    """Project a struct onto ``field_names``. The result compares field by field, with nulls lowest."""
    return struct(*(struct_col[name].alias(name) for name in field_names))


def _select_keys(rows: DataFrame, key: Column) -> DataFrame:
    return rows.select(key.alias("_key"))


def _filter_by_keys(
    rows: DataFrame, keys: DataFrame, key: Column, how: str
) -> DataFrame:
    return (
        rows.withColumn("_key", key).join(keys.select("_key"), "_key", how).drop("_key")
    )


def _raise_on_duplicate_keys(table: Table, rows: DataFrame, key: Column) -> None:
    if (
        duplicate_count := _select_keys(rows, key)
        .groupBy("_key")
        .count()
        .filter("count > 1")
        .count()
    ):
        raise DuplicateKeyError(table.spec.name, duplicate_count)


def _find_matches(
    table: Table, target_df: DataFrame, rows: DataFrame, key: Column, source_count: int
) -> tuple[DataFrame, dict[str, str]]:
    """Return matches as ``find_matching_keys`` does, plus a mapping from any ``numbered`` files to their names.

    A bulk merge shuffles the source keys once, both to match them and to flag duplicates with ``_DUPLICATE_MARKER``.
    """
    if source_count < _BULK_ROWS:
        return find_matching_keys(target_df, rows, key), {}
    numbered_df, file_names = table.numbered(target_df)
    source_keys_df, target_keys_df = _select_keys(rows, key), numbered_df.select(
        key.alias("_key"), FILE_COLUMN
    )
    if target_df.count() > _TARGET_TO_SOURCE_RATIO * source_count:
        target_keys_df = prefilter_with_bloom(
            target_keys_df, col("_key"), source_keys_df
        )
    # Leading with the hash keeps the sort fast even when keys share a common prefix.
    source_keys_df, target_keys_df = (
        df.withColumn("_hash", xxhash64("_key"))
        for df in (source_keys_df, target_keys_df)
    )
    joined_df = (
        source_keys_df.groupBy("_hash", "_key")
        .count()
        .join(target_keys_df, ["_hash", "_key"], "left")
    )
    file_or_marker = when(col("count") > 1, _DUPLICATE_MARKER).otherwise(
        col(FILE_COLUMN)
    )
    return (
        joined_df.select("_key", file_or_marker.alias(FILE_COLUMN)).filter(
            col(FILE_COLUMN).isNotNull()
        ),
        file_names,
    )


def _count_rows_per_file_name(
    numbered_df: DataFrame, file_names: dict[str, str]
) -> dict[str, int]:
    return {
        file_names.get(file_id, file_id): row_count
        for file_id, row_count in count_rows_per_file(numbered_df).items()
    }


def _read_excluding_keys(
    table: Table, file_names: Collection[str], keys: DataFrame, key: Column
) -> DataFrame:
    return table.conform(
        _filter_by_keys(table.located_in(file_names), keys, key, "anti")
    )


def _stage_retained_rows(
    table: Table, lost: DataFrame, losses: dict[str, int], key: Column
) -> Part:
    """Rewrite the affected files without the replaced keys in ``lost``.

    ``losses`` is the number of replaced rows per file. Fully replaced files are only counted, not rewritten.
    """
    located_df = table.located_in(losses)
    row_counts = (
        _count_rows_per_file_name(*table.numbered(located_df))
        if sum(losses.values()) >= _BULK_ROWS
        else count_rows_per_file(located_df)
    )
    files_to_rewrite = [name for name in losses if losses[name] < row_counts[name]]
    if sum(row_counts[name] - losses[name] for name in files_to_rewrite) >= _BULK_ROWS:
        return table.stage(
            anti_join_on_key(
                table.located_in(files_to_rewrite), key, lost.select("_key")
            )
        )
    return (
        table.stage(_read_excluding_keys(table, files_to_rewrite, lost, key))
        if files_to_rewrite
        else Part(table, [])
    )

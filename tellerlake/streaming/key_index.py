"""Find the date partitions that contain given keys without scanning every partition.

A narrow index table, bucketed by key, maps each key to its date partition. Entries are never deleted:
a stale entry for a row that has moved only costs one extra partition scan.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlake.operators.merge import Scope
from tellerlake.operators.narrowing import prefilter_with_bloom, semi_join_on_key
from tellerlake.schemas import TableSpec, bucketed_spec
from tellerlake.sources.table import Table

# Recently written folders are scanned directly, and indexed once their count exceeds this limit.
_UNINDEXED_FOLDERS = 20


def key_index_spec(spec: TableSpec, key: str) -> TableSpec:
    """Return the spec of the key index for a date-partitioned table."""
    return bucketed_spec(
        "state",
        f"{spec.name}_days",
        {key: spec.columns[key], "day": "date"},
        key,
        buckets=64,
    )


def index_scope(index: Table) -> Scope:
    """Return a merge scope that prunes partitions by incoming key. The index catches up with any writer's commits."""
    key = index.spec.partition_from

    def read_matching_partitions(table: Table, source_df: DataFrame) -> DataFrame:
        if table.is_adopted:
            return table.located()
        indexed_version = index.marks.get("covered_version")
        unindexed = table.written_since(
            indexed_version if table.remembers(indexed_version) else 0
        )
        entries = unindexed.rows.select(key, table.partition().alias("day"))
        if len(unindexed.names) > _UNINDEXED_FOLDERS:
            existing_entries = prefilter_with_bloom(
                index.read(), col(key), entries.select(key)
            )
            index.append(
                entries.subtract(existing_entries), {"covered_version": table.version}
            )
            entries = entries.limit(0)
        entries = index.read(index.partitions_of(source_df)).union(entries)
        days = (
            semi_join_on_key(entries, col(key), source_df.select(key))
            .select("day")
            .distinct()
        )
        return table.located({day for (day,) in days.collect()})

    return read_matching_partitions

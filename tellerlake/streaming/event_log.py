"""Deduplicate events across micro-batches, regardless of how late the duplicates arrive.

Rows that differ only in their ingestion metadata are the same event. Duplicates can arrive days
apart, so ``dropDuplicates`` would need unbounded state. Instead, each job keeps a log of the events
it has seen, partitioned by event date. A duplicate has the same date as its original, so a batch
reads only the partitions it touches, and older partitions cost only storage.
"""

from pyspark.sql import Column
from pyspark.sql.functions import struct

from tellerlake.operators.merge import insert_missing
from tellerlake.schemas import EVENT_FIELDS, TableSpec
from tellerlake.sources.table import Part, Table
from tellerlake.streaming.job import MicroBatch


def event_dedup_key() -> Column:
    """Return the key used to deduplicate events."""
    return struct(*EVENT_FIELDS)


def event_log_of(output: TableSpec) -> TableSpec:
    """Return the table spec for the log of events already counted in ``output``."""
    return TableSpec(
        "state", f"{output.name}_events", EVENT_FIELDS, "event_date", "event_ts"
    )


def deduplicate_batch(event_log: Table, batch: MicroBatch) -> Part:
    """Log the batch's events and return the new ones. A replayed batch returns the same events."""
    if not batch.is_in(event_log):
        events = batch.rows.select(*EVENT_FIELDS).distinct()
        commit_metadata = {**batch.marks, "last_batch_version": event_log.version + 1}
        insert_missing(event_log, events, event_dedup_key(), commit_metadata)
    version = event_log.marks["last_batch_version"]
    return event_log.at(version).written_since(version - 1)

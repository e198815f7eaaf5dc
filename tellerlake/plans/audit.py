"""Ingestion audit log, with one row per table load attempt."""

import logging
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tellerlake.schemas import AUDIT_LOG
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
FAILED = "FAILED"


class LoadError(Exception):
    """Raised when a table cannot be loaded."""


@dataclass
class LoadResult:
    """The status and record counts of one load attempt."""

    run_id: str
    source_table: str
    target_table: str
    status: str = FAILED
    records_read: int = 0
    records_written: int = 0
    error_message: str | None = None


@contextmanager
def audited(warehouse: Warehouse, attempt: LoadResult) -> Iterator[LoadResult]:
    """Append the attempt to the audit log whether the block succeeds or fails.

    Exceptions in the block are recorded and suppressed so the remaining tables can still
    load. See ``raise_on_failure``.
    """
    start_ts = datetime.now(UTC)
    try:
        yield attempt
        attempt.status = SUCCESS
    except Exception as error:
        attempt.error_message = str(error) or type(error).__name__
        is_unexpected = not isinstance(error, LoadError)
        log.warning(
            "%s was not loaded: %s", attempt.target_table, error, exc_info=is_unexpected
        )
    finally:
        end_ts = datetime.now(UTC)
        entry = asdict(attempt) | {
            "start_ts": start_ts,
            "end_ts": end_ts,
            "created_at": end_ts,
        }
        warehouse.log(
            AUDIT_LOG, create_local_df(warehouse.spark, [entry], AUDIT_LOG.columns)
        )


def raise_on_failure(attempts: Iterable[LoadResult]) -> None:
    """Raise ``LoadError`` if any load failed. Call this after every table has been attempted."""
    failures = [
        f"{a.target_table}: {a.error_message}" for a in attempts if a.status != SUCCESS
    ]
    if failures:
        raise LoadError("; ".join(failures))


def get_last_run_id(warehouse: Warehouse) -> str | None:
    """Return the latest run ID in the audit log, or None if the log is empty."""
    return warehouse.read(AUDIT_LOG).agg(F.max("run_id")).first()[0]


def get_loaded_sources(warehouse: Warehouse, run_id: str) -> set[str]:
    """Return the source tables with a successful load in the given run."""
    succeeded_df = warehouse.read(AUDIT_LOG).filter(
        (col("run_id") == run_id) & (col("status") == SUCCESS)
    )
    return {
        name for (name,) in succeeded_df.select("source_table").distinct().collect()
    }

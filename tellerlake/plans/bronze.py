"""Ingest landing files into append-only Bronze tables, deduplicating each load to the latest row per key."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import format_run_id
from tellerlake.operators.latest import get_latest_records
from tellerlake.plans.audit import (
    LoadResult,
    LoadError,
    audited,
    get_loaded_sources,
    get_last_run_id,
)
from tellerlake.schemas import INGESTION_CONFIG, SOURCES, SourceTable, TableSpec
from tellerlake.sources.extract import Extract
from tellerlake.sources.landing import list_capture_ids, read_landing
from tellerlake.sources.scratch import cached
from tellerlake.sources.table import CommitMetadata, Table
from tellerlake.sources.warehouse import Warehouse

# This job handles the config rows with this target_dataset.
BRONZE_DATASET = "banking_bronze"

# Validates rows before they are appended; returns the rows to load or raises LoadError. The last
# argument identifies the run and the load, and is stable across retries.
QualityCheck = Callable[[SourceTable, DataFrame, str], DataFrame]

# Number of recent capture IDs listed in a target's commit metadata. Older IDs are stored as one digest.
_NAMED_CAPTURES = 100


@dataclass(frozen=True)
class Load:
    """One row of ``table_ingestion_config``."""

    source_table: str
    target_table: str
    primary_key: str | None
    watermark_column: str | None
    source_path: str
    file_format: str = "parquet"
    load_type: str = "FULL"

    @classmethod
    def of(cls, source: SourceTable, path: str) -> "Load":
        """Build the default load config for a core table from the files at ``path``."""
        return cls(source.name, source.bronze.name, source.key, "updated_at", path)

    @property
    def identity(self) -> str:
        """A hash of the config that distinguishes this load from others with the same target."""
        return _digest(map(repr, astuple(self)))

    def keys(self, allow_composite: bool) -> list[str | None]:
        """Return the primary key columns, splitting on commas if ``allow_composite`` is set."""
        return (
            (self.primary_key or "").split(",")
            if allow_composite
            else [self.primary_key]
        )

    def validated_source(self, listed_keys: bool) -> SourceTable:
        """Validate the primary key and watermark against the declared schema and return the source table."""
        source = SOURCES.get(self.source_table)
        if source is None:
            raise LoadError(f"no schema is declared for table {self.source_table!r}")
        if not set(self.keys(listed_keys)) <= set(source.columns):
            raise LoadError(
                f"primary key {self.primary_key!r} is no column of {source.name}"
            )
        if self.watermark_column not in source.columns:
            raise LoadError(
                f"watermark {self.watermark_column!r} is no column of {source.name}"
            )
        return source


def get_configured_loads(warehouse: Warehouse) -> list[Load]:
    """Return the active load configs that target Bronze."""
    is_enabled = col("is_active") & (col("target_dataset") == BRONZE_DATASET)
    config_df = (
        warehouse.read(INGESTION_CONFIG)
        .filter(is_enabled)
        .select(*Load.__annotations__)
    )
    return [Load(*row) for row in config_df.collect()]


def get_extract_loads(extract: Extract) -> list[Load]:
    """Return the default load configs for an extract's three landing tables."""
    return [
        Load.of(source, extract.path(source.landing)) for source in SOURCES.values()
    ]


@dataclass(frozen=True)
class BronzeLoader:
    """Loads tables in parallel and audits each attempt. A failed load doesn't affect the others.

    An INCREMENTAL load reads only the captures not yet loaded into its target. A FULL load,
    or one from a directory without captures, reads every file. ``listed_keys`` allows composite
    primary keys, given as comma-separated column names.
    """

    warehouse: Warehouse
    run_ts: datetime
    screen: QualityCheck | None = None
    allow_empty: bool = False
    listed_keys: bool = False

    def load_all(
        self, loads: Iterable[Load], run_id: str | None = None
    ) -> list[LoadResult]:
        """Attempt every load under ``run_id``, which defaults to the current run's ID."""
        loads_by_target = defaultdict(list)
        for load in loads:
            loads_by_target[load.target_table].append(load)
        run_id = run_id or format_run_id(self.run_ts)
        steps = [
            partial(self._load_in_turn, target_loads, run_id)
            for target_loads in loads_by_target.values()
        ]
        return [
            attempt
            for attempts in run_in_parallel(self.warehouse.spark, steps)
            for attempt in attempts
        ]

    def unfinished(self, loads: Iterable[Load], run_id: str) -> list[Load]:
        """Return the loads the given run has not committed, based on each target's commit metadata."""
        return [
            load
            for load in loads
            if self._target(load).marks.get(f"run of {load.identity}") != run_id
        ]

    def resume_last_run(self, loads: Sequence[Load]) -> tuple[str, list[LoadResult]]:
        """Retry the unfinished loads of the latest audited run, reusing its run ID.

        The audit log identifies loads only by table name, so it is trusted only for sources with a single load.
        """
        run_id = get_last_run_id(self.warehouse) or format_run_id(self.run_ts)
        loads_per_source = Counter(load.source_table for load in set(loads))
        finished = {
            source
            for source in get_loaded_sources(self.warehouse, run_id)
            if loads_per_source[source] == 1
        }
        pending = [
            load
            for load in self.unfinished(loads, run_id)
            if load.source_table not in finished
        ]
        return run_id, self.load_all(pending, run_id)

    def _load_in_turn(self, loads: list[Load], run_id: str) -> list[LoadResult]:
        attempts = [
            LoadResult(run_id, load.source_table, load.target_table) for load in loads
        ]
        for load, attempt in zip(loads, attempts):
            with audited(self.warehouse, attempt):
                self._load(load, attempt)
        return attempts

    def _target(self, load: Load) -> Table:
        source = SOURCES.get(load.source_table)
        spec = source.bronze if source else TableSpec("bronze", load.target_table, {})
        return self.warehouse.table(replace(spec, name=load.target_table))

    def _load(self, load: Load, attempt: LoadResult) -> None:
        source = load.validated_source(self.listed_keys)
        target = self._target(load)
        spark = self.warehouse.spark
        path = self.warehouse.resolve(load.source_path)

        landed_ids = (
            sorted(list_capture_ids(spark, path))
            if load.load_type == "INCREMENTAL"
            else []
        )
        captures_key = f"captures of {load.source_path}"
        new_ids = _find_new_captures(landed_ids, target.marks.get(captures_key))
        df = read_landing(
            spark, path, source, load.file_format, new_ids if landed_ids else None
        )
        # Counts come from file footers. Accumulators would double-count a retried stage.
        attempt.records_read = df.count()
        if not attempt.records_read:
            if not self.allow_empty and new_ids == landed_ids:
                raise LoadError(f"no rows have landed at {load.source_path}")
            return

        latest_df = get_latest_records(
            df,
            source,
            keys=load.keys(self.listed_keys),
            watermark=load.watermark_column,
        )
        bronze_df = latest_df.withColumn("bronze_load_ts", lit(self.run_ts))
        metadata = {
            captures_key: _summarise_captures(landed_ids),
            f"run of {load.identity}": attempt.run_id,
        }
        with cached(bronze_df) if self.screen else nullcontext():
            valid_df = (
                self.screen(source, bronze_df, f"{attempt.run_id}/{load.identity}")
                if self.screen
                else bronze_df
            )
            attempt.records_written = target.append(valid_df, metadata).rows.count()


def _digest(values: Iterable[str]) -> str:
    return sha256("\n".join(values).encode()).hexdigest()[:16]


def _summarise_captures(captures: list[str]) -> CommitMetadata:
    return {
        "newest": captures[-_NAMED_CAPTURES:],
        "older": _digest(captures[:-_NAMED_CAPTURES]),
    }


def _find_new_captures(
    landed_ids: list[str], checkpoint: CommitMetadata | None
) -> list[str]:
    """Return the capture IDs not yet loaded. If the digest of the older IDs changed, treat them all as new."""
    if not checkpoint or not checkpoint["newest"]:
        return landed_ids
    older_ids = [
        capture_id for capture_id in landed_ids if capture_id < checkpoint["newest"][0]
    ]
    loaded_ids = {
        *checkpoint["newest"],
        *(older_ids if _digest(older_ids) == checkpoint["older"] else ()),
    }
    return [capture_id for capture_id in landed_ids if capture_id not in loaded_ids]

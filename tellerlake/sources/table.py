"""Partitioned Parquet tables with atomic commits.

Plain Parquet cannot be overwritten while a merge reads it, and a failed write exposes partial
output. So every write goes to a new folder, and a small versioned manifest then records which
partition folders make up the table, and which of their files a merge has replaced::

    <table>/data/write=<id>/<partition>=<value>/*.parquet
    <table>/manifests/<thousands>/<version>.json

Spark reads and writes all rows; the driver only handles metadata. Nothing is deleted or modified in place.
"""

import json
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    pmod,
    posexplode,
    split,
    substring_index,
    when,
    xxhash64,
)

from tellerlake.functions.clock import utc_date, utc_month
from tellerlake.schemas import TableSpec, to_ddl
from tellerlake.sources import files
from tellerlake.sources.literals import create_empty_df

# A date or a bucket number. None is the null-date partition, or the whole of an unpartitioned table.
Partition = date | int | None

# Metadata that a job commits atomically with its rows to track its progress.
CommitMetadata = Mapping[str, Any]

# The source file column added by ``located``. Adopted (external) files all share one placeholder name.
FILE_COLUMN = "_file"
_ADOPTED = "adopted"

# Prefix of compacted folders, so that later compactions can skip them.
_COMPACTED_PREFIX = "write=packed-"

# Based on size alone, Spark would write years of small daily partitions sequentially in one task.
_SMALL_DAY_WRITERS = 16


class MissingFieldError(ValueError):
    """Raised when a row is missing a required field."""


@dataclass(frozen=True)
class _Manifest:
    folders: list[str] = field(default_factory=list)
    replaced_files: list[str] = field(default_factory=list)
    adopted: str | None = None
    marks: dict[str, Any] = field(default_factory=dict)
    # The declared schema and layout, for tools that read the table without this library.
    spec: dict[str, Any] = field(default_factory=dict)


def is_in_partitions(
    partition_col: Column, partitions: Collection[Partition]
) -> Column:
    """Test whether the value is in ``partitions``, where None matches null. The result is never null."""
    is_listed = partition_col.isin(
        [str(value) for value in partitions if value is not None]
    )
    return (
        partition_col.isNull() | is_listed
        if None in partitions
        else partition_col.isNotNull() & is_listed
    )


def missing_fields(spec: TableSpec) -> Column:
    """Return the comma-separated names of the required columns that are null in each row."""
    return concat_ws(",", *(when(col(name).isNull(), name) for name in spec.required))


class Table:
    """A snapshot of a table taken when it was opened, plus the commits made through this object.

    A table that was never created reads as empty. Writes use optimistic concurrency: if another writer
    has committed since the table was opened, the next commit fails instead of overwriting its changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        version: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.spec = spec
        self.version = self._newest_version() if version is None else version
        manifest_json = (
            files.read_text(spark, self._manifest_path(self.version))
            if self.version
            else "{}"
        )
        self._manifest = _Manifest(**json.loads(manifest_json))

    @property
    def exists(self) -> bool:
        """Whether the table has been created or written."""
        return self.version > 0

    @property
    def is_adopted(self) -> bool:
        """Whether the table is still backed by an external Parquet dataset."""
        return self._manifest.adopted is not None

    @property
    def is_blank(self) -> bool:
        """Whether the table has no data files."""
        return not self._manifest.folders and not self.is_adopted

    @property
    def marks(self) -> CommitMetadata:
        """The latest value of each commit metadata key."""
        return self._manifest.marks

    def remembers(self, version: int | None) -> bool:
        """Return whether the version exists and has not expired."""
        return version is not None and (
            version == 0 or files.exists(self.spark, self._manifest_path(version))
        )

    def at(self, version: int) -> "Table":
        """Open the table as of the given version (time travel)."""
        return Table(self.spark, self.path, self.spec, version)

    def partition(self) -> Column:
        """Return the expression that computes a row's partition value."""
        spec = self.spec
        if spec.buckets:
            bucket_key = col(spec.partition_from).cast(
                spec.columns[spec.partition_from]
            )
            return pmod(xxhash64(bucket_key), lit(spec.buckets)).cast("int")
        if spec.partition_from:
            return (utc_month if spec.monthly else utc_date)(spec.partition_from)
        return col(spec.partition) if spec.partition else lit(None).cast("date")

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``df``. The result is bounded by the number of buckets or dates."""
        return {
            partition
            for (partition,) in df.select(self.partition()).distinct().collect()
        }

    def partitions(self) -> set[Partition]:
        """Return the table's existing partitions."""
        return (
            self.partitions_of(self.read())
            if self.is_adopted
            else set(map(_parse_partition, self._manifest.folders))
        )

    def changed_partitions(self, since: int) -> set[Partition]:
        """Return the partitions written or emptied after version ``since``."""
        old_table = self.at(since)
        new, old = self._manifest, old_table._manifest
        if new.adopted != old.adopted:
            return old_table.partitions() | self.partitions()
        return set(
            map(
                _parse_partition,
                {*new.folders, *new.replaced_files}
                ^ {*old.folders, *old.replaced_files},
            )
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.columns.items()
            )
        )

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only the given partitions. Later writes don't affect the DataFrame."""
        return self.located(partitions).select(*self.spec.columns)

    def located(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Like ``read``, but include ``FILE_COLUMN`` and the partition column, which enables partition pruning."""
        if self.is_adopted and (partitions is None or partitions):
            df = self.spark.read.schema(to_ddl(self.spec.columns)).parquet(
                self._manifest.adopted
            )
            derived_columns = [
                self.partition().alias(name) for name in self.spec.derived_columns
            ]
            df = df.select(
                *self.spec.columns, *derived_columns, lit(_ADOPTED).alias(FILE_COLUMN)
            )
            return (
                df
                if partitions is None
                else df.filter(is_in_partitions(self.partition(), partitions))
            )
        folders = self._manifest.folders
        return self._part(
            [
                name
                for name in folders
                if partitions is None or _parse_partition(name) in partitions
            ]
        ).located

    def located_in(self, file_names: Collection[str]) -> DataFrame:
        """Read all rows of the given files, with the same columns as ``located``."""
        return (
            self.located() if _ADOPTED in file_names else Part(self, file_names).located
        )

    def numbered(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Encode ``FILE_COLUMN`` of a ``located`` DataFrame as short IDs, and return it with an ID-to-name mapping.

        File names are much longer than keys, which makes them expensive to shuffle or group by at scale.
        A file keeps its name if ``inputFiles`` doesn't list it, or if its path hash collides with another.
        """
        if self.is_adopted or not (paths := df.inputFiles()):
            return df, {}
        # For URIs without a host, _metadata.file_path uses one slash while inputFiles() uses three.
        paths = [path.replace(":///", ":/", 1) for path in paths]
        paths_df = self.spark.range(1).select(
            posexplode(split(lit("\n".join(paths)), "\n")).alias("_at", "_path")
        )
        file_id = when(count("*") == 1, F.min("_at").cast("string")).alias("_number")
        file_ids_df = paths_df.groupBy(xxhash64("_path").alias("_path_hash")).agg(
            file_id
        )
        encoded_df = df.select("*", xxhash64("_metadata.file_path").alias("_path_hash"))
        encoded_df = encoded_df.join(
            broadcast(file_ids_df), "_path_hash", "left"
        ).withColumn(FILE_COLUMN, coalesce("_number", FILE_COLUMN))
        depth = 3 if self.spec.partition else 2
        names_by_id = {
            str(index): "/".join(path.split("/")[-depth:])
            for index, path in enumerate(paths)
        }
        return encoded_df.select(*df.columns), names_by_id

    def written_since(self, version: int) -> "Part":
        """Return the data appended or rewritten after the given version."""
        return self._part(
            set(self._manifest.folders) - set(self.at(version)._manifest.folders)
        )

    def create(self, adopt: str | None = None) -> None:
        """Create the table, either empty or backed by the external Parquet dataset at ``adopt``.

        External files are read in place and never modified. The first change copies their rows
        into the declared layout.
        """
        if self.exists:
            raise FileExistsError(f"the table {self.path} exists already")
        if adopt and self.spec.required:
            self._require_fields(
                self.spark.read.schema(to_ddl(self.spec.columns)).parquet(adopt)
            )
        self._publish([], adopted=adopt and files.qualify_path(self.spark, adopt))

    def stage(self, df: DataFrame) -> "Part":
        """Write rows in the declared layout. They are not visible to readers until committed.

        Nothing is written if any row is missing a required field.
        """
        if self.spec.required:
            self._require_fields(df)
        return self._write(df, f"write={uuid4().hex[:16]}")

    def commit(
        self,
        parts: Sequence["Part"],
        partitions: Collection[Partition] = (),
        replaced_files: Collection[str] = (),
        marks: CommitMetadata | None = None,
    ) -> None:
        """Atomically drop the given partitions and files and add the staged parts."""
        added = [name for part in parts for name in part.names]
        if self.is_adopted and _ADOPTED not in replaced_files:
            if not added and not partitions:
                self._publish([], marks=marks, adopted=self._manifest.adopted)
                return
            added += self.stage(
                self.read().filter(~is_in_partitions(self.partition(), partitions))
            ).names
        all_replaced_files = {*self._manifest.replaced_files, *replaced_files}
        affected_folders = set(map(_parent_folder, replaced_files)) & set(
            self._manifest.folders
        )
        emptied_folders = {
            folder
            for folder in affected_folders
            if all_replaced_files.issuperset(self._files_in(folder))
        }
        retained = [
            name
            for name in set(self._manifest.folders) - emptied_folders
            if _parse_partition(name) not in partitions
        ]
        self._publish([*retained, *added], all_replaced_files, marks)

    def append(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Part":
        """Append ``df`` to the table."""
        return self.replace_partitions(df, (), marks)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition],
        marks: CommitMetadata | None = None,
    ) -> "Part":
        """Atomically drop the given partitions and append ``df``."""
        staged = self.stage(df)
        self.commit([staged], partitions, marks=marks)
        return staged

    def replace_all(self, df: DataFrame, marks: CommitMetadata | None = None) -> "Part":
        """Overwrite the whole table with ``df``, which may be derived from the table itself."""
        staged = self.stage(df)
        self._publish(staged.names, marks=marks)
        return staged

    def compact(self, max_folders: int = 1) -> None:
        """Compact a partition's folders into one wherever appends have left more than ``max_folders``.

        Compacted folders are neither counted nor compacted again, so each row is rewritten at most once.
        """
        uncompacted = [
            folder
            for folder in self._manifest.folders
            if not folder.startswith(_COMPACTED_PREFIX)
        ]
        folder_counts = Counter(map(_parse_partition, uncompacted))
        if to_compact := {
            folder
            for folder in uncompacted
            if folder_counts[_parse_partition(folder)] > max_folders
        }:
            compacted = self._write(
                self._part(to_compact).rows, f"{_COMPACTED_PREFIX}{uuid4().hex[:16]}"
            )
            self._publish(
                [*set(self._manifest.folders) - to_compact, *compacted.names],
                self._manifest.replaced_files,
            )

    def expired_paths(self, keep_versions: int = 1) -> list[str]:
        """List data and manifests unreferenced by the last ``keep_versions`` versions, for a retention job to delete.

        This includes orphan files from failed writes, so only call it while no job is writing to the table.
        """
        min_version = max(self.version - max(keep_versions, 1), 0) + 1
        retained_manifests = [
            self.at(version)._manifest
            for version in range(min_version, self.version + 1)
        ]
        live_folders = {
            folder for manifest in retained_manifests for folder in manifest.folders
        }
        live_writes = {folder.partition("/")[0] for folder in live_folders}
        expired = set(self._names("data", "write=*")) - live_writes
        expired |= {
            name
            for name in self._names("data", "write=*/*=*")
            if _parent_folder(name) in live_writes
        } - live_folders
        expired |= {
            name
            for name in retained_manifests[0].replaced_files
            if files.exists(self.spark, f"{self.path}/data/{name}")
        }
        versions = sorted(map(_parse_version, self._names("manifests", "*/*.json")))
        return [
            *Part(self, expired).paths,
            *(
                self._manifest_path(version)
                for version in versions
                if version < min_version
            ),
        ]

    def _part(self, folders: Collection[str]) -> "Part":
        replaced_files = set(self._manifest.replaced_files)
        affected_folders = set(map(_parent_folder, replaced_files)).intersection(
            folders
        )
        live_files = {
            name for folder in affected_folders for name in self._files_in(folder)
        } - replaced_files
        return Part(self, set(folders) - affected_folders | live_files)

    def _files_in(self, folder: str) -> list[str]:
        return self._names("data", f"{folder}/*.parquet")

    def _names(self, subfolder: str, pattern: str) -> list[str]:
        return files.glob_names(
            self.spark,
            f"{self.path}/{subfolder}/{pattern}",
            depth=pattern.count("/") + 1,
        )

    def _require_fields(self, df: DataFrame) -> None:
        padded_df = df.withColumns(
            {name: lit(None) for name in self.spec.required if name not in df.columns}
        )
        if (
            invalid_row := padded_df.select(missing_fields(self.spec).alias("missing"))
            .filter("missing != ''")
            .first()
        ):
            raise MissingFieldError(
                f"a row for {self.spec.name} lacks {invalid_row.missing}"
            )

    def _write(self, df: DataFrame, folder: str) -> "Part":
        spec = self.spec
        path = f"{self.path}/data/{folder}"
        df = self.conform(df)
        if not spec.partition:
            (
                df.sortWithinPartitions(*spec.cluster_by) if spec.cluster_by else df
            ).write.parquet(path)
            return Part(self, [folder])
        df = df.withColumn(spec.partition, self.partition())
        if spec.small_days:
            df = df.repartition(_SMALL_DAY_WRITERS, spec.partition)
        elif not spec.one_day_per_write:
            # Unlike repartition, this splits a partition that is too large for one task.
            df = df.hint("rebalance", spec.partition)
        sorted_df = df.sortWithinPartitions(spec.partition, *spec.cluster_by)
        sorted_df.write.partitionBy(spec.partition).parquet(path)
        return Part(self, self._names("data", f"{folder}/{spec.partition}=*"))

    def _newest_version(self) -> int:
        for manifest_folder in reversed(self._names("manifests", "[0-9]*")):
            if names := self._names("manifests", f"{manifest_folder}/*.json"):
                return _parse_version(names[-1])
        return 0

    def _publish(
        self,
        folders: Collection[str],
        replaced_files: Collection[str] = (),
        marks: CommitMetadata | None = None,
        adopted: str | None = None,
    ) -> None:
        folders = set(folders)
        replaced = sorted(
            name for name in replaced_files if _parent_folder(name) in folders
        )
        manifest = _Manifest(
            sorted(folders),
            replaced,
            adopted,
            {**self.marks, **(marks or {})},
            asdict(self.spec),
        )
        files.write_text_atomic(
            self.spark,
            self._manifest_path(self.version + 1),
            json.dumps(asdict(manifest)),
        )
        self.version, self._manifest = self.version + 1, manifest

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version // 1000:07d}/{version:010d}.json"


@dataclass(frozen=True)
class Part:
    """A subset of a table's folders and files, either staged or committed."""

    table: Table
    names: Collection[str]

    @property
    def partitions(self) -> set[Partition]:
        """The partitions that these folders and files belong to."""
        return set(map(_parse_partition, self.names))

    @property
    def paths(self) -> list[str]:
        """The full paths of these folders and files."""
        return [f"{self.table.path}/data/{name}" for name in sorted(self.names)]

    @property
    def rows(self) -> DataFrame:
        """This part's rows, with the table's declared schema."""
        return self.located.select(*self.table.spec.columns)

    @cached_property
    def located(self) -> DataFrame:
        """This part's rows, including the partition column and ``FILE_COLUMN``."""
        spark, spec = self.table.spark, self.table.spec
        columns = {**spec.columns, **spec.derived_columns}
        if not self.names:
            return create_empty_df(spark, {**columns, FILE_COLUMN: "string"})
        reader = spark.read.schema(to_ddl({**columns, "write": "string"})).option(
            "basePath", f"{self.table.path}/data"
        )
        relative_path = substring_index(
            "_metadata.file_path", "/", -3 if spec.partition else -2
        )
        return reader.parquet(*self.paths).select(
            *columns, relative_path.alias(FILE_COLUMN)
        )


def _parse_partition(name: str) -> Partition:
    value = name.partition("/")[2].partition("/")[0].partition("=")[2]
    if value in ("", "__HIVE_DEFAULT_PARTITION__"):
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


def _parent_folder(name: str) -> str:
    return name.rpartition("/")[0]


def _parse_version(name: str) -> int:
    return int(name.rpartition("/")[2].removesuffix(".json"))

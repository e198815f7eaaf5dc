"""Materialization and caching of intermediate results, resilient to executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tellerlake.sources import files

_folders: WeakKeyDictionary[DataFrame, files.TemporaryFolder] = WeakKeyDictionary()
_scope: ContextVar[list[files.TemporaryFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def temporary_folder(spark: SparkSession) -> files.TemporaryFolder:
    """A new folder that every executor can reach, under ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.gettempdir()
    return files.TemporaryFolder(spark, shared_dir)


def scratch_folder(spark: SparkSession) -> str:
    """Return the path of a new ``temporary_folder`` that lasts as long as the session."""
    return temporary_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to scratch storage and read them back.

    This truncates the lineage and lets Spark choose the next join strategy from the actual data size.
    """
    spark = rows.sparkSession
    folder = temporary_folder(spark)
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    rows.write.parquet(f"{folder.path}/rows")
    materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch files backing ``materialize`` results, which must not be read afterwards."""
    for df in materialized_dfs:
        _folders.pop(df).remove()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete everything materialized in the block. Final results must be stored elsewhere."""
    scope_folders: list[files.TemporaryFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions in the context. Lost blocks are recomputed from the lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()

"""Distribute this library's code and small models to the executors' Python workers."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame, SparkSession

from tellerlake.sources import files
from tellerlake.sources.scratch import scratch_folder

T = TypeVar("T")
Batches = Iterator[pa.RecordBatch]

# Spark's 64 MB default is too large: the JVM and each worker hold several copies of a batch.
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20

_PACKAGE = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and make the library importable on executors.

    If the library runs from an archive, Spark already distributes it.
    """
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)
    context = spark.sparkContext
    with _prepare_lock:
        if context in _prepared_contexts or not _PACKAGE.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        folder = scratch_folder(spark)
        path = files.qualify_path(spark, f"{folder}/{folder.rpartition('/')[2]}.zip")
        files.write_bytes_atomic(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _prepared_contexts.add(context)


def broadcast_value(spark: SparkSession, value: T) -> Broadcast[T]:
    """Broadcast a value of bounded size. Workers reuse it, including its cached properties, across tasks."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Prepare the workers, then apply a function from this library with ``mapInArrow``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Prepare the workers, then apply ``func`` per group with ``applyInArrow``. The caller must bound group size."""
    prepare_workers(df.sparkSession)

    def apply(group: pa.Table) -> pa.Table:
        return func(group)

    return df.groupBy(*keys).applyInArrow(apply, schema)

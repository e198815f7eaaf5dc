"""Write a stream to warehouse tables with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tellerlake.schemas import TableSpec
from tellerlake.sources.queue import read_parquet_stream
from tellerlake.sources.scratch import scratch_folder, scratch_scope
from tellerlake.sources.table import CommitMetadata, Table
from tellerlake.sources.warehouse import Warehouse

# Each batch adds a folder to every partition it writes. Partitions above this limit are compacted.
_MAX_LOOSE_FOLDERS = 100

# Maximum tasks per input partition. Without a cap, a large cluster would launch thousands for one file.
_MAX_FAN_OUT = 8


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. Spark replays the last batch after a failure.

    Non-idempotent writes commit the ``marks`` metadata with their rows and skip tables that already have it.
    """

    rows: DataFrame
    marks: CommitMetadata

    def is_in(self, table: Table) -> bool:
        """Return whether this batch has already been committed to the table."""
        return self.marks.items() <= table.marks.items()

    def on_idle_cores(self) -> DataFrame:
        """Return the rows, repartitioned if at least half the cores would otherwise be idle.

        Use this for processing that costs far more than the shuffle.
        """
        num_partitions = self.rows.rdd.getNumPartitions()
        num_cores = self.rows.sparkSession.sparkContext.defaultParallelism
        return (
            self.rows.repartition(min(num_cores, _MAX_FAN_OUT * num_partitions))
            if 0 < 2 * num_partitions <= num_cores
            else self.rows
        )


@dataclass(frozen=True)
class StreamJob:
    """A stream and its output tables, with the primary output first.

    ``process`` is called with each batch, followed by the latest version of each output table.
    """

    warehouse: Warehouse
    outputs: Sequence[TableSpec]
    stream: DataFrame
    process: Callable[..., None]
    output_mode: str = "append"

    def start(self, **trigger: Any) -> StreamingQuery:
        """Start the query or resume from its checkpoint. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        return (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                self.warehouse.checkpoint_path(self.outputs[0].name),
            )
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .foreachBatch(self._process)
            .start()
        )

    def drain(self) -> Table:
        """Process all available data, stop, and return the primary output table."""
        self.start(availableNow=True).awaitTermination()
        return self.warehouse.table(self.outputs[0])

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so qualify them with the query id, which also changes.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        tables = [self.warehouse.table(spec) for spec in self.outputs]
        with scratch_scope():
            self.process(
                MicroBatch(batch_df, {"last_batch": f"{query_id}/{batch_id}"}), *tables
            )
        for table in tables:
            table.compact(_MAX_LOOSE_FOLDERS)


def replay_deliveries(
    deliveries: Sequence[DataFrame],
    spec: TableSpec,
    make_job: Callable[[DataFrame], StreamJob],
) -> DataFrame:
    """Stream each DataFrame through a job in order, restarting the job each time, and return its output."""
    spark = deliveries[0].sparkSession
    input_dir = scratch_folder(spark)
    for df in deliveries:
        df.write.mode("append").parquet(input_dir)
        output = make_job(read_parquet_stream(spark, input_dir, spec)).drain()
    return output.read()

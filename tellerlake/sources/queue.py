"""Message queues as streams of ``message_id``, ``publish_ts`` and raw ``payload``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft

from tellerlake.schemas import TableSpec, to_ddl
from tellerlake.sources import files

_OFFSET_BITS = 48


def read_kafka_stream(
    spark: SparkSession, bootstrap_servers: str, topic: str, **options: str
) -> DataFrame:
    """Stream a Kafka topic from the earliest offset. Requires Spark's Kafka connector on the classpath."""
    defaults = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    return from_kafka_records(
        spark.readStream.load(format="kafka", **{**defaults, **options})
    )


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Partition and offset form an ID that is stable across redeliveries."""
    partition_bits = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS)
    return kafka_df.select(
        (partition_bits + col("offset")).alias("message_id"),
        col("timestamp").alias("publish_ts"),
        coalesce("value", lit(b"")).alias("payload"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, **options: str
) -> DataFrame:
    """Stream existing and new Parquet files at the path with the declared schema."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    parent, _, name = files.qualify_path(spark, path).rpartition("/")
    reader = spark.readStream.schema(to_ddl(spec.columns)).options(**options)
    return reader.parquet(f"{parent}/{{{name}}}", recursiveFileLookup=True)

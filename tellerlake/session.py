"""SparkSession builders for the CLI and tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied unless overridden by the cluster, spark-submit or the caller.
_DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # With thousands of shuffle partitions, a small batch would otherwise produce thousands of tiny files.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session for the cluster configured by ``spark-submit``."""
    # Recording the Python call site of every Column triples the time to build a plan.
    builder = SparkSession.builder.config(
        "spark.python.sql.dataFrameDebugging.enabled", "false"
    )
    spark = builder.appName("tellerlake").config(map=dict(settings or {})).getOrCreate()
    existing_conf = spark.sparkContext.getConf()
    for name, value in _DEFAULT_SPARK_CONF.items():
        if not existing_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def build_local_session(
    cores: int | str = "*", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for small datasets."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
        # Listing local files on the driver is faster than launching a parallel listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Without these, each stream and most repeated steps would recompile their generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.buffer.pageSize": "2m",
    }
    return build_session({**local_conf, **(settings or {})})

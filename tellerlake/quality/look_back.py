"""Check whether the CDC look-back window is long enough by classifying recovered, duplicate and missed rows."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number, when

from tellerlake.functions.clock import EPOCH, run_date, parse_run_id
from tellerlake.schemas import SOURCES, SourceTable
from tellerlake.sources.landing import list_capture_ids, read_captures
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.warehouse import Warehouse


def classify_look_back_rows(
    warehouse: Warehouse, current_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign an ``outcome`` to every captured row and every uncaptured row in ``current_tables``.

    A captured row is REPEAT if it duplicates a row from an earlier run, SAVED if the look-back recovered it
    despite a timestamp at or before the watermark, and NEW otherwise. Uncaptured rows are MISSED. A run's
    watermark is assumed to be the previous run's start time, parsed from the landing directory names.
    """
    return reduce(
        DataFrame.union,
        (
            _classify_source_rows(warehouse, SOURCES[name], df)
            for name, df in current_tables.items()
        ),
    )


def _classify_source_rows(
    warehouse: Warehouse, source: SourceTable, current_df: DataFrame
) -> DataFrame:
    spark = warehouse.spark
    path = warehouse.landing_path(source.name)
    start_times = {
        capture_id: parse_run_id(capture_id.partition("-")[0])
        for capture_id in list_capture_ids(spark, path)
    }
    sorted_start_times = sorted({EPOCH, *start_times.values()})
    watermarks = dict(zip(sorted_start_times[1:], sorted_start_times))
    runs = [
        {"capture": capture_id, "watermark": watermarks[start_ts]}
        for capture_id, start_ts in start_times.items()
    ]
    runs = create_local_df(spark, runs, {"capture": "string", "watermark": "timestamp"})

    captured_df = read_captures(spark, path, source).join(runs, "capture")
    snapshot_df = current_df.select(
        *source.columns, lit(run_date(sorted_start_times[-1])).alias("ingestion_date")
    )
    is_first = (
        row_number().over(
            Window.partitionBy(*source.columns).orderBy(asc_nulls_last("capture"))
        )
        == 1
    )
    is_captured = col("capture").isNotNull()
    is_late = col("updated_at") <= col("watermark")
    first_outcome = when(~is_captured, "MISSED").when(is_late, "SAVED").otherwise("NEW")
    classified_df = captured_df.unionByName(
        snapshot_df, allowMissingColumns=True
    ).select(
        lit(source.name).alias("source_table"),
        col("ingestion_date").alias("run_date"),
        col(source.key).alias("key_value"),
        "updated_at",
        col("status" if "status" in source.columns else "kyc_status").alias("status"),
        when(is_first, first_outcome).when(is_captured, "REPEAT").alias("outcome"),
    )
    return classified_df.filter("outcome IS NOT NULL")

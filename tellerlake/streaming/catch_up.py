"""Incremental load from the message queue to the transaction marts, run between the daily batch runs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date
from tellerlake.plans.gold import fraud_indicators, publish_snapshot, publish_summary
from tellerlake.plans.silver import merge_fact_from_bronze
from tellerlake.schemas import FACT_TRANSACTIONS, FRAUD_INDICATORS
from tellerlake.sources.warehouse import Warehouse
from tellerlake.streaming.ingest import ingest_job


def catch_up(warehouse: Warehouse, messages_df: DataFrame, run_ts: datetime) -> None:
    """Ingest all available messages, merge Bronze into the fact table, then publish the summary and fraud indicators.

    Each layer starts only after the previous one succeeds and tracks its own progress, so the next
    call resumes from the point of failure.
    """
    ingest_job(warehouse, messages_df).drain()
    merge_fact_from_bronze(warehouse, run_ts)
    snapshot_date = run_date(run_ts)
    indicators_df = fraud_indicators(warehouse.read(FACT_TRANSACTIONS), snapshot_date)
    publish_indicators = partial(
        publish_snapshot, warehouse, FRAUD_INDICATORS, indicators_df, snapshot_date
    )
    run_in_parallel(
        warehouse.spark, [partial(publish_summary, warehouse), publish_indicators]
    )

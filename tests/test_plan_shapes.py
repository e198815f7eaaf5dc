"""Test that the main jobs' query plans scale: column pruning, predicate pushdown and few shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tellerlake import catalog
from tellerlake.analytics.accounts import build_running_ledger
from tellerlake.models import forecast
from tellerlake.models.queries import daily_volume_forecast
from tellerlake.operators.latest import get_latest_records
from tellerlake.operators.merge import find_matching_keys
from tellerlake.operators.narrowing import prefilter_with_bloom
from tellerlake.plans import fact, gold
from tellerlake.schemas import (
    ACCOUNTS,
    BRONZE_EVENTS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    MESSAGES,
    RUN_LOG,
    TRANSACTIONS,
)
from tellerlake.sources.extract import Extract
from tellerlake.streaming.ingest import parse_valid_events
from tellerlake.streaming.job import MicroBatch
from tests.building import get_query_plan

DAY = date(2025, 7, 1)


@pytest.fixture(scope="module")
def read(spark, odd_dir):
    """Return a table reader with automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Extract(session, odd_dir).read


def test_bronze_load_deduplicates_before_its_only_shuffle(read):
    _, before_shuffle = get_query_plan(
        get_latest_records(read(TRANSACTIONS.landing), TRANSACTIONS)
    ).split("Exchange")

    assert "WindowGroupLimit" in before_shuffle


def test_high_value_filter_is_pushed_down_to_scan(read):
    plan = get_query_plan(
        gold.fraud_indicators(read(FACT_TRANSACTIONS), DAY), "formatted"
    )

    assert "GreaterThan(amount,100000" in plan
    assert "ReadSchema: struct<account_id:bigint,amount:decimal(38,9)>" in plan


def test_customer_360_prunes_fact_columns_and_does_not_force_broadcast(read):
    tables = (
        DIM_CUSTOMER.table,
        DIM_ACCOUNT.table,
        ACCOUNTS.landing,
        FACT_TRANSACTIONS,
    )

    plan = get_query_plan(gold.customer_360(*map(read, tables), DAY), "formatted")

    assert "ReadSchema: struct<customer_id:bigint,transaction_ts:timestamp>" in plan
    assert "Broadcast" not in plan


def test_unify_transactions_shuffles_by_transaction_id_once(read):
    inputs = map(read, (TRANSACTIONS.landing, ACCOUNTS.landing, BRONZE_EVENTS))

    assert (
        len(
            re.findall(
                "Exchange .*transaction_id",
                get_query_plan(fact.unify_transactions(*inputs)),
            )
        )
        == 1
    )


def test_running_ledger_shuffles_once(read):
    assert (
        get_query_plan(build_running_ledger(read(FACT_TRANSACTIONS))).count("Exchange")
        == 1
    )


def test_streaming_views_parse_each_message_once(read):
    assert (
        get_query_plan(parse_valid_events(read(MESSAGES)), "formatted").count(
            "parseJson"
        )
        == 1
    )


def test_merge_filters_target_keys_before_shuffle(read):
    target_df = read(FACT_TRANSACTIONS).withColumn("_file", lit("one"))
    key = col("transaction_id")
    source_df = target_df.sparkSession.range(9).selectExpr(
        "string(id) AS transaction_id"
    )

    above_scan = get_query_plan(
        find_matching_keys(target_df, source_df, key)
    ).partition("FileScan")[0]

    assert "BroadcastHashJoin" in above_scan.rpartition("Exchange")[2]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = prefilter_with_bloom(
        spark.range(500_000), col("id"), spark.range(0, 500_000, 10)
    )

    assert filtered.filter("id % 10 = 0").count() == 50_000 > filtered.count() - 100


def test_sql_and_forecast_prune_fact_partitions(warehouse, odd_dir, monkeypatch):
    warehouse.table(RUN_LOG).create()
    warehouse.table(FACT_TRANSACTIONS).append(
        Extract(warehouse.spark, odd_dir).read(FACT_TRANSACTIONS)
    )
    catalog.create_views(warehouse)
    monkeypatch.setattr(forecast, "materialize", lambda df: df)

    daily_total = warehouse.spark.sql(
        "SELECT sum(amount) FROM fact_transactions WHERE transaction_date = '2025-02-03'"
    )

    for df in (daily_total, daily_volume_forecast(warehouse.spark, warehouse.root)):
        assert re.search(
            r"PartitionFilters: \[.*transaction_date#\d+ >?= 2025-0",
            get_query_plan(df, "formatted"),
        )


def test_micro_batch_is_repartitioned_only_when_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    repartitioned, unchanged = (
        MicroBatch(spark.range(100, numPartitions=n), {}).on_idle_cores()
        for n in (1, cores)
    )

    assert repartitioned.select(spark_partition_id()).distinct().count() == min(
        cores, 8
    )
    assert sorted(repartitioned.collect()) == sorted(unchanged.collect())
    assert "Exchange" not in get_query_plan(unchanged)

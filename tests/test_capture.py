"""Test change data capture (CDC). JDBC tests embed Derby in the Spark JVM, so no server or port is needed."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, spark_partition_id

from tellerlake.functions.money import CORE_MONEY
from tellerlake.plans.capture import ChangeCapture, cast_to_landing_types
from tellerlake.schemas import ACCOUNTS, CDC_CONFIG
from tellerlake.sources.jdbc import JdbcSource
from tellerlake.sources.landing import read_landing
from tests.building import assert_rows, at, make_df, get_query_plan

WATERMARK = at("2025-06-30 10:00")
RUN = at("2025-07-01 10:00")
SOURCE_COLUMNS = {"account_id": "int", "balance": CORE_MONEY, "updated_at": "timestamp"}


@pytest.fixture
def accounts(spark):
    timestamps = [
        WATERMARK - timedelta(minutes=5),
        WATERMARK,
        WATERMARK + timedelta(microseconds=1),
        RUN,
        None,
    ]
    rows = [
        (index * 10, Decimal("-0.35"), ts) for index, ts in enumerate(timestamps, 1)
    ]
    return make_df(spark, SOURCE_COLUMNS, "account_id balance updated_at", rows)


def write_cdc_config(warehouse, *table_names):
    column_names = "table_name primary_key watermark_column is_active last_success_ts"
    entries = [
        (table_name, "account_id", "updated_at", True, WATERMARK)
        for table_name in table_names
    ]
    warehouse.table(CDC_CONFIG).append(
        make_df(warehouse.spark, CDC_CONFIG.columns, column_names, entries)
    )


def read_landed_accounts(warehouse):
    return read_landing(warehouse.spark, warehouse.landing_path("accounts"), ACCOUNTS)


def test_source_columns_are_cast_to_landing_types(spark):
    cases_by_type = {
        "tinyint": (1, 1, "bigint"),
        "boolean": (True, 1, "bigint"),
        "decimal(38,9)": (Decimal("1e-9"), "0.000000001", "string"),
        CORE_MONEY: (Decimal(0), "0.00", "string"),
        "float": (0.5, 0.5, "double"),
        "date": (date(2025, 1, 1), date(2025, 1, 1), "date"),
        "timestamp": (RUN, RUN, "timestamp"),
    }
    columns = dict(zip("abcdefg", cases_by_type))
    source_values, expected_values, expected_types = zip(*cases_by_type.values())

    landed_df = cast_to_landing_types(
        make_df(spark, columns, " ".join(columns), [source_values, (None,) * 7])
    )

    assert landed_df.dtypes == list(zip(columns, expected_types))
    assert_rows(landed_df, "*", [expected_values, (None,) * 7])


def test_table_failure_leaves_all_watermarks_unchanged_and_retry_is_idempotent(
    warehouse, accounts
):
    write_cdc_config(warehouse, "accounts", "loans")

    with pytest.raises(KeyError):
        ChangeCapture(
            warehouse, lambda entry: {"accounts": accounts}[entry.table_name]
        ).run(RUN)
    assert_rows(warehouse.read(CDC_CONFIG), "last_success_ts", [(WATERMARK,)] * 2)

    ChangeCapture(warehouse, lambda _: accounts).run(RUN)
    assert_rows(warehouse.read(CDC_CONFIG), "last_success_ts", [(RUN,)] * 2)
    assert_rows(read_landed_accounts(warehouse), "account_id", [(30,), (40,)])


def test_lookback_captures_late_committed_changes(warehouse, accounts):
    write_cdc_config(warehouse, "accounts")

    ChangeCapture(warehouse, lambda _: accounts, look_back=timedelta(minutes=5)).land(
        RUN
    )

    assert_rows(read_landed_accounts(warehouse), "account_id", [(20,), (30,), (40,)])


def test_jdbc_source_uses_predicate_pushdown_and_partitioned_reads(
    warehouse, accounts, tmp_path
):
    spark = warehouse.spark
    url = "jdbc:derby:memory:core;create=true"
    spark._jvm.System.setProperty("derby.system.home", str(tmp_path))
    accounts.toDF(*map(str.upper, accounts.columns)).write.jdbc(url, "accounts")
    write_cdc_config(warehouse, "accounts")
    source = JdbcSource(spark, url, connections=2)
    changes_df = source(warehouse.read(CDC_CONFIG).first()).filter(
        col("updated_at") > WATERMARK
    )

    report_df = ChangeCapture(warehouse, source).run(RUN)

    assert_rows(
        report_df, "rows_landed max_watermark money_total", [(2, RUN, Decimal("-0.70"))]
    )
    assert_rows(
        read_landed_accounts(warehouse),
        "account_id balance",
        [(30, "-0.35"), (40, "-0.35")],
    )
    assert "numPartitions=2" in get_query_plan(changes_df)
    assert "*GreaterThan(UPDATED_AT" in get_query_plan(changes_df)


@pytest.mark.parametrize("key", [None, "balance", "account_id"])
def test_changes_are_evenly_partitioned_regardless_of_primary_key(spark, tmp_path, key):
    url = f"jdbc:derby:memory:spread_by_{key};create=true"
    spark._jvm.System.setProperty("derby.system.home", str(tmp_path))
    rows = [
        (hour, Decimal(1), WATERMARK + timedelta(hours=hour)) for hour in range(-3, 41)
    ] + [(None, None, None)]
    source_df = make_df(spark, SOURCE_COLUMNS, "account_id balance updated_at", rows)
    source_df.toDF(*map(str.upper, source_df.columns)).write.jdbc(url, "accounts")

    def read_source(watermark):
        entry = Row(
            table_name="accounts",
            primary_key=key,
            watermark_column="updated_at",
            last_success_ts=watermark,
        )
        return JdbcSource(spark, url, connections=4)(entry)

    changes_df = read_source(WATERMARK).filter(col("updated_at") > WATERMARK)
    assert_rows(changes_df.groupBy(spark_partition_id()).count(), "count", [(10,)] * 4)
    for watermark in (
        WATERMARK,
        None,
        WATERMARK + timedelta(hours=39),
        at("2030-01-01"),
    ):
        assert_rows(read_source(watermark), "account_id", [row[:1] for row in rows])


def test_rejects_sql_injection_in_configured_table_name(warehouse):
    write_cdc_config(warehouse, "accounts; DROP TABLE accounts")

    with pytest.raises(ValueError, match="plain table or column name"):
        ChangeCapture(warehouse, JdbcSource(warehouse.spark, "jdbc:unused")).land(RUN)

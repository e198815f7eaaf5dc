"""Test Bronze ingestion from the landing zone, including audit logging and data quality checks."""

from dataclasses import replace
from datetime import date

import pytest

from tellerlake.plans import bronze
from tellerlake.plans.audit import LoadError, raise_on_failure
from tellerlake.plans.batch_run import BatchRun
from tellerlake.plans.bootstrap import create_missing_tables
from tellerlake.plans.bronze import BronzeLoader, Load
from tellerlake.quality.rules import Rule
from tellerlake.quality.screens import QualityGate, Quarantine, violations_of
from tellerlake.schemas import AUDIT_LOG, TRANSACTIONS
from tellerlake.sources.landing import land, read_landing, read_with_schema_drift
from tellerlake.sources.table import Table
from tests.building import (
    assert_rows,
    at,
    count_row_occurrences,
    make_df,
    collect_records,
)

RUN_TS = at("2025-07-01 10:00")
LOAD = Load.of(TRANSACTIONS, "landing/transactions/")
RULES = [
    Rule("transactions", "amount", "RANGE", "amount > 0", "ERROR"),
    Rule("transactions", "channel", "NOT_NULL", None, "WARN"),
]


def make_transactions_df(spark, *rows):
    return make_df(
        spark, TRANSACTIONS.columns, "transaction_id amount channel updated_at", rows
    )


def land_transactions(warehouse, capture, *rows):
    path = warehouse.landing_path("transactions")
    land(make_transactions_df(warehouse.spark, *rows), path, date(2025, 7, 1), capture)


def test_failed_loads_are_audited_and_do_not_block_other_loads(warehouse):
    land_transactions(
        warehouse, "a", (1, "1.00", "UPI", at("2025-06-01")), (1, "2.00", "UPI", RUN_TS)
    )
    overrides_by_error = {
        "no schema": {"source_table": "loans"},
        "primary key": {"primary_key": ""},
        "transaction_id,channel": {"primary_key": "transaction_id,channel"},
        "watermark": {"watermark_column": None},
        "no rows": {"source_path": "landing/nothing/"},
        "file format": {"file_format": "xlsx"},
    }

    attempts = BronzeLoader(warehouse, RUN_TS).load_all(
        [
            *(replace(LOAD, **overrides) for overrides in overrides_by_error.values()),
            LOAD,
        ]
    )

    assert all(
        message in attempt.error_message
        for message, attempt in zip(overrides_by_error, attempts)
    )
    audit_df = warehouse.read(AUDIT_LOG).filter("start_ts <= end_ts")
    assert_rows(
        audit_df,
        "status records_read records_written",
        [("SUCCESS", 2, 1), *[("FAILED", 0, 0)] * 6],
    )
    assert_rows(
        warehouse.read(TRANSACTIONS.bronze), "amount bronze_load_ts", [("2.00", RUN_TS)]
    )
    with pytest.raises(LoadError, match="no schema"):
        raise_on_failure(attempts)


def test_incremental_load_processes_each_capture_once(warehouse):
    loader = BronzeLoader(warehouse, RUN_TS, listed_keys=True)
    load = replace(LOAD, load_type="INCREMENTAL", primary_key="transaction_id,channel")
    land_transactions(
        warehouse, "morning", (1, "1.00", "UPI", RUN_TS), (1, "1.00", "ATM", RUN_TS)
    )
    attempts = loader.load_all([load])
    land_transactions(warehouse, "evening", (2, "2.00", "UPI", RUN_TS))

    attempts += loader.load_all([load, load])

    assert [(a.status, a.records_written) for a in attempts] == [
        ("SUCCESS", n) for n in (2, 1, 0)
    ]
    assert_rows(
        warehouse.read(TRANSACTIONS.bronze), "transaction_id", [(1,), (1,), (2,)]
    )


def test_read_landing_lists_only_requested_capture_partitions(warehouse):
    spark = warehouse.spark
    path = warehouse.landing_path("transactions")
    for day, capture in enumerate(("old", "007", "007", "7"), start=1):
        land(
            make_transactions_df(spark, (day, "1.00", "UPI", RUN_TS)),
            path,
            date(2025, 7, day),
            capture,
        )

    landed_df = read_landing(spark, path, TRANSACTIONS, captures=["007", "absent"])

    assert_rows(landed_df, "transaction_id", [(2,), (3,)])
    assert {file_path.split("/")[-2] for file_path in landed_df.inputFiles()} == {
        "capture=007"
    }
    assert read_landing(spark, path, TRANSACTIONS, captures=[]).collect() == []


def test_checkpoint_lists_only_latest_captures_without_missing_late_arrivals(
    warehouse, monkeypatch
):
    monkeypatch.setattr(bronze, "_NAMED_CAPTURES", 2)
    attempts = []
    for captures in ("2456", "7", "", "3"):
        for capture in captures:
            land_transactions(warehouse, capture, (int(capture), "1.00", "UPI", RUN_TS))
        attempts += BronzeLoader(warehouse, RUN_TS).load_all(
            [replace(LOAD, load_type="INCREMENTAL")]
        )

    table = warehouse.table(TRANSACTIONS.bronze)
    assert [attempt.records_read for attempt in attempts] == [4, 1, 0, 4]
    assert table.marks[f"captures of {LOAD.source_path}"]["newest"] == ["6", "7"]
    assert set(count_row_occurrences(table.read(), "transaction_id")) == set(
        zip(range(2, 8))
    )


def test_resumed_run_retries_failed_load_with_shared_target_table(warehouse):
    land_transactions(warehouse, "a", (1, "1.00", "UPI", RUN_TS))
    batch_run = BatchRun(
        warehouse, RUN_TS, loads=[LOAD, replace(LOAD, source_path="branch")]
    )
    with pytest.raises(LoadError, match="no rows"):
        batch_run.run(through="bronze")
    make_transactions_df(warehouse.spark, (2, "2.00", "UPI", RUN_TS)).write.parquet(
        warehouse.resolve("branch")
    )

    assert batch_run.run(through="bronze") == ["bronze"]

    assert_rows(warehouse.read(TRANSACTIONS.bronze), "transaction_id", [(1,), (2,)])


@pytest.mark.parametrize(
    "victim", ["transactions_violations", "bronze_transactions", "ingestion_audit_log"]
)
def test_retry_after_commit_failure_does_not_duplicate_bronze_rows_or_violations(
    warehouse, monkeypatch, victim
):
    def failing_commit(table, *args, original_commit=Table.commit, **kwargs):
        if table.spec.name == victim:
            raise OSError("disk full")
        original_commit(table, *args, **kwargs)

    create_missing_tables(warehouse)
    land_transactions(
        warehouse, "a", (1, "5.00", "UPI", RUN_TS), (2, "N/A", "UPI", RUN_TS)
    )
    batch_run = BatchRun(
        warehouse, RUN_TS, loads=[LOAD], screen=Quarantine(warehouse, RULES)
    )
    with monkeypatch.context() as patch, pytest.raises(
        (LoadError, OSError), match="disk full"
    ):
        patch.setattr(Table, "commit", failing_commit)
        batch_run.run(through="bronze")

    batch_run.run(through="bronze")

    assert_rows(warehouse.read(TRANSACTIONS.bronze), "transaction_id", [(1,)])
    assert_rows(warehouse.read(violations_of(TRANSACTIONS)), "transaction_id", [(2,)])


def test_resume_last_run_is_idempotent(warehouse):
    BronzeLoader(warehouse, at("2025-06-30")).load_all([LOAD])
    land_transactions(warehouse, "late", (1, "1.00", "UPI", RUN_TS))
    loader = BronzeLoader(warehouse, RUN_TS)

    _, (attempt,) = loader.resume_last_run([LOAD])

    assert (attempt.run_id, attempt.records_written) == ("20250630000000", 1)
    assert loader.resume_last_run([LOAD]) == ("20250630000000", [])


@pytest.mark.parametrize("file_format", ["orc", "json", "csv"])
def test_non_parquet_formats_round_trip(spark, tmp_path, file_format):
    source_df = make_transactions_df(
        spark,
        (1, "1,250.00", 'say "é"', at("2025-06-01 00:00:01.5")),
        (2, None, None, None),
    )
    source_df.write.save(str(tmp_path / "files"), file_format, header=True)

    assert count_row_occurrences(
        read_landing(spark, str(tmp_path / "files"), TRANSACTIONS, file_format)
    ) == count_row_occurrences(source_df)


def test_schema_drift_is_reported_and_columns_are_resolved_by_name(spark, tmp_path):
    drifted_df = make_transactions_df(
        spark, (1, "1.00", "UPI", RUN_TS)
    ).withColumnRenamed("channel", "route")
    drifted_df.select(drifted_df.columns[::-1]).write.parquet(str(tmp_path / "old"))

    result_df = read_with_schema_drift(
        spark, {"old": str(tmp_path / "old")}, TRANSACTIONS
    )

    assert_rows(
        result_df,
        "amount channel missing_columns extra_columns",
        [("1.00", None, "channel", "route")],
    )


def test_quality_gate_rejects_entire_load_with_one_invalid_row(warehouse):
    land_transactions(
        warehouse, "a", (1, "5.00", None, RUN_TS), (2, "0", "UPI", RUN_TS)
    )

    (attempt,) = BronzeLoader(warehouse, RUN_TS, QualityGate(RULES)).load_all([LOAD])

    assert attempt.error_message == "1 of 2 rows break rules such as amount:RANGE"
    assert not collect_records(warehouse.read(TRANSACTIONS.bronze))


def test_each_row_is_either_loaded_or_quarantined(warehouse):
    land_transactions(
        warehouse,
        "a",
        (1, "5.00", "UPI", RUN_TS),
        (2, "5.00", None, RUN_TS),
        (3, "N/A", None, RUN_TS),
    )

    BronzeLoader(warehouse, RUN_TS, Quarantine(warehouse, RULES)).load_all([LOAD])

    assert_rows(warehouse.read(TRANSACTIONS.bronze), "transaction_id", [(1,), (2,)])
    assert_rows(
        warehouse.read(violations_of(TRANSACTIONS)),
        "transaction_id failed_rules quarantined",
        [(2, "channel:NOT_NULL", False), (3, "amount:RANGE,channel:NOT_NULL", True)],
    )


@pytest.mark.parametrize(
    "text", ["amount>0", "amount > 0 OR true", "amount > 1e3", "balance > 0", "", None]
)
def test_range_rule_with_unsupported_expression_is_invalid(text):
    assert not Rule("transactions", "amount", "RANGE", text, "ERROR").is_valid

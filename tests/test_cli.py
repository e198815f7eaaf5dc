"""Test the warehouse CLI end to end, including multi-day runs."""

from datetime import date
from decimal import Decimal

import pytest

from tellerlake.catalog import QUERIES
from tellerlake.cli import main
from tellerlake.plans.audit import LoadError
from tellerlake.schemas import (
    ACCOUNTS,
    CDC_CONFIG,
    CUSTOMER_360,
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    FRAUD_INDICATORS,
    MESSAGES,
    TRANSACTIONS,
)
from tellerlake.sources.extract import Extract
from tellerlake.sources.landing import land, land_history
from tests.building import assert_rows, at, count_row_occurrences, make_df, make_payload

FIRST, SECOND = date(2025, 7, 1), date(2025, 7, 2)


def land_row(warehouse, source, day, **values):
    values["updated_at"] = at(str(day))
    df = make_df(
        warehouse.spark, source.columns, " ".join(values), [tuple(values.values())]
    )
    land(df, warehouse.landing_path(source.name), day, capture=f"{day:%Y%m%d}")


def test_interrupted_runs_resume_and_next_day_loads_incrementally(warehouse):
    def run_batch(day, *options):
        main(["run", warehouse.root, "--run-ts", f"{day}T10:00", *options])

    def get_commit_counts():
        specs = (
            CUSTOMERS.bronze,
            TRANSACTIONS.bronze,
            DIM_CUSTOMER.table,
            FACT_TRANSACTIONS,
            CUSTOMER_360,
        )
        return [warehouse.table(spec).version - 1 for spec in specs]

    land_row(warehouse, CUSTOMERS, FIRST, customer_id=1, kyc_status="PENDING")
    land_row(warehouse, ACCOUNTS, FIRST, account_id=10, customer_id=1, balance="5.00")
    with pytest.raises(LoadError, match="bronze_transactions"):
        run_batch(FIRST)
    assert get_commit_counts() == [1, 0, 0, 0, 0]

    land_row(
        warehouse,
        TRANSACTIONS,
        FIRST,
        transaction_id=7,
        account_id=10,
        transaction_ts=at("2025-06-30"),
    )
    run_batch(FIRST, "--through", "silver")
    assert get_commit_counts() == [1, 1, 1, 1, 0]
    run_batch(FIRST)
    assert get_commit_counts() == [1, 1, 1, 1, 1]

    land_row(warehouse, CUSTOMERS, SECOND, customer_id=1, kyc_status="VERIFIED")
    land_row(warehouse, ACCOUNTS, SECOND, account_id=10, customer_id=1, balance="6.50")
    run_batch(SECOND, "--quality", "gate")

    snapshots = [
        (FIRST, "PENDING", Decimal("5.00")),
        (SECOND, "VERIFIED", Decimal("6.50")),
    ]
    assert_rows(
        warehouse.read(CUSTOMER_360),
        "snapshot_date kyc_status total_balance last_transaction_ts",
        [(*snapshot, at("2025-06-30")) for snapshot in snapshots],
    )


def test_ingested_messages_are_queryable_with_sql_in_bronze_and_live_view(
    spark, warehouse, tmp_path
):
    inbox = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    # The payloads are synthetic test data.
    payloads = [(1, make_payload()), (2, make_payload()), (3, b"\xff")]
    messages = [(*message, at("2025-07-01 10:00:01")) for message in payloads]
    make_df(
        spark, MESSAGES.columns, "message_id payload publish_ts", messages
    ).write.parquet(inbox)
    statement = """
        SELECT message_id, debits, (SELECT max(reason) FROM dead_letters) AS reason
        FROM bronze_streaming_transactions JOIN account_state USING (account_id)
    """

    main(["init", warehouse.root])
    main(["ingest", warehouse.root, "--inbox", inbox, "--drain"])
    main(["live", warehouse.root, "account-state", "--inbox", inbox, "--drain"])
    main(["sql", warehouse.root, statement, "--output", output_path])

    assert_rows(
        spark.read.parquet(output_path), "*", [(1, Decimal("12.5"), "BAD_ENCODING")]
    )


def test_publish_and_maintenance_commands_update_warehouse(
    spark, warehouse, tmp_path, capsys
):
    # The payload and customer are synthetic test data.
    inbox = str(tmp_path / "inbox")
    messages = [(1, make_payload(amount="100001"), at("2025-07-01 10:00:01"))]
    make_df(
        spark, MESSAGES.columns, "message_id payload publish_ts", messages
    ).write.parquet(inbox)
    for source, column, value in (
        (CUSTOMERS, "last_name", "Gone"),
        (ACCOUNTS, "status", "CLOSED"),
    ):
        df = make_df(spark, source.columns, f"customer_id {column}", [(1, value)])
        land(df, warehouse.landing_path(source.name), FIRST, "only")

    for command in (
        ["init"],
        ["register"],
        ["publish", "--inbox", inbox],
        ["erase"],
        ["compact", "--keep-versions", "1"],
    ):
        main([command[0], warehouse.root, *command[1:]])

    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("KNOWN", "customers/.superseded-", "fact_transactions/manifests")
    )
    assert_rows(
        warehouse.read(FRAUD_INDICATORS), "account_id suspicious_amount", [(10, 100001)]
    )
    assert_rows(warehouse.read(CUSTOMERS.landing), "customer_id last_name", [(1, None)])


def test_reports_return_same_results_on_warehouse_and_extract(
    spark, warehouse, odd_dir, tmp_path
):
    land_history(
        Extract(spark, odd_dir).read(CUSTOMERS.landing),
        warehouse.landing_path("customers"),
        "all",
    )
    main(
        [
            "adopt",
            warehouse.root,
            "fact_transactions",
            f"{odd_dir}/fact_transactions.parquet",
        ]
    )
    main(["init", warehouse.root])

    for name in ("fraud_split_amounts", "customer_change_log"):
        main(["query", warehouse.root, name, "--output", str(tmp_path / name)])

        assert count_row_occurrences(
            spark.read.parquet(str(tmp_path / name))
        ) == count_row_occurrences(QUERIES[name](spark, odd_dir))


def test_report_rejects_missing_or_unexpected_date_parameters(spark, odd_dir, capsys):
    main(
        [
            "query",
            odd_dir,
            "daily_volume_forecast",
            "--date",
            "first",
            "2025-01-01",
            "--date",
            "last",
            "2025-02-01",
        ]
    )
    assert "|2025-02-" in capsys.readouterr().out

    for date_args in ([], ["--date", "last", "2025-02-01"]):
        with pytest.raises(SystemExit, match="report_date"):
            main(["query", odd_dir, "dormant_accounts", *date_args])


def test_malformed_config_file_does_not_overwrite_existing_config(warehouse, tmp_path):
    valid_path = tmp_path / "good.json"
    truncated_path = tmp_path / "cut_off.json"
    valid_path.write_text(
        '[{"table_name": "loans", "last_success_ts": "2025-01-01T10:00:00"}]'
    )
    truncated_path.write_text('[{"table_name": "cards"}, {"table_na')

    main(["configure", warehouse.root, "cdc_config", str(valid_path)])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        main(["configure", warehouse.root, "cdc_config", str(truncated_path)])

    assert_rows(
        warehouse.read(CDC_CONFIG),
        "table_name last_success_ts",
        [("loans", at("2025-01-01 10:00"))],
    )

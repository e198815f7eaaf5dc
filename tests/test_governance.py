"""Tests for required config fields, source registration and PII erasure. All customers are fictional."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tellerlake.governance.erasure import erase_customers, find_churned_customers
from tellerlake.governance.registration import register_sources
from tellerlake.plans.batch_run import BatchRun
from tellerlake.plans.bootstrap import create_missing_tables, replace_config_table
from tellerlake.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    CDC_CONFIG,
    CUSTOMER_360,
    CUSTOMERS,
    DIM_CUSTOMER,
    INGESTION_CONFIG,
    QUALITY_RULES,
)
from tellerlake.sources import files
from tellerlake.sources.landing import land
from tellerlake.sources.scratch import temporary_folder
from tellerlake.sources.table import MissingFieldError
from tellerlake.sources.warehouse import Warehouse
from tests.building import assert_rows, at, make_df

MONDAY = at("2025-06-02 10:00")
TUESDAY = at("2025-06-03 10:00")


def land_customers(warehouse, run_ts, *rows):
    column_names = "customer_id first_name last_name kyc_status updated_at"
    versions = make_df(
        warehouse.spark,
        CUSTOMERS.columns,
        column_names,
        [(*row, run_ts) for row in rows],
    )
    land(
        versions, warehouse.landing_path("customers"), run_ts.date(), f"{run_ts:%Y%m%d}"
    )


@pytest.mark.parametrize(
    "spec", [INGESTION_CONFIG, QUALITY_RULES, AUDIT_LOG], ids=lambda spec: spec.name
)
def test_append_reports_null_or_missing_required_field(warehouse, spec):
    values = [True if name == "is_active" else "" for name in spec.required]
    valid_df = make_df(warehouse.spark, spec.columns, " ".join(spec.required), [values])
    table = warehouse.table(spec)
    table.append(valid_df)

    for invalid_df in (
        valid_df.drop("source_table"),
        valid_df.replace("", None, "source_table").union(valid_df),
    ):
        with pytest.raises(MissingFieldError, match="lacks source_table$"):
            table.append(invalid_df)

    assert warehouse.read(spec).count() == 1


def test_misspelled_config_key_raises_instead_of_disabling_rule(warehouse, tmp_path):
    rule = '{"source_table": "a", "column_name": "b", "rule_type": "UNIQUE", "severity": "WARN", "is_activ": true}'
    (tmp_path / "rules.json").write_text(f"[{rule}]")

    with pytest.raises(MissingFieldError, match="is_active"):
        replace_config_table(warehouse, QUALITY_RULES, str(tmp_path / "rules.json"))


def test_registration_is_idempotent_and_rejects_incomplete_sources(warehouse):
    create_missing_tables(warehouse)
    rows = [
        ("corebank", "accounts", "id", True),
        *[("cards", "loans", "", False)] * 2,
        (None, "fees", "id", None),
    ]
    cdc_config = make_df(
        warehouse.spark,
        CDC_CONFIG.columns,
        "source table_name primary_key is_active",
        rows,
    )
    warehouse.table(CDC_CONFIG).replace_all(cdc_config)

    for outcome in ("ADDED", "KNOWN"):
        others = [
            ("accounts", "", "KNOWN", 1),
            ("fees", "source_system,is_active", "REFUSED", 0),
        ]
        report = register_sources(warehouse, MONDAY)
        assert_rows(
            report,
            "source_table missing_fields outcome stored_rows",
            others + [("loans", "", outcome, 1)] * 2,
        )

    added = warehouse.read(INGESTION_CONFIG).filter("source_system = 'cards'")
    assert_rows(
        added,
        "target_table source_path is_active",
        [("bronze_loans", "landing/loans/", False)],
    )


def test_churned_customer_has_only_closed_accounts(spark):
    rows = [
        (1, 10, "ACTIVE", MONDAY),
        (1, 10, "CLOSED", TUESDAY),
        (2, 20, "CLOSED", MONDAY),
        (3, 20, None, MONDAY),
    ]
    rows += [(4, 30, "closed", MONDAY), (5, None, "CLOSED", MONDAY)]

    churned = find_churned_customers(
        make_df(
            spark, ACCOUNTS.columns, "account_id customer_id status updated_at", rows
        )
    )

    assert_rows(churned, "customer_id", [(10,)])


def test_erasure_removes_pii_from_all_files_and_preserves_other_data(spark):
    temp_dir = temporary_folder(spark)
    warehouse = Warehouse(spark, temp_dir.path)
    to_erase = make_df(spark, CUSTOMERS.columns, "customer_id", [(1,)])
    for run_ts, status in ((MONDAY, "PENDING"), (TUESDAY, "VERIFIED")):
        land_customers(
            warehouse,
            run_ts,
            (1, "Gone", "Away", status),
            (2, "Still", "Here", "PENDING"),
        )
        BatchRun(warehouse, run_ts, allow_empty=True).run()

    temp_dir.remove_inside(erase_customers(warehouse, to_erase))

    on_disk = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(temp_dir.path).rglob("*.parquet")
        ]
    )
    assert "Still" in on_disk and "Gone" not in on_disk and "Away" not in on_disk
    erased = [(1, None, "PENDING"), (1, None, "VERIFIED")]
    unchanged = [(2, "Still", "PENDING")]
    for spec, copies in (
        (CUSTOMERS.landing, 2),
        (CUSTOMERS.bronze, 2),
        (DIM_CUSTOMER.table, 1),
    ):
        assert_rows(
            warehouse.read(spec),
            "customer_id first_name kyc_status",
            erased + unchanged * copies,
        )
    assert_rows(
        warehouse.read(CUSTOMER_360),
        "customer_id full_name",
        [(1, None), (2, "Still Here")] * 2,
    )
    assert erase_customers(warehouse, to_erase) == []


def test_erasure_interrupted_between_renames_preserves_landing_data(
    warehouse, monkeypatch
):
    def failing_publish(spark, staging_path, path, original_publish=files.publish):
        if "/.replacing-" in staging_path:
            raise OSError("power cut")
        original_publish(spark, staging_path, path)

    land_customers(warehouse, MONDAY, (1, "Gone", "Away", None))
    to_erase = make_df(warehouse.spark, CUSTOMERS.columns, "customer_id", [(1,)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(files, "publish", failing_publish)
        erase_customers(warehouse, to_erase)

    assert len(erase_customers(warehouse, to_erase)) == 1
    assert_rows(
        warehouse.read(CUSTOMERS.landing),
        "customer_id last_name ingestion_date",
        [(1, None, MONDAY.date())],
    )

"""Schemas and storage layout of the source, Bronze, Silver, Gold and metadata tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from tellerlake.functions.money import MONEY

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format the columns as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered columns and storage layout.

    ``partition`` names the date partition column: either a column of the table or, with
    ``partition_from``, the UTC date of that timestamp, truncated to the month if ``monthly``.
    With ``buckets`` it is instead a hash of that column, for tables that are looked up by key.
    Files are sorted by ``cluster_by``. ``one_day_per_write`` means each write targets a single
    date, so it needs no shuffle. ``small_days`` means each date has only a few summary rows, so
    write time is dominated by the number of files. Writes reject nulls in ``required`` columns.
    """

    layer: str
    name: str
    columns: Columns
    partition: str | None = None
    partition_from: str | None = None
    cluster_by: tuple[str, ...] = ()
    monthly: bool = False
    one_day_per_write: bool = False
    small_days: bool = False
    buckets: int = 0
    required: tuple[str, ...] = ()

    @property
    def derived_columns(self) -> Columns:
        """The partition column, if it is derived and exists only in directory names."""
        return (
            {self.partition: "int" if self.buckets else "date"}
            if self.partition_from
            else {}
        )


def bucketed_spec(
    layer: str, name: str, columns: Columns, key: str, buckets: int = 32
) -> TableSpec:
    """Build the spec for a table that is hash-bucketed and sorted by ``key``."""
    return TableSpec(
        layer,
        name,
        columns,
        "bucket",
        partition_from=key,
        cluster_by=(key,),
        buckets=buckets,
    )


@dataclass(frozen=True)
class SourceTable:
    """A core banking table as it lands, with its ``money`` column stored as a string."""

    name: str
    key: str
    columns: Columns
    money: str | None = None

    @property
    def landing(self) -> TableSpec:
        """The landing table spec: every captured version, with its ingestion date."""
        return TableSpec(
            "landing",
            f"landing_{self.name}",
            {**self.columns, "ingestion_date": "date"},
        )

    @property
    def bronze(self) -> TableSpec:
        """The Bronze table spec: the latest version per key in each load, with the load timestamp."""
        return TableSpec(
            "bronze",
            f"bronze_{self.name}",
            {**self.columns, "bronze_load_ts": "timestamp"},
            partition="load_date",
            partition_from="bronze_load_ts",
            cluster_by=(self.key,),
            one_day_per_write=True,
        )


VALIDITY_COLUMNS = {
    "effective_start_ts": "timestamp",
    "effective_end_ts": "timestamp",
    "is_current": "boolean",
}


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension that stores ``attributes``. A change to a ``tracked`` column creates a new version."""

    name: str
    source: SourceTable
    surrogate_key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...]

    @property
    def key(self) -> str:
        """The business key shared by all versions of a customer or account."""
        return self.source.key

    @property
    def table(self) -> TableSpec:
        """The spec of the merged dimension, whose versions take effect at the run that processed them."""
        return TableSpec(
            "silver",
            self.name,
            {self.surrogate_key: "string", **self.history.columns},
            partition="effective_start_date",
            partition_from="effective_start_ts",
            cluster_by=(self.key,),
        )

    @property
    def history(self) -> TableSpec:
        """The spec of the rebuilt history, whose versions take effect at the time of the source change."""
        business_columns = {
            column: self.source.columns[column]
            for column in (self.key, *self.attributes)
        }
        return bucketed_spec(
            "silver",
            f"{self.name}_history",
            {**business_columns, **VALIDITY_COLUMNS},
            self.key,
        )

    @property
    def versions(self) -> TableSpec:
        """The state table spec: all source versions, used by a stream to rebuild a key's history."""
        return bucketed_spec(
            "state", f"{self.source.name}_versions", self.source.columns, self.key
        )


# Core banking tables

CUSTOMERS = SourceTable(
    "customers",
    key="customer_id",
    columns={
        "customer_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "date_of_birth": "date",
        "email": "string",
        "phone": "string",
        "kyc_status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
)

ACCOUNTS = SourceTable(
    "accounts",
    key="account_id",
    columns={
        "account_id": "bigint",
        "customer_id": "bigint",
        "account_type": "string",
        "balance": "string",
        "currency": "string",
        "status": "string",
        "opened_date": "date",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    money="balance",
)

TRANSACTIONS = SourceTable(
    "transactions",
    key="transaction_id",
    columns={
        "transaction_id": "bigint",
        "account_id": "bigint",
        "transaction_type": "string",
        "amount": "string",
        "transaction_ts": "timestamp",
        "channel": "string",
        "status": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    money="amount",
)

SOURCES = {source.name: source for source in (CUSTOMERS, ACCOUNTS, TRANSACTIONS)}

# Event stream

MESSAGES = TableSpec(
    "landing",
    "transaction_messages",
    {"message_id": "bigint", "publish_ts": "timestamp", "payload": "binary"},
)

# Fields that must be present in every message payload.
EVENT_FIELDS = {
    "event_id": "string",
    "transaction_id": "string",
    "account_id": "bigint",
    "customer_id": "bigint",
    "amount": MONEY,
    "currency": "string",
    "transaction_type": "string",
    "channel": "string",
    "merchant": "string",
    "event_ts": "timestamp",
}

BRONZE_EVENTS = TableSpec(
    "bronze",
    "bronze_streaming_transactions",
    {**EVENT_FIELDS, "ingest_ts": "timestamp", "message_id": "bigint"},
    partition="event_date",
    partition_from="event_ts",
    cluster_by=("account_id", "channel"),
)

LATE_EVENTS = TableSpec(
    "bronze",
    "late_events",
    BRONZE_EVENTS.columns,
    partition="ingest_date",
    partition_from="ingest_ts",
    cluster_by=("message_id",),
)

DEAD_LETTERS = TableSpec(
    "bronze",
    "dead_letters",
    {**MESSAGES.columns, "reason": "string"},
    partition="publish_date",
    partition_from="publish_ts",
    cluster_by=("message_id",),
)

# Silver

DIM_CUSTOMER = Dimension(
    "dim_customer",
    CUSTOMERS,
    surrogate_key="customer_sk",
    attributes=(
        "first_name",
        "last_name",
        "date_of_birth",
        "email",
        "phone",
        "kyc_status",
    ),
    tracked=("first_name", "last_name", "email", "phone", "kyc_status"),
)

DIM_ACCOUNT = Dimension(
    "dim_account",
    ACCOUNTS,
    surrogate_key="account_sk",
    attributes=("customer_id", "account_type", "currency", "status", "opened_date"),
    tracked=("customer_id", "account_type", "status"),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_ACCOUNT)

FACT_TRANSACTIONS = TableSpec(
    "silver",
    "fact_transactions",
    {
        "transaction_id": "string",
        "account_id": "bigint",
        "customer_id": "bigint",
        "transaction_type": "string",
        "amount": MONEY,
        "currency": "string",
        "channel": "string",
        "merchant": "string",
        "status": "string",
        "transaction_ts": "timestamp",
        "source_system": "string",
        "silver_load_ts": "timestamp",
    },
    partition="transaction_date",
    partition_from="transaction_ts",
    cluster_by=("account_id", "customer_id"),
)

FACT_MERGE_ISSUES = TableSpec(
    "silver",
    "fact_merge_issues",
    {
        "issue": "string",
        "transaction_id": "string",
        "event_id": "string",
        "account_id": "bigint",
        "amount": "string",
        "run_date": "date",
    },
    partition="run_date",
    one_day_per_write=True,
)

# Gold

CUSTOMER_360 = TableSpec(
    "gold",
    "customer_360",
    {
        "customer_sk": "string",
        "customer_id": "bigint",
        "full_name": "string",
        "kyc_status": "string",
        "total_accounts": "bigint",
        "total_balance": MONEY,
        "last_transaction_ts": "timestamp",
        "snapshot_date": "date",
    },
    partition="snapshot_date",
    cluster_by=("customer_id",),
    one_day_per_write=True,
)

DAILY_ACCOUNT_BALANCE = TableSpec(
    "gold",
    "daily_account_balance",
    {
        "account_sk": "string",
        "account_id": "bigint",
        "customer_id": "bigint",
        "balance": MONEY,
        "balance_date": "date",
    },
    partition="balance_date",
    cluster_by=("account_id",),
    one_day_per_write=True,
)

DAILY_TRANSACTION_SUMMARY = TableSpec(
    "gold",
    "daily_transaction_summary",
    {
        "transaction_date": "date",
        "channel": "string",
        "total_transactions": "bigint",
        "total_amount": MONEY,
    },
    partition="transaction_date",
    cluster_by=("channel",),
    small_days=True,
)

FRAUD_INDICATORS = TableSpec(
    "gold",
    "fraud_indicators",
    {
        "account_id": "bigint",
        "suspicious_txn_count": "bigint",
        "suspicious_amount": MONEY,
        "flag_reason": "string",
        "snapshot_date": "date",
    },
    partition="snapshot_date",
    one_day_per_write=True,
)

MARTS = (
    CUSTOMER_360,
    DAILY_ACCOUNT_BALANCE,
    DAILY_TRANSACTION_SUMMARY,
    FRAUD_INDICATORS,
)

# Metadata

CDC_CONFIG = TableSpec(
    "metadata",
    "cdc_config",
    {
        "source": "string",
        "table_name": "string",
        "primary_key": "string",
        "watermark_column": "string",
        "is_active": "boolean",
        "last_success_ts": "timestamp",
    },
)

INGESTION_CONFIG = TableSpec(
    "metadata",
    "table_ingestion_config",
    {
        "source_system": "string",
        "source_db": "string",
        "source_table": "string",
        "target_dataset": "string",
        "target_table": "string",
        "load_type": "string",
        "primary_key": "string",
        "watermark_column": "string",
        "source_path": "string",
        "file_format": "string",
        "is_active": "boolean",
        "expected_frequency": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    required=(
        "source_system",
        "source_table",
        "target_dataset",
        "target_table",
        "load_type",
        "primary_key",
        "source_path",
        "file_format",
        "is_active",
    ),
)

QUALITY_RULES = TableSpec(
    "metadata",
    "data_quality_rules",
    {
        "source_table": "string",
        "column_name": "string",
        "rule_type": "string",
        "rule_value": "string",
        "severity": "string",
        "is_active": "boolean",
        "created_at": "timestamp",
    },
    required=("source_table", "column_name", "rule_type", "severity", "is_active"),
)

AUDIT_LOG = TableSpec(
    "metadata",
    "ingestion_audit_log",
    {
        "run_id": "string",
        "source_table": "string",
        "target_table": "string",
        "status": "string",
        "records_read": "bigint",
        "records_written": "bigint",
        "start_ts": "timestamp",
        "end_ts": "timestamp",
        "error_message": "string",
        "created_at": "timestamp",
    },
    required=("run_id", "source_table", "target_table", "status"),
)

RUN_LOG = TableSpec(
    "metadata",
    "run_log",
    {"run_id": "string", "layer": "string", "finished_ts": "timestamp"},
)

WAREHOUSE_TABLES = (
    *(source.bronze for source in SOURCES.values()),
    BRONZE_EVENTS,
    LATE_EVENTS,
    DEAD_LETTERS,
    *(dimension.table for dimension in DIMENSIONS),
    FACT_TRANSACTIONS,
    FACT_MERGE_ISSUES,
    *MARTS,
    CDC_CONFIG,
    INGESTION_CONFIG,
    QUALITY_RULES,
    AUDIT_LOG,
    RUN_LOG,
)

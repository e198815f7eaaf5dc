"""Silver transaction fact table, built from core banking transactions and streaming events."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date
from tellerlake.functions.money import is_valid_amount, parse_money
from tellerlake.operators.latest import (
    get_max_row_per_key,
    get_latest_records,
    version_order_columns,
)
from tellerlake.operators.merge import (
    MergeCounts,
    insert_missing,
    merge,
    replace_if_changed,
)
from tellerlake.operators.narrowing import prefilter_with_bloom
from tellerlake.operators.point_in_time import point_in_time_join
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.schemas import (
    ACCOUNTS,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    EVENT_FIELDS,
    FACT_MERGE_ISSUES,
    FACT_TRANSACTIONS,
    TRANSACTIONS,
)
from tellerlake.sources.table import CommitMetadata, Part
from tellerlake.sources.warehouse import Warehouse

BATCH = "BATCH"
STREAMING = "STREAMING"

UNKNOWN_ACCOUNT = "UNKNOWN_ACCOUNT"
UNREADABLE_AMOUNT = "UNREADABLE_AMOUNT"
NO_TRANSACTION_ID = "NO_TRANSACTION_ID"

# Fact columns other than the key and the load timestamp.
_VALUE_COLUMNS = [
    name
    for name in FACT_TRANSACTIONS.columns
    if name not in ("transaction_id", "silver_load_ts")
]

# Transaction columns provided by the core banking system.
_CORE_COLUMNS = (
    "account_id",
    "transaction_type",
    "amount",
    "transaction_ts",
    "channel",
    "status",
)

# Events are deduplicated to the latest per transaction, with the remaining fields as tiebreakers.
_EVENT_TIEBREAKERS = [
    name for name in EVENT_FIELDS if name not in ("transaction_id", "event_ts")
]
_EVENT_ORDER = ["transaction_ts", *_EVENT_TIEBREAKERS, "status", "source_system"]


def prepare_core_transactions(
    transactions: DataFrame, columns: tuple[str, ...] = _CORE_COLUMNS
) -> DataFrame:
    """Return the latest version of each core transaction, cast to the fact table's types.

    The id is cast to string first, so that a later join on it can reuse the partitioning without a shuffle.
    """
    versions = transactions.withColumn(
        "transaction_id", col("transaction_id").cast("string")
    )
    return get_latest_records(versions, TRANSACTIONS, columns).withColumn(
        "amount", parse_money("amount")
    )


def get_account_owners(accounts: DataFrame) -> DataFrame:
    """Return the ``customer_id`` from the latest version of each account."""
    return get_latest_records(accounts, ACCOUNTS, ["customer_id"])


def prepare_stream_events(events: DataFrame) -> DataFrame:
    """Drop events with a null transaction id and add the fact table's columns."""
    return events.filter(col("transaction_id").isNotNull()).withColumns(
        {
            "status": lit(None).cast("string"),
            "transaction_ts": col("event_ts"),
            "source_system": lit(STREAMING),
        }
    )


def unify_transactions(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return one row per transaction id: the core record if its account exists, otherwise the latest event.

    ``unreadable_amount`` holds the raw value of an amount that cannot be parsed. A single aggregation selects
    both the latest version and the latest event, to avoid shuffling the largest table twice.
    """
    # Tiebreakers after the last column used by the fact table cannot affect the result, so omit them.
    order_columns = version_order_columns(TRANSACTIONS)
    core_struct = struct(
        *order_columns[: max(map(order_columns.index, _CORE_COLUMNS)) + 1]
    )
    batch_df = transactions.select(
        col("transaction_id").cast("string"), core_struct.alias("booked")
    )
    stream_df = prepare_stream_events(events).select(
        "transaction_id", struct(*_EVENT_ORDER).alias("event")
    )
    combined = batch_df.unionByName(stream_df, allowMissingColumns=True)
    latest = combined.groupBy("transaction_id").agg(
        *(F.max(name).alias(name) for name in ("booked", "event"))
    )

    # Stream-only transactions have a null account id here, so null can also be a hot key.
    hot_keys = HotKeys.find(combined.select("booked.account_id"), "account_id")
    owners = get_account_owners(accounts).withColumn("source_system", lit(BATCH))
    joined = salted_join(
        latest.select("transaction_id", "booked.*", "event"),
        owners,
        hot_keys,
        ["transaction_id"],
    )

    is_batch = col("source_system").isNotNull()
    batch_overrides = {
        "amount": parse_money("amount"),
        "currency": lit(None),
        "merchant": lit(None),
    }
    value_exprs = [
        when(is_batch, batch_overrides.get(name, col(name)))
        .otherwise(col("event")[name])
        .alias(name)
        for name in _VALUE_COLUMNS
    ]
    invalid_amount = when(is_batch & ~is_valid_amount("amount"), col("amount")).alias(
        "unreadable_amount"
    )
    return joined.select("transaction_id", *value_exprs, invalid_amount).filter(
        "source_system IS NOT NULL"
    )


def find_input_issues(
    transactions: DataFrame, accounts: DataFrame, events: DataFrame
) -> DataFrame:
    """Return input data quality issues. Every landed transaction is in the fact table, reported here, or both.

    A transaction's latest version is reported as UNKNOWN_ACCOUNT until its account has landed, then as
    UNREADABLE_AMOUNT if its amount is invalid. Events with a null transaction id are NO_TRANSACTION_ID.

    Only transactions that may have an invalid version are shuffled, each with all of its versions.
    """
    account_id = col("account_id")
    txn_id = col("transaction_id")
    is_invalid = ~is_valid_amount("amount")
    orphans = (
        transactions.select(account_id)
        .distinct()
        .join(accounts.select(account_id).distinct(), "account_id", "anti")
    )
    candidates = prefilter_with_bloom(transactions, account_id, orphans).union(
        transactions.filter(is_invalid)
    )
    versions = prefilter_with_bloom(transactions, txn_id, candidates.select(txn_id))
    latest = get_latest_records(versions, TRANSACTIONS, ["account_id", "amount"])
    hot_keys = HotKeys.find(transactions, "account_id")
    flagged = salted_join(
        latest,
        orphans.withColumn("is_unknown", lit(True)),
        hot_keys,
        ["transaction_id"],
    )

    issue = when(account_id.isNull() | col("is_unknown"), UNKNOWN_ACCOUNT).when(
        is_invalid, UNREADABLE_AMOUNT
    )
    batch_issues = flagged.select(
        issue.alias("issue"), txn_id.cast("string"), account_id, "amount"
    )
    event_issues = events.filter(txn_id.isNull()).select(
        lit(NO_TRANSACTION_ID).alias("issue"),
        "event_id",
        account_id,
        col("amount").try_cast("string"),
    )
    return batch_issues.filter("issue IS NOT NULL").unionByName(
        event_issues.distinct(), allowMissingColumns=True
    )


def merge_fact(
    warehouse: Warehouse,
    transactions: DataFrame,
    accounts: DataFrame,
    events: DataFrame,
    run_ts: datetime,
    commit_metadata: CommitMetadata | None = None,
    restamp: bool = False,
) -> MergeCounts:
    """Upsert the unified transactions into the fact table and record input issues in ``fact_merge_issues``.

    Only files containing a replaced row are rewritten. Unchanged rows are left in place and keep
    their ``silver_load_ts``, unless ``restamp`` is set, which rewrites every matched row.
    """

    def report_issues() -> None:
        issues = find_input_issues(transactions, accounts, events).withColumn(
            "run_date", lit(run_date(run_ts))
        )
        insert_missing(
            warehouse.table(FACT_MERGE_ISSUES), issues, struct(*issues.columns)
        )

    def prepare_source() -> DataFrame | Part:
        df = unify_transactions(transactions, accounts, events).withColumn(
            "silver_load_ts", lit(run_ts)
        )
        # When every row will be written, stage the files now and reuse them instead of caching.
        return target.stage(df) if restamp or target.is_blank else df

    target = warehouse.table(FACT_TRANSACTIONS)
    # Write issues before merging, because the fact commit marks this input as processed.
    _, source = run_in_parallel(warehouse.spark, [report_issues, prepare_source])
    resolver = None if restamp else replace_if_changed(_VALUE_COLUMNS)
    return merge(target, source, col("transaction_id"), resolver, marks=commit_metadata)


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event per transaction, after applying ``prepare_stream_events``."""
    return get_max_row_per_key(
        prepare_stream_events(events), ["transaction_id"], _EVENT_ORDER
    )


def build_change_feed(
    transactions: DataFrame, accounts: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return the rows that merging the core transactions would insert or change, with old and new values."""
    comparison_struct = struct(*_CORE_COLUMNS, "source_system")
    batch_df = prepare_core_transactions(transactions).withColumn(
        "source_system", lit(BATCH)
    )
    source_df = batch_df.select(
        "transaction_id", "account_id", comparison_struct.alias("new")
    )
    target_df = fact.select("transaction_id", comparison_struct.alias("old"))
    output_columns = ["amount", "status", "transaction_ts"]
    changes = (
        source_df.join(target_df, "transaction_id", "left")
        .filter(~col("new").eqNullSafe(col("old")))
        .select(
            "account_id",
            "transaction_id",
            when(col("old").isNull(), "INSERT")
            .otherwise("UPDATE")
            .alias("change_type"),
            *(
                col(f"old.{name}").alias(f"old_{name}")
                for name in (*output_columns, "source_system")
            ),
            *(col(f"new.{name}").alias(f"new_{name}") for name in output_columns),
        )
    )
    # Exclude transactions whose account has not landed yet.
    known_accounts = accounts.select("account_id").distinct()
    hot_keys = HotKeys.find(transactions, "account_id")
    return salted_join(
        changes, known_accounts, hot_keys, ["transaction_id"], "inner"
    ).drop("account_id")


def enrich_point_in_time(
    fact: DataFrame, dim_account: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Join each fact row to the account and customer versions valid at its transaction timestamp."""
    lookups = [
        (
            dim_account,
            DIM_ACCOUNT,
            {"account_type": "account_type", "account_status": "status"},
        ),
        (dim_customer, DIM_CUSTOMER, {"kyc_status": "kyc_status"}),
    ]
    enriched = fact
    for versions, dimension, columns in lookups:
        hot_keys = HotKeys.find(fact, dimension.key)
        enriched = point_in_time_join(
            enriched, "transaction_ts", versions, dimension, columns, hot_keys
        )
    return enriched

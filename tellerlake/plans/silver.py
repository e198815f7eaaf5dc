"""Silver layer: merge the Bronze tables into both dimensions and the fact table."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tellerlake.concurrency import run_in_parallel
from tellerlake.operators.merge import MergeCounts
from tellerlake.operators.narrowing import (
    prefilter_with_bloom,
    semi_join_on_key,
    filter_to_range,
)
from tellerlake.operators.scd2 import IMMEDIATE, MergePolicy
from tellerlake.plans.dimensions import merge_dimension
from tellerlake.plans.fact import get_account_owners, merge_fact
from tellerlake.schemas import (
    ACCOUNTS,
    BRONZE_EVENTS,
    DIMENSIONS,
    FACT_TRANSACTIONS,
    TRANSACTIONS,
    Dimension,
)
from tellerlake.sources.scratch import materialize, scratch_scope
from tellerlake.sources.table import CommitMetadata, Table
from tellerlake.sources.warehouse import Warehouse

_FACT_INPUTS = (TRANSACTIONS.bronze, ACCOUNTS.bronze, BRONZE_EVENTS)


def run_silver(
    warehouse: Warehouse,
    run_ts: datetime,
    policy: MergePolicy = IMMEDIATE,
    incremental: bool = True,
    restamp: bool = False,
) -> dict[str, MergeCounts]:
    """Run the three merges in parallel and return their counts by table. Any failed merge fails the run.

    An ``incremental`` run merges only the keys that may have changed since the previous run, and produces
    the same rows as a full run. See ``merge_fact`` for ``restamp``.
    """
    merges = {
        dimension.name: partial(
            merge_dimension_from_bronze,
            warehouse,
            dimension,
            run_ts,
            policy,
            incremental,
        )
        for dimension in DIMENSIONS
    }
    merges[FACT_TRANSACTIONS.name] = partial(
        merge_fact_from_bronze, warehouse, run_ts, incremental, restamp
    )
    return dict(zip(merges, run_in_parallel(warehouse.spark, list(merges.values()))))


def merge_dimension_from_bronze(
    warehouse: Warehouse,
    dimension: Dimension,
    run_ts: datetime,
    policy: MergePolicy,
    incremental: bool = True,
) -> MergeCounts:
    """Merge a Bronze table into its dimension and checkpoint the last fully processed Bronze version."""
    bronze = warehouse.table(dimension.source.bronze)
    key = dimension.key
    versions = bronze.read()
    checkpoint = warehouse.table(dimension.table).marks.get("bronze_versions")
    if incremental and _can_merge_incrementally([bronze], checkpoint):
        versions = semi_join_on_key(
            versions,
            col(key),
            bronze.written_since(checkpoint[bronze.spec.name]).rows.select(key),
        )
    # Other policies defer changes to a later run, which must reprocess these keys.
    commit_metadata = _build_version_marks([bronze]) if policy == IMMEDIATE else None
    return merge_dimension(
        warehouse, dimension, versions, run_ts, policy, commit_metadata
    )


def merge_fact_from_bronze(
    warehouse: Warehouse,
    run_ts: datetime,
    incremental: bool = True,
    restamp: bool = False,
) -> MergeCounts:
    """Merge the Bronze tables into the fact table and checkpoint the processed Bronze versions."""
    # Open each table once to pin its version, because the stream keeps appending events during the merge.
    input_tables = [warehouse.table(spec) for spec in _FACT_INPUTS]
    checkpoint = warehouse.table(FACT_TRANSACTIONS).marks.get("bronze_versions")
    with scratch_scope():
        if incremental and _can_merge_incrementally(input_tables, checkpoint):
            input_dfs = _get_affected_rows(*input_tables, checkpoint)
        else:
            input_dfs = [table.read() for table in input_tables]
        return merge_fact(
            warehouse, *input_dfs, run_ts, _build_version_marks(input_tables), restamp
        )


def _build_version_marks(tables: Sequence[Table]) -> CommitMetadata:
    return {"bronze_versions": {table.spec.name: table.version for table in tables}}


def _can_merge_incrementally(
    tables: Sequence[Table], checkpoint: Mapping[str, int] | None
) -> bool:
    """Return whether the checkpointed versions are still retained and no external files were registered since."""
    return bool(checkpoint) and all(
        table.remembers(version := checkpoint[table.spec.name])
        and (version > 0 or not table.is_adopted)
        for table in tables
    )


def _get_affected_rows(
    transactions: Table, accounts: Table, events: Table, checkpoint: Mapping[str, int]
) -> list[DataFrame]:
    """Return all versions, accounts and events for transactions with new rows or a new or reassigned account.

    ``checkpoint`` maps each table to the version processed by the previous run. Filters are pushed down
    to the scans of the large tables, and the results are materialized once.
    """
    new_versions, new_events = (
        table.written_since(checkpoint[table.spec.name]).rows
        for table in (transactions, events)
    )
    versions = transactions.read()
    account_id = col("account_id")
    txn_id = col("transaction_id")
    affected_dfs = [new_versions, new_events]
    if not (
        changed_accounts := _find_new_or_reassigned_accounts(
            accounts, checkpoint[accounts.spec.name]
        )
    ).isEmpty():
        affected_dfs.append(
            semi_join_on_key(
                filter_to_range(versions, "account_id", changed_accounts),
                account_id,
                changed_accounts,
            )
        )
    affected_ids = reduce(
        DataFrame.union, (df.select(txn_id.cast("string")) for df in affected_dfs)
    )
    affected_ids = materialize(affected_ids.distinct())

    numeric_ids = affected_ids.select(txn_id.try_cast("bigint"))
    filtered_dfs = [
        semi_join_on_key(
            filter_to_range(versions, "transaction_id", numeric_ids),
            txn_id.cast("string"),
            affected_ids,
        ),
        semi_join_on_key(events.read(), txn_id, affected_ids).union(
            new_events.filter(txn_id.isNull())
        ),
    ]
    versions, affected_events = run_in_parallel(
        transactions.spark, [partial(materialize, df) for df in filtered_dfs]
    )
    return [
        versions,
        prefilter_with_bloom(accounts.read(), account_id, versions.select(account_id)),
        affected_events,
    ]


def _find_new_or_reassigned_accounts(accounts: Table, since_version: int) -> DataFrame:
    """Return the ids of accounts that were added or changed owner after ``since_version``."""
    written_ids = accounts.written_since(since_version).rows.select("account_id")
    current, previous = (
        prefilter_with_bloom(t.read(), col("account_id"), written_ids)
        for t in (accounts, accounts.at(since_version))
    )
    return materialize(
        get_account_owners(current)
        .subtract(get_account_owners(previous))
        .select("account_id")
    )

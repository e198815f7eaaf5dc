"""Batch job entry points that run on an extract, write to a scratch warehouse and return the result."""

from dataclasses import asdict, replace
from datetime import date, datetime, timedelta
from functools import partial, reduce
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import run_date, format_run_id
from tellerlake.functions.money import MONEY
from tellerlake.operators.merge import DuplicateKeyError, merge
from tellerlake.operators.scd2 import DEFERRED, IMMEDIATE, MergePolicy
from tellerlake.plans import backfills, dimensions, fact, gold, landing_history
from tellerlake.plans.audit import raise_on_failure
from tellerlake.plans.batch_run import BatchRun
from tellerlake.plans.bronze import (
    BronzeLoader,
    Load,
    get_configured_loads,
    get_extract_loads,
)
from tellerlake.plans.silver import run_silver
from tellerlake.schemas import (
    ACCOUNTS,
    AUDIT_LOG,
    BRONZE_EVENTS,
    CUSTOMER_360,
    CUSTOMERS,
    DAILY_ACCOUNT_BALANCE,
    DAILY_TRANSACTION_SUMMARY,
    DIM_ACCOUNT,
    DIM_CUSTOMER,
    FACT_TRANSACTIONS,
    FRAUD_INDICATORS,
    INGESTION_CONFIG,
    MARTS,
    SOURCES,
    TRANSACTIONS,
    Dimension,
    SourceTable,
)
from tellerlake.sources.extract import (
    QUARTER_END,
    QUARTER_START,
    RUN_DATE,
    RUN_TS,
    Extract,
    read_landed_tables,
    open_tables,
)
from tellerlake.sources.landing import land_history
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.table import is_in_partitions

_SILVER = (DIM_CUSTOMER.table, DIM_ACCOUNT.table, FACT_TRANSACTIONS)
_FACT_INPUTS = (TRANSACTIONS.landing, ACCOUNTS.landing, BRONZE_EVENTS)

_DAILY_ACTIVITY = """
    SELECT table_name, activity_date, account_id, count(*) AS row_count, sum(amount) AS total_amount, max(ts) AS last_ts
    FROM (
        SELECT 'fact_transactions', transaction_date, account_id, amount, transaction_ts FROM fact_transactions
        UNION ALL
        SELECT 'bronze_streaming_transactions', event_date, account_id, amount, event_ts
        FROM bronze_streaming_transactions
    ) AS activity (table_name, activity_date, account_id, amount, ts)
    WHERE activity_date >= :first AND activity_date <= :last
    GROUP BY ALL
"""


def bronze_load_customers(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load the latest landed record per customer into Bronze, with the load timestamp."""
    return _load_bronze(Extract(spark, data_dir), CUSTOMERS, run_ts)


def bronze_load_accounts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load the latest landed record per account into Bronze, with the load timestamp."""
    return _load_bronze(Extract(spark, data_dir), ACCOUNTS, run_ts)


def bronze_load_transactions(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Load the latest landed record per transaction into Bronze, with the load timestamp."""
    return _load_bronze(Extract(spark, data_dir), TRANSACTIONS, run_ts)


def bronze_ingest_audited(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Attempt every configured load, including invalid ones, and return the audit log."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(INGESTION_CONFIG)
    loads = [
        _redirect_load_to_extract(extract, load)
        for load in get_configured_loads(warehouse)
    ]
    BronzeLoader(warehouse, run_ts).load_all(loads)
    return warehouse.read(AUDIT_LOG).drop("start_ts", "end_ts", "created_at")


def bronze_resume_from_audit(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Resume the last audited run and report whether each table was loaded or skipped."""
    extract = Extract(spark, data_dir)
    loader = BronzeLoader(extract.warehouse(AUDIT_LOG), run_ts, allow_empty=True)
    run_id, attempts = loader.resume_last_run(get_extract_loads(extract))
    raise_on_failure(attempts)
    loaded = {
        attempt.source_table: asdict(attempt) | {"outcome": "LOADED"}
        for attempt in attempts
    }
    skipped = {"run_id": run_id, "outcome": "SKIPPED"}
    schema = {
        "source_table": "string",
        "run_id": "string",
        "outcome": "string",
        "records_read": "bigint",
        "records_written": "bigint",
    }
    outcomes = [{"source_table": name} | loaded.get(name, skipped) for name in SOURCES]
    return create_local_df(spark, outcomes, schema)


def bronze_incremental_append(
    spark: SparkSession, data_dir: str, first_load_on: date = date(2025, 6, 1)
) -> DataFrame:
    """Return the transaction history after an initial load, an incremental load and a no-op rerun."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    landing_df = extract.read(TRANSACTIONS.landing)
    for input_df in (
        landing_df.filter(col("ingestion_date") < first_load_on),
        landing_df,
        landing_df,
    ):
        history = landing_history.append_new_dates(warehouse, TRANSACTIONS, input_df)
    return history.read().select("ingestion_date", *TRANSACTIONS.columns, "load_no")


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the landed transactions to one row per distinct version."""
    extract = Extract(spark, data_dir)
    landing_df = extract.read(TRANSACTIONS.landing)
    return landing_history.compact_landing(
        extract.warehouse(), TRANSACTIONS, landing_df
    ).read()


def silver_dim_customer_merge(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run an SCD2 merge on the customer dimension, deferring replacement versions to the next run."""
    return _merge_dimension(Extract(spark, data_dir), DIM_CUSTOMER, run_ts, DEFERRED)


def silver_dim_account_merge(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run an SCD2 merge on the account dimension, deferring replacement versions to the next run."""
    return _merge_dimension(Extract(spark, data_dir), DIM_ACCOUNT, run_ts, DEFERRED)


def dim_customer_merge_same_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run a null-safe SCD2 merge on the customer dimension, inserting replacement versions in the same run."""
    return _merge_dimension(Extract(spark, data_dir), DIM_CUSTOMER, run_ts, IMMEDIATE)


def dim_account_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the account history from all landed versions."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    dimensions.backfill_history(warehouse, DIM_ACCOUNT, extract.read(ACCOUNTS.landing))
    return warehouse.read(DIM_ACCOUNT.history)


def dim_account_interval_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair duplicate versions, gaps and overlaps in the account dimension."""
    warehouse = Extract(spark, data_dir).warehouse(DIM_ACCOUNT.table)
    dimensions.repair_dimension(warehouse, DIM_ACCOUNT)
    return warehouse.read(DIM_ACCOUNT.table)


def fact_transactions_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source of the next fact merge: one row per transaction, preferring batch over streaming."""
    return fact.unify_transactions(
        *map(open_tables(spark, data_dir).read, _FACT_INPUTS)
    )


def silver_fact_transactions_merge(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert the landed transactions and streaming events into the fact table."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(FACT_TRANSACTIONS)
    fact.merge_fact(warehouse, *map(extract.read, _FACT_INPUTS), run_ts, restamp=True)
    return warehouse.read(FACT_TRANSACTIONS)


def fact_merge_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next fact merge's issues: unknown accounts, invalid amounts and missing transaction ids."""
    return fact.find_input_issues(*map(open_tables(spark, data_dir).read, _FACT_INPUTS))


def fact_merge_key_guard(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Report the results of merging all events, which may have duplicate keys, then the latest per transaction."""
    extract = Extract(spark, data_dir)
    table = extract.warehouse(FACT_TRANSACTIONS).table(FACT_TRANSACTIONS)
    events = extract.read(BRONZE_EVENTS)
    report = []
    for attempt, source_df in enumerate(
        (fact.prepare_stream_events(events), fact.get_latest_events(events)), start=1
    ):
        try:
            counts = merge(
                table,
                source_df.withColumn("silver_load_ts", lit(run_ts)),
                col("transaction_id"),
            )
            outcome = (0, "MERGED", *counts)
        except DuplicateKeyError as error:
            outcome = (error.keys, "REFUSED", 0, 0)
        report.append(
            (
                attempt,
                source_df.count(),
                *outcome,
                *table.read().agg(count("*"), F.sum("amount")).first(),
            )
        )
    schema = {
        "attempt": "int",
        "source_rows": "bigint",
        "repeated_keys": "bigint",
        "outcome": "string",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_after": "bigint",
        "amount_after": MONEY,
    }
    return create_local_df(spark, [dict(zip(schema, row)) for row in report], schema)


def fact_merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact inserts and updates that the landed transactions would produce, excluding no-ops."""
    tables = (TRANSACTIONS.landing, ACCOUNTS.landing, FACT_TRANSACTIONS)
    return fact.build_change_feed(*map(open_tables(spark, data_dir).read, tables))


def fact_point_in_time_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with the account and customer versions valid at its timestamp."""
    customers, accounts, transactions = map(open_tables(spark, data_dir).read, _SILVER)
    fact_df = transactions.select(
        "transaction_id", "transaction_ts", "amount", "account_id", "customer_id"
    )
    return fact.enrich_point_in_time(fact_df, accounts, customers).drop(
        "account_id", "customer_id"
    )


def fact_partitioned_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by date and sorted by account, and return per-partition control totals."""
    table = (
        Extract(spark, data_dir).warehouse(FACT_TRANSACTIONS).table(FACT_TRANSACTIONS)
    )
    table.replace_all(table.read())
    partitions = table.read().groupBy(table.partition().alias("transaction_date"))
    return partitions.agg(
        count("*").alias("row_count"),
        count_distinct("account_id").alias("accounts"),
        F.min("account_id").alias("min_account_id"),
        F.max("account_id").alias("max_account_id"),
        F.sum("amount").alias("total_amount"),
        F.max("silver_load_ts").alias("last_load_ts"),
    )


def silver_layer_run(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Report Silver merge counts for two consecutive daily runs; the second inserts the deferred SCD2 versions."""
    bronze_specs = [source.bronze for source in SOURCES.values()]
    warehouse = Extract(spark, data_dir).warehouse(
        *bronze_specs, BRONZE_EVENTS, *_SILVER
    )
    report = []
    for run_no in (1, 2):
        counts = run_silver(
            warehouse,
            run_ts + timedelta(days=run_no - 1),
            DEFERRED,
            incremental=False,
            restamp=True,
        )
        row_counts = run_in_parallel(
            spark, [warehouse.read(spec).count for spec in _SILVER]
        )
        report += [
            (run_no, spec.name, *counts[spec.name], row_count)
            for spec, row_count in zip(_SILVER, row_counts)
        ]
    schema = {
        "run_no": "int",
        "table_name": "string",
        "rows_inserted": "bigint",
        "rows_updated": "bigint",
        "rows_after": "bigint",
    }
    return create_local_df(spark, [dict(zip(schema, row)) for row in report], schema)


def gold_customer_360(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Publish and return the customer 360 snapshot for ``day``."""
    extract = Extract(spark, data_dir)
    tables = (
        DIM_CUSTOMER.table,
        DIM_ACCOUNT.table,
        ACCOUNTS.landing,
        FACT_TRANSACTIONS,
    )
    snapshot = gold.customer_360(*map(extract.read, tables), day)
    return gold.publish_snapshot(extract.warehouse(), CUSTOMER_360, snapshot, day)


def gold_daily_account_balance(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Publish and return the balance snapshot of all current accounts for ``day``."""
    extract = Extract(spark, data_dir)
    balances = gold.daily_account_balance(
        *map(extract.read, (DIM_ACCOUNT.table, ACCOUNTS.landing)), day
    )
    return gold.publish_snapshot(
        extract.warehouse(), DAILY_ACCOUNT_BALANCE, balances, day
    )


def gold_daily_transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the transaction count and total amount per date and channel."""
    warehouse = Extract(spark, data_dir).warehouse(FACT_TRANSACTIONS)
    gold.publish_summary(warehouse)
    return warehouse.read(DAILY_TRANSACTION_SUMMARY)


def gold_fraud_indicators(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Publish and return the snapshot of accounts with high-value transactions for ``day``."""
    extract = Extract(spark, data_dir)
    indicators = gold.fraud_indicators(extract.read(FACT_TRANSACTIONS), day)
    return gold.publish_snapshot(extract.warehouse(), FRAUD_INDICATORS, indicators, day)


def gold_layer_run(
    spark: SparkSession, data_dir: str, day: date = RUN_DATE
) -> DataFrame:
    """Return row counts per mart partition after running Gold for ``day``, the next day, and ``day`` again."""
    warehouse = Extract(spark, data_dir).warehouse(ACCOUNTS.bronze, *_SILVER)
    for snapshot_date in (day, day + timedelta(days=1), day):
        gold.run_gold(warehouse, snapshot_date)
    mart_dfs = [
        warehouse.read(mart)
        .select(lit(mart.name), mart.partition)
        .toDF("mart", "partition_date")
        for mart in MARTS
    ]
    combined = reduce(DataFrame.union, mart_dfs)
    return combined.groupBy("mart", "partition_date").agg(count("*").alias("row_count"))


def gold_summary_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving corrections to the daily summary and flag the refreshed dates."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(FACT_TRANSACTIONS)
    gold.publish_summary(warehouse)
    refreshed_dates = gold.correct_summary(
        warehouse, extract.read(TRANSACTIONS.landing)
    )
    summary = warehouse.read(DAILY_TRANSACTION_SUMMARY)
    return summary.withColumn(
        "refreshed", is_in_partitions(col("transaction_date"), refreshed_dates)
    )


def gold_balance_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = QUARTER_START,
    last: date = QUARTER_END,
) -> DataFrame:
    """Backfill each account's end-of-day balance for every day in a date range."""
    extract = Extract(spark, data_dir)
    return backfills.backfill_balances(
        extract.warehouse(), extract.read(ACCOUNTS.landing), first, last
    )


def gold_fraud_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = QUARTER_START,
) -> DataFrame:
    """Backfill the fraud indicator snapshot as of every day in a date range."""
    extract = Extract(spark, data_dir)
    transactions = extract.read(FACT_TRANSACTIONS)
    return backfills.backfill_fraud_indicators(
        extract.warehouse(), transactions, first, last
    )


def batch_run_end_to_end(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Build the landing, Bronze, Silver and Gold layers from scratch and return the customer 360 mart."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(BRONZE_EVENTS)
    landing_tasks = [
        partial(land_history, df, warehouse.landing_path(name), capture="history")
        for name, df in read_landed_tables(extract).items()
    ]
    run_in_parallel(spark, landing_tasks)
    BatchRun(warehouse, run_ts).run()
    return warehouse.read(CUSTOMER_360)


def batch_run_resume(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Stop a batch run after Silver, resume it, and return the daily summary."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse(BRONZE_EVENTS, *_SILVER)
    BatchRun(warehouse, run_ts, loads=get_extract_loads(extract)).run(through="silver")
    BatchRun(warehouse, run_ts, loads=get_extract_loads(extract)).run()
    return warehouse.read(DAILY_TRANSACTION_SUMMARY)


def batch_run_incremental(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the fact table after the previous day's run and an incremental run over the newer data."""
    extract = Extract(spark, data_dir)
    previous_run_ts = run_ts - timedelta(days=1)
    warehouse = extract.warehouse(*_SILVER)
    for batch_ts, is_incremental in ((previous_run_ts, False), (run_ts, True)):
        is_in_batch = (
            col("ingestion_date") > run_date(previous_run_ts)
        ) == is_incremental
        events = extract.read(BRONZE_EVENTS).filter(
            (col("ingest_ts") > previous_run_ts) == is_incremental
        )
        landing_tasks = [
            partial(
                land_history,
                df.filter(is_in_batch),
                warehouse.landing_path(name),
                format_run_id(batch_ts),
            )
            for name, df in read_landed_tables(extract).items()
        ]
        run_in_parallel(
            spark,
            [*landing_tasks, partial(warehouse.table(BRONZE_EVENTS).append, events)],
        )
        BatchRun(warehouse, batch_ts, allow_empty=True).run()
    return warehouse.read(FACT_TRANSACTIONS)


def warehouse_sql_by_date(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 29),
    last: date = date(2025, 4, 4),
) -> DataFrame:
    """Query the fact and event tables with Spark SQL for each account's daily activity in a date range."""
    extract = Extract(spark, data_dir)
    warehouse = extract.warehouse()
    specs = (FACT_TRANSACTIONS, BRONZE_EVENTS)
    run_in_parallel(
        spark,
        [partial(warehouse.table(spec).append, extract.read(spec)) for spec in specs],
    )
    for spec in specs:
        warehouse.create_view(spec)
    return spark.sql(_DAILY_ACTIVITY, args={"first": first, "last": last})


def _redirect_load_to_extract(extract: Extract, load: Load) -> Load:
    """Point a load at the extract if it reads its source's landing directory, otherwise at a nonexistent path."""
    source = SOURCES.get(load.source_table)
    if source is None or load.source_path != f"landing/{source.name}/":
        return replace(
            load, source_path=f"elsewhere/{quote(load.source_path, safe='')}"
        )
    return replace(
        load, source_path=extract.path(source.landing), file_format="parquet"
    )


def _load_bronze(extract: Extract, source: SourceTable, run_ts: datetime) -> DataFrame:
    warehouse = extract.warehouse()
    load = Load.of(source, extract.path(source.landing))
    raise_on_failure(BronzeLoader(warehouse, run_ts).load_all([load]))
    return warehouse.read(source.bronze)


def _merge_dimension(
    extract: Extract, dimension: Dimension, run_ts: datetime, policy: MergePolicy
) -> DataFrame:
    warehouse = extract.warehouse(dimension.table)
    landing_df = extract.read(dimension.source.landing)
    dimensions.merge_dimension(warehouse, dimension, landing_df, run_ts, policy)
    return warehouse.read(dimension.table)

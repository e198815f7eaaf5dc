"""Reconciliation checks across batch transactions, streaming events, balances and account ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, unix_micros, when, zeroifnull

from tellerlake.functions.money import CORE_MONEY, MONEY, parse_money
from tellerlake.functions.postings import signed_amount
from tellerlake.operators.as_of import AsOfJoin
from tellerlake.operators.latest import (
    deduplicate_versions,
    get_max_row_per_key,
    get_latest_records,
)
from tellerlake.plans.fact import prepare_core_transactions
from tellerlake.schemas import ACCOUNTS, EVENT_FIELDS, TRANSACTIONS


def reconcile_batch_and_stream(
    transactions_df: DataFrame, events_df: DataFrame
) -> DataFrame:
    """Report whether each transaction is in both the core system and the stream, with the same account and amount."""

    def nest_compared_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            "transaction_id", struct("account_id", "amount").alias(struct_name)
        )

    keyed_events_df = events_df.filter(col("transaction_id").isNotNull())
    order_columns = ["event_ts", "event_id", "account_id", "customer_id", "amount"]
    stream_df = nest_compared_columns(
        get_max_row_per_key(keyed_events_df, ["transaction_id"], order_columns),
        "stream",
    )
    batch_df = nest_compared_columns(
        prepare_core_transactions(transactions_df, ("account_id", "amount")), "batch"
    )
    batch, stream = col("batch"), col("stream")
    outcome = (
        when(stream.isNull(), "BATCH_ONLY")
        .when(batch.isNull(), "STREAM_ONLY")
        .when(~batch.account_id.eqNullSafe(stream.account_id), "ACCOUNT_DIFFERS")
        .when(~batch.amount.eqNullSafe(stream.amount), "AMOUNT_DIFFERS")
        .otherwise("MATCHED")
    )
    return batch_df.join(stream_df, "transaction_id", "full").select(
        "transaction_id",
        batch.account_id.alias("batch_account_id"),
        stream.account_id.alias("stream_account_id"),
        batch.amount.alias("batch_amount"),
        stream.amount.alias("stream_amount"),
        outcome.alias("outcome"),
    )


def find_unexplained_balance_changes(
    accounts_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Find intervals between known balances where the change differs from the net of successful transactions.

    Each posting is as-of joined to the latest balance strictly before it and summed per interval,
    which avoids a range join.
    """
    as_of_join = AsOfJoin.on("account_id", transactions_df, accounts_df, "updated_at")
    balances_df = (
        deduplicate_versions(
            as_of_join.timeline.gather(accounts_df), ACCOUNTS, ["balance"]
        )
        .select(
            "account_id",
            "updated_at",
            parse_money("balance", CORE_MONEY).alias("balance"),
        )
        .dropna()
    )
    intervals_df = as_of_join.timeline.with_previous(
        balances_df, "updated_at", ["balance"]
    ).selectExpr(
        "account_id",
        "previous.updated_at AS from_ts",
        "updated_at AS to_ts",
        "balance - previous.balance AS balance_change",
    )
    interval_starts_df = balances_df.selectExpr("account_id", "updated_at AS from_ts")
    postings_df = _postings(transactions_df)
    lookup_micros = unix_micros("transaction_ts") - 1
    posted_net_df = (
        as_of_join.greatest_so_far(
            postings_df,
            lookup_micros,
            interval_starts_df,
            unix_micros("from_ts"),
            "from_ts",
        )
        .groupBy("account_id", "from_ts")
        .agg(F.sum("posted").alias("posted_net"))
    )
    balance_change = col("balance_change")
    posted_net = zeroifnull("posted_net")
    amounts = {
        "balance_change": balance_change,
        "posted_net": posted_net,
        "unexplained": balance_change - posted_net,
    }
    return (
        intervals_df.join(posted_net_df, ["account_id", "from_ts"], "left")
        .filter(balance_change != posted_net)
        .withColumns({name: amount.cast(MONEY) for name, amount in amounts.items()})
    )


def find_owner_mismatches(events_df: DataFrame, accounts_df: DataFrame) -> DataFrame:
    """Aggregate events whose customer didn't own the account at event time, by account, customer and owner."""
    customer_events_df = (
        events_df.dropna(subset=["account_id", "customer_id"])
        .select(*EVENT_FIELDS)
        .distinct()
    )
    customer_events_df = customer_events_df.selectExpr(
        "account_id", "customer_id AS event_customer_id", "amount", "event_ts"
    )
    owners_df = deduplicate_versions(accounts_df, ACCOUNTS, ["customer_id"])
    owners_df = owners_df.withColumnRenamed("customer_id", "owner_customer_id")
    return (
        AsOfJoin.on("account_id", events_df, accounts_df, "updated_at")
        .attach(
            customer_events_df,
            "event_ts",
            owners_df,
            "updated_at",
            ["owner_customer_id"],
        )
        .filter("event_customer_id != owner_customer_id")
        .groupBy("account_id", "event_customer_id", "owner_customer_id")
        .agg(
            count("*").alias("event_count"),
            F.sum("amount").alias("total_amount"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
    )


def _postings(transactions_df: DataFrame) -> DataFrame:
    """Return transactions whose latest version succeeded, with their signed amount as ``posted``."""
    posting_columns = [
        "account_id",
        "transaction_type",
        "amount",
        "transaction_ts",
        "status",
    ]
    return (
        get_latest_records(transactions_df, TRANSACTIONS, posting_columns)
        .filter(col("status") == "SUCCESS")
        .dropna(subset=["account_id", "transaction_ts"])
        .withColumn("amount", parse_money("amount", CORE_MONEY))
        .select(
            "transaction_id",
            "account_id",
            "transaction_ts",
            signed_amount().alias("posted"),
        )
    )

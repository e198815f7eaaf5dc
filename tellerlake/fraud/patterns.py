"""Detect suspicious patterns in account transaction history. High-volume accounts are not excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    explode,
    lit,
    sequence,
    unix_micros,
    when,
)

from tellerlake.functions.clock import DAY, MINUTE, shift_timestamp, utc_date
from tellerlake.functions.money import (
    HIGH_VALUE_THRESHOLD,
    compare_multiples,
    is_high_value,
    parse_money,
)
from tellerlake.functions.postings import is_credit, is_debit, is_posted
from tellerlake.operators.as_of import AsOfJoin
from tellerlake.operators.latest import deduplicate_versions, get_latest_records
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.timeline import RunningAggregate, Timeline
from tellerlake.schemas import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.sources.scratch import materialize

_TRANSACTION_COLUMNS = ("transaction_id", "account_id", "transaction_ts", "amount")


def velocity_bursts(
    fact: DataFrame, span: int = 10 * MINUTE, min_transactions: int = 5
) -> DataFrame:
    """Return transactions whose account has at least ``min_transactions`` in the trailing ``span``."""
    transactions = fact.dropna(subset=["account_id", "transaction_ts"]).select(
        *_TRANSACTION_COLUMNS
    )
    sums = {
        "span_transactions": lit(1),
        "span_amount": col("amount"),
        "amounts": col("amount").isNotNull().cast("int"),
    }
    return (
        Timeline.over(["account_id"], fact, "transaction_ts")
        .trailing(transactions, unix_micros("transaction_ts"), span, sums)
        .filter(col("span_transactions") >= min_transactions)
        .withColumn("span_amount", when(col("amounts") > 0, col("span_amount")))
        .drop("amount", "amounts")
    )


def detect_structuring(
    fact: DataFrame, threshold: int = HIGH_VALUE_THRESHOLD
) -> DataFrame:
    """Find days when an account exceeds the threshold through same-type amounts of 50-100% of it each."""
    is_near_threshold = is_high_value(threshold // 2) & ~is_high_value(threshold)
    return (
        fact.dropna(subset=["account_id", "transaction_ts"])
        .filter(is_near_threshold)
        .groupBy(
            "account_id",
            utc_date("transaction_ts").alias("transaction_date"),
            "transaction_type",
        )
        .agg(
            F.count("*").alias("transactions"),
            F.sum("amount").alias("total_amount"),
            count_distinct("channel").alias("channels"),
            F.min("transaction_ts").alias("first_ts"),
            F.max("transaction_ts").alias("last_ts"),
        )
        .filter("transactions >= 2")
    )


def amount_outliers(
    fact: DataFrame, span: int = 30 * DAY, factor: int = 10, min_history: int = 5
) -> DataFrame:
    """Return transactions above ``factor`` times the account's mean amount over the preceding ``span``."""
    transactions = (
        fact.dropna(subset=["account_id", "transaction_ts"])
        .filter("amount > 0")
        .select(*_TRANSACTION_COLUMNS)
    )
    count = col("history_count")
    total = col("history_amount")
    sums = {"history_count": lit(1), "history_amount": col("amount")}
    return (
        Timeline.over(["account_id"], fact, "transaction_ts")
        .trailing(
            transactions, unix_micros("transaction_ts"), span, sums, exclusive=True
        )
        .filter(
            (count >= min_history)
            & (compare_multiples(col("amount"), count, total, factor) > 0)
        )
        .select(
            *_TRANSACTION_COLUMNS,
            count,
            (total.cast("double") / count).alias("history_mean")
        )
    )


def pass_through(fact: DataFrame, span: int = DAY, min_percent: int = 90) -> DataFrame:
    """Return high-value credits where at least ``min_percent`` of the amount is debited within ``span``."""
    transactions = fact.filter(is_posted()).withColumn(
        "day", utc_date("transaction_ts")
    )
    credits = transactions.filter(is_credit() & is_high_value())
    # High-value credits are rare, so a semi join filters out most debits before the sort.
    days = explode(sequence("day", utc_date(shift_timestamp("transaction_ts", span))))
    candidate_days = materialize(
        credits.select("account_id", days.alias("day")).distinct()
    )
    debits = transactions.filter(is_debit() & (col("amount") > 0)).join(
        candidate_days, ["account_id", "day"], "semi"
    )
    transactions = materialize(
        credits.unionByName(debits).select(
            *_TRANSACTION_COLUMNS, is_debit().alias("is_debit")
        )
    )
    debit_flag = col("is_debit")
    # Shift each credit forward by the span so that its trailing window starts just after the credit.
    position = unix_micros("transaction_ts") + when(debit_flag, 0).otherwise(span)
    sums = {
        "debit_count": debit_flag.cast("int"),
        "debit_amount": when(debit_flag, col("amount")),
    }
    last_debit = {
        "last_debit_ts": RunningAggregate(
            F.max, when(debit_flag, col("transaction_ts"))
        )
    }
    return (
        Timeline.over(["account_id"], transactions, "transaction_ts")
        .trailing(transactions, position, span - 1, sums, folds=last_debit)
        .filter(
            ~debit_flag
            & (
                compare_multiples(col("debit_amount"), 100, col("amount"), min_percent)
                >= 0
            )
        )
        .drop("is_debit")
    )


def duplicate_charges(fact: DataFrame, within: int = MINUTE) -> DataFrame:
    """Return debits made at most ``within`` after a previous debit with the same charge details."""
    charge_keys = ["account_id", "amount", "currency", "channel", "merchant"]
    debits = fact.filter(is_posted() & is_debit() & (col("amount") > 0))
    debits = debits.select("transaction_id", "transaction_ts", *charge_keys)
    return (
        Timeline.over(charge_keys, debits, "transaction_ts")
        .with_previous(debits, "transaction_ts", ties=["transaction_id"])
        .filter(
            unix_micros("transaction_ts") - unix_micros("previous.transaction_ts")
            <= within
        )
        .select(
            "transaction_id",
            "account_id",
            "amount",
            "transaction_ts",
            col("previous.transaction_id").alias("previous_transaction_id"),
            col("previous.transaction_ts").alias("previous_ts"),
        )
    )


def detect_restricted_activity(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return successful transactions made while the account was closed or its owner's KYC was rejected."""
    latest = get_latest_records(
        transactions, TRANSACTIONS, ["account_id", "amount", "transaction_ts", "status"]
    )
    successful = latest.filter("status = 'SUCCESS'").dropna(
        subset=["account_id", "transaction_ts"]
    )
    account_join = AsOfJoin.on("account_id", transactions, accounts, "updated_at")
    restricted_accounts = _find_ever_restricted_accounts(accounts, customers)
    candidates = salted_join(
        successful,
        restricted_accounts,
        account_join.crowded,
        ["transaction_id"],
        "inner",
    )
    candidates = candidates.withColumn("amount", parse_money("amount")).select(
        *_TRANSACTION_COLUMNS
    )
    account_versions = deduplicate_versions(
        accounts, ACCOUNTS, ["customer_id", "status"]
    )
    enriched = account_join.attach(
        candidates,
        "transaction_ts",
        account_versions,
        "updated_at",
        ["customer_id", "status"],
    )
    # Materialize here because hot customer keys can only be detected after the account join.
    enriched = materialize(enriched.withColumnRenamed("status", "account_status"))
    customer_versions = deduplicate_versions(customers, CUSTOMERS, ["kyc_status"])
    return (
        AsOfJoin.on("customer_id", enriched, customers, "updated_at")
        .attach(
            enriched, "transaction_ts", customer_versions, "updated_at", ["kyc_status"]
        )
        .filter("account_status = 'CLOSED' OR kyc_status = 'REJECTED'")
    )


def _find_ever_restricted_accounts(
    accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the small set of accounts that were ever closed or had an owner who ever failed KYC."""
    rejected_customers = (
        customers.filter("kyc_status = 'REJECTED'").select("customer_id").distinct()
    )
    account_owners = accounts.select("account_id", "customer_id").distinct()
    rejected_accounts = salted_join(
        account_owners,
        rejected_customers,
        HotKeys.find(accounts, "customer_id"),
        ["account_id"],
        "semi",
    )
    closed_accounts = accounts.filter("status = 'CLOSED'")
    return materialize(
        closed_accounts.select("account_id")
        .union(rejected_accounts.select("account_id"))
        .distinct()
    )

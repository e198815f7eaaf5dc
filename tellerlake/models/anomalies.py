"""Detect transactions that are anomalous for their account.

Each feature of a transaction gets a surprisal: its negative log-likelihood given the account's
*other* transactions. Estimates for accounts with little history are shrunk towards a bank-wide prior.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    log,
    log1p,
    rint,
    signum,
    trim,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import utc_hour
from tellerlake.operators.ranks import with_rank
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

# Weight of the bank-wide prior, as a pseudo-count of account transactions.
_PRIOR_WEIGHT = 5

# Log amounts are modelled with Student's t, so one extreme amount can't dominate the score.
_DEGREES_OF_FREEDOM = 8

# Variance floor: even for an account with constant amounts, a 10% deviation is not anomalous.
_MIN_VARIANCE = 0.01

_ACTIVITY_KEYS = ("account_id", "time", "channel")
_ACCOUNT_MERCHANT_KEYS = ("account_id", "merchant")
_TOTAL_COLUMNS = ("rows", "visits", "sizes", "size_sum", "size_squares")


def rank_anomalies(fact: DataFrame) -> DataFrame:
    """Score transactions and add ``review_rank``, where 1 is the most anomalous."""
    return with_rank(materialize(score_anomalies(fact)), "anomaly_score", "review_rank")


def score_anomalies(fact: DataFrame) -> DataFrame:
    """Return each account's transactions with per-feature surprisals, their sum and the top contributing feature.

    A missing amount or merchant has zero surprisal; a missing time or channel is treated as its own category.
    """
    transactions = _extract_features(fact)
    activity = materialize(_aggregate_activity(transactions))
    bank = activity.agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
    ).first()
    surprisals = {
        "amount": _amount_surprisal(bank),
        "time": _categorical_surprisal("time_rows", "account_rows", "time_share"),
        "channel": _categorical_surprisal(
            "channel_rows", "account_rows", "channel_share"
        ),
        "merchant": _categorical_surprisal(
            "visits", "account_visits", "merchant_share"
        ),
    }
    columns = {feature: col(f"{feature}_surprise") for feature in surprisals}
    max_surprisal = greatest(*columns.values())
    top_feature = coalesce(
        *(
            when(column == max_surprisal, feature.upper())
            for feature, column in columns.items()
        )
    )
    return (
        _with_feature_frequencies(transactions, activity, bank)
        .withColumns(
            {
                f"{feature}_surprise": _round_to_thousandths(value)
                for feature, value in surprisals.items()
            }
        )
        .select(
            "transaction_id",
            "account_id",
            "transaction_ts",
            "amount",
            _round_to_thousandths(sum(columns.values())).alias("anomaly_score"),
            top_feature.alias("main_reason"),
            *columns.values(),
        )
    )


def _extract_features(fact: DataFrame) -> DataFrame:
    """Extract scoring features: ``size`` is the signed log amount and ``time`` the three-hour bucket of the day."""
    amount = col("amount").cast("double")
    return fact.filter(col("account_id").isNotNull()).select(
        "transaction_id",
        "account_id",
        "transaction_ts",
        "amount",
        (signum(amount) * log1p(F.abs(amount))).alias("size"),
        coalesce(floor(utc_hour("transaction_ts") / 3), lit(-1)).alias("time"),
        *(
            coalesce(upper(trim(name)), lit("")).alias(name)
            for name in ("channel", "merchant")
        ),
    )


def _aggregate_activity(transactions: DataFrame) -> DataFrame:
    """Aggregate by account, time bucket and channel. Even the busiest account yields only a few dozen rows."""
    return transactions.groupBy(*_ACTIVITY_KEYS).agg(
        F.count("*").alias("rows"),
        count_if(col("merchant") != "").alias("visits"),
        F.count("size").alias("sizes"),
        F.sum("size").alias("size_sum"),
        F.sum(_squared(col("size"))).alias("size_squares"),
    )


def _with_feature_frequencies(
    transactions: DataFrame, activity: DataFrame, bank: Row
) -> DataFrame:
    """Add the account-level and bank-wide frequency of each feature value, plus the account's totals."""
    purchases = transactions.filter("merchant != ''")
    merchant_counts = materialize(
        purchases.groupBy(*_ACCOUNT_MERCHANT_KEYS).agg(F.count("*").alias("visits"))
    )
    jobs = [
        partial(_compute_bank_shares, activity, "time", "rows", bank),
        partial(_compute_bank_shares, activity, "channel", "rows", bank),
        partial(_compute_bank_shares, merchant_counts, "merchant", "visits", bank),
        partial(HotKeys.find, transactions, *_ACTIVITY_KEYS),
        partial(HotKeys.find, purchases, *_ACCOUNT_MERCHANT_KEYS),
    ]
    (
        time_shares,
        channel_shares,
        merchant_shares,
        hot_activity_keys,
        hot_merchant_keys,
    ) = run_in_parallel(transactions.sparkSession, jobs)

    account_window = Window.partitionBy("account_id")
    account_stats = activity.select(
        *_ACTIVITY_KEYS,
        *(
            F.sum(name).over(account_window).alias(f"account_{name}")
            for name in _TOTAL_COLUMNS
        ),
        F.sum("rows").over(Window.partitionBy("account_id", "time")).alias("time_rows"),
        F.sum("rows")
        .over(Window.partitionBy("account_id", "channel"))
        .alias("channel_rows"),
    )
    account_stats = account_stats.join(time_shares, "time").join(
        channel_shares, "channel"
    )
    purchases = salted_join(
        purchases,
        merchant_counts.join(merchant_shares, "merchant"),
        hot_merchant_keys,
        ["transaction_id"],
    )
    transactions = purchases.unionByName(
        transactions.filter("merchant = ''"), allowMissingColumns=True
    )
    return salted_join(
        transactions, account_stats, hot_activity_keys, ["transaction_id"]
    )


def _compute_bank_shares(
    counts: DataFrame, trait: str, count: str, bank: Row
) -> DataFrame:
    """Compute each value's share of the bank-wide total. Materialized so Spark can broadcast it if it is small."""
    return materialize(
        counts.groupBy(trait).agg(
            (F.sum(count) / (bank[count] or 1)).alias(f"{trait}_share")
        )
    )


def _amount_surprisal(bank: Row) -> Column:
    """Score the log amount against the account's leave-one-out mean and variance, shrunk towards the bank's."""
    bank_mean = round(bank.size_sum / (bank.sizes or 1), 6)
    bank_variance = round(bank.size_squares / (bank.sizes or 1) - bank_mean**2, 6)
    log_amount = col("size")
    other_count = col("account_sizes") - 1
    other_sum = col("account_size_sum") - log_amount
    other_sum_squares = col("account_size_squares") - _squared(log_amount)
    squared_deviations = other_sum_squares - zeroifnull(
        try_divide(_squared(other_sum), other_count)
    )
    mean = (other_sum + bank_mean) / (other_count + 1)
    variance = greatest(
        (squared_deviations + _PRIOR_WEIGHT * bank_variance)
        / (other_count + _PRIOR_WEIGHT),
        lit(_MIN_VARIANCE),
    )
    return (
        (_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(_squared(log_amount - mean) / variance / _DEGREES_OF_FREEDOM)
    )


def _categorical_surprisal(count_col: str, total_col: str, prior_col: str) -> Column:
    return -log(
        (col(count_col) - 1 + _PRIOR_WEIGHT * col(prior_col))
        / (col(total_col) - 1 + _PRIOR_WEIGHT)
    )


def _squared(value: Column) -> Column:
    return value * value


def _round_to_thousandths(surprisal: Column) -> Column:
    # Round off floating-point noise that depends on summation order.
    return rint(zeroifnull(surprisal) * 1000) / 1000

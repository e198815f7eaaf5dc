"""Predict which transactions will fail."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from tellerlake.functions.clock import utc_hour
from tellerlake.functions.money import HIGH_VALUE_THRESHOLD
from tellerlake.models.scorecard import (
    Scorecard,
    bin_numeric,
    bin_categorical,
    count_bins,
)
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

_AMOUNT_EDGES = (
    50,
    150,
    400,
    1_000,
    3_000,
    8_000,
    20_000,
    50_000,
    HIGH_VALUE_THRESHOLD,
    3 * HIGH_VALUE_THRESHOLD,
)

# Bin edges for an account's failure rate, as a multiple of the bank-wide rate.
_RISK_EDGES = (0.55, 0.75, 1.3, 1.7, 2.3, 3.0)

# Pseudo-count for smoothing an account's failure rate towards the bank-wide rate.
_PRIOR_TRANSACTIONS = 20


def score_failures(fact: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on successful and failed transactions before ``cutoff``, and score those at or after it.

    The features are channel, type, amount, hour and the account's failure rate before the cutoff.
    Training rows use a leave-one-out failure rate to avoid target leakage.
    """
    labelled = fact.filter(col("status").isin("SUCCESS", "FAILED"))
    labelled = labelled.withColumn("failed", col("status") == "FAILED")
    is_training = col("transaction_ts") < cutoff
    history = materialize(
        labelled.filter(is_training)
        .groupBy("account_id")
        .agg(count("*").alias("attempts"), count_if("failed").alias("failures"))
    )
    attempts, failures = history.agg(F.sum("attempts"), F.sum("failures")).first()
    bank_rate = ((failures or 0) + 1) / ((attempts or 0) + 2)

    other_attempts = zeroifnull(col("attempts") - is_training.cast("int"))
    other_failures = zeroifnull(
        col("failures") - (is_training & col("failed")).cast("int")
    )
    relative_risk = (other_failures / bank_rate + _PRIOR_TRANSACTIONS) / (
        other_attempts + _PRIOR_TRANSACTIONS
    )
    features = {
        "channel": bin_categorical("channel"),
        "type": bin_categorical("transaction_type"),
        "hour": bin_categorical(utc_hour("transaction_ts")),
        "amount": bin_numeric(col("amount").cast("double"), _AMOUNT_EDGES),
        "account_risk": bin_numeric(relative_risk, _RISK_EDGES),
    }
    enriched = salted_join(
        labelled, history, HotKeys.find(fact, "account_id"), ["transaction_ts"]
    )
    counts = count_bins(enriched.filter(is_training), features, "failed")
    scorecard = Scorecard.fit(
        counts, features, open_ended=["channel", "type"], shrinkage=5.0
    )
    scored = scorecard.score(
        enriched.filter(~is_training).withColumns(features), "failure_probability"
    )
    return scored.select("transaction_id", "failed", "failure_probability")

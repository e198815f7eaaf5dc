"""Predict which active accounts will close."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, lit, pmod, try_divide

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.clock import start_of_day, utc_date
from tellerlake.models.scorecard import (
    Features,
    Scorecard,
    bin_numeric,
    bin_categorical,
    count_bins,
)
from tellerlake.operators.scd2 import get_current_versions
from tellerlake.schemas import DIM_ACCOUNT
from tellerlake.sources.scratch import materialize


def score_closures(
    dim_account: DataFrame,
    fact: DataFrame,
    accounts: DataFrame,
    as_of: date,
    folds: int = 5,
) -> DataFrame:
    """Score accounts active on ``as_of`` using point-in-time features, alongside the actual ``closed`` label.

    ``accounts`` holds the landing table's versions and is used only for the label. Each fold is scored
    by a model trained on the other folds, so the scores reflect out-of-sample performance.
    """
    labelled_accounts = materialize(
        _build_labelled_accounts(dim_account, fact, accounts, as_of).withColumn(
            "fold", pmod("account_id", lit(folds)).cast("int")
        )
    )
    features = _closure_features(as_of)
    counts = count_bins(labelled_accounts, features, "closed", "fold")

    def score_fold(fold: int) -> DataFrame:
        scorecard = Scorecard.fit(
            counts.filter(col("fold") != fold), features, open_ended=["type"]
        )
        scored = scorecard.score(
            labelled_accounts.filter(col("fold") == fold).withColumns(features),
            "closure_probability",
        )
        return scored.select("account_id", "fold", "closed", "closure_probability")

    return reduce(
        DataFrame.union,
        run_in_parallel(
            labelled_accounts.sparkSession,
            [partial(score_fold, fold) for fold in range(folds)],
        ),
    )


def _build_labelled_accounts(
    dim_account: DataFrame, fact: DataFrame, accounts: DataFrame, as_of: date
) -> DataFrame:
    active_accounts = dim_account.filter("status = 'ACTIVE'")
    activity = (
        fact.filter(col("transaction_ts") < start_of_day(as_of))
        .groupBy("account_id")
        .agg(
            count("*").alias("transactions"),
            F.max("transaction_ts").alias("last_transaction_ts"),
            try_divide(count_if(col("status") == "FAILED"), count("status")).alias(
                "failure_rate"
            ),
        )
    )
    closures = accounts.filter(
        (col("status") == "CLOSED") & (col("updated_at") >= start_of_day(as_of))
    )
    return (
        get_current_versions(
            active_accounts, DIM_ACCOUNT, "account_type", "opened_date"
        )
        .join(activity, "account_id", "left")
        .join(
            closures.select("account_id", lit(True).alias("closed")).distinct(),
            "account_id",
            "left",
        )
        .fillna({"closed": False})
    )


def _closure_features(as_of: date) -> Features:
    as_of_date = lit(as_of)
    return {
        "idle_days": bin_numeric(
            date_diff(as_of_date, utc_date("last_transaction_ts")), (7, 14, 21, 30, 42)
        ),
        "activity": bin_numeric(col("transactions"), (4, 10, 25)),
        "failures": bin_numeric(col("failure_rate"), (0.25,)),
        "age": bin_numeric(date_diff(as_of_date, "opened_date"), (90,)),
        "type": bin_categorical("account_type"),
    }

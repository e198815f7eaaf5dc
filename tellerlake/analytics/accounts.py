"""Account ledgers, statements, average balances and dormancy. No currency conversion is applied."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    trunc,
    unix_micros,
    when,
)

from tellerlake.functions.clock import start_of_day, utc_date, utc_month
from tellerlake.functions.money import CORE_MONEY, subtract_money
from tellerlake.functions.postings import (
    sum_amount_where,
    is_credit,
    is_debit,
    is_posted,
    signed_amount,
)
from tellerlake.operators.periods import fill_gaps, with_last_day
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.operators.timeline import RunningAggregate, Timeline
from tellerlake.plans.backfills import end_of_day_states


def build_running_ledger(fact: DataFrame) -> DataFrame:
    """Return posted transactions with an entry number and running net movement per account."""
    entries = fact.filter(is_posted()).select(
        "transaction_id",
        "account_id",
        "transaction_ts",
        signed_amount().alias("signed_amount"),
    )
    running_aggs = {
        "entry_no": RunningAggregate(F.sum, lit(1)),
        "running_net": RunningAggregate(F.sum, col("signed_amount")),
    }
    timeline = Timeline.over(["account_id"], fact, "transaction_ts")
    return timeline.running(
        entries, unix_micros("transaction_ts"), running_aggs, ties=["transaction_id"]
    )


def build_monthly_statement(fact: DataFrame) -> DataFrame:
    """Return monthly credits, debits and cumulative net movement per account, including inactive months."""
    monthly_totals = (
        fact.filter(is_posted())
        .groupBy("account_id", utc_month("transaction_ts").alias("month_start"))
        .agg(
            count("*").alias("entries"),
            sum_amount_where(is_credit()).alias("credits"),
            sum_amount_where(is_debit()).alias("debits"),
        )
    )
    monthly_net = subtract_money(col("credits"), col("debits"))
    closing_net = F.sum(monthly_net).over(
        Window.partitionBy("account_id").orderBy("month_start")
    )
    return (
        fill_gaps(monthly_totals, ["account_id"], "month_start", "MONTH")
        .withColumn("closing_net", closing_net)
        .withColumn("opening_net", subtract_money(col("closing_net"), monthly_net))
        .select(
            "account_id",
            "month_start",
            "entries",
            "opening_net",
            "credits",
            "debits",
            "closing_net",
        )
    )


def compute_average_daily_balance(
    accounts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute the average and minimum end-of-day balance per account and month over a date range.

    Each balance is weighted by the number of days it was in effect, which avoids exploding to one
    row per day. Days with a null or unparseable balance are excluded.
    """
    balance_periods = with_last_day(
        end_of_day_states(accounts, start_date, end_date), ["account_id"], end_date
    )
    months = sequence(trunc("first_day", "month"), "last_day", expr("INTERVAL 1 MONTH"))
    day_diff = date_diff(
        least("last_day", last_day("month_start")), greatest("first_day", "month_start")
    )
    weighted_balance_sum = F.sum(col("balance").cast(CORE_MONEY) * col("days"))
    return (
        balance_periods.filter(col("balance").isNotNull())
        .withColumn("month_start", explode(months))
        .withColumn("days", day_diff + 1)
        .groupBy("account_id", "month_start")
        .agg(
            F.sum("days").alias("days_counted"),
            (weighted_balance_sum.cast("double") / F.sum("days")).alias(
                "average_balance"
            ),
            F.min("balance").alias("min_balance"),
            F.sum(when(col("balance") < 0, col("days")).otherwise(0)).alias(
                "days_negative"
            ),
        )
    )


def dormant_accounts(
    dim_account: DataFrame, fact: DataFrame, report_date: date, max_idle_days: int = 60
) -> DataFrame:
    """Return active accounts idle for over ``max_idle_days``, using the opening date if they never transacted."""
    last_activity = (
        fact.filter(col("transaction_ts") < start_of_day(report_date))
        .groupBy("account_id")
        .agg(F.max("transaction_ts").alias("last_transaction_ts"))
    )
    active_accounts = dim_account.filter("is_current AND status = 'ACTIVE'")
    idle_days = date_diff(
        lit(report_date), coalesce(utc_date("last_transaction_ts"), "opened_date")
    )
    return (
        salted_join(
            active_accounts,
            last_activity,
            HotKeys.find(active_accounts, "account_id"),
            ["account_sk"],
        )
        .withColumn("idle_days", idle_days)
        .filter(col("idle_days") > max_idle_days)
        .select(
            "account_sk",
            "account_id",
            "customer_id",
            "account_type",
            "last_transaction_ts",
            "idle_days",
        )
    )

"""Entry points that train and apply each model on an extract."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.models import anomalies, closures, failures, forecast, segments
from tellerlake.schemas import ACCOUNTS, DIM_ACCOUNT, FACT_TRANSACTIONS
from tellerlake.sources.extract import QUARTER_START, open_tables


def transaction_failure_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict the failure probability of each transaction from ``cutoff`` onwards, training on earlier ones."""
    return failures.score_failures(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS), cutoff
    )


def account_closure_model(
    spark: SparkSession, data_dir: str, as_of: date = QUARTER_START
) -> DataFrame:
    """Return the cross-validated probability that each active account closes in the next quarter."""
    tables = (DIM_ACCOUNT.table, FACT_TRANSACTIONS, ACCOUNTS.landing)
    return closures.score_closures(
        *map(open_tables(spark, data_dir).read, tables), as_of
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by transaction volume and channel mix."""
    return segments.segment_customers(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 1, 1),
    last: date = date(2025, 3, 17),
) -> DataFrame:
    """Return forecast and actual daily counts per channel for the two weeks after the training period."""
    fact = open_tables(spark, data_dir).read_days(
        FACT_TRANSACTIONS, first, last + timedelta(days=14)
    )
    return forecast.forecast_volume(fact, first, last, horizon=14)


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction is for its account, and rank it for review."""
    return anomalies.rank_anomalies(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )

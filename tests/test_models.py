"""Test that the models outperform a baseline on held-out data and are deterministic."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tellerlake.catalog import QUERIES
from tellerlake.models.anomalies import rank_anomalies
from tellerlake.models.closures import score_closures
from tellerlake.models.failures import score_failures
from tellerlake.models.forecast import forecast_volume
from tellerlake.models.segments import segment_customers
from tellerlake.schemas import ACCOUNTS, DIM_ACCOUNT, FACT_TRANSACTIONS
from tellerlake.sources.extract import Extract
from tests.building import assert_rows, at, count_row_occurrences, make_df
from tests.comparing import get_extract_dir, table_rows

MARCH = at("2025-03-01")
FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2025, 3, 17)


@pytest.fixture
def on_sample(spark):
    return (
        lambda name: QUERIES[name](spark, get_extract_dir("sf0.1"))
        .toArrow()
        .to_pandas()
    )


@pytest.fixture
def sample_fact():
    return table_rows(get_extract_dir("sf0.1"), "fact_transactions")


@pytest.fixture
def odd_fact(spark, odd_dir):
    return Extract(spark, odd_dir).read(FACT_TRANSACTIONS)


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_failure_model_outperforms_channel_rate_baseline(on_sample, sample_fact):
    fact = pd.DataFrame(sample_fact).query("status in ('SUCCESS', 'FAILED')")
    train_df = fact[fact.transaction_ts < MARCH].eval("failed = status == 'FAILED'")

    scored = on_sample("transaction_failure_model").merge(fact, on="transaction_id")

    channel_rates = scored.channel.map(
        train_df.groupby("channel").failed.mean()
    ).fillna(0)
    baseline_auc = compute_roc_auc(scored.failed, channel_rates)
    assert len(scored) == (fact.transaction_ts >= MARCH).sum()
    assert (
        compute_roc_auc(scored.failed, scored.failure_probability)
        >= baseline_auc + 0.05
    )
    assert scored.failure_probability.mean() == pytest.approx(
        train_df.failed.mean(), rel=0.35
    )


def test_failure_scores_are_independent_of_holdout_labels_and_row_order(odd_fact):
    is_holdout_success = (col("transaction_ts") >= MARCH) & (col("status") == "SUCCESS")
    relabeled = odd_fact.withColumn(
        "status", when(is_holdout_success, "FAILED").otherwise(col("status"))
    )

    scores, relabeled_scores = (
        count_row_occurrences(
            score_failures(fact, MARCH), "transaction_id failure_probability"
        )
        for fact in (odd_fact, relabeled.repartition(3))
    )

    assert scores == relabeled_scores
    assert scores and all(0 < probability < 1 for _, probability in scores)


def test_closure_model_predicts_closures(on_sample):
    scored = on_sample("account_closure_model")

    assert scored.account_id.is_unique
    assert compute_roc_auc(scored.closed, scored.closure_probability) >= 0.68
    assert scored.closure_probability.mean() == pytest.approx(
        scored.closed.mean(), rel=0.25
    )


def test_closure_scores_do_not_leak_labels_from_own_fold(spark, odd_dir, odd_fact):
    dimension, accounts = map(
        Extract(spark, odd_dir).read, (DIM_ACCOUNT.table, ACCOUNTS.landing)
    )

    def score_first_fold(landing_df):
        scored = score_closures(
            dimension, odd_fact, landing_df, date(2025, 4, 1), folds=2
        )
        return count_row_occurrences(
            scored.where("fold = 0"), "account_id closure_probability"
        )

    scores = score_first_fold(accounts)
    assert scores == score_first_fold(accounts.where("pmod(account_id, 2) = 1"))
    assert scores and all(0 < probability < 1 for _, probability in scores)


def test_segmentation_converges_to_compact_clusters(on_sample):
    customers = on_sample("customer_segments")

    features = customers.drop(columns=["customer_id", "segment"])
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(customers.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(customers)), customers.segment].sum()
        <= 0.55 * (scaled**2).sum().sum()
    )


def test_segmentation_is_deterministic(spark, odd_dir):
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "5")

    segments, rerun_segments = (
        count_row_occurrences(QUERIES["customer_segments"](session, odd_dir))
        for session in (spark, other_session)
    )

    assert segments == rerun_segments


@pytest.mark.parametrize("kinds", [0, 1, 2])
def test_segment_count_is_capped_by_distinct_customer_profiles(spark, kinds):
    rows = [(customer, Decimal(1 + customer % kinds)) for customer in range(6 * kinds)]
    fact = make_df(spark, FACT_TRANSACTIONS.columns, "customer_id amount", rows)

    assert (
        list(
            count_row_occurrences(
                segment_customers(fact, restarts=1), "segment"
            ).values()
        )
        == [6] * kinds
    )


def test_forecast_outperforms_daily_mean_baseline(on_sample, sample_fact):
    channel_dates = [
        (row["channel"], row["transaction_ts"].date())
        for row in sample_fact
        if row["transaction_ts"]
    ]
    train_counts = Counter(
        channel for channel, day in channel_dates if FIRST_DAY <= day <= LAST_DAY
    )

    result = on_sample("daily_volume_forecast")

    actual = result.actual_transactions
    counts = Counter(channel_dates)
    daily_mean = result.channel.map(train_counts) / ((LAST_DAY - FIRST_DAY).days + 1)
    assert list(actual) == [
        counts[key] for key in zip(result.channel, result.forecast_date)
    ]
    assert (result.forecast_transactions - actual).abs().sum() <= 0.8 * (
        daily_mean - actual
    ).abs().sum()


def test_forecast_does_not_leak_future_data(odd_fact):
    history = odd_fact.where(col("transaction_ts") < at("2025-03-18"))

    forecast, history_only_forecast = (
        count_row_occurrences(
            forecast_volume(fact, FIRST_DAY, LAST_DAY),
            "channel forecast_date forecast_transactions",
        )
        for fact in (odd_fact, history)
    )

    assert forecast == history_only_forecast
    assert forecast and all(count >= 0 for _, _, count in forecast)


def test_injected_anomalies_rank_first_with_expected_reason(spark):
    noon = at("2025-01-01 12:00")
    typical_values = (Decimal(100), "UPI", "MART")
    normal_rows = [
        (
            f"{account}-{day}",
            account,
            noon + timedelta(day),
            Decimal(90 + day),
            "UPI",
            "MART",
        )
        for account in (1, 2, 3, 4)
        for day in range(30)
    ]
    anomalies = [
        ("AMOUNT", 1, noon, Decimal(90_000), "UPI", "MART"),
        ("TIME", 2, noon - timedelta(hours=9), *typical_values),
        ("CHANNEL", 3, noon, Decimal(100), "ATM", "MART"),
        ("MERCHANT", 4, noon, Decimal(100), "UPI", "CASINO"),
    ]
    column_names = "transaction_id account_id transaction_ts amount channel merchant"

    ranked = rank_anomalies(
        make_df(spark, FACT_TRANSACTIONS.columns, column_names, normal_rows + anomalies)
    )

    expected = [(reason, reason) for reason, *_ in anomalies]
    assert_rows(
        ranked.where("review_rank <= 4"), "transaction_id main_reason", expected
    )


def test_every_transaction_with_account_id_gets_finite_anomaly_score(
    spark, odd_dir, odd_fact
):
    scores = count_row_occurrences(
        QUERIES["transaction_anomaly_scores"](spark, odd_dir),
        "transaction_id anomaly_score",
    )

    assert scores.total() == len(scores) == odd_fact.dropna(subset="account_id").count()
    assert all(0 <= score < float("inf") for _, score in scores)


def test_failure_model_handles_high_cardinality_channels(spark):
    def get_failure_count(channel: int) -> int:
        return {60: 90, 61: 1}.get(channel, 30)

    rows = [
        (
            f"{channel}/{i}",
            f"c{channel}",
            "FAILED" if i < get_failure_count(channel) else "SUCCESS",
            at("2025-02-01"),
        )
        for channel in range(70)
        for i in range(160 - channel)
    ]
    rows += [(name, name, "SUCCESS", MARCH) for name in ("c60", "c61", "unseen")]
    fact = make_df(
        spark,
        FACT_TRANSACTIONS.columns,
        "transaction_id channel status transaction_ts",
        rows,
    )

    scores = dict(
        score_failures(fact, MARCH)
        .select("transaction_id", "failure_probability")
        .collect()
    )

    assert scores["c61"] < 0.1 < 0.2 < scores["unseen"] < 0.35 < 0.7 < scores["c60"]

"""Test approximate queries and risk propagation against brute force on sample and edge-case data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tellerlake.analytics import queries as analytics
from tellerlake.fraud import queries as fraud
from tests.building import collect_records
from tests.comparing import get_extract_dir, table_rows


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_extract_dir("sf0.1")


def group_fact_values(data_dir, column, key_fn):
    """Group a fact column's non-null values by ``key_fn(row, date)``, skipping rows with no timestamp."""
    groups = defaultdict(list)
    for row in table_rows(data_dir, "fact_transactions"):
        if row[column] is not None and row["transaction_ts"]:
            groups[key_fn(row, row["transaction_ts"].date())].append(row[column])
    return groups


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_accounts(spark, data_dir):
    accounts = group_fact_values(
        data_dir, "account_id", lambda row, day: (day, row["channel"])
    )

    result = analytics.approx_active_accounts(spark, data_dir).collect()

    expected = {
        group: (len(ids), approx_count(len(set(ids))))
        for group, ids in accounts.items()
    }
    assert {row[:2]: row[2:] for row in result} == expected


def test_rolling_active_customers(spark, data_dir):
    customers = group_fact_values(data_dir, "customer_id", lambda _, day: day)

    result = analytics.approx_rolling_active_customers(spark, data_dir).collect()

    def count_active(day, window_days):
        return approx_count(
            len(
                {
                    c
                    for offset in range(window_days)
                    for c in customers.get(day - timedelta(offset), ())
                }
            )
        )

    expected = {
        day: (len(ids), *(count_active(day, n) for n in (1, 7, 30)))
        for day, ids in customers.items()
    }
    assert {row[0]: row[1:] for row in result} == expected


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts = group_fact_values(
        data_dir, "amount", lambda row, day: (day.replace(day=1), row["channel"])
    )

    result = collect_records(analytics.approx_amount_quantiles(spark, data_dir))

    assert len(result) == len(amounts)
    for row in result:
        ordered = sorted(amounts[row["month_start"], row["channel"]])
        assert row["transactions"] == len(ordered)
        for name, quantile in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            lower_rank = bisect_left(ordered, row[name])
            upper_rank = bisect_right(ordered, row[name])
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.002) * len(ordered) and upper_rank >= (
                quantile - 0.002
            ) * len(ordered)


def test_heavy_hitters(spark, data_dir):
    events = table_rows(data_dir, "bronze_streaming_transactions")
    expected = []
    for kind, column in (("ACCOUNT", "account_id"), ("MERCHANT", "merchant")):
        counts = Counter(
            str(event[column]) for event in events if event[column] is not None
        )
        total = counts.total()
        expected += [
            (kind, item, count, total)
            for item, count in counts.items()
            if count * 200 >= total
        ]

    assert sorted(
        map(tuple, analytics.approx_heavy_hitters(spark, data_dir).collect())
    ) == sorted(expected)


def test_risk_propagation(spark, data_dir):
    fact = table_rows(data_dir, "fact_transactions")
    weights = defaultdict(Counter)
    for row in fact:
        if row["account_id"] is not None and row["merchant"]:
            account = ("ACCOUNT", str(row["account_id"]))
            merchant = ("MERCHANT", row["merchant"])
            weights[account][merchant] += 1
            weights[merchant][account] += 1
    seeds = {
        ("ACCOUNT", str(r["account_id"])) for r in fact if (r["amount"] or 0) > 100_000
    } & set(weights)
    scores = seed_scores = {node: (node in seeds) / len(seeds) for node in weights}
    for _ in range(20):
        per_weight = {
            node: score / weights[node].total() for node, score in scores.items()
        }
        scores = {
            node: 0.15 * seed_scores[node]
            + 0.85 * sum(per_weight[neighbor] * n for neighbor, n in edges.items())
            for node, edges in weights.items()
        }

    result = fraud.fraud_risk_propagation(spark, data_dir).collect()

    assert len(result) == len(scores)
    assert {row[:2]: row.score for row in result} == pytest.approx(scores, rel=1e-9)

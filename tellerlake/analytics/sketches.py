"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    when,
)

from tellerlake.functions.clock import utc_date, utc_month
from tellerlake.functions.money import MONEY
from tellerlake.operators.merge import merge
from tellerlake.schemas import TableSpec
from tellerlake.sources.scratch import materialize
from tellerlake.sources.warehouse import Warehouse

# HyperLogLog with 2**14 registers has a standard error of 0.8% and takes at most 16 kB.
_HLL_LG_REGISTERS = 14

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

DAILY_CUSTOMER_SKETCHES = TableSpec(
    "gold",
    "daily_customer_sketches",
    {"activity_date": "date", "transactions": "bigint", "customers": "binary"},
)


def estimate_active_accounts(fact: DataFrame) -> DataFrame:
    """Count transactions and estimate distinct accounts per day and channel."""
    estimate = hll_sketch_estimate(hll_sketch_agg("account_id", _HLL_LG_REGISTERS))
    return (
        fact.dropna(subset=["account_id", "transaction_ts"])
        .groupBy(utc_date("transaction_ts").alias("transaction_date"), "channel")
        .agg(count("*").alias("transactions"), estimate.alias("active_accounts"))
    )


def store_customer_sketches(warehouse: Warehouse, fact: DataFrame) -> None:
    """Upsert one HLL sketch per day. Existing sketches are replaced, so ``fact`` must contain complete days."""
    sketches = (
        fact.dropna(subset=["customer_id", "transaction_ts"])
        .groupBy(utc_date("transaction_ts").alias("activity_date"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("customer_id", _HLL_LG_REGISTERS).alias("customers"),
        )
    )
    merge(warehouse.table(DAILY_CUSTOMER_SKETCHES), sketches, col("activity_date"))


def estimate_rolling_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Merge daily sketches to estimate distinct customers over rolling windows ending on each active day."""
    day_offsets = explode(sequence(lit(0), lit(max(window_days) - 1)))
    age = col("age")
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(age < days, col("customers")), True)
        ).alias(f"active_{days}d")
        for days in window_days
    ]
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(date_add("activity_date", age).alias("activity_date"))
        .agg(
            F.max(when(age == 0, col("transactions"))).alias("transactions"), *estimates
        )
        .dropna(subset="transactions")
    )


def estimate_amount_quantiles(fact: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Return observed amounts near p50, p95 and p99 per month and channel, with rank error up to 1/accuracy."""
    amounts = fact.dropna(subset=["amount", "transaction_ts"]).select(
        struct(utc_month("transaction_ts").alias("month_start"), "channel").alias(
            "group"
        ),
        "amount",
        col("amount").cast("double").alias("double"),
    )
    approx_quantiles = percentile_approx("double", list(_QUANTILES.values()), accuracy)
    estimates = materialize(
        amounts.groupBy("group")
        .agg(count("*").alias("transactions"), approx_quantiles.alias("doubles"))
        .select("group", "transactions", posexplode("doubles").alias("slot", "double"))
    )
    # The sketch stores doubles. Amounts under a million have at most 15 digits and round-trip losslessly;
    # the few larger ones are joined back to the source rows to recover the exact decimal.
    large_amounts = amounts.filter(~col("amount").between(-(10**6), 10**6)).join(
        estimates, ["group", "double"]
    )
    candidates = large_amounts.unionByName(estimates, allowMissingColumns=True)

    def resolve_quantile(index: int) -> Column:
        exact, approx = (
            F.min(when(col("slot") == index, col(name)))
            for name in ("amount", "double")
        )
        return coalesce(exact, approx.try_cast(MONEY))

    quantiles = [
        resolve_quantile(index).alias(name) for index, name in enumerate(_QUANTILES)
    ]
    return candidates.groupBy("group.month_start", "group.channel", "transactions").agg(
        *quantiles
    )


def find_heavy_hitters(events: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return accounts and merchants that make up at least ``min_support`` of their column's non-null values.

    The first pass finds a bounded candidate set guaranteed to contain every heavy hitter. The second
    counts only those candidates individually, so the long tail is never shuffled.
    """

    def count_candidates(kind: str, column: str) -> DataFrame:
        values = events.select(column).dropna()
        candidates = values.freqItems([column], support=min_support / 2).first()[0]
        item = when(col(column).isin(candidates), col(column))
        grouped = values.groupBy(
            lit(kind).alias("kind"), item.cast("string").alias("item")
        )
        return grouped.agg(count("*").alias("estimated_rows"))

    return (
        count_candidates("ACCOUNT", "account_id")
        .union(count_candidates("MERCHANT", "merchant"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("kind"))
        )
        .filter(
            col("item").isNotNull()
            & (col("estimated_rows") / col("total_rows") >= min_support)
        )
    )

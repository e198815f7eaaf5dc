"""Reports on transaction volumes, merchants and status transitions, plus audit sampling."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    conv,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    grouping_id,
    lag,
    lit,
    row_number,
    sha2,
    shiftright,
    struct,
    substring,
    trim,
    try_divide,
    unix_micros,
    zeroifnull,
)

from tellerlake.functions.clock import SECOND, utc_date, utc_month
from tellerlake.functions.money import is_high_value
from tellerlake.functions.postings import is_debit
from tellerlake.functions.text import trim_upper
from tellerlake.operators.latest import deduplicate_versions
from tellerlake.operators.periods import fill_gaps
from tellerlake.operators.ranks import (
    ceil_div,
    log_bucket,
    take_lowest_per_group,
    values_at_ranks,
)
from tellerlake.operators.timeline import Timeline
from tellerlake.schemas import TRANSACTIONS
from tellerlake.sources.scratch import materialize


def compute_summary_subtotals(fact: DataFrame) -> DataFrame:
    """Aggregate transaction count, amount and distinct accounts by month, channel and type, with all subtotals.

    The grouping sets expand their input eightfold, so it is pre-aggregated. Distinct counts are not
    additive, so accounts are counted exactly with mergeable bitmaps, one per block of 64 consecutive ids.
    """
    group_cols = ["month_start", "channel", "transaction_type"]
    sums = [F.sum(name).alias(name) for name in ("total_transactions", "total_amount")]
    bitmap_union = bit_or("bits").alias("bits")
    detail_rows = fact.withColumns(
        {
            "month_start": utc_month("transaction_ts"),
            "total_transactions": lit(1),
            "total_amount": col("amount"),
            "block": shiftright("account_id", 6),
            "bits": expr("shiftleft(1L, int(account_id & 63))"),
        }
    )
    grouping_sets = [
        ["block", *subset]
        for size in range(len(group_cols) + 1)
        for subset in combinations(group_cols, size)
    ]
    return (
        detail_rows.groupBy("block", *group_cols)
        .agg(*sums, bitmap_union)
        .groupingSets(grouping_sets, "block", *group_cols)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums, bitmap_union)
        .groupBy("rolled_up", *group_cols)
        .agg(*sums, zeroifnull(F.sum(bit_count("bits"))).alias("accounts"))
    )


def compute_channel_trend(fact: DataFrame) -> DataFrame:
    """Compute daily volume, week-over-week change and rolling seven-day failure rate per channel."""
    daily_counts = (
        fact.dropna(subset=["channel", "transaction_ts"])
        .groupBy("channel", utc_date("transaction_ts").alias("transaction_date"))
        .agg(
            count("*").alias("transactions"),
            count("status").alias("decided"),
            count_if(col("status") == "FAILED").alias("failed"),
        )
    )
    channel_window = Window.partitionBy("channel").orderBy("transaction_date")
    window_7d = channel_window.rowsBetween(-6, Window.currentRow)
    return fill_gaps(daily_counts, ["channel"], "transaction_date", "DAY").select(
        "channel",
        "transaction_date",
        "transactions",
        F.sum("transactions").over(window_7d).alias("transactions_7d"),
        (col("transactions") - lag("transactions", 7).over(channel_window)).alias(
            "week_change"
        ),
        try_divide(
            F.sum("failed").over(window_7d), F.sum("decided").over(window_7d)
        ).alias("failure_rate_7d"),
    )


def get_top_merchants(fact: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's ``top_n`` merchants by customer spend, with their share of the monthly total."""
    merchant_spend = (
        fact.filter(
            is_debit() & (col("amount") > 0) & col("transaction_ts").isNotNull()
        )
        .filter(trim("merchant") != "")
        .groupBy(
            utc_month("transaction_ts").alias("month_start"),
            trim_upper("merchant").alias("merchant"),
        )
        .agg(
            F.sum("amount").alias("spend"),
            count("*").alias("transactions"),
            count_distinct("customer_id").alias("customers"),
        )
    )
    merchant_spend = materialize(merchant_spend)
    monthly_totals = merchant_spend.groupBy("month_start").agg(
        F.sum("spend").cast("double").alias("all_spend")
    )
    # Filter immediately after ranking so that each task shuffles only its local top N.
    rank = row_number().over(
        Window.partitionBy("month_start").orderBy(desc("spend"), "merchant")
    )
    top_merchants = merchant_spend.withColumn("place", rank).filter(
        col("place") <= top_n
    )
    share = col("spend").cast("double") / col("all_spend")
    return top_merchants.join(monthly_totals, "month_start").select(
        "month_start",
        "place",
        "merchant",
        "spend",
        "transactions",
        "customers",
        share.alias("spend_share"),
    )


def compute_status_transitions(transactions: DataFrame) -> DataFrame:
    """Compute the count and the mean, median and maximum duration of each status transition per channel."""
    timeline = Timeline.over(["transaction_id"], transactions, "updated_at")
    versions = deduplicate_versions(
        timeline.gather(transactions), TRANSACTIONS, ["channel", "status"]
    )
    transition_key = struct(
        "channel",
        col("previous.status").alias("from_status"),
        col("status").alias("to_status"),
    )
    duration_micros = unix_micros("updated_at") - unix_micros("previous.updated_at")
    transitions = materialize(
        timeline.with_previous(versions, "updated_at", ["status"])
        .filter("previous IS NOT NULL AND status IS DISTINCT FROM previous.status")
        .select(transition_key.alias("transition"), duration_micros.alias("micros"))
    )
    duration_stats = transitions.groupBy("transition").agg(
        F.sum(col("micros").cast("decimal(20,0)")).cast("double").alias("total"),
        F.max("micros").alias("longest"),
    )
    median_bounds = values_at_ranks(
        transitions,
        ["transition"],
        col("micros"),
        log_bucket(col("micros")),
        lambda size: [ceil_div(size, 2), ceil_div(size + 1, 2)],
    )
    return duration_stats.join(median_bounds, "transition").select(
        "transition.*",
        col("size").alias("transitions"),
        (col("total") / col("size") / SECOND).alias("mean_seconds"),
        ((col("values")[0] + col("values")[1]) / (2 * SECOND)).alias("median_seconds"),
        (col("longest") / SECOND).alias("max_seconds"),
    )


def sample_for_audit(fact: DataFrame, sampling_interval: int = 100) -> DataFrame:
    """Return all high-value transactions plus a sample of the rest, stratified by month and channel.

    One in ``sampling_interval`` rows is selected by lowest SHA-256 of the transaction id, so an auditor
    can reproduce the sample. The sampling weights sum to the total number of transactions.
    """
    month = utc_month("transaction_ts").alias("month_start")
    population = fact.select("transaction_id", month, "channel", "amount")
    high_value = population.filter(is_high_value()).withColumns(
        {"reason": lit("HIGH_VALUE"), "weight": lit(1.0)}
    )
    remaining = population.filter(~is_high_value() | col("amount").isNull())
    id_hash = sha2("transaction_id", 256)
    # The cutoff falls at a low hash value, where logarithmic buckets are narrowest.
    bucket = log_bucket(conv(substring(id_hash, 1, 6), 16, 10))
    sampled = take_lowest_per_group(
        remaining,
        ["month_start", "channel"],
        id_hash,
        bucket,
        lambda n: ceil_div(n, sampling_interval),
    )
    weight = col("size") / ceil_div(col("size"), sampling_interval)
    return high_value.union(sampled.select(*population.columns, lit("SAMPLED"), weight))

"""Customer behaviour reports and the customer change log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_diff,
    floor,
    inline,
    lit,
    struct,
    trunc,
    unix_micros,
    unix_seconds,
)

from tellerlake.functions.clock import utc_date
from tellerlake.functions.money import MONEY
from tellerlake.functions.postings import is_posted
from tellerlake.operators.latest import deduplicate_versions
from tellerlake.operators.ranks import ceil_div, log_bucket, values_at_ranks
from tellerlake.operators.timeline import Timeline
from tellerlake.schemas import CUSTOMERS, DIM_CUSTOMER
from tellerlake.sources.scratch import materialize


def build_change_log(customers: DataFrame) -> DataFrame:
    """Return one row for each field that changed between consecutive versions of a customer."""
    tracked_cols = DIM_CUSTOMER.attributes
    timeline = Timeline.over(["customer_id"], customers, "updated_at")
    versions = deduplicate_versions(timeline.gather(customers), CUSTOMERS, tracked_cols)
    version_pairs = timeline.with_previous(versions, "updated_at", tracked_cols)
    change_structs = [
        struct(
            lit(name).alias("column_name"),
            col(f"previous.{name}").cast("string").alias("old_value"),
            col(name).cast("string").alias("new_value"),
        )
        for name in tracked_cols
    ]
    return (
        version_pairs.filter(col("previous").isNotNull())
        .select(
            "customer_id",
            col("updated_at").alias("changed_at"),
            inline(array(*change_structs)),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def compute_cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first transaction."""
    active_weeks = (
        fact.dropna(subset=["customer_id", "transaction_ts"])
        .select("customer_id", trunc(utc_date("transaction_ts"), "week").alias("week"))
        .distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
    )
    weeks_since = (date_diff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def compute_rfm_scores(fact: DataFrame, num_quantiles: int = 5) -> DataFrame:
    """Assign customers quantile scores from 1 to ``num_quantiles`` for recency, frequency and turnover.

    Ties get the same score. Quantile boundaries are exact and are computed without a global sort.
    """
    customer_metrics = materialize(
        fact.filter(is_posted() & col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("transaction_ts").alias("last_transaction_ts"),
            count("*").alias("transactions"),
            F.sum(F.abs("amount")).alias("turnover"),
        )
    )
    recency_bucket = floor(unix_seconds("last_transaction_ts") / 60)
    measures = {
        "recency_score": (
            unix_micros("last_transaction_ts").cast(MONEY),
            recency_bucket,
        ),
        "frequency_score": (
            col("transactions").cast(MONEY),
            log_bucket(col("transactions")),
        ),
        "value_score": (col("turnover"), log_bucket(col("turnover"))),
    }
    measure_structs = [
        struct(lit(name), value.alias("v"), bucket)
        for name, (value, bucket) in measures.items()
    ]
    boundaries = values_at_ranks(
        customer_metrics.select(
            inline(array(*measure_structs)).alias("measure", "value", "bucket")
        ),
        ["measure"],
        col("value"),
        col("bucket"),
        lambda size: [
            ceil_div(size * i, num_quantiles) for i in range(1, num_quantiles)
        ],
    )
    cutoffs = {row["measure"]: row["values"] for row in boundaries.collect()}

    def compute_score(name: str) -> Column:
        return sum(
            (
                (measures[name][0] > cutoff).cast("int")
                for cutoff in cutoffs.get(name, ())
            ),
            lit(1),
        )

    return customer_metrics.withColumns(
        {name: compute_score(name) for name in measures}
    )

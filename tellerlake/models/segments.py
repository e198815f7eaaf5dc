"""Segment customers by transaction volume and channel mix."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    lit,
    log,
    stddev_pop,
    struct,
)

from tellerlake.concurrency import run_in_parallel
from tellerlake.functions.postings import is_credit
from tellerlake.sources.scratch import materialize

_CUSTOMERS_PER_TASK = 1_000_000
_MIN_TASKS = 8


def build_customer_features(fact: DataFrame) -> DataFrame:
    """Compute each customer's log transaction count, mean log amount, credit share and three channel shares."""

    def share(condition: Column) -> Column:
        return count_if(condition) / count("*")

    # Sum as decimals, because a sum of doubles depends on row order.
    log_amount_sum = F.sum(log("amount").cast("decimal(18,15)")).cast("double")
    return (
        fact.filter(col("customer_id").isNotNull() & (col("amount") > 0))
        .groupBy("customer_id")
        .agg(
            log(count("*")).alias("log_transactions"),
            (log_amount_sum / count("*")).alias("mean_log_amount"),
            share(is_credit()).alias("credit_share"),
            *(
                share(col("channel") == c).alias(f"{c.lower()}_share")
                for c in ("UPI", "ATM", "BRANCH")
            ),
        )
    )


def segment_customers(
    fact: DataFrame, segments: int = 5, restarts: int = 3
) -> DataFrame:
    """Return customer features with a ``segment`` from the lowest-cost of several k-means fits on all customers."""
    features = materialize(build_customer_features(fact))
    feature_names = features.columns[1:]
    moments = (
        struct(F.round(avg(name), 9), F.round(stddev_pop(name), 9))
        for name in feature_names
    )
    num_customers, *scales = features.agg(count("*"), *moments).first()
    if not any(stddev for _, stddev in scales):
        return features.withColumn("segment", lit(0))
    scaled = features.withColumn(
        "features", array_to_vector(array(*map(_standardise, feature_names, scales)))
    )

    # k-means samples its initial centroids per partition, so partitioning and order must depend only on the data.
    num_partitions = max(_MIN_TASKS, num_customers // _CUSTOMERS_PER_TASK)
    training = scaled.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=segments, seed=seed, maxIter=30, tol=0.02, predictionCol="segment"
        ).fit(training)

    models = run_in_parallel(
        fact.sparkSession, [partial(fit, seed) for seed in range(restarts)]
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / num_customers, 6)
    )
    return best_model.transform(scaled).drop("features")


def _standardise(name: str, scale: tuple[float, float]) -> Column:
    mean, stddev = scale
    return (col(name) - mean) / stddev if stddev else lit(0.0)

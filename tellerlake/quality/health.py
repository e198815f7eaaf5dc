"""Failure and freshness metrics for the configured loads, computed from the audit log."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    unix_micros,
    when,
    zeroifnull,
)

from tellerlake.functions.clock import DAY, HOUR
from tellerlake.plans.audit import SUCCESS


def compute_load_health(
    config: DataFrame, audit_log: DataFrame, now: datetime
) -> DataFrame:
    """Return the run count, failure count, failures since the last success and staleness per active target.

    ``is_stale`` is null for targets whose expected frequency is neither HOURLY nor DAILY.
    """
    frequency = col("expected_frequency")
    allowed_age = when(frequency == "HOURLY", HOUR).when(frequency == "DAILY", DAY)
    targets = (
        config.filter("is_active")
        .groupBy("target_table")
        .agg(F.min(allowed_age).alias("allowed_age"))
    )

    succeeded = col("status") == SUCCESS
    runs = audit_log.groupBy("target_table", "run_id").agg(
        bool_or(succeeded).alias("succeeded")
    )
    last_success = (
        audit_log.filter(succeeded)
        .groupBy("target_table")
        .agg(
            F.max("run_id").alias("last_good_run"),
            F.max("end_ts").alias("last_success_ts"),
        )
    )
    run_stats = (
        runs.join(last_success, "target_table", "left")
        .groupBy("target_table", "last_success_ts")
        .agg(
            count("*").alias("runs"),
            count_if(~col("succeeded")).alias("failed_runs"),
            count_if(expr("last_good_run IS NULL OR run_id > last_good_run")).alias(
                "failure_streak"
            ),
        )
    )
    age = unix_micros(lit(now)) - unix_micros("last_success_ts")
    is_stale = when(
        col("allowed_age").isNotNull(), age.isNull() | (age > col("allowed_age"))
    )
    return targets.join(run_stats, "target_table", "left").select(
        "target_table",
        *(
            zeroifnull(name).alias(name)
            for name in ("runs", "failed_runs", "failure_streak")
        ),
        "last_success_ts",
        is_stale.alias("is_stale"),
    )

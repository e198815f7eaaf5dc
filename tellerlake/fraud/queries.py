"""Fraud and compliance queries that run against an extract."""

from pyspark.sql import DataFrame, SparkSession

from tellerlake.fraud import identity, patterns, propagation
from tellerlake.schemas import ACCOUNTS, CUSTOMERS, FACT_TRANSACTIONS, TRANSACTIONS
from tellerlake.sources.extract import open_tables


def fraud_velocity_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are at least the fifth on their account within ten minutes."""
    return patterns.velocity_bursts(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def fraud_split_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect structuring: accounts that exceed the high-value threshold in a day through smaller amounts."""
    return patterns.detect_structuring(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def fraud_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above ten times the account's mean amount over the preceding 30 days."""
    return patterns.amount_outliers(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def fraud_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value credits where at least 90% of the amount is debited within a day."""
    return patterns.pass_through(open_tables(spark, data_dir).read(FACT_TRANSACTIONS))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debits charged twice within a minute under different transaction ids."""
    return patterns.duplicate_charges(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )


def restricted_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions on a closed account or by an owner who failed KYC."""
    landing_specs = (TRANSACTIONS.landing, ACCOUNTS.landing, CUSTOMERS.landing)
    return patterns.detect_restricted_activity(
        *map(open_tables(spark, data_dir).read, landing_specs)
    )


def customer_duplicate_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely duplicate customers, matched on exact birth date and fuzzy name."""
    return identity.find_duplicate_candidates(
        open_tables(spark, data_dir).read(CUSTOMERS.landing)
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers linked directly or transitively by shared email addresses and phone numbers."""
    return identity.build_identity_clusters(
        open_tables(spark, data_dir).read(CUSTOMERS.landing)
    )


def fraud_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-contact hops from each customer to the nearest one with a high-value transaction."""
    read = open_tables(spark, data_dir).read
    return identity.compute_link_distance(
        read(CUSTOMERS.landing), read(FACT_TRANSACTIONS)
    )


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from accounts with high-value transactions to merchants and other accounts."""
    return propagation.propagate_risk(
        open_tables(spark, data_dir).read(FACT_TRANSACTIONS)
    )

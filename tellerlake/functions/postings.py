"""Column expressions for classifying and summing ledger postings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tellerlake.functions.money import MONEY


def is_credit() -> Column:
    """Check whether the transaction is a credit."""
    return col("transaction_type") == "CREDIT"


def is_debit() -> Column:
    """Check whether the transaction is a debit."""
    return col("transaction_type") == "DEBIT"


def is_posted() -> Column:
    """Check whether a fact row is a ledger posting. Streamed rows have a null status and are included."""
    return (
        (col("status").isNull() | (col("status") == "SUCCESS"))
        & (is_credit() | is_debit())
        & col("account_id").isNotNull()
        & col("amount").isNotNull()
        & col("transaction_ts").isNotNull()
    )


def signed_amount() -> Column:
    """Return ``amount`` for credits, ``-amount`` for debits and null otherwise."""
    return when(is_credit(), col("amount")).when(is_debit(), -col("amount"))


def sum_amount_where(condition: Column) -> Column:
    """Sum ``amount`` over rows matching the condition, defaulting to 0."""
    return coalesce(F.sum(when(condition, col("amount"))), lit(0).cast(MONEY))

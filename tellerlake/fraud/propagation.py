"""Risk propagation over the account-merchant payment graph (personalised PageRank)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tellerlake.functions.money import is_high_value
from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import cached, materialize, release

_ENDPOINT_COLUMNS = ("account_id", "merchant")

# Score columns for an even-numbered step and the step after it.
_PHASES = ("even", "odd")


def propagate_risk(
    fact: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute account and merchant risk scores after an even number of synchronous ``steps``.

    Accounts with a high-value transaction are the seeds, and the restart probability is
    ``1 - damping``. The graph is bipartite, so each pass over the edges performs two steps,
    and only merchant scores are materialized between passes.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be a positive even number")
    payments = fact.filter(col("account_id").isNotNull() & (col("merchant") != ""))
    pairs = materialize(
        payments.groupBy(*_ENDPOINT_COLUMNS).agg(count("*").alias("weight"))
    )
    hot_accounts, hot_merchants = (
        HotKeys.find(pairs, endpoint) for endpoint in _ENDPOINT_COLUMNS
    )
    restart = (1 - damping) * col("base")

    def aggregate_scores(
        share_col: str, restart_score: Column | int = 0
    ) -> list[Column]:
        return [
            (restart_score + damping * F.sum(col(phase) * col(share_col))).alias(phase)
            for phase in _PHASES
        ]

    with cached(_build_edges(pairs, fact, hot_accounts, hot_merchants)) as edges:
        # Accounts have their base score at step 0 and only the restart term at step 1.
        account_messages = edges.withColumns({"even": col("base"), "odd": restart})
        materialized = []
        for _ in range(steps // 2):
            merchants = materialize(
                account_messages.groupBy("merchant").agg(
                    *aggregate_scores("account_share")
                )
            )
            release(*materialized)
            materialized = [merchants]
            merchant_messages = _join_nodes(edges, merchants, hot_merchants)
            accounts = merchant_messages.groupBy("account_id").agg(
                *aggregate_scores("merchant_share", F.max(restart))
            )
            account_messages = _join_nodes(edges, accounts, hot_accounts)
        account_scores = accounts.select(
            lit("ACCOUNT"), col("account_id").cast("string"), "even"
        )
        # Merchant scores are one step ahead of the account scores they were computed from.
        merchant_scores = merchants.select(lit("MERCHANT"), "merchant", "odd")
        return materialize(
            account_scores.union(merchant_scores).toDF("node_type", "node_id", "score")
        )


def _join_nodes(edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys) -> DataFrame:
    return salted_join(edges, nodes, hot_keys, _ENDPOINT_COLUMNS, "inner")


def _build_edges(
    pairs: DataFrame, fact: DataFrame, hot_accounts: HotKeys, hot_merchants: HotKeys
) -> DataFrame:
    """Build edges with weights normalized per endpoint and the account's base score.

    If there are no hot accounts, edges are partitioned and sorted by account. This avoids shuffling
    them on each pass, as long as the merchant scores are small enough for Spark to broadcast.
    """
    seeds = fact.filter(is_high_value()).select("account_id", lit(1).alias("is_seed"))
    accounts = materialize(
        pairs.unionByName(seeds, allowMissingColumns=True)
        .groupBy("account_id")
        .agg(F.sum("weight").alias("account_weight"), F.max("is_seed").alias("is_seed"))
        .dropna(subset="account_weight")
    )
    merchants = materialize(
        pairs.groupBy("merchant").agg(F.sum("weight").alias("merchant_weight"))
    )
    seed_count = accounts.dropna(subset="is_seed").count()
    edges = _join_nodes(
        _join_nodes(pairs, merchants, hot_merchants), accounts, hot_accounts
    ).select(
        *_ENDPOINT_COLUMNS,
        (col("weight") / col("account_weight")).alias("account_share"),
        (col("weight") / col("merchant_weight")).alias("merchant_share"),
        (zeroifnull("is_seed") / max(seed_count, 1)).alias("base"),
    )
    return (
        edges
        if hot_accounts
        else edges.repartition("account_id").sortWithinPartitions("account_id")
    )

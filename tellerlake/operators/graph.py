"""Connectivity algorithms for graphs defined by edges or by shared group membership.

Memberships are distinct pairs of a bigint ``node`` and a ``group``. Groups are never expanded into
pairwise edges, and joins on large groups, hubs and components are salted. Each iteration is
materialized to scratch storage, which truncates lineage and limits recomputation after an executor
loss to one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize, release

# Number of initial iterations that merge towards the lowest node id, collapsing stars and dense clusters immediately.
_ORDERED_STEPS = 3

# How often, in hops, the breadth-first search prunes the memberships of visited nodes.
_HOPS_PER_PRUNING = 4


def connected_components(memberships_df: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node id) and ``size`` for nodes that share a group with another."""
    memberships_df = materialize(memberships_df)
    hubs_df = memberships_df.groupBy("group").agg(F.min("node").alias("hub"))
    star_edges_df = salted_join(
        memberships_df, hubs_df, HotKeys.find(memberships_df, "group"), ["node"]
    )
    components_df = connected_components_from_edges(star_edges_df.select("node", "hub"))
    release(memberships_df)
    return components_df


def connected_components_from_edges(input_edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` (its lowest node id) and ``size`` for nodes with an edge to another node.

    The input is an edge list of two bigint columns. Uses graph contraction: each node merges into the
    minimum of itself and its neighbours. After the first few iterations, nodes are ordered by hash
    (Boegeholz, Brand and Todor, 2020). The graph then shrinks by a constant factor per iteration, so
    even a chain converges in a logarithmic number of iterations.
    """
    edges_df = materialize(
        input_edges_df.toDF("node", "neighbour").filter("node != neighbour")
    )
    contractions = []
    for iteration in count():
        if edges_df.isEmpty():
            break
        labels_df = materialize(_label_by_min_neighbour(edges_df, iteration))
        hot_nodes = HotKeys.among(labels_df, col("degree"), "node")
        contractions.append((labels_df, hot_nodes))
        edges_df, previous_df = (
            materialize(_contract_edges(edges_df, labels_df.drop("degree"), hot_nodes)),
            edges_df,
        )
        release(previous_df)
    if not contractions:
        return edges_df.selectExpr("node", "node AS component", "node AS size").limit(0)

    roots_df = materialize(_resolve_final_labels(contractions))
    release(edges_df, *(labels_df for labels_df, _ in contractions))
    components_df = roots_df.groupBy("label").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return salted_join(
        roots_df, components_df, HotKeys.find(roots_df, "label"), ["node"]
    ).select("node", "component", "size")


def find_nearest_seeds(memberships_df: DataFrame, seeds_df: DataFrame) -> DataFrame:
    """Return ``node``, ``hops`` and the nearest ``seed`` (lowest id on ties) for nodes that can reach a seed.

    Runs a multi-source breadth-first search from ``seeds_df`` (distinct nodes). A neighbour of the
    frontier is either unvisited or in the last two levels, so older levels need not be checked.
    """
    remaining_df = materialize(memberships_df)
    hot_groups = HotKeys.find(remaining_df, "group")
    levels = [
        materialize(
            seeds_df.select("node", lit(0).alias("hops"), col("node").alias("seed"))
        )
    ]
    for hops in count(1):
        if levels[-1].isEmpty():
            break
        if hops % _HOPS_PER_PRUNING == 0:
            visited_df = reduce(DataFrame.union, levels[-_HOPS_PER_PRUNING - 1 : -1])
            remaining_df, previous_df = (
                materialize(remaining_df.join(visited_df, "node", "left_anti")),
                remaining_df,
            )
            release(previous_df)
        reached_groups_df = (
            levels[-1]
            .join(remaining_df, "node")
            .groupBy("group")
            .agg(F.min("seed").alias("seed"))
        )
        candidates_df = salted_join(
            remaining_df, reached_groups_df, hot_groups, ["node"], "inner"
        ).select("node", lit(hops), "seed")
        by_node = reduce(DataFrame.union, [*levels[-2:], candidates_df]).groupBy("node")
        frontier_df = by_node.agg(
            F.min("hops").alias("hops"), F.min("seed").alias("seed")
        ).filter(col("hops") == hops)
        levels.append(materialize(frontier_df))
    result_df = materialize(reduce(DataFrame.union, levels))
    release(remaining_df, *levels)
    return result_df


def _label_by_min_neighbour(edges_df: DataFrame, iteration: int) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``label``: the minimum of itself and its neighbours by sort key."""

    def sort_key(name: str) -> Column:
        return (
            col(name) if iteration < _ORDERED_STEPS else xxhash64(lit(iteration), name)
        )

    symmetric_edges_df = edges_df.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )
    has_lower_neighbour = F.min(sort_key("neighbour")) < sort_key("node")
    label = when(
        has_lower_neighbour, min_by("neighbour", sort_key("neighbour"))
    ).otherwise(col("node"))
    return symmetric_edges_df.groupBy("node").agg(
        label.alias("label"), F.count("*").alias("degree")
    )


def _contract_edges(
    edges_df: DataFrame, labels_df: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    node_labelled_df = salted_join(edges_df, labels_df, hot_nodes, ["neighbour"])
    labelled_df = salted_join(
        node_labelled_df,
        labels_df.toDF("neighbour", "other"),
        hot_nodes.named("neighbour"),
        ["node"],
    )
    endpoints = greatest("label", "other").alias("node"), least("label", "other").alias(
        "neighbour"
    )
    return labelled_df.filter("label != other").select(*endpoints).distinct()


def _resolve_final_labels(contractions: list[tuple[DataFrame, HotKeys]]) -> DataFrame:
    """Map each original node to its final ``label``. Only high-degree nodes can be skewed labels."""
    roots_df = contractions[-1][0].select("node", "label")
    for labels_df, hot_nodes in reversed(contractions[:-1]):
        joined_df = salted_join(
            labels_df,
            roots_df.toDF("label", "last_label"),
            hot_nodes.named("label"),
            ["node"],
        )
        roots_df = joined_df.select(
            "node", coalesce("last_label", "label").alias("label")
        )
    return roots_df

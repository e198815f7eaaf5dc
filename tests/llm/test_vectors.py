"""Test local and distributed cover tree and vantage-point tree searches against brute force."""

import math

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import neighbours
from tellerlake.llm.cover_tree import CoverTree, find_similar_node_pairs
from tellerlake.llm.embedding_dedup import find_near_duplicates, find_similar_pairs
from tellerlake.llm.queries import embedding_duplicates, nearest_neighbours
from tellerlake.llm.statements import EMBEDDING_DUPLICATES
from tellerlake.llm.vantage_tree import Queries, KnnSearch, VantageTree
from tests.building import assert_rows, count_row_occurrences, collect_records
from tests.comparing import assert_matches_sql, get_extract_dir, table_rows
from tests.llm.corpus import make_embeddings_df, add_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    """Generate clustered vectors with varying scale and noise, from exact duplicates to outliers."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(12, dimensions))[rng.integers(12, size=count)]
    noise = rng.choice([0, 0.01, 0.2, 3], size=(count, 1)) * rng.normal(
        size=(count, dimensions)
    )
    return (centres + noise) * rng.choice([1, 1, 7], size=(count, 1))


def compute_cosine_adjacency(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
        >= threshold
    )


def build_cover_tree(points: np.ndarray, first_id: int = 0) -> CoverTree:
    return CoverTree.build(
        first_id + np.arange(len(points)), np.ones(len(points), np.int64), points
    )


def compute_exact_neighbours(
    points: np.ndarray, query_ids: range, k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        distances = np.sqrt(((points - points[query_id]) ** 2).sum(axis=1))
        nearest_ids = [
            i for i in np.argsort(distances, kind="stable") if i != query_id
        ][:k]
        results += [
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(nearest_ids, start=1)
        ]
    return results


def test_cover_tree_satisfies_nesting_covering_and_radius_halving_invariants():
    tree = build_cover_tree(make_clustered_vectors(0, 3000, 3))
    for node in np.flatnonzero(tree.size > 1):
        start = tree.start[node]
        children = tree.expand(np.array([node]))
        distances = np.linalg.norm(
            tree.points[start : start + tree.size[node]] - tree.points[start], axis=1
        )

        assert distances.max() <= tree.radius[node] + 1e-12
        assert (
            tree.start[children[0]] == start
            and tree.size[children].sum() == tree.size[node]
        )
        if tree.radius[children].any():
            assert (
                tree.radius[children].max()
                <= 2 ** np.ceil(np.log2(tree.radius[node])) / 2 + 1e-7
            )


@pytest.mark.parametrize(
    "dimensions, cosine", [(2, 0.999), (3, 0.95), (8, 0.5), (64, 0.95), (5, -0.5)]
)
def test_dual_tree_traversal_returns_each_similar_pair_once(dimensions, cosine):
    left_points, right_points = np.split(
        make_clustered_vectors(dimensions, 900, dimensions), [400]
    )
    left = build_cover_tree(left_points)
    right = build_cover_tree(right_points, 400)
    counts = np.zeros((400, 900), int)

    for node_pairs in find_similar_node_pairs(left, right, cosine):
        for a, b in zip(*node_pairs):
            counts[
                np.ix_(
                    left.ids[left.start[a] :][: left.size[a]],
                    right.ids[right.start[b] :][: right.size[b]],
                )
            ] += 1

    assert (
        counts[:, 400:] == compute_cosine_adjacency(left_points, right_points, cosine)
    ).all()


def test_dense_cluster_yields_single_node_pair():
    tree = build_cover_tree(1 + 0.01 * np.random.default_rng(0).normal(size=(2000, 16)))

    assert (
        sum(len(nodes) for nodes, _ in find_similar_node_pairs(tree, tree, 0.95)) == 1
    )


def test_similar_pairs_and_connected_components_match_brute_force_across_blocks(spark):
    points = make_clustered_vectors(1, 600, 4)
    adjacency, component_ids = compute_cosine_adjacency(
        points, points, 0.95
    ), np.arange(600)
    for _ in points:
        component_ids = np.where(adjacency, component_ids, 600).min(axis=1)
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))

    result_df = find_near_duplicates(embeddings_df, block_rows=40)
    pairs_df, classes_df = find_similar_pairs(embeddings_df, block_rows=40)

    expected = [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(600)
    ]
    assert_rows(result_df, "vec_id n_links component_id kept", expected)
    class_ids = (points[:, None] == points).all(axis=2).argmax(axis=1)
    assert_rows(classes_df, "vec_id class_id", enumerate(class_ids))
    assert_rows(
        pairs_df,
        "left_id right_id",
        {(a, b) for a, b in class_ids[np.argwhere(adjacency)] if a < b},
    )


def test_invalid_vectors_have_no_near_duplicates(spark):
    valid = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (11, [1e300, 1e300]),
        (12, [1e-320, 1e-320]),
        (None, [1.0, 1.0]),
    ]
    rows = [
        *enumerate(INVALID_VECTORS),
        *valid,
        (13, [1.0, 1.0, 0.0]),
        (14, [2.0, 2.0, 0.0]),
        (15, [-1.0]),
    ]

    result_df = find_near_duplicates(
        add_conflicting_columns(
            make_embeddings_df(spark, rows), "node", "cell", "kept", "dimensions"
        )
    )

    singletons = [(i, 0, i) for i in (*range(len(INVALID_VECTORS)), None, 15)]
    duplicates = [
        (10, 2, 10),
        (10, 2, 10),
        (11, 2, 10),
        (12, 2, 10),
        (13, 1, 13),
        (14, 1, 13),
    ]
    assert_rows(result_df, "vec_id n_links component_id", singletons + duplicates)


def test_embedding_duplicates_matches_reference_sql(spark, tmp_path):
    rows = enumerate([*make_clustered_vectors(2, 300, 16).tolist(), *INVALID_VECTORS])
    make_embeddings_df(spark, rows, pa.float32()).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )

    assert_matches_sql(
        embedding_duplicates(spark, str(tmp_path)).toArrow(),
        EMBEDDING_DUPLICATES,
        str(tmp_path),
    )


def test_approximate_search_prunes_more_and_stays_within_approximation_factor():
    points = np.random.default_rng(0).normal(size=(4000, 4))
    tree = VantageTree.build(np.arange(4000), points, leaf_rows=8)
    queries = Queries(np.arange(100), points[:100])

    exact, approximate = (KnnSearch(tree, queries, 5, factor) for factor in (1, 3))

    assert list(zip(*exact.found())) == [
        (q, i, score)
        for q, _, i, score in compute_exact_neighbours(points, range(100), 5)
    ]
    assert approximate.examined < exact.examined / 2 < 100 * 4000 / 10
    assert (approximate.found()[2] <= 3 * exact.found()[2]).all()


def test_search_with_factor_one_is_exact_across_shards_and_breaks_ties_by_lowest_id(
    spark,
):
    points = make_clustered_vectors(3, 700, 5)
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))

    index = neighbours.build_index(embeddings_df, shard_rows=150, leaf_rows=4)
    result_df = neighbours.search(
        index, embeddings_df.filter("vec_id % 7 = 0"), block_rows=30
    )

    assert_rows(
        result_df,
        "query_id rank vec_id score",
        compute_exact_neighbours(points, range(0, 700, 7), 10),
    )


def test_search_ignores_invalid_vectors(spark):
    valid = [
        (10, [1.0, 1.0]),
        (10, [1.0, 1.0]),
        (2**63 - 1, [4.0, 5.0]),
        (None, [1.0, 1.0]),
        (12, [1.0]),
    ]
    embeddings_df = add_conflicting_columns(
        make_embeddings_df(spark, [*enumerate(INVALID_VECTORS), *valid]),
        "shard",
        "block",
        "score",
        "rank",
    )

    result_df = neighbours.search(neighbours.build_index(embeddings_df), embeddings_df)

    assert_rows(
        result_df,
        "query_id rank vec_id score",
        [(10, 1, 2**63 - 1, 5.0), (2**63 - 1, 1, 10, 5.0)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])

    assert find_near_duplicates(empty_df).collect() == []
    assert (
        neighbours.search(
            neighbours.build_index(empty_df), make_embeddings_df(spark, [(1, [1.0])])
        ).collect()
        == []
    )
    assert (
        neighbours.search(
            neighbours.build_index(make_embeddings_df(spark, [(1, [1.0])])), empty_df
        ).collect()
        == []
    )


def test_nearest_neighbours_recall_on_extract(spark):
    rows = sorted(
        table_rows(get_extract_dir("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    points = np.array([row["embedding"] for row in rows])
    expected = {
        (query_id, i, score)
        for query_id, _, i, score in compute_exact_neighbours(
            points, range(0, len(rows), 100), 10
        )
    }

    result_df = nearest_neighbours(spark, get_extract_dir("sf0.1"))

    assert len(collect_records(result_df)) == len(expected)
    assert len(
        expected & set(count_row_occurrences(result_df, "query_id vec_id score"))
    ) >= 0.95 * len(expected)

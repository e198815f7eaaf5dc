"""Exact near-duplicate search over embeddings using dual-tree traversal of cover trees.

The top level of the tree is distributed: vectors are partitioned into cells by nearest centre, large
cells are split into blocks, and each block is stored as a cover tree in a single row. Cell pairs are
pruned by their covering radii, and tasks traverse the two trees of each remaining block pair.
Results are exact for any input. Runtime improves with how clustered the data are, and is quadratic
for uniformly distributed high-dimensional vectors, where the radii prune nothing.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    first,
    lit,
    pmod,
    xxhash64,
)

from tellerlake.llm.arrays import union_components, lengths_to_offsets, concat_ranges
from tellerlake.llm.cover_tree import (
    CoverTree,
    chord_distance,
    find_similar_node_pairs,
    normalize_vectors,
)
from tellerlake.llm.vectors import to_embedding_matrix, get_valid_vectors
from tellerlake.llm.workers import Batches, map_batches, map_groups, broadcast_value
from tellerlake.operators.graph import connected_components_from_edges
from tellerlake.operators.skew import HotKeys, salted_join, get_shuffle_partitions
from tellerlake.sources.scratch import materialize

# Maximum number of cells. Larger inputs get more blocks per cell.
_MAX_CELLS = 4096

# Allows for floating-point error in distances derived from cosine similarities.
_ROUNDING_TOLERANCE = 1e-6


def find_near_duplicates(
    vectors: DataFrame, cosine: float = 0.95, block_rows: int = 4096
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two vectors are linked if their double-precision cosine similarity is at least ``cosine``. Each connected
    component is labelled with its minimum id, which is the one kept. Links are counted and merged per tree
    node, and identical vectors are searched only once, so large groups are never enumerated pairwise.

    Vectors that are null, empty, zero or contain a null or non-finite value have no links, and vectors of
    different lengths never match. Rows with a null id have no links and a null component. Rows with a
    duplicate id share one result, computed from the minimum of their valid vectors. Empty input gives
    empty output, and other columns are ignored.
    """
    classes, members = _deduplicate_vectors(vectors)
    count_fn = partial(_count_links, cosine)
    edges = materialize(
        map_batches(
            _build_tree_pairs(classes, cosine, block_rows),
            count_fn,
            "node long, root long, links long",
        )
    )
    components = connected_components_from_edges(edges.select("node", "root"))
    # Subtract the self-match: every vector matches its own class, which includes the vector itself.
    class_stats = (
        edges.groupBy("node")
        .agg((F.sum("links") - 1).alias("n_links"))
        .join(components, "node", "left")
    )
    member_stats = salted_join(
        members, class_stats, HotKeys.find(members, "node"), ["vec_id"]
    )
    component = coalesce("component", "vec_id")
    return (
        vectors.select(col("vec_id").cast("bigint"))
        .join(member_stats, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
        )
    )


def find_similar_pairs(
    vectors: DataFrame, cosine: float = 0.95, block_rows: int = 4096
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct vectors (``left_id`` < ``right_id``) and each ``vec_id``'s ``class_id``.

    Identical vectors form an equivalence class labelled with its minimum id, and pairs refer to class ids.
    Invalid vectors and null or duplicate ids are handled as in ``find_near_duplicates``.
    """
    classes, members = _deduplicate_vectors(vectors)
    tree_pairs = _build_tree_pairs(classes, cosine, block_rows)
    pairs = map_batches(
        tree_pairs, partial(_list_links, cosine), "left_id long, right_id long"
    )
    return pairs, members.select("vec_id", col("node").alias("class_id"))


def _deduplicate_vectors(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return distinct vectors with their minimum id (``node``) and count (``copies``), and an id-to-node mapping."""
    digest = concat_ws(":", xxhash64("embedding"), xxhash64("dimensions", "embedding"))
    valid_vectors = materialize(get_valid_vectors(vectors).withColumn("digest", digest))
    agg_exprs = (
        F.min("vec_id").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    classes = materialize(valid_vectors.groupBy("digest").agg(*agg_exprs))
    ids = valid_vectors.select("digest", "vec_id")
    members = salted_join(
        ids, classes.select("digest", "node"), HotKeys.find(ids, "digest"), ["vec_id"]
    )
    return classes.drop("digest"), materialize(members.drop("digest"))


def _build_tree_pairs(classes: DataFrame, cosine: float, block_rows: int) -> DataFrame:
    """Return the ``left`` and ``right`` trees of each candidate block pair, with ``same`` marking self-pairs."""
    spark = classes.sparkSession
    n_centres = min(-(-classes.count() // block_rows), _MAX_CELLS)
    sample = (
        classes.orderBy(xxhash64("node")).limit(n_centres).select("embedding").toArrow()
    )
    centres_bc = broadcast_value(
        spark,
        {
            dim: normalize_vectors(to_embedding_matrix(rows))
            for dim, rows in _group_by_length(sample)
        },
    )
    schema = f"{classes.schema.toDDL()}, dimensions long, cell long, distance double"
    assignments = materialize(
        map_batches(classes, lambda batches: _place(centres_bc.value, batches), schema)
    )

    cell_keys = ["dimensions", "cell"]
    agg_exprs = F.max("distance").alias("radius"), ceil(
        count("*") / (1.5 * block_rows)
    ).alias("blocks")
    cells = (
        assignments.groupBy(*cell_keys)
        .agg(*agg_exprs)
        .toArrow()
        .sort_by([(key, "ascending") for key in cell_keys])
    )
    cells = cells.append_column(
        "first_block", pa.array(lengths_to_offsets(cells["blocks"].to_numpy())[:-1])
    )
    block_id = col("first_block") + pmod(xxhash64("node"), "blocks")
    with_blocks = assignments.join(
        broadcast(spark.createDataFrame(cells)), cell_keys
    ).withColumn("block", block_id)
    cells_bc = broadcast_value(spark, cells)

    def build_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        tree = CoverTree.build(
            group["node"].to_numpy(),
            group["copies"].to_numpy(),
            to_embedding_matrix(group),
        )
        (block_info,) = (
            group.select([*cell_keys, "radius", "block"]).slice(0, 1).to_pylist()
        )
        candidates = _find_candidate_blocks(
            block_info, cells_bc.value, centres_bc.value, cosine
        )
        return pa.table(
            {
                "block": [block_info["block"]],
                "partners": [candidates],
                "tree": [tree.to_bytes()],
            }
        )

    trees = materialize(
        map_groups(
            with_blocks,
            ["block"],
            build_tree,
            "block long, partners array<long>, tree binary",
        )
    )
    # Partition both sides by block pair so that a single block's pairs are distributed across all tasks.
    pairs = trees.select(
        "block", explode("partners").alias("partner"), col("tree").alias("left")
    )
    right = pairs.drop("left").join(
        trees.selectExpr("block AS partner", "tree AS right"), "partner"
    )
    left, right = (
        side.repartition(get_shuffle_partitions(trees), "block", "partner")
        for side in (pairs, right)
    )
    return (
        left.hint("merge")
        .join(right, ["block", "partner"])
        .selectExpr("left", "right", "block = partner AS same")
    )


def _group_by_length(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    lengths = pc.list_value_length(rows["embedding"])
    for length in lengths.unique().to_pylist():
        yield length, rows.filter(pc.equal(lengths, length))


def _place(centres: dict[int, np.ndarray], batches: Batches) -> Batches:
    """Assign each vector to its nearest centre's cell, or to cell 0 if no centre has the same length."""
    for batch in batches:
        for chunk in pa.table(batch).to_batches(1024):
            for length, rows in _group_by_length(pa.table(chunk)):
                cosines = (
                    normalize_vectors(to_embedding_matrix(rows))
                    @ centres.get(length, np.zeros((1, length))).T
                )
                cell_columns = [
                    np.full(len(rows), length),
                    cosines.argmax(axis=1),
                    chord_distance(cosines.max(axis=1)),
                ]
                column_names = [*rows.column_names, "dimensions", "cell", "distance"]
                yield from pa.table(
                    [*rows.columns, *cell_columns], column_names
                ).to_batches()


def _find_candidate_blocks(
    block_info: dict, cells: pa.Table, centres: dict[int, np.ndarray], cosine: float
) -> np.ndarray:
    """Return the ids of this block and of later blocks whose cells cannot be pruned by covering radius."""
    cells = cells.filter(pc.field("dimensions") == block_info["dimensions"])
    cell_ids, radii, first_blocks, n_blocks = (
        cells[name].to_numpy() for name in ("cell", "radius", "first_block", "blocks")
    )
    points = centres.get(
        block_info["dimensions"], np.zeros((1, block_info["dimensions"]))
    )
    lower_bounds = (
        np.linalg.norm(points[cell_ids] - points[block_info["cell"]], axis=1)
        - radii
        - block_info["radius"]
    )
    in_range = lower_bounds <= chord_distance(cosine) + _ROUNDING_TOLERANCE
    candidates = concat_ranges(first_blocks[in_range], n_blocks[in_range])
    return candidates[candidates >= block_info["block"]]


def _deserialize_tree_pairs(
    batches: Batches,
) -> Iterator[tuple[CoverTree, CoverTree, bool]]:
    for batch in batches:
        for left, right, same_block in zip(*batch.columns):
            yield CoverTree.from_bytes(left.as_py()), CoverTree.from_bytes(
                right.as_py()
            ), same_block.as_py()


def _count_links(cosine: float, batches: Batches) -> Batches:
    """For each tree pair, yield every linked point's weighted link count and minimum connected id."""
    for left, right, same_block in _deserialize_tree_pairs(batches):
        # Points from both trees share one index space, in which each tree node covers a contiguous run.
        offset = 0 if same_block else len(left.ids)
        ids = np.append(left.ids[:offset], right.ids)
        weights = np.append(left.weights[:offset], right.weights)
        prefix_sums = lengths_to_offsets(weights)
        roots = np.arange(len(ids))
        link_deltas, run_deltas = np.zeros((2, len(ids) + 1), np.int64)
        for a, b in find_similar_node_pairs(left, right, cosine):
            runs = [
                (left.start[a], left.size[a]),
                (right.start[b] + offset, right.size[b]),
            ]
            union_components(roots, runs[0][0], runs[1][0])
            for (start, size), (other_start, other_size) in (
                [runs] if same_block else [runs, runs[::-1]]
            ):
                _add_to_runs(
                    link_deltas,
                    start,
                    size,
                    prefix_sums[other_start + other_size] - prefix_sums[other_start],
                )
                _add_to_runs(run_deltas, start, size - 1, np.ones_like(size))
        connected_to_next = np.flatnonzero(np.cumsum(run_deltas))
        union_components(roots, connected_to_next, connected_to_next + 1)
        min_ids = ids.copy()
        link_counts = np.cumsum(link_deltas)[:-1]
        np.minimum.at(min_ids, roots, ids)
        yield pa.record_batch(
            {"node": ids, "root": min_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _add_to_runs(
    deltas: np.ndarray, start: np.ndarray, size: np.ndarray, amounts: np.ndarray
) -> None:
    np.add.at(deltas, start, amounts)
    np.subtract.at(deltas, start + size, amounts)


def _list_links(cosine: float, batches: Batches) -> Batches:
    for left, right, same_block in _deserialize_tree_pairs(batches):
        for a, b in find_similar_node_pairs(left, right, cosine):
            b = np.repeat(b, left.size[a])
            a_ids = np.repeat(
                left.ids[concat_ranges(left.start[a], left.size[a])], right.size[b]
            )
            b_ids = right.ids[concat_ranges(right.start[b], right.size[b])]
            pairs = pa.record_batch(
                {
                    "left_id": np.minimum(a_ids, b_ids),
                    "right_id": np.maximum(a_ids, b_ids),
                }
            )
            yield pairs.filter(a_ids < b_ids) if same_block else pairs

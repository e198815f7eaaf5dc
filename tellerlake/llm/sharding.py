"""Size-balanced sharding that uses a k-d tree to co-locate rows with similar metadata."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    col,
    floor,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, NumericType

from tellerlake.llm.columns import bigint_array_literal, get_unused_column_names
from tellerlake.llm.numbering import add_shuffled_prefix_sums
from tellerlake.sources.scratch import materialize

# A row's position along a dimension packs its coordinate, group hash and key hash into one integer,
# in that order. The hashes break ties, so a split can fall within a run of equal values.
_COORDINATE_BITS, _HASH_BITS = 20, 21

# Each histogram pass narrows the search range for a median by this many bits.
_BIN_BITS = 10


@dataclass
class _Node:
    """A k-d tree node covering ``shards`` shards. Rows below ``cut`` along ``dimension`` go to ``left``."""

    number: int
    first_shard: int
    shards: int
    dimension: int = 0
    cut: int = 0
    left: int | None = None


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split between ``low`` and ``high`` with ``wanted`` bytes of that range below it."""

    low: int
    high: int
    wanted: int


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    keys: Sequence[str] = ("doc_id",),
    group: Sequence[str] = (),
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shards are balanced on the ``size`` column, in bytes. Each node is split at its byte-weighted
    median along its widest dimension until the leaves reach ``target_bytes``. If ``shards`` is set,
    the target is the total size divided by that count. A node with an odd number of leaves is split
    proportionally. Numeric dimensions are min-max scaled and all others are hashed. Medians are
    estimated from distributed histograms, one tree level at a time, and refined until the error is
    at most ``tolerance`` times the target, or one row. Only one row per node is collected.

    Ties on all dimensions are broken by the ``group`` columns. A group is split by ``keys`` only
    when needed for balance, and tied rows with duplicate keys stay in the same shard. Null and
    non-finite coordinates sort first, and a null size counts as 0. Some shards are empty if rows are
    too few or too large, and empty input returns no rows. Other columns are preserved unless their
    names collide with an output column.
    """
    size = coalesce("size", lit(0))
    values = [
        _finite_or_null(name, df.select(name).schema[0].dataType) for name in dimensions
    ]
    total_bytes, *value_ranges = df.agg(
        F.sum(size), *(array(F.min(value), F.max(value)) for value in values)
    ).first()
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)

    def hash_columns(columns: Sequence[str]) -> Column:
        return shiftrightunsigned(xxhash64(*columns), 64 - _HASH_BITS)

    tie_breaker = shiftleft(hash_columns(group or keys), _HASH_BITS) + hash_columns(
        keys
    )
    positions = array(
        *(
            shiftleft(_quantize(v, *bounds), 2 * _HASH_BITS) + tie_breaker
            for v, bounds in zip(values, value_ranges)
        )
    )
    points_df = materialize(df.select(positions.alias("positions"), size.alias("size")))
    tree = _build_tree(
        points_df,
        len(dimensions),
        shards,
        slack=tolerance * (total_bytes or 0) / shards,
    )

    (positions_col,) = get_unused_column_names(df, "positions")
    shard = bigint_array_literal(node.first_shard for node in tree)[
        _find_leaf(tree, col(positions_col))
    ].cast("int")
    sharded_df = (
        df.withColumn(positions_col, positions)
        .withColumn("shard", shard)
        .drop(positions_col)
    )
    return add_shuffled_prefix_sums(
        sharded_df, "shard", [1] * shards, [*keys, *group], {"slot": lit(1)}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write one Parquet file per shard, sorted by slot, to ``output_dir``, which must not exist yet."""
    sharded_df.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(output_dir)


def _finite_or_null(name: str, data_type: DataType) -> Column:
    value = (col(name) if isinstance(data_type, NumericType) else xxhash64(name)).cast(
        "double"
    )
    return when(col(name).isNotNull() & (F.abs(value) < math.inf), value)


def _quantize(value: Column, low: float | None, high: float | None) -> Column:
    normalized = (value - low) / (high - low) if low != high else lit(0)
    return coalesce(floor(normalized * (2**_COORDINATE_BITS - 1)), lit(0))


def _build_tree(
    points_df: DataFrame, num_dimensions: int, shards: int, slack: float
) -> list[_Node]:
    tree = [_Node(0, 0, shards)]
    while level := [node for node in tree if node.shards > 1 and node.left is None]:
        assigned_df = points_df.withColumn("node", _find_leaf(tree, col("positions")))
        searches = {}
        for bbox in _collect_bounding_boxes(assigned_df, num_dimensions):
            if (node := tree[bbox.node]).shards > 1:
                node.dimension = max(
                    range(num_dimensions),
                    key=lambda axis: bbox.high[axis] - bbox.low[axis],
                )
                left_bytes = bbox.size * (node.shards // 2) // node.shards
                searches[node.number] = _SplitSearch(
                    bbox.low[node.dimension], bbox.high[node.dimension], left_bytes
                )
        while searches:
            searches = _refine_splits(assigned_df, tree, searches, slack)
        for node in level:
            node.left, left_shards = len(tree), node.shards // 2
            tree.append(_Node(node.left, node.first_shard, left_shards))
            tree.append(
                _Node(
                    node.left + 1,
                    node.first_shard + left_shards,
                    node.shards - left_shards,
                )
            )
    return tree


def _find_leaf(tree: list[_Node], positions: Column) -> Column:
    """Return the ID of the leaf containing each row. Leaves point to themselves during traversal."""
    split_dims = bigint_array_literal(node.dimension for node in tree)
    split_values = bigint_array_literal(node.cut for node in tree)
    left = bigint_array_literal(node.left or node.number for node in tree)
    right = bigint_array_literal(
        node.left + 1 if node.left else node.number for node in tree
    )
    return aggregate(
        bigint_array_literal(range(len(tree).bit_length() - 1)),
        lit(0).cast("bigint"),
        lambda node_id, _: when(
            positions[split_dims[node_id]] < split_values[node_id], left[node_id]
        ).otherwise(right[node_id]),
    )


def _collect_bounding_boxes(assigned_df: DataFrame, num_dimensions: int) -> list[Row]:
    axis_positions = [col("positions")[axis] for axis in range(num_dimensions)]
    bounds = array(*map(F.min, axis_positions)).alias("low"), array(
        *map(F.max, axis_positions)
    ).alias("high")
    return (
        assigned_df.groupBy("node").agg(F.sum("size").alias("size"), *bounds).collect()
    )


def _refine_splits(
    assigned_df: DataFrame,
    tree: list[_Node],
    searches: dict[int, _SplitSearch],
    slack: float,
) -> dict[int, _SplitSearch]:
    """Run one histogram pass, set the splits that have converged, and return the remaining searches."""
    remaining = {}
    for node_id, low, high, bin_bytes, left_bytes in _find_median_bins(
        assigned_df, tree, searches
    ):
        if low == high or min(left_bytes, bin_bytes - left_bytes) <= slack:
            tree[node_id].cut = low if 2 * left_bytes <= bin_bytes else high + 1
        else:
            remaining[node_id] = _SplitSearch(low, high, left_bytes)
    return remaining


def _find_median_bins(
    assigned_df: DataFrame, tree: list[_Node], searches: dict[int, _SplitSearch]
) -> list[Row]:
    """Return the histogram bin containing each split and how many of its bytes belong below the split."""
    node_id = col("node")
    node_searches = [
        searches.get(i, _SplitSearch(low=0, high=-1, wanted=0))
        for i in range(len(tree))
    ]
    position = col("positions")[
        bigint_array_literal(n.dimension for n in tree)[node_id]
    ]
    in_range = position.between(
        bigint_array_literal(s.low for s in node_searches)[node_id],
        bigint_array_literal(s.high for s in node_searches)[node_id],
    )
    bin_width = bigint_array_literal(
        2 ** max((s.high - s.low).bit_length() - _BIN_BITS, 0) for s in node_searches
    )[node_id]
    bins_df = assigned_df.groupBy(
        "node", when(in_range, call_function("div", position, bin_width))
    ).agg(
        F.min(when(in_range, position)).alias("low"),
        F.max(position).alias("high"),
        F.sum("size").alias("size"),
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("low")
    ) - col("size")
    return (
        bins_df.filter("low IS NOT NULL")
        .withColumn(
            "wanted",
            bigint_array_literal(s.wanted for s in node_searches)[node_id]
            - preceding_bytes,
        )
        .filter("wanted <= size")
        .groupBy("node")
        .agg(F.min(struct("low", "high", "size", "wanted")).alias("bin"))
        .select("node", "bin.*")
        .collect()
    )

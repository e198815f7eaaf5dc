"""Euclidean nearest neighbour search using one vantage-point tree per shard."""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tellerlake.llm.vantage_tree import Queries, KnnSearch, VantageTree
from tellerlake.llm.vectors import to_embedding_matrix, get_valid_vectors
from tellerlake.llm.workers import Batches, map_batches, map_groups
from tellerlake.operators.skew import get_shuffle_partitions
from tellerlake.sources.scratch import materialize


def build_index(
    vectors_df: DataFrame, shard_rows: int = 8192, leaf_rows: int = 64
) -> DataFrame:
    """Index the valid vectors, returning one row with a serialized ``tree`` per ``shard``.

    Vectors are hash-partitioned by id, so shards stay balanced even when the data is clustered.
    The index can be stored as Parquet.
    """

    def build_shard_tree(group: pa.Table) -> pa.Table:
        group = group.sort_by("vec_id")
        tree = VantageTree.build(
            group["vec_id"].to_numpy(), to_embedding_matrix(group), leaf_rows
        )
        return (
            group.select(["dimensions", "shard"])
            .slice(0, 1)
            .append_column("tree", [[tree.to_bytes()]])
        )

    schema = "dimensions int, shard long, tree binary"
    return materialize(
        map_groups(
            _assign_hash_buckets(vectors_df, "shard", shard_rows),
            ["dimensions", "shard"],
            build_shard_tree,
            schema,
        )
    )


def search(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int = 10,
    relaxation: float = 1.0,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's k nearest neighbours as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each query block is searched against every shard's tree, and the per-shard results are merged.
    A ``relaxation`` of 1 gives an exact search; larger values prune more aggressively and return
    distances within that factor of the exact ones. ``score`` is the distance between the original
    vectors in double precision. Ties are broken by lowest id, and a query's own id is excluded.

    On both sides, rows are dropped if the id is null or the vector is null, empty, all zeros, or
    contains a null or non-finite value. Only vectors of the same dimension are compared. Rows are
    deduplicated by id, keeping the smallest valid vector. A query returns fewer than k rows if there
    are fewer candidates, and no rows if the index is empty. Other columns are ignored.
    """
    if relaxation < 1:
        raise ValueError("relaxation must be at least 1")

    def serialize_query_block(group: pa.Table) -> pa.Table:
        block = Queries(group["vec_id"].to_numpy(), to_embedding_matrix(group))
        return (
            group.select(["dimensions", "block"])
            .slice(0, 1)
            .append_column("queries", [[block.to_bytes()]])
        )

    def replicate(df: DataFrame, bucket_col: str, other_df: DataFrame) -> DataFrame:
        replicated_df = df.withColumn(
            bucket_col,
            explode(
                sequence(lit(0), lit(other_df.agg(F.max(bucket_col)).first()[0] or 0))
            ),
        )
        return replicated_df.withColumn(
            bucket_col, col(bucket_col).cast("bigint")
        ).repartition(get_shuffle_partitions(df), *join_keys)

    schema = "dimensions int, block long, queries binary"
    join_keys = ["dimensions", "shard", "block"]
    blocks_df = materialize(
        map_groups(
            _assign_hash_buckets(queries_df, "block", block_rows),
            ["dimensions", "block"],
            serialize_query_block,
            schema,
        )
    )
    joined_df = (
        replicate(index_df, "block", blocks_df)
        .hint("merge")
        .join(replicate(blocks_df, "shard", index_df), join_keys)
    )
    search_fn = partial(_search_shards, k, relaxation)
    candidates_df = map_batches(
        joined_df.select("tree", "queries"),
        search_fn,
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _assign_hash_buckets(
    vectors_df: DataFrame, bucket_col: str, rows_per_bucket: int
) -> DataFrame:
    num_buckets = max(-(-vectors_df.count() // rows_per_bucket), 1)
    return get_valid_vectors(vectors_df).withColumn(
        bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets))
    )


def _search_shards(k: int, relaxation: float, batches: Batches) -> Batches:
    for batch in batches:
        for tree, queries in zip(*batch.columns):
            knn = KnnSearch(
                VantageTree.from_bytes(tree.as_py()),
                Queries.from_bytes(queries.as_py()),
                k,
                relaxation,
            )
            yield pa.record_batch(list(knn.found()), ["query_id", "vec_id", "score"])

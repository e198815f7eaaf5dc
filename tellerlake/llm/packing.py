"""Packing tokenized documents into training sequences of a fixed capacity."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    struct,
    when,
)

from tellerlake.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_indices,
    concat_ranges,
)
from tellerlake.llm.columns import get_unused_column_names, expand_struct
from tellerlake.llm.numbering import add_shuffled_prefix_sums
from tellerlake.llm.packing_plan import Pattern, plan_sequences
from tellerlake.llm.texts import apply_text_udf
from tellerlake.llm.tokenizer import Tokenizer, load_tokenizer
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.scratch import materialize

_PIECES_SCHEMA = "array<struct<piece: int, start: bigint, length: bigint, ids: binary>>"

# Each placement assigns pieces of one length with rank in [first, end) to consecutive sequences
# starting at first_sequence, with at_a_time pieces per sequence.
_PLACEMENT_SCHEMA = dict.fromkeys(
    ("length", "first", "end", "at_a_time", "first_sequence", "offset"), "bigint"
)


def tokenize_into_pieces(
    docs_df: DataFrame, tokenizer: str, capacity: int, end_id: int, id_bytes: int = 4
) -> DataFrame:
    """Tokenize ``text`` into one row per piece, with ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    ``end_id`` is appended to each document's tokens. ``ids`` stores them as little-endian unsigned
    integers of ``id_bytes`` bytes each. Only documents longer than ``capacity`` are split, and every
    piece after the first is full.

    Null or empty text produces only the end token. Every row is treated as a document, including
    duplicates and rows with nulls in other columns. ``text`` is dropped; other columns are preserved
    unless their names collide with output columns.
    """
    (piece_col,) = get_unused_column_names(docs_df, "piece")
    tokenize_fn = partial(
        _tokenize_and_split, load_tokenizer(tokenizer), capacity, end_id, id_bytes
    )
    pieces_df = docs_df.withColumn(
        piece_col, explode(apply_text_udf(docs_df, tokenize_fn, _PIECES_SCHEMA))
    ).drop("text")
    return expand_struct(pieces_df, col(piece_col)).drop(piece_col)


def pack_pieces(
    pieces_df: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset`` based on its ``length``.

    The plan is built from the length histogram using exact complements and then best fit (see
    ``packing_plan``). Pieces are ranked within each length and joined by rank to the broadcast plan,
    which has a few rows per length. This packs the corpus globally with a single shuffle.

    Pieces of equal length are ordered by a hash of ``keys``, which may be null. Duplicate rows are
    placed separately, and empty input produces empty output. Raises ``ValueError`` if a length is
    null or outside ``[1, capacity]``. Other columns are preserved unless their names collide with
    output columns.
    """
    pieces_df = materialize(pieces_df)
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]

    group_col, rank_col, placement_col = get_unused_column_names(
        pieces_df, "group", "rank", "place"
    )
    ranked_df = add_shuffled_prefix_sums(
        pieces_df.withColumn(group_col, col("length")),
        group_col,
        counts,
        keys,
        {rank_col: lit(1)},
    )
    placements_df = create_local_df(
        pieces_df.sparkSession,
        _iter_placements(plan_sequences(counts)),
        _PLACEMENT_SCHEMA,
    )
    placement = col(placement_col)
    relative_rank = col(rank_col) - col(placement_col).first
    join_condition = (
        (col(group_col) == placement.length)
        & (relative_rank >= 0)
        & (col(rank_col) < placement.end)
    )
    return (
        ranked_df.join(
            broadcast(placements_df.select(struct("*").alias(placement_col))),
            join_condition,
        )
        .withColumn(
            "sequence_id",
            placement.first_sequence
            + call_function("div", relative_rank, placement.at_a_time),
        )
        .withColumn(
            "offset",
            placement.offset + relative_rank % placement.at_a_time * placement.length,
        )
        .drop(group_col, rank_col, placement_col)
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets`` in order."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(sorted_pieces.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        sorted_pieces.doc_id.alias("doc_ids"),
        sorted_pieces.offset.alias("offsets"),
    )


def _tokenize_and_split(
    tokenizer: Tokenizer, capacity: int, end_id: int, id_bytes: int, texts: pa.Array
) -> pa.Array:
    ids, token_counts = tokenizer.encode(texts)
    if ids.max(initial=end_id) >= 256**id_bytes:
        raise ValueError(f"the token ids don't fit into {id_bytes} bytes")
    ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
        f"<u{id_bytes}", copy=False
    )
    token_counts = token_counts + 1
    piece_counts = -(-token_counts // capacity)
    piece_offsets = lengths_to_offsets(piece_counts)
    doc_indices = offsets_to_run_indices(piece_offsets)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    ends = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    encoded_ids = pa.Array.from_buffers(
        pa.large_binary(), len(doc_indices), buffers
    ).cast(pa.binary())
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "ids": encoded_ids,
    }
    return pa.ListArray.from_arrays(
        piece_offsets, pa.record_batch(fields).to_struct_array()
    )


def _iter_placements(patterns: list[Pattern]) -> Iterator[dict[str, int]]:
    placed_counts, first_sequence = Counter(), 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first_rank, placed_counts[length] = (
                placed_counts[length],
                placed_counts[length] + count * num_sequences,
            )
            yield dict(
                zip(
                    _PLACEMENT_SCHEMA,
                    (
                        length,
                        first_rank,
                        placed_counts[length],
                        count,
                        first_sequence,
                        offset,
                    ),
                )
            )
            offset += count * length
        first_sequence += num_sequences

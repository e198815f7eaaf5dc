"""Tests that packing plans match their length histograms and that tokens round-trip through packed sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tellerlake.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from tellerlake.llm.packing_plan import SumIndex, best_fit_decreasing, plan_sequences
from tellerlake.llm.queries import BYTE_TOKENIZER, packed_sequences
from tests.building import assert_rows, count_row_occurrences, make_df, collect_records
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.llm.test_token_counts import get_reference_token_ids

LENGTH_COLUMNS = {"doc_id": "bigint", "piece": "int", "length": "bigint"}


def build_length_histogram(lengths: list[int], capacity: int) -> list[int]:
    return np.bincount(lengths, minlength=capacity + 1).tolist()


def sequences(patterns) -> int:
    return sum(pattern.sequences for pattern in patterns)


def compute_expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    pieces = []
    for row, token_ids in zip(
        rows, get_reference_token_ids(BYTE_TOKENIZER, [row[1] or "" for row in rows])
    ):
        end_offsets = range(len(token_ids) % capacity + 1, len(token_ids) + 2, capacity)
        for piece_index, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            pieces.append(
                (
                    row[0],
                    piece_index,
                    start,
                    end - start,
                    np.array([*token_ids, 0][start:end], "<u4").tobytes(),
                )
            )
    return pieces


def get_sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    end_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == end_offsets[piece["sequence_id"]]
        end_offsets[piece["sequence_id"]] += piece["length"]
    return list(end_offsets.values())


@pytest.mark.parametrize("seed", range(40))
def test_plan_packs_every_piece_once_within_capacity(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    lengths = rng.choices(
        rng.choices(range(1, capacity + 1), k=8), k=rng.randint(1, 200)
    )

    patterns = plan_sequences(build_length_histogram(lengths, capacity))

    assert Counter(
        length
        for pieces, num_sequences in patterns
        for length in list(pieces.elements()) * num_sequences
    ) == Counter(lengths)
    assert max(sum(pattern.pieces.elements()) for pattern in patterns) <= capacity


@pytest.mark.parametrize("seed", range(10))
def test_histogram_best_fit_matches_per_piece_best_fit(seed):
    lengths, remaining_capacities = random.Random(seed).choices(range(5, 40), k=300), []
    for length in sorted(lengths, reverse=True):
        remaining_capacities += (
            []
            if any(remaining >= length for remaining in remaining_capacities)
            else [50]
        )
        remaining_capacities[
            remaining_capacities.index(
                min(
                    remaining
                    for remaining in remaining_capacities
                    if remaining >= length
                )
            )
        ] -= length

    assert sequences(best_fit_decreasing(build_length_histogram(lengths, 50))) == len(
        remaining_capacities
    )


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = build_length_histogram([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100)

    assert (
        sequences(plan_sequences(histogram)),
        sequences(best_fit_decreasing(histogram)),
    ) == (9, 11)


def test_sum_index_respects_piece_counts_and_updates_on_consume():
    index = SumIndex(build_length_histogram([2, 3, 3, 7], 20))
    assert index.complement(9, Counter([7])) is None
    assert index.complement(8, Counter([7])) == Counter([7, 2, 3, 3])

    index.consume(Counter([3]))

    rebuilt_index = SumIndex(build_length_histogram([2, 7], 20))
    assert (index.pairs.tolist(), index.triples.tolist()) == (
        rebuilt_index.pairs.tolist(),
        rebuilt_index.triples.tolist(),
    )


def test_plan_size_is_bounded_for_large_corpus():
    histogram = [0, *random.Random(0).choices(range(10**12), k=256)]

    assert len(plan_sequences(histogram)) < 4 * 256


def test_edge_case_rows_round_trip_through_sequences(spark):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "length",
        "offset",
        "_piece",
        "_rank",
        "_slice",
        "end",
    )

    packed_df = pack_pieces(
        tokenize_into_pieces(docs_df, BYTE_TOKENIZER, 128, end_id=0), 128
    )

    pieces = collect_records(packed_df)
    assert_rows(
        packed_df,
        "doc_id piece start length ids",
        compute_expected_pieces(make_edge_case_documents(), 128),
    )
    assert max(get_sequence_lengths(pieces)) == 128
    assert_conflicting_columns_preserved(packed_df, "_piece", "_rank", "_slice", "end")
    tokens_by_sequence = {
        row["sequence_id"]: row["ids"]
        for row in collect_records(assemble_sequences(packed_df))
    }
    assert all(
        tokens_by_sequence[piece["sequence_id"]].startswith(
            piece["ids"], 4 * piece["offset"]
        )
        for piece in pieces
    )


def test_packing_tied_lengths_is_independent_of_partitioning(spark):
    pieces_df = make_df(
        spark,
        LENGTH_COLUMNS,
        "doc_id length",
        [(i, 3 if i % 3 else 1 + i % 10) for i in range(600)],
    )

    assert count_row_occurrences(
        pack_pieces(pieces_df.repartition(5), 10)
    ) == count_row_occurrences(pack_pieces(pieces_df.coalesce(1), 10))


@pytest.mark.parametrize("length", [None, 0, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(make_df(spark, LENGTH_COLUMNS, "length", [(length,)]), 10)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents_df(spark, []), BYTE_TOKENIZER, 8, 0), 8
        ).collect()
        == []
    )


def test_packed_sequences_query_is_within_one_sequence_of_lower_bound(spark):
    rows = [
        (row["doc_id"], row["text"])
        for row in table_rows(get_extract_dir("sf0.001"), "documents")
    ]

    packed_df = packed_sequences(spark, get_extract_dir("sf0.001"))

    expected = [
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in compute_expected_pieces(rows, 2048)
    ]
    assert_rows(packed_df, "doc_id piece start length ids_crc32", expected)
    lengths = get_sequence_lengths(collect_records(packed_df))
    assert max(lengths) <= 2048 and len(lengths) <= -(-sum(lengths) // 2048) + 1

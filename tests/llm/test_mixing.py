"""Tests for apportionment against seat-by-seat allocation, and for source mixing against target proportions."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tellerlake.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from tellerlake.llm.mixing import mix_sources, repeating, explode_document_copies
from tellerlake.llm.queries import source_mix
from tests.building import assert_rows, count_row_occurrences, make_df, collect_records
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

DOCUMENT_SIZE_COLUMNS = {"doc_id": "bigint", "source": "string", "size": "bigint"}


def sum_sampled_by(rows: list[dict], *group_cols: str) -> Counter:
    totals = Counter()
    for row in rows:
        totals[tuple(row[name] for name in group_cols)] += row["taken"]
    return +totals


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(0)
    return make_df(
        spark,
        DOCUMENT_SIZE_COLUMNS,
        "doc_id source size",
        [(i, "aaaabbc"[i % 7], rng.randint(0, 90)) for i in range(700)],
    )


@pytest.mark.parametrize("seed", range(10))
def test_sainte_lague_assigns_each_seat_to_highest_quotient(seed):
    rng = random.Random(seed)
    votes = [Fraction(rng.randint(0, 9), rng.randint(1, 3)) for _ in range(6)]
    expected_seats = [0] * 6
    for seats in range(80):
        assert apportion_sainte_lague(votes, seats) == expected_seats
        expected_seats[
            max(
                range(6),
                key=lambda party: votes[party] / (2 * expected_seats[party] + 1),
            )
        ] += 1


def test_capped_shares_redistribute_excess_iteratively():
    weights = list(map(Fraction, (5, 2, 1, 0)))

    assert allocate_capped_shares(Fraction(80), weights, [10, 40, 100, 100]) == [
        10,
        40,
        30,
        0,
    ]
    assert allocate_capped_shares(Fraction(80), weights, [10, 20, 30, 100]) == [
        10,
        20,
        30,
        0,
    ]


def test_shards_contain_whole_blocks_in_target_proportions(sized):
    spans = collect_records(
        mix_sources(
            sized, {"a": 2, "b": 1, "c": 1}, max_epochs=2, block_size=10, shard_size=400
        )
    )

    sampled_sizes = sum_sampled_by(spans, "shard", "source")
    for shard in range(max(shard for shard, _ in sampled_sizes)):
        assert [sampled_sizes[shard, source] for source in "abc"] == [200, 100, 100]
    next_offsets = defaultdict(int)
    for span in sorted(
        (span for span in spans if span["taken"]), key=lambda span: span["first"]
    ):
        assert (
            span["first"]
            == next_offsets[span["doc_id"], span["epoch"]]
            <= span["size"] - span["taken"]
        )
        next_offsets[span["doc_id"], span["epoch"]] += span["taken"]
    assert {span["epoch"] for span in spans if span["source"] == "a"} == {0, None}


def test_sampling_depends_on_seed_but_not_partitioning(sized):
    def count_sampled_ids(df, seed):
        return count_row_occurrences(
            explode_document_copies(
                mix_sources(df, repeating(1), budget=0.3, seed=seed)
            ),
            "doc_id",
        )

    assert (
        count_sampled_ids(sized, 1)
        == count_sampled_ids(sized.repartition(7), 1)
        != count_sampled_ids(sized, 2)
    )


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "é", 10),
        (1, "é", 10),
        (None, None, 1000),
        (2, "z", None),
        (3, "z", 0),
        (4, "", 10**12),
    ]
    docs_df = add_conflicting_columns(
        make_df(spark, DOCUMENT_SIZE_COLUMNS, "doc_id source size", rows),
        "target",
        "taken",
        "shard",
        "_bin",
        "end",
    )

    mixed_df = mix_sources(docs_df, {"é": 1, None: 1, "z": 1}, max_epochs=2)

    expected = [(1, 0, 10), (1, 1, 10)] * 2 + [(None, 0, 1000), (None, 1, 1000)]
    assert_rows(
        mixed_df,
        "doc_id epoch taken",
        [*expected, (2, None, 0), (3, None, 0), (4, None, 0)],
    )
    assert_conflicting_columns_preserved(mixed_df, "_bin", "end")


def test_source_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs_df = make_df(
        spark,
        DOCUMENT_SIZE_COLUMNS,
        "source size",
        [(source, 100) for source in (None, "😀", "￿", "B")],
    )

    mixed_df = mix_sources(docs_df, repeating(4, 3, 2, 1), budget=0.25)

    assert_rows(
        mixed_df,
        "source target taken",
        [("B", 40, 40), ("￿", 30, 30), ("😀", 20, 20), (None, 10, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_sources(
            make_df(spark, DOCUMENT_SIZE_COLUMNS, "doc_id", []), repeating(1)
        ).collect()
        == []
    )


def test_source_mix_query_meets_target_sizes(spark):
    word_counts = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in table_rows(get_extract_dir("sf0.01"), "documents")
    }

    rows = collect_records(source_mix(spark, get_extract_dir("sf0.01")))

    assert sorted((row["doc_id"], row["size"]) for row in rows) == sorted(
        word_counts.items()
    )
    assert all(0 <= row["taken"] <= 2 * row["size"] for row in rows)
    sampled_sizes = sum_sampled_by(rows, "source_size", "target")
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        1.5 * sum(word_counts.values())
    )
    assert all(
        total == pytest.approx(target, rel=0.01)
        for (_, target), total in sampled_sizes.items()
    )

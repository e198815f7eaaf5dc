"""Tests for k-d tree sharding: size balance, non-overlapping bounding boxes and edge cases."""

import math
import random
import zlib
from collections import defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from tellerlake.llm.queries import document_shards
from tellerlake.llm.sharding import assign_shards, write_shards
from tests.building import assert_rows, count_row_occurrences, make_df, collect_records
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    add_conflicting_columns,
)

POINT_COLUMNS = {
    "doc_id": "bigint",
    "size": "bigint",
    "x": "double",
    "y": "double",
    "source": "string",
}


def group_by_shard(sharded_df) -> list[list[dict]]:
    """Return rows grouped by shard, asserting that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in collect_records(sharded_df):
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [shards[shard_id] for shard_id in sorted(shards)]


def sizes(shards: list[list[dict]]) -> list[int]:
    return [sum(row["size"] for row in rows) for rows in shards]


def test_shards_meet_target_size_and_do_not_overlap(spark):
    rng = random.Random(0)
    rows = [
        (i, rng.randint(1, 20), rng.random(), rng.expovariate(1)) for i in range(3000)
    ]
    total_bytes = sum(row[1] for row in rows)

    shards = group_by_shard(
        assign_shards(
            make_df(spark, POINT_COLUMNS, "doc_id size x y", rows),
            ["x", "y"],
            target_bytes=5000,
        )
    )

    assert len(shards) == math.ceil(total_bytes / 5000) == 7
    assert sizes(shards) == pytest.approx([total_bytes / 7] * 7, rel=0.025)
    for lower_shard, upper_shard in combinations(shards, 2):
        assert any(
            max(row[axis] for row in lower_shard)
            <= min(row[axis] for row in upper_shard) + 1e-4
            for axis in "xy"
        )


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rows = [(i, 30 if i == 0 else 10, 5.0, float(i)) for i in range(6)]

    sharded_df = assign_shards(
        make_df(spark, POINT_COLUMNS, "doc_id size x y", rows), ["x", "y"], shards=2
    )

    assert_rows(
        sharded_df, "doc_id shard", [(0, 0), (1, 0), (2, 1), (3, 1), (4, 1), (5, 1)]
    )


def test_skewed_key_split_is_balanced_and_independent_of_partitioning(spark):
    points_df = make_df(
        spark,
        POINT_COLUMNS,
        "doc_id size source",
        [(i, 10, "web" if i % 10 else str(i)) for i in range(2000)],
    )

    first_df, second_df = (
        assign_shards(points_df.repartition(n), ["source"], shards=4, group=["source"])
        for n in (1, 5)
    )

    assert sizes(group_by_shard(first_df)) == pytest.approx([5000] * 4, rel=0.025)
    assert count_row_occurrences(first_df) == count_row_occurrences(second_df)


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (None, None, None, None, None),
        (1, 10**12, math.inf, math.nan, ""),
        (2, 0, -1.0, 0.0, "a"),
    ] * 2
    points_df = add_conflicting_columns(
        make_df(spark, POINT_COLUMNS, "doc_id size x y source", rows),
        "shard",
        "slot",
        "node",
        "_positions",
    )

    sharded_df = assign_shards(points_df, ["x", "y", "source"], shards=4)
    write_shards(sharded_df, str(tmp_path / "shards"))

    assert count_row_occurrences(sharded_df, "doc_id size") == count_row_occurrences(
        points_df, "doc_id size"
    )
    assert_conflicting_columns_preserved(sharded_df, "node", "_positions")
    slots = [
        pq.read_table(path)["slot"].to_pylist()
        for path in sorted(tmp_path.glob("shards/*/*.parquet"))
    ]
    assert slots == [list(range(len(rows))) for rows in group_by_shard(sharded_df)]


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            make_df(spark, POINT_COLUMNS, "doc_id", []), ["x"], shards=3
        ).collect()
        == []
    )


def test_document_shards_query_produces_balanced_shards(spark):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in table_rows(get_extract_dir("sf0.01"), "documents")
    }

    sharded_df = document_shards(spark, get_extract_dir("sf0.01"))

    assert_rows(
        sharded_df,
        "doc_id size text_crc32",
        [(i, len(text) + 8, zlib.crc32(text)) for i, text in texts.items()],
    )
    shard_sizes = sizes(group_by_shard(sharded_df))
    assert shard_sizes == pytest.approx(
        [sum(shard_sizes) / 24] * 24, abs=max(map(len, texts.values()))
    )

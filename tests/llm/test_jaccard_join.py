"""Tests for the Jaccard similarity join against a brute-force comparison of shingle sets."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import shingle_index
from tellerlake.llm.divide_skip import merge_skip
from tellerlake.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tellerlake.llm.postings import pack_postings, unpack_postings
from tellerlake.llm.queries import jaccard_components
from tellerlake.llm.statements import JACCARD_COMPONENTS
from tellerlake.operators.skew import HOT_KEY_ROWS
from tests.building import assert_rows
from tests.comparing import assert_matches_sql, get_extract_dir
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def build_shingle_sets(rows: list[tuple], shingle_size: int = 5) -> dict[int, set]:
    shingle_sets = defaultdict(set)
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets[doc_id] |= {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    shingle_sets.pop(None, None)
    return dict(sorted(shingle_sets.items()))


def compute_expected_pairs(
    shingle_sets: dict[int, set], threshold: Fraction
) -> list[tuple]:
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(shingle_sets, 2)
    )
    similarities = (
        (a, b, Fraction(overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap))
        for a, b, overlap in overlaps
        if overlap
    )
    return [
        (a, b, float(jaccard)) for a, b, jaccard in similarities if jaccard >= threshold
    ]


def compute_expected_components(
    shingle_sets: dict[int, set], threshold: Fraction = Fraction(4, 5)
) -> list[tuple]:
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in compute_expected_pairs(shingle_sets, threshold):
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Build a corpus of near-threshold edits, overlapping windows, many exact duplicates and shared-footer texts."""
    rng = random.Random(seed)
    base_words = generate_text(seed, 120).split()
    chain_words = generate_text(seed + 1, 400).split()
    texts = [
        " ".join(chain_words[start : start + 80]) for start in range(0, 320, 8)
    ] + [generate_text(seed + 2, 30)] * 90
    for _ in range(160):
        words = list(base_words)
        for _ in range(rng.randint(1, 5)):
            words[rng.randrange(120)] = rng.choice(["", "x", f"u{rng.random()}"])
        texts.append(" ".join(words))
    texts += [
        generate_text(1000 + i, rng.randint(0, 25)) + " " + generate_text(seed + 3, 60)
        for i in range(60)
    ]
    return list(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def test_postings_pack_unpack_round_trip():
    rng = np.random.default_rng(0)
    doc_ids = np.sort(
        np.append(rng.integers(-(2**63), 2**63 - 1, 20), rng.integers(0, 300, 500))
    )
    keys = rng.integers(0, 2**63 - 1, 520) >> rng.integers(0, 64, 520)
    buckets = rng.integers(0, 40, 520)

    packed = pa.table(pack_postings(buckets, keys > 255, doc_ids, key=keys))

    unpacked = zip(
        np.repeat(packed["bucket"].to_numpy(), packed["postings"]),
        *unpack_postings(packed, "key"),
    )
    assert Counter(unpacked) == Counter(zip(buckets, doc_ids, keys))


@pytest.mark.parametrize("seed", range(20))
def test_merge_skip_matches_brute_force_counts(seed):
    rng = random.Random(seed)
    postings = []
    cursors = []
    counts = Counter()
    for base in range(0, 500, 50):
        members, weight = sorted(
            rng.sample(range(50), rng.randint(1, 40))
        ), rng.randint(1, 3)
        cursors.append([len(postings), len(postings) + len(members), base, weight])
        postings += [base + member for member in members]
        counts.update(members * weight)
    candidate_mask = bytearray(rng.choices([0, 1, 1], k=50))
    min_overlap = rng.randint(1, 14)

    expected = sorted(
        (member, count)
        for member, count in counts.items()
        if count >= min_overlap and candidate_mask[member]
    )
    assert list(merge_skip(postings, cursors, min_overlap, candidate_mask)) == expected


@pytest.mark.parametrize(
    "threshold, size, block_shingles", [("0.8", 5, 3000), ("0.55", 3, 250_000)]
)
def test_components_and_pairs_match_brute_force(
    spark, monkeypatch, request, threshold, size, block_shingles
):
    monkeypatch.setattr(shingle_index, "_BUCKET_BYTES", 30_000)
    spark.conf.set(HOT_KEY_ROWS, "20")
    request.addfinalizer(lambda: spark.conf.unset(HOT_KEY_ROWS))
    rows = make_near_duplicate_corpus(size)
    shingle_sets = build_shingle_sets(rows, size)
    canonical_ids = {
        doc_id: min(
            other_id for other_id in shingle_sets if shingle_sets[other_id] == shingles
        )
        for doc_id, shingles in shingle_sets.items()
    }

    join = JaccardJoin(
        make_documents_df(spark, rows, "doc_id text"),
        float(threshold),
        size,
        block_shingles,
    )

    assert_rows(
        join.components(),
        "doc_id n_shingles component_id",
        compute_expected_components(shingle_sets, Fraction(threshold)),
    )
    assert_rows(
        join.copies(),
        "doc_id class_id",
        [pair for pair in canonical_ids.items() if pair[0] != pair[1]],
    )
    canonical_sets = {
        doc_id: shingles
        for doc_id, shingles in shingle_sets.items()
        if canonical_ids[doc_id] == doc_id
    }
    assert_rows(
        join.pairs(),
        "left_id right_id jaccard",
        compute_expected_pairs(canonical_sets, Fraction(threshold)),
    )


def test_components_use_inclusive_threshold_and_handle_edge_case_rows(spark):
    rows = [
        *(row[:2] for row in make_edge_case_documents()),
        *enumerate(
            [
                "a b c d e f g h i",
                "A\tb  c d e f g h\n",
                "q r s t u v w x",
                "q r s t u v w",
            ],
            start=20,
        ),
        *enumerate(
            [
                "one two",
                "ONE TWO",
                "two one",
                "É",
                "é",
                "a b",
                "a b",
                "z z z z z z z z",
            ],
            start=30,
        ),
        (40, "first text"),
        (40, "second text"),
    ]
    docs_df = add_conflicting_columns(
        make_documents_df(spark, rows, "doc_id text"),
        "cell",
        "label",
        "n_shingles",
        "component_id",
    )

    components_df = JaccardJoin(docs_df).components()

    expected = compute_expected_components(build_shingle_sets(rows))
    assert {
        (21, 4, 20),
        (23, 3, 23),
        (31, 1, 30),
        (34, 1, 34),
        (37, 1, 37),
        (40, 2, 40),
        (2, 0, 2),
    } <= set(expected)
    assert_rows(components_df, "doc_id n_shingles component_id", expected)


def test_deduplication_keeps_one_row_per_component_with_all_columns(spark):
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(
            make_documents_df(spark, make_edge_case_documents()),
            "_loser",
            "_rank",
            "component_id",
        )
    )

    assert_rows(
        deduplicated_df,
        "doc_id",
        [(doc_id,) for doc_id in (*range(1, 9), None, -(2**63))],
    )
    assert_conflicting_columns_preserved(
        deduplicated_df, "_loser", "_rank", "component_id"
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_components_handle_corpus_without_words(spark, rows):
    components_df = JaccardJoin(
        make_documents_df(spark, rows, "doc_id text")
    ).components()

    assert_rows(
        components_df,
        "doc_id n_shingles component_id",
        [(doc_id, 0, doc_id) for doc_id, _ in rows],
    )


def test_jaccard_components_query_matches_reference_sql(spark):
    extract_dir = get_extract_dir("sf0.01")

    assert_matches_sql(
        jaccard_components(spark, extract_dir).toArrow(),
        JACCARD_COMPONENTS,
        extract_dir,
    )

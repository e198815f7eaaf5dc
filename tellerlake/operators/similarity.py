"""Fuzzy matching of strings within Levenshtein distance 2, without an all-pairs comparison."""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    levenshtein,
    lit,
    xxhash64,
)

from tellerlake.operators.skew import HotKeys, salted_join
from tellerlake.sources.scratch import materialize

MAX_EDITS = 2
_SEGMENTS = 5

# Signatures shared by more strings than this are refined using the characters they do not yet cover.
_MAX_GROUP_SIZE = 100

# Each case gives the two segments that may contain edits, the length difference from the shorter string,
# and how much of that difference comes from the first edited segment and so shifts the segments between the two.
_EDITED_SEGMENT_PAIRS = list(combinations(range(_SEGMENTS), MAX_EDITS))
_SHORTER_TEXT_CASES = [(first, second, 0, 0) for first, second in _EDITED_SEGMENT_PAIRS]
_LONGER_TEXT_CASES = [
    (first, second, length_diff, shift)
    for first, second in _EDITED_SEGMENT_PAIRS
    for length_diff in range(MAX_EDITS + 1)
    for shift in (range(length_diff - 1, 2) if second > first + 1 else [0])
]


def find_fuzzy_matches(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Find each unique pair of different strings that share a blocking key and are at most two edits apart.

    Returns ``block_col``, ``text_col``, ``other`` and ``distance``.
    """
    return (
        generate_candidate_pairs(df, block_col, text_col)
        .withColumn("distance", levenshtein(text_col, "other", MAX_EDITS))
        .filter(col("distance") > 0)
        .distinct()
    )


def generate_candidate_pairs(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Generate the candidate pairs for ``find_fuzzy_matches``. The result may contain duplicates.

    The shorter string is split into five segments. Two edits leave at least three intact, and these appear
    at known offsets in the longer string, so joining on them misses no match. If too many strings share
    those segments, the remaining two, which are also within two edits, are split in the same way.
    """
    texts_df = df.select(block_col, text_col).dropna().distinct()
    texts_df = texts_df.withColumns(
        {
            "signature": xxhash64(block_col),
            "rest": col(text_col),
            "known_growth": lit(None),
        }
    )
    shorter_df, longer_df, candidate_dfs = (
        texts_df,
        texts_df.withColumnRenamed(text_col, "other"),
        [],
    )
    while True:
        shorter_df, longer_df = _refine_signatures(
            shorter_df, _SHORTER_TEXT_CASES
        ), _refine_signatures(longer_df, _LONGER_TEXT_CASES)
        group_sizes_df = shorter_df.groupBy("signature").agg(
            count("*").alias("texts"), F.max(length("rest")).alias("left")
        )
        oversized_df = materialize(
            group_sizes_df.filter(col("texts") > _MAX_GROUP_SIZE)
        )
        if oversized_df.isEmpty():
            candidate_dfs.append(
                _join_candidates(
                    shorter_df, longer_df, block_col, HotKeys(("signature",))
                )
            )
            break
        # With so few characters uncovered, an oversized group consists of true matches and can only be salted.
        is_fully_refined = col("left") <= MAX_EDITS
        hot_keys = HotKeys.among(
            oversized_df.filter(is_fully_refined), col("texts") ** 2, "signature"
        )
        refinable_df = oversized_df.filter(~is_fully_refined).select("signature")
        candidate_dfs.append(
            _join_candidates(
                shorter_df.join(refinable_df, "signature", "anti"),
                longer_df,
                block_col,
                hot_keys,
            )
        )
        shorter_df, longer_df = (
            materialize(side_df.join(refinable_df, "signature", "semi"))
            for side_df in (shorter_df, longer_df)
        )
    is_canonical_order = (length(text_col) < length("other")) | (
        col(text_col) < col("other")
    )
    return (
        reduce(DataFrame.unionByName, candidate_dfs)
        .filter(is_canonical_order)
        .select(block_col, text_col, "other")
    )


def _join_candidates(
    shorter_df: DataFrame, longer_df: DataFrame, block_col: str, hot_keys: HotKeys
) -> DataFrame:
    shorter_df, longer_df = (
        side_df.drop("rest", "known_growth") for side_df in (shorter_df, longer_df)
    )
    pairs_df = salted_join(
        longer_df,
        shorter_df.withColumnRenamed(block_col, "_block"),
        hot_keys,
        ["other"],
        "inner",
    )
    return pairs_df.filter(col(block_col) == col("_block"))


def _refine_signatures(
    df: DataFrame, cases: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Return a row per string and case, hashing three more segments of ``rest`` into its ``signature``."""
    cases_sql = ", ".join(f"struct{case}" for case in cases)
    exploded_df = df.selectExpr(
        "*", f"inline(array({cases_sql})) AS (first, second, growth, shift)"
    )
    first, second, length_diff, shift = map(col, ("first", "second", "growth", "shift"))
    base_length = length("rest") - length_diff

    def segment_start(segment: Column, offset: Column | int) -> Column:
        return floor(base_length * segment / _SEGMENTS).cast("int") + offset

    def slice_rest(start: Column, end: Column) -> Column:
        return col("rest").substr(start + 1, end - start)

    boundaries = [
        lit(0),
        segment_start(first, 0),
        segment_start(first + 1, shift),
        segment_start(second, shift),
        segment_start(second + 1, length_diff),
    ]
    prefix, first_edited, middle, second_edited, suffix = map(
        slice_rest, boundaries, [*boundaries[1:], length("rest")]
    )
    refined_cols = {
        "signature": xxhash64(
            "signature", base_length, first, second, prefix, middle, suffix
        ),
        "rest": concat(first_edited, second_edited),
        "known_growth": length_diff,
    }
    return (
        exploded_df.filter(length_diff == coalesce("known_growth", length_diff))
        .withColumns(refined_cols)
        .select(*df.columns)
    )

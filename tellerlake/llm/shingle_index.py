"""Build an inverted index of word shingles, then map each document to its posting lists.

Shingles that occur in exactly the same documents have identical posting lists. These are
deduplicated into one list weighted by shingle count, so a shared passage takes one entry regardless
of its length. List IDs are prefixed with the log-scaled list length, which defines a global
ordering from short lists to long ones.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, octet_length, pmod, xxhash64

from tellerlake.llm.arrays import (
    find_run_offsets,
    lengths_to_offsets,
    offsets_to_run_indices,
    reduce_runs,
    splitmix64,
    sort_runs,
)
from tellerlake.llm.postings import pack_postings, posting_schema, unpack_postings
from tellerlake.llm.texts import Words, iter_byte_batches, sanitized_text
from tellerlake.llm.workers import Batches, map_batches, map_groups, broadcast_value

# Each shuffle bucket holds the postings for roughly this many bytes of text.
_BUCKET_BYTES = 4 << 20

# A shingle is identified by its bucket plus this many additional bits of its hash.
_KEY_BITS = 48

# A list ID is a length magnitude followed by this many hash bits. ID 0 covers all unshared shingles.
_LIST_BITS = 56

# A shingle is frequent if it occurs in at least _FREQUENT_DOCS of about _SAMPLE_DOCS sampled documents,
# capped at _MAX_FREQUENT shingles. Their posting lists are never gathered in one task and sort last.
_FREQUENT_DOCS = 8
_SAMPLE_DOCS = 4096
_MAX_FREQUENT = 100_000
_FREQUENT_MAGNITUDE = 64

_SETS_SCHEMA = """doc_id long, n_shingles long, unshared long, lists array<long>, weights array<long>,
    probe_lists int, index_lists int, digest long"""


def build_inverted_sets(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return one row per ``doc_id`` with at least one word, with ``n_shingles`` and ``unshared`` counts.

    Documents that share enough shingles to reach the threshold also get their sorted posting
    ``lists``, the matching ``weights`` and a ``digest`` of both. For prefix filtering, if a pair
    meets the threshold, its first common list is within the first ``probe_lists`` of both documents
    and within the first ``index_lists`` of the smaller one.
    """
    texts_df = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text"
    )
    num_docs, total_bytes = texts_df.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    buckets = (total_bytes or 0) // _BUCKET_BYTES + 1
    sample_df = texts_df.filter(
        pmod(xxhash64("doc_id"), lit(max(num_docs, 1))) < _SAMPLE_DOCS
    )
    frequent = broadcast_value(
        docs.sparkSession,
        _find_frequent_shingles(sample_df.select(sanitized_text()), shingle_words),
    )

    emit_postings = partial(_emit_shingle_postings, shingle_words, frequent, buckets)
    shingle_postings_df = map_batches(
        texts_df.select("doc_id", sanitized_text()),
        emit_postings,
        posting_schema("key"),
    )
    doc_postings_df = map_groups(
        shingle_postings_df,
        ["bucket"],
        partial(_assign_list_ids, buckets),
        posting_schema("list", "weight"),
    )
    return map_groups(
        doc_postings_df, ["bucket"], partial(_assemble_sets, threshold), _SETS_SCHEMA
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle hash) pairs as parallel arrays."""
    hashes, offsets = Words.of(pc.ascii_lower(texts)).shingles(shingle_words)
    text_indices = offsets_to_run_indices(offsets)
    hashes = sort_runs(hashes, offsets)
    distinct_indices = find_run_offsets(text_indices, hashes)[:-1]
    return text_indices[distinct_indices], hashes[distinct_indices]


def _key(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (2**_KEY_BITS - 1)


def _hash_bucket(values: np.ndarray, buckets: int) -> np.ndarray:
    return ((splitmix64(values) >> np.uint64(33)).view(np.int64) * buckets) >> 31


def _magnitude(lengths: np.ndarray) -> np.ndarray:
    return (2 * np.log2(lengths)).astype(np.int64)


def _find_frequent_shingles(sample_df: DataFrame, shingle_words: int) -> pa.Table:
    def count_docs_per_shingle(batches: Batches) -> Batches:
        for batch in batches:
            for texts in iter_byte_batches(batch["text"]):
                keys, doc_counts = np.unique(
                    _key(_shingle_sets(texts, shingle_words)[1]), return_counts=True
                )
                yield pa.record_batch({"key": keys, "docs": doc_counts})

    counts_df = (
        map_batches(sample_df, count_docs_per_shingle, "key long, docs long")
        .groupBy("key")
        .agg(F.sum("docs").alias("docs"))
    )
    return (
        counts_df.filter(col("docs") >= _FREQUENT_DOCS)
        .orderBy(desc("docs"), "key")
        .limit(_MAX_FREQUENT)
        .toArrow()
    )


def _emit_shingle_postings(
    shingle_words: int, frequent: Broadcast, buckets: int, batches: Batches
) -> Batches:
    """Emit postings bucketed by shingle. Frequent shingles are tagged and bucketed by document instead."""
    frequent_tags = (
        _FREQUENT_MAGNITUDE + _magnitude(frequent.value["docs"].to_numpy())
    ) << _LIST_BITS
    for batch in batches:
        batch, row_offset = batch.sort_by("doc_id"), 0
        for texts in iter_byte_batches(batch["text"]):
            text_indices, hashes = _shingle_sets(texts, shingle_words)
            doc_ids = batch["doc_id"].to_numpy()[row_offset + text_indices]
            keys = _key(hashes)
            row_offset = row_offset + len(texts)
            frequent_indices = (
                pc.index_in(keys, frequent.value["key"]).fill_null(-1).to_numpy()
            )
            is_frequent = frequent_indices >= 0
            keys[is_frequent] |= frequent_tags[frequent_indices[is_frequent]]
            yield pack_postings(
                _hash_bucket(
                    np.where(is_frequent, doc_ids, hashes.view(np.int64)), buckets
                ),
                is_frequent,
                doc_ids,
                key=keys,
            )


def _assign_list_ids(buckets: int, rows: pa.Table) -> pa.Table:
    """Build one bucket's posting lists and emit the list IDs and weights for each document."""
    doc_ids, keys = unpack_postings(rows, "key")
    keys, doc_ids, _ = _distinct_pairs(keys, doc_ids)
    offsets = find_run_offsets(keys)
    lengths = np.diff(offsets)
    list_hashes = (
        reduce_runs(np.add, splitmix64(doc_ids), offsets) >> np.uint64(64 - _LIST_BITS)
    ).view(np.int64)
    list_ids = np.repeat(
        np.where(lengths > 1, _magnitude(lengths) << _LIST_BITS | list_hashes, 0),
        lengths,
    )
    doc_ids, list_ids, weights = _distinct_pairs(
        doc_ids, np.where(keys >> _LIST_BITS > 0, keys, list_ids)
    )
    return pa.table(
        pack_postings(
            _hash_bucket(doc_ids, buckets),
            list_ids > 0,
            doc_ids,
            list=list_ids,
            weight=weights,
        )
    )


def _assemble_sets(threshold: Fraction, rows: pa.Table) -> pa.Table:
    doc_ids, list_ids, weights = _distinct_pairs(
        *unpack_postings(rows, "list", "weight")
    )
    offsets = find_run_offsets(doc_ids)
    doc_indices = offsets_to_run_indices(offsets)
    sum_per_doc = partial(reduce_runs, np.add, offsets=offsets)
    set_sizes = sum_per_doc(weights)
    unshared_counts = sum_per_doc(weights * (list_ids == 0))
    cumulative_weights = lengths_to_offsets(weights)
    suffix_weights = (
        cumulative_weights[offsets[1:]][doc_indices] - cumulative_weights[:-1]
    )

    def is_in_prefix(min_overlap_ratio: Fraction) -> np.ndarray:
        return (list_ids > 0) & (
            suffix_weights * min_overlap_ratio.denominator
            >= set_sizes[doc_indices] * min_overlap_ratio.numerator
        )

    probe_lengths = sum_per_doc(is_in_prefix(threshold))
    index_lengths = sum_per_doc(is_in_prefix(2 * threshold / (1 + threshold)))
    is_candidate = (list_ids > 0) & (probe_lengths[doc_indices] > 0)
    return pa.table(
        {
            "doc_id": doc_ids[offsets[:-1]],
            "n_shingles": set_sizes,
            "unshared": unshared_counts,
            "lists": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_doc(is_candidate)), list_ids[is_candidate]
            ),
            "weights": pa.ListArray.from_arrays(
                lengths_to_offsets(sum_per_doc(is_candidate)), weights[is_candidate]
            ),
            "probe_lists": probe_lengths.astype(np.int32),
            "index_lists": index_lengths.astype(np.int32),
            "digest": sum_per_doc(splitmix64(list_ids)).view(np.int64),
        }
    )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs with their summed weights, or their counts if unweighted."""
    # Ranking each array and sorting the combined ranks is several times faster than lexsort.
    major_rank, minor_rank = (
        np.unique(values, return_inverse=True)[1] for values in (major, minor)
    )
    sort_keys = major_rank * len(minor) + minor_rank
    order = np.argsort(sort_keys)
    offsets = find_run_offsets(sort_keys[order])
    first_indices = order[offsets[:-1]]
    sums = (
        np.diff(offsets)
        if weights is None
        else reduce_runs(np.add, weights[order], offsets)
    )
    return major[first_indices], minor[first_indices], sums

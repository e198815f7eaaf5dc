"""Executor-side helpers for Arrow text arrays: size-based batching, raw byte access and word splitting."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from xxhash import xxh3_64_intdigest

from tellerlake.llm.arrays import lengths_to_offsets, concat_ranges, splitmix64
from tellerlake.llm.workers import broadcast_value

# Bytes of text per batch. Intermediate arrays use about 20 times as much memory.
BATCH_BYTES = 6 << 20


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def apply_text_udf(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    data_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` to size-based batches of ``text`` in an Arrow UDF, returning one value per row.

    ``func`` is broadcast. If it is a bound method of a model, the model is broadcast with it.
    """
    broadcast_func = broadcast_value(docs.sparkSession, func)

    @arrow_udf(data_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(batch)
                for batch in iter_byte_batches(texts, batch_bytes)
            ]
        )

    return process_texts(sanitized_text())


def iter_byte_batches(
    texts: pa.Array, batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield one or more slices of similar byte size, each exceeding ``batch_bytes`` by at most one text."""
    _, offsets = texts_to_bytes(texts)
    split_offsets = np.linspace(0, offsets[-1], -(-offsets[-1] // batch_bytes) + 1)[
        1:-1
    ]
    start = 0
    for end in sorted({*np.searchsorted(offsets, split_offsets).tolist(), len(texts)}):
        yield texts[start:end]
        start = end


def texts_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes, plus their offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from a byte buffer and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, so each distinct word is processed only once.

    ``codes`` indexes into ``distinct``. The words of text ``i`` are ``codes[offsets[i]:offsets[i + 1]]``.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace."""
        return cls.of_parts(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_parts(cls, parts: pa.ListArray) -> "Words":
        """Dictionary-encode the direct output of a string split, dropping empty parts."""
        is_non_empty = pc.binary_length(parts.values).to_numpy() > 0
        encoded = parts.values.filter(is_non_empty).dictionary_encode()
        offsets = lengths_to_offsets(is_non_empty)[parts.offsets.to_numpy()]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence. Hashes are stable across batches."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of all ``size``-word shingles and each text's offset into them.

        A text with fewer than ``size`` words, but at least one, yields a single shingle of all its words.
        """
        word_hashes = self.hashes()
        word_counts = np.diff(self.offsets)
        shingle_counts = np.maximum(word_counts - size + 1, word_counts > 0)
        starts = concat_ranges(self.offsets[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        shingles = np.zeros(len(starts), np.uint64)
        for position, factor in enumerate(splitmix64(np.arange(size)) | np.uint64(1)):
            position_hashes = word_hashes.take(starts + position, mode="clip")
            position_hashes[
                offsets[:-1][(word_counts > 0) & (word_counts <= position)]
            ] = 0
            shingles += factor * position_hashes
        return splitmix64(shingles), offsets

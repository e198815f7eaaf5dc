"""Compact posting list encoding that minimizes shuffle overhead.

A posting is a document id plus unsigned integer values. Each task packs its postings for a ``bucket``
into one row, with delta-encoded ids and the smallest byte width that fits each column's maximum.
"""

import numpy as np
import pyarrow as pa

from tellerlake.llm.arrays import find_run_offsets, lengths_to_offsets, reduce_runs
from tellerlake.llm.texts import texts_to_bytes

_WIDTH_LIMITS = np.uint64(256) ** np.arange(8, dtype=np.uint64)

# Row w is a mask selecting the w low bytes of a little-endian 64-bit integer.
_LOW_BYTES = np.tri(9, 8, -1, dtype=bool)


def posting_schema(*columns: str) -> str:
    """Return the DDL schema for packed posting rows with the given value columns."""
    return ", ".join(
        [
            "bucket long, postings long, first_doc long",
            *(f"{c} binary" for c in ("steps", *columns)),
        ]
    )


def pack_postings(
    buckets: np.ndarray, is_wide: np.ndarray, doc_ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack postings, already sorted by document id, into rows grouped by bucket and ``is_wide``."""
    row_keys = 2 * buckets + is_wide
    order = np.argsort(
        row_keys.astype(np.min_scalar_type(row_keys.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(row_keys[order])
    doc_ids = doc_ids[order]
    deltas = np.diff(doc_ids, prepend=doc_ids[:1])
    deltas[offsets[:-1]] = 0
    header = {
        "bucket": buckets[order[offsets[:-1]]],
        "postings": np.diff(offsets),
        "first_doc": doc_ids[offsets[:-1]],
    }
    values = {"steps": deltas} | {
        name: column[order] for name, column in columns.items()
    }
    return pa.record_batch(
        header
        | {name: _pack_integers(column, offsets) for name, column in values.items()}
    )


def unpack_postings(table: pa.Table, *columns: str) -> list[np.ndarray]:
    """Decode packed rows into an array of document ids followed by one array per requested column."""
    counts = table["postings"].to_numpy()
    cumulative_deltas = np.cumsum(_unpack_integers(table["steps"], counts))
    doc_ids = cumulative_deltas + np.repeat(
        table["first_doc"].to_numpy()
        - cumulative_deltas[lengths_to_offsets(counts)[:-1]],
        counts,
    )
    return [doc_ids, *(_unpack_integers(table[name], counts) for name in columns)]


def _pack_integers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    values = values.astype("<u8")
    counts = np.diff(offsets)
    byte_widths = np.searchsorted(
        _WIDTH_LIMITS, reduce_runs(np.maximum, values, offsets), "right"
    )
    data = values.view(np.uint8)[
        np.repeat(_LOW_BYTES[byte_widths], counts, axis=0).ravel()
    ]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(byte_widths * counts)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def _unpack_integers(column: pa.ChunkedArray, counts: np.ndarray) -> np.ndarray:
    data, offsets = texts_to_bytes(column.combine_chunks())
    values = np.zeros(counts.sum(), "<i8")
    values.view(np.uint8)[
        np.repeat(_LOW_BYTES[np.diff(offsets) // counts], counts, axis=0).ravel()
    ] = data
    return values

"""Language-agnostic, document-level text quality signals, each in the range [0, 1]."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellerlake.llm.arrays import (
    find_run_offsets,
    offsets_to_run_indices,
    reduce_runs,
    sort_runs,
)
from tellerlake.llm.texts import Words, texts_to_bytes

# ASCII character classes. Each yields one signal: its fraction of the text's bytes.
_CHARACTER_CLASSES = {
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "spaces": " \t",
    "line_ends": "\n",
    "stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "brackets": "()[]{}<>\"'",
    "symbols": "#$%&*+-/=@\\^_`|~",
}

SIGNALS = (
    *_CHARACTER_CLASSES,
    "words",
    "word_length",
    "short_words",
    "long_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_triples",
    "commonest_triple",
    "repeated_lines",
    "commonest_line",
    "finished_lines",
)


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row per text and one column per entry in ``SIGNALS``. Empty texts get all zeros."""
    columns = [
        *_character_ratios(texts),
        *_word_signals(Words.of(texts)),
        *_line_signals(texts),
    ]
    return np.minimum(np.column_stack(columns), 1).astype(np.float32)


def _character_ratios(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = texts_to_bytes(texts)
    byte_to_class = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values(), start=1):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    class_ids = np.frombuffer(data.tobytes().translate(byte_to_class), np.uint8)
    counts = (
        np.diff(np.searchsorted(np.flatnonzero(class_ids == i + 1), offsets))
        for i in range(len(_CHARACTER_CLASSES))
    )
    return [count / np.maximum(np.diff(offsets), 1) for count in counts]


def _word_signals(words: Words) -> list[np.ndarray]:
    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    return [
        np.log1p(np.diff(words.offsets)) / 12,
        _mean_per_text(words, word_lengths) / 20,
        _mean_per_text(words, word_lengths <= 3),
        _mean_per_text(words, word_lengths > 20),
        _mean_per_text(words, ~_matches(words.distinct, r"\pL")),
        *_repetition_ratios(words.codes, words.offsets),
        *_repetition_ratios(*words.shingles(3)),
    ]


def _line_signals(texts: pa.Array) -> list[np.ndarray]:
    lines = Words.of_parts(pc.split_pattern(texts, "\n"))
    last_chars = pc.utf8_slice_codeunits(pc.utf8_rtrim_whitespace(lines.distinct), -1)
    return [
        *_repetition_ratios(lines.codes, lines.offsets),
        _mean_per_text(lines, _matches(last_chars, '[.?"。]')),
    ]


def _matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def _mean_per_text(words: Words, values_by_code: np.ndarray) -> np.ndarray:
    return reduce_runs(np.add, values_by_code[words.codes], words.offsets) / np.maximum(
        np.diff(words.offsets), 1
    )


def _repetition_ratios(items: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the fractions of each text's items that duplicate any earlier item and the most frequent item."""
    run_offsets = find_run_offsets(
        sort_runs(items, offsets), offsets_to_run_indices(offsets)
    )
    duplicate_counts = np.diff(run_offsets) - 1
    text_run_offsets = np.searchsorted(run_offsets, offsets)
    return [
        reduce_runs(ufunc, duplicate_counts, text_run_offsets)
        / np.maximum(np.diff(offsets), 1)
        for ufunc in (np.add, np.maximum)
    ]

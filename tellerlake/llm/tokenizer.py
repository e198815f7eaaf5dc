"""Arrow wrappers for public tokenizers that match the output of the underlying libraries.

Texts are split before spaces that no token can span. This bounds the input size of each library
call regardless of text length, and duplicate segments within a batch are encoded only once.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from tellerlake.llm.arrays import lengths_to_offsets, concat_ranges, reduce_runs
from tellerlake.llm.texts import (
    Words,
    iter_byte_batches,
    texts_from_bytes,
    texts_to_bytes,
)

# Flattened token IDs and the token count of each text.
Encoded = tuple[np.ndarray, np.ndarray]

# Bytes of text per library call, limited because results are returned as Python objects.
_BYTES_PER_CALL = 1 << 18

# Splitting is enabled for a tokenizer only if it leaves the token IDs of this text unchanged.
_PROBE_TEXT = " Two  spaces, it's one of the 12 34 lines.\n And \t more: café (b) "

# Split pattern used by the ByteLevel pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by Latin, Greek or Cyrillic text, whose character classes agree across regex engines.
_PLAIN_SEGMENT = r"^ [\n!-~\x{A1}-\x{52F}]*[!-~\x{A1}-\x{52F}]$"

# tiktoken is quadratic in word length, so long segments also fall back to the tokenizers library.
_PLAIN_BYTES = 200


def resolve_vocabulary_path(name: str) -> Path:
    """Resolve ``name`` against ``TOKENIZER_DIR`` unless it is already an absolute path."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(os.environ["TOKENIZER_DIR"], name)
    )


def load_tokenizer(name: str) -> "Tokenizer":
    """Load a ``.json`` or ``.model`` tokenizer. It embeds the file contents, so executors don't need the file."""
    path = resolve_vocabulary_path(name)
    tokenizer_classes = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if path.suffix not in tokenizer_classes:
        raise ValueError(
            f"{name} is neither a tokenizers (.json) nor a sentencepiece (.model) file"
        )
    return tokenizer_classes[path.suffix](path.read_bytes())


def split_safe_segments(texts: pa.Array) -> Words:
    """Split before every space that follows a visible character and is not at the end of its text."""
    data, offsets = texts_to_bytes(texts)
    space_positions = np.flatnonzero(data == 0x20)
    prev1, prev2, prev3 = (
        data.take(space_positions - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, all non-ASCII whitespace and the word boundary marker U+2581 start with C2 or E1 to E3.
    may_follow_whitespace = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[space_positions] = (prev1 > 0x20) & ~may_follow_whitespace
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = texts_from_bytes(data, boundaries).dictionary_encode()
    return Words(
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


class Tokenizer(ABC):
    """Base class for tokenizers that encode without BOS/EOS tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        segments = self._segments(texts, self._may_cut)
        lengths = [
            self._encode(batch)[1]
            for batch in iter_byte_batches(segments.distinct, _BYTES_PER_CALL)
        ]
        return pa.array(
            reduce_runs(
                np.add, np.concatenate(lengths)[segments.codes], segments.offsets
            )
        )

    def encode(self, texts: pa.Array) -> Encoded:
        """Encode each text as token IDs."""
        return self._assemble(self._segments(texts, self._may_cut))

    @abstractmethod
    def _encode(self, segments: pa.Array) -> Encoded:
        """Encode each segment with the underlying library."""

    @abstractmethod
    def _tokens_stop_at_spaces(self) -> bool:
        """Return True if no token can contain a space after a non-space character."""

    def _segments(self, texts: pa.Array, split: bool) -> Words:
        return (
            split_safe_segments(texts)
            if split
            else Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
        )

    def _assemble(self, segments: Words) -> Encoded:
        encoded_batches = map(
            self._encode, iter_byte_batches(segments.distinct, _BYTES_PER_CALL)
        )
        ids, lengths = _select(_concatenate(*encoded_batches), segments.codes)
        return ids, reduce_runs(np.add, lengths, segments.offsets)

    @cached_property
    def _may_cut(self) -> bool:
        unsplit_ids, split_ids = (
            self._assemble(self._segments(pa.array([_PROBE_TEXT]), split))[0]
            for split in (False, True)
        )
        return self._tokens_stop_at_spaces() and np.array_equal(unsplit_ids, split_ids)


class SentencePieceTokenizer(Tokenizer):
    """SentencePiece tokenizer. The model's dummy prefix restores the space stripped from each segment."""

    @cached_property
    def library(self) -> sentencepiece.SentencePieceProcessor:
        """The underlying SentencePiece processor, loaded lazily."""
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)

    def pieces(self) -> list[str]:
        """Return all non-special pieces, with word boundary markers replaced by spaces."""
        model = self.library
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        regular_ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        return [piece.replace("▁", " ") for piece in model.id_to_piece(regular_ids)]

    def _segments(self, texts: pa.Array, split: bool) -> Words:
        return super()._segments(pc.binary_replace_slice(texts, 0, 0, " "), split)

    def _encode(self, segments: pa.Array) -> Encoded:
        stripped_segments = pc.binary_replace_slice(segments, 0, 1, "")
        return _flatten(
            self.library.encode(_to_strings(stripped_segments), num_threads=1)
        )

    def _tokens_stop_at_spaces(self) -> bool:
        return not any(re.search("[^ ] ", piece) for piece in self.pieces())


class JsonTokenizer(Tokenizer):
    """Hugging Face ``tokenizers`` JSON tokenizer. Special token strings in the input map to their IDs.

    For plain byte-level BPE, ordinary words take a fast path through tiktoken using the file's merge
    ranks. This produces the same IDs several times faster.
    """

    @cached_property
    def library(self) -> tokenizers.Tokenizer:
        """The underlying tokenizer, loaded lazily with truncation and padding disabled."""
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, segments: pa.Array) -> Encoded:
        if not self._ranks:
            return self._encode_any(segments)
        is_short = pc.less(pc.binary_length(segments), _PLAIN_BYTES)
        is_plain = pc.and_(is_short, pc.match_substring_regex(segments, _PLAIN_SEGMENT))
        for token in self._added_tokens:
            is_plain = pc.and_not(is_plain, pc.match_substring(segments, token.content))
        needs_fallback = pc.invert(is_plain)
        encoded = _concatenate(
            self._encode_plain(segments.filter(is_plain)),
            self._encode_any(segments.filter(needs_fallback)),
        )
        return _select(
            encoded,
            pc.rank(needs_fallback, tiebreaker="first").to_numpy().astype(np.int64) - 1,
        )

    def _encode_any(self, segments: pa.Array) -> Encoded:
        return _flatten(
            [
                self.library.encode(text, add_special_tokens=False).ids
                for text in _to_strings(segments)
            ]
        )

    def _encode_plain(self, segments: pa.Array) -> Encoded:
        """Encode plain segments in one tiktoken call, since concatenation preserves their token boundaries."""
        encoder, token_lengths = self._merger
        data, offsets = texts_to_bytes(segments)
        if not len(data):
            return _flatten([])
        ids = encoder.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return ids, np.diff(
            np.searchsorted(lengths_to_offsets(token_lengths[ids]), offsets)
        )

    def _tokens_stop_at_spaces(self) -> bool:
        pre_tokenizer = self.library.pre_tokenizer
        if pre_tokenizer is None or any(
            " " in token.content or token.rstrip for token in self._added_tokens
        ):
            return False
        pre_tokens = pre_tokenizer.pre_tokenize_str(_PROBE_TEXT)
        return not any(
            re.search(r"\S ", _PROBE_TEXT[start:end]) for _, (start, end) in pre_tokens
        )

    @cached_property
    def _added_tokens(self) -> list[tokenizers.AddedToken]:
        return list(self.library.get_added_tokens_decoder().values())

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        """Token-to-ID mapping. Empty unless the model is plain byte-level BPE with IDs in merge order."""
        config = json.loads(self.library.to_str())
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex"))
            != ("BPE", "ByteLevel", True)
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(
                model[option]
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
        ):
            return {}
        char_to_byte = _byte_level_alphabet()
        merged_tokens = [left + right for left, right in model["merges"]]
        ids = [
            model["vocab"].get(token, -1)
            for token in chain(char_to_byte, merged_tokens)
        ]
        if -1 in ids or (np.diff(ids[len(char_to_byte) :]) <= 0).any():
            return {}
        return {
            bytes(map(char_to_byte.get, token)): i
            for token, i in zip(chain(char_to_byte, merged_tokens), ids)
        }

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        ranks = self._ranks
        token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_lengths[list(ranks.values())] = list(map(len, ranks))
        encoder = tiktoken.Encoding(
            "", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        return encoder, token_lengths


def _byte_level_alphabet() -> dict[str, int]:
    """Map ByteLevel characters to bytes. Visible Latin-1 maps to itself; other bytes count up from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()


def _flatten(id_lists: list[list[int]]) -> Encoded:
    return np.fromiter(chain.from_iterable(id_lists), np.uint32), np.fromiter(
        map(len, id_lists), np.int64
    )


def _concatenate(*parts: Encoded) -> Encoded:
    ids, lengths = zip(*parts)
    return np.concatenate(ids), np.concatenate(lengths)


def _select(encoded: Encoded, indices: np.ndarray) -> Encoded:
    ids, lengths = encoded
    return (
        ids[concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])],
        lengths[indices],
    )

"""Tests for the forward algorithm against enumerated segmentations, and for language ID on held-out texts."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm.language import train_language_model
from tellerlake.llm.lattice import Lattice, PieceTrie
from tellerlake.llm.queries import PIECE_TOKENIZER, document_languages
from tellerlake.llm.stretches import WordChunks
from tests.building import assert_rows, count_row_occurrences, collect_records
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

TRIE = PieceTrie(
    [piece.encode() for piece in ("ab", "ba", "aba", "abab", "é", "éa", "bbb")]
)
WORDS = ["a", "abababa", "éab", "bbbbb", "x日ab"]


def enumerate_segmentations(word: bytes) -> Iterator[list[int]]:
    if not word:
        yield []
    for piece_id, piece in enumerate(TRIE.pieces):
        if word.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(word[len(piece) :])
            )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 60, lang), lang, None)
        for i in range(100, 120)
        for lang in SYLLABLES
    ]
    return train_language_model(
        make_documents_df(spark, [*rows, *make_edge_case_documents()[:4]]),
        PIECE_TOKENIZER,
    )


def test_likelihoods_and_expected_counts_match_enumerated_segmentations():
    probs = np.random.default_rng(0).random((len(TRIE.pieces), 2))
    likelihoods, counts = [], np.zeros_like(probs)
    for word in WORDS:
        paths = [
            (path, probs[path].prod(axis=0))
            for path in enumerate_segmentations(word.encode())
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            np.add.at(counts, path, 3 * probability / likelihoods[-1])

    lattice = Lattice(TRIE, pa.array(WORDS))

    assert np.allclose(lattice.log_likelihoods(np.log(probs)), np.log(likelihoods))
    assert np.allclose(
        lattice.expected_counts(np.log(probs), np.full((len(WORDS), 2), 3)), counts
    )


def test_very_long_word_does_not_underflow():
    log_probs = np.full((len(TRIE.pieces), 1), math.log(1e-9))

    assert Lattice(TRIE, pa.array(["x" * 70_000])).log_likelihoods(
        log_probs
    ) == pytest.approx(70_000 * math.log(1e-9))


@pytest.mark.parametrize("stretch_bytes", [1, 5, 7, 64, 512])
def test_likelihoods_include_pieces_spanning_chunk_boundaries(stretch_bytes):
    rng = np.random.default_rng(stretch_bytes)
    # Use enough models that a single long word is split across several lattices.
    log_probs = np.log(rng.random((len(TRIE.pieces), 300)))
    words = [
        *WORDS,
        "",
        "ab" * 700,
        "b" * 513,
        *("".join(rng.choice(list("aabbéx"), size)) for size in range(40)),
    ]

    def compute_log_likelihood(word: bytes) -> np.ndarray:
        log_alphas = [np.zeros(log_probs.shape[1])]
        for end in range(1, len(word) + 1):
            suffix_pieces = [
                (piece_id, len(piece))
                for piece_id, piece in enumerate(TRIE.pieces)
                if word.endswith(piece, 0, end)
            ]
            log_alphas.append(
                np.logaddexp.reduce(
                    [
                        log_alphas[end - length] + log_probs[piece_id]
                        for piece_id, length in suffix_pieces
                    ]
                )
            )
        return log_alphas[-1]

    actual = WordChunks(TRIE, pa.array(words), stretch_bytes).log_likelihoods(log_probs)

    assert np.allclose(
        actual, [compute_log_likelihood(word.encode()) for word in words], rtol=1e-10
    )


def test_empty_input_returns_no_likelihoods():
    chunks = WordChunks(TRIE, pa.array([], pa.string()), 64)

    assert chunks.log_likelihoods(np.zeros((len(TRIE.pieces), 2))).shape == (0, 2)


def test_prediction_uses_full_text_and_ignores_lang_column(spark, model):
    rows = [
        (1, generate_text(1, 2000, "sh") + " " + generate_text(1, 3000, "ou"), "sh"),
        (2, generate_text(2, 9, "sh").upper(), "ka"),
    ]

    assert_rows(
        model.identify(make_documents_df(spark, rows, "doc_id text lang")),
        "doc_id lang_pred",
        [(1, "ou"), (2, "sh")],
    )


def test_edge_case_rows_are_identified_or_undetermined(spark, model):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "score",
        "lang_pred",
        "_fields",
    )

    identified_df = model.identify(docs_df)

    rows = collect_records(identified_df)
    assert [(row["lang_pred"], row["score"]) for row in rows[:4]] == [("und", 0)] * 4
    assert [row["lang_pred"] for row in (rows[4], *rows[7:])] == [
        "ka",
        "sh",
        "sh",
        "sh",
        "ou",
        "ou",
        "ou",
    ]
    assert all(
        row["lang_pred"] in SYLLABLES and 1 / 3 <= row["score"] <= 1 for row in rows[4:]
    )
    assert_conflicting_columns_preserved(identified_df, "_fields")
    assert count_row_occurrences(
        model.keep_identified(docs_df, min_score=0)
    ) == count_row_occurrences(docs_df) - count_row_occurrences(
        docs_df.filter("doc_id BETWEEN 1 AND 4")
    )


def test_model_without_training_data_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, []), PIECE_TOKENIZER)

    assert_rows(
        empty_model.identify(make_documents_df(spark, [("kaki",)], "text")),
        "lang_pred score",
        [("und", 0)],
    )
    assert empty_model.identify(make_documents_df(spark, [])).collect() == []


def test_language_accuracy_on_held_out_documents(spark):
    expected_langs = {
        row["doc_id"]: row["lang"]
        for row in table_rows(get_extract_dir("sf0.01"), "documents")
    }

    rows = collect_records(document_languages(spark, get_extract_dir("sf0.01")))

    assert len(rows) == len(expected_langs)
    assert (
        np.mean(
            [
                row["lang_pred"] == expected_langs[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )

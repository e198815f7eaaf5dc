"""Tests that token IDs and counts match the reference tokenizer libraries run on unsplit texts."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from tellerlake.llm.queries import PIECE_TOKENIZER, token_counts
from tellerlake.llm.texts import iter_byte_batches
from tellerlake.llm.token_counts import count_tokens
from tellerlake.llm.tokenizer import (
    JsonTokenizer,
    load_tokenizer,
    split_safe_segments,
    resolve_vocabulary_path,
)
from tests.building import assert_rows, get_query_plan
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", PIECE_TOKENIZER]


def get_reference_token_ids(tokenizer_name: str, texts: list[str]) -> list[list[int]]:
    path = str(resolve_vocabulary_path(tokenizer_name))
    if tokenizer_name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_splitting_at_safe_boundaries_preserves_token_ids(name):
    rng = random.Random(0)
    parts = [*"   \n\t\r\0a1.éΣ日😀▁\u0085 ́ 　", "the", "'s", "<|endoftext|>", "<s>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]

    token_ids, lengths = load_tokenizer(name).encode(pa.array(texts))

    assert [
        text_token_ids.tolist()
        for text_token_ids in np.split(token_ids, np.cumsum(lengths)[:-1])
    ] == get_reference_token_ids(name, texts)


def test_long_text_is_split_into_short_segments():
    assert (
        max(
            map(
                len,
                split_safe_segments(
                    pa.array([generate_text(0, 50_000)])
                ).distinct.to_pylist(),
            )
        )
        < 200
    )


def test_text_is_not_split_when_tokens_span_spaces():
    model = {"type": "BPE", "vocab": {"x": 0, " ": 1, "x ": 2}, "merges": [["x", " "]]}

    assert JsonTokenizer(json.dumps({"model": model}).encode()).encode(
        pa.array(["x x"])
    )[0].tolist() == [2, 0]


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["a" * 10] * 1000 + ["b" * 500] * 20)

    batches = [batch.to_pylist() for batch in iter_byte_batches(texts, 5000)]

    assert sum(batches, []) == texts.to_pylist()
    assert [len("".join(batch)) for batch in batches] == [5000] * 4


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_edge_case_rows_are_counted_without_truncation(spark, name):
    doc_ids, texts = zip(
        *((row[0], row[1] or "") for row in make_edge_case_documents())
    )
    lengths = list(map(len, get_reference_token_ids(name, list(texts))))
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "n_tokens",
        "OVER_LIMIT",
        "limit",
    )

    counts_df = count_tokens(docs_df, name, limit=lengths[7], batch_bytes=1000)

    expected = zip(
        doc_ids,
        (len(text.encode()) for text in texts),
        lengths,
        (n > lengths[7] for n in lengths),
    )
    assert_rows(counts_df, "doc_id n_bytes n_tokens over_limit", expected)
    assert_conflicting_columns_preserved(counts_df, "limit")


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Deliberately corrupted text.
    counts_df = count_tokens(
        spark.sql("SELECT CAST(X'61FF62' AS string) AS text"), PIECE_TOKENIZER, 9
    )

    assert_rows(
        counts_df,
        "n_bytes n_tokens",
        [(3, len(get_reference_token_ids(PIECE_TOKENIZER, ["a�b"])[0]))],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(make_documents_df(spark, []), PIECE_TOKENIZER, 9).collect() == []
    )


def test_token_counts_query_matches_reference_without_shuffle(spark):
    rows = table_rows(get_extract_dir("sf0.001"), "documents")
    lengths = map(
        len, get_reference_token_ids(PIECE_TOKENIZER, [row["text"] for row in rows])
    )

    counts_df = token_counts(spark, get_extract_dir("sf0.001"))

    assert_rows(
        counts_df,
        "doc_id n_tokens over_limit",
        [(row["doc_id"], n, n > 4096) for row, n in zip(rows, lengths)],
    )
    assert "Exchange" not in get_query_plan(counts_df)
    assert get_query_plan(counts_df).count("for_texts") == 1

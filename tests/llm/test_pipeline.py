"""End-to-end tests for the corpus pipeline, and edge-case tests for each stage."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tellerlake.llm.queries import BYTE_TOKENIZER
from tests.building import count_row_occurrences, make_df, collect_records
from tests.llm.corpus import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.test_packing import get_sequence_lengths
from tests.llm.test_token_counts import get_reference_token_ids

STAGES = dict(corpus_pipeline.STAGES)
CLEAN, TOXIC = range(100, 160), range(160, 190)

# "Blockhead" is a placeholder for an abusive term.
TEXTS = {
    i: generate_text(i, 80, list(SYLLABLES)[i % 3]) + " blockhead" * (i in TOXIC)
    for i in (*CLEAN, *TOXIC)
}
REJECTED_TEXTS = {200: TEXTS[100], 201: TEXTS[101] + " tail", 202: "1 2 3", 203: None}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, list(SYLLABLES)[i % 3], "web") for i, text in TEXTS.items()]
    rows += [(i, text, None, "web") for i, text in REJECTED_TEXTS.items()]
    make_documents_df(spark, rows).write.parquet(str(path / "documents.parquet"))
    labels_df = make_df(
        spark,
        {"doc_id": "bigint", "toxic": "int"},
        "doc_id toxic",
        [(i, int(i in TOXIC)) for i in TEXTS],
    )
    labels_df.write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_packs_only_clean_deduplicated_documents_once_or_twice(spark, folder):
    pieces = collect_records(corpus_pipeline.run(spark, folder))

    copy_counts = Counter(piece["doc_id"] for piece in pieces)
    assert set(copy_counts) == set(CLEAN) and Counter(copy_counts.values()) == {
        1: 30,
        2: 30,
    }
    token_ids = dict(
        zip(TEXTS, get_reference_token_ids(BYTE_TOKENIZER, list(TEXTS.values())))
    )
    assert all(
        np.frombuffer(piece["ids"], "<u2").tolist() == [*token_ids[piece["doc_id"]], 0]
        for piece in pieces
    )
    assert max(get_sequence_lengths(pieces)) <= 2048


@pytest.mark.parametrize("name", STAGES)
def test_stage_does_not_modify_retained_edge_case_rows(spark, folder, name):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "score",
        "toxic",
        "size",
        "document",
        "length",
        "first",
    )

    result_df = STAGES[name](spark, docs_df, folder)

    assert (5,) in count_row_occurrences(result_df, "doc_id")
    if name != "packing":
        assert result_df.dtypes == docs_df.dtypes and set(
            count_row_occurrences(result_df)
        ) <= set(count_row_occurrences(docs_df))


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert STAGES[name](spark, make_documents_df(spark, []), folder).collect() == []

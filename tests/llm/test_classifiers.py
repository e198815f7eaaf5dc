"""Tests for the logistic regression solver, quality ranker and toxicity classifier chain on held-out texts."""

import numpy as np
import pyarrow as pa
import pytest

from tellerlake.llm import quality
from tellerlake.llm.labelled import sample_labels
from tellerlake.llm.logistic import SparseRows, fit_logistic, sigmoid
from tellerlake.llm.queries import held_out, quality_scores, toxicity_scores
from tellerlake.llm.text_signals import SIGNALS, compute_text_signals
from tellerlake.llm.toxicity import (
    sample_labelled_texts,
    train_chain,
    with_seed_categories,
)
from tests.building import assert_rows, count_row_occurrences, make_df, collect_records
from tests.comparing import get_extract_dir, table_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)

LABEL_COLUMNS = {
    "doc_id": "bigint",
    "quality": "int",
    "insult": "int",
    "threat": "int",
    "toxic": "int",
}
PAIR_COLUMNS = {"winner": "bigint", "loser": "bigint"}
STRENGTH_COLUMNS = {"doc_id": "bigint", "strength": "double"}
CATEGORIES = ["insult", "threat", "toxic"]


def get_held_out_labels_and_predictions(
    rows: list[dict], prediction_col: str, label_col: str
) -> list[tuple[int, int]]:
    labels_by_id = {
        row["doc_id"]: row[label_col]
        for row in table_rows(get_extract_dir("sf0.1"), "labels")
    }
    return [
        (labels_by_id[row["doc_id"]], row[prediction_col])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels_by_id
    ]


@pytest.fixture(scope="module")
def chain(spark):
    # "Blockhead" and "clobber" are placeholders for abusive terms. One insulting text has many near-duplicates.
    category_flags = {
        i: (i % 5 == 0, i % 7 == 0) for i in range(100, 400)
    } | dict.fromkeys(range(400, 460), (True, False))
    texts = [
        (
            i,
            f"{generate_text(min(i, 400), 60)} {'walrus' * (i >= 400)} {'Blockhead!' * insult} {'clobber' * threat} n{i}",
        )
        for i, (insult, threat) in category_flags.items()
    ]
    label_rows = [
        (i, int(insult), None if i % 11 == 0 else int(threat), int(insult or threat))
        for i, (insult, threat) in category_flags.items()
    ]
    labels_df = make_df(
        spark,
        LABEL_COLUMNS,
        "doc_id insult threat toxic",
        [*label_rows, (None, 1, 1, 1), (999, 1, 1, 1)],
    )
    return train_chain(
        sample_labelled_texts(
            make_documents_df(spark, texts * 2, "doc_id text"), labels_df, CATEGORIES
        ),
        CATEGORIES,
    )


def test_dense_and_sparse_fits_converge():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 6)) * (rng.random((400, 6)) < 0.5)
    labels = rng.random(400) < sigmoid(features @ np.arange(-3, 3))
    sparse_features = SparseRows(
        *features.nonzero(), features[features != 0], features.shape
    )

    for coefficients in (
        fit_logistic(features, labels, 0.5),
        fit_logistic(sparse_features, labels, 0.5),
    ):
        assert (
            np.abs(
                (sigmoid(features @ coefficients) - labels) @ features
                + 0.5 * coefficients
            ).max()
            < 0.02
        )


def test_sample_labels_deduplicates_ids_and_respects_limit(spark):
    labels_df = make_df(
        spark,
        LABEL_COLUMNS,
        "doc_id quality",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, 0)],
    )

    assert_rows(
        sample_labels(labels_df, ["quality"], 5), "doc_id quality", [(1, 1), (3, 0)]
    )
    assert sample_labels(labels_df, ["quality"], 1).count() == 1


def test_text_signals_match_hand_computed_values():
    empty_signals, signals = compute_text_signals(
        pa.array(["", "AB AB 1#\nend.\nend."])
    )
    expected = {
        "upper_case": 4 / 18,
        "symbols": 1 / 18,
        "words_without_letters": 0.2,
        "repeated_words": 0.4,
    }
    expected |= {
        "commonest_word": 0.2,
        "repeated_triples": 0,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }

    assert not empty_signals.any()
    assert {name: signals[SIGNALS.index(name)] for name in expected} == pytest.approx(
        expected
    )


def test_ranker_learns_full_order_from_adjacent_grade_pairs(spark):
    texts = [(i, generate_text(i, 200) + " ###" * 15 * (i % 4)) for i in range(80)]
    signals_df = quality.with_signals(make_documents_df(spark, texts, "doc_id text"))
    pairs = [(i, i + 1) for i in range(60) if i % 4 < 3] + [(None, 1), (999, 2)]

    ranked_df = quality.Ranker.fit(
        signals_df, make_df(spark, PAIR_COLUMNS, "winner loser", pairs)
    ).rank(signals_df)

    grades = [
        row["doc_id"] % 4
        for row in collect_records(ranked_df.filter("doc_id >= 60").orderBy("strength"))
    ]
    assert grades == sorted(grades, reverse=True)


@pytest.mark.parametrize(
    "quantile, cut", [(0, 0), (0.3, 3), (0.5, 4), (0.7, 8), (1, 10)]
)
def test_classifies_at_quantile_without_splitting_ties(spark, quantile, cut):
    strengths = [-500.0, -1.0, 0.0, 0.5, 2.0, 2.0, 2.0, 2.0, 3.0, 900.0]

    scored_df = quality.classify_by_quantile(
        make_df(spark, STRENGTH_COLUMNS, "doc_id strength", enumerate(strengths)),
        quantile,
        0.3,
    )

    assert_rows(scored_df, "doc_id predicted", [(i, int(i >= cut)) for i in range(10)])
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in collect_records(scored_df)
    )


def test_best_quantile_includes_unlabelled_documents(spark):
    ranked_df = make_df(
        spark, STRENGTH_COLUMNS, "doc_id strength", [(i, float(i)) for i in range(10)]
    )

    assert (
        quality.find_best_quantile(
            ranked_df,
            make_df(spark, LABEL_COLUMNS, "doc_id quality", [(3, 0), (4, 1)]),
            "quality",
        )
        == 0.4
    )


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []])
@pytest.mark.parametrize(
    "marks",
    [[], [(5, 1)], [(1, 0), (4, 0), (5, 1), (8, 1), (8, 1), (None, 0), (9, None)]],
)
def test_quality_scoring_handles_edge_case_rows_and_labels(spark, rows, marks):
    labels_df = make_df(spark, LABEL_COLUMNS, "doc_id quality", marks)
    signals_df = quality.with_signals(
        add_conflicting_columns(
            make_documents_df(spark, rows), "score", "signals", "bin", "good", "quality"
        )
    )

    ranked_df = quality.Ranker.fit(
        signals_df, quality.build_preference_pairs(labels_df, "quality")
    ).rank(signals_df)
    scored_df = quality.classify_by_quantile(
        ranked_df, quality.find_best_quantile(ranked_df, labels_df, "quality")
    )

    assert [0 <= row["score"] <= 1 for row in collect_records(scored_df)] == [
        True
    ] * len(rows)
    if rows:
        assert_rows(
            scored_df.filter("doc_id IN (2, 5)"),
            "doc_id predicted",
            [(2, int(len(marks) < 2)), (5, 1)],
        )
        assert_conflicting_columns_preserved(scored_df, "bin", "good", "quality")


def test_detects_each_category_anywhere_in_text(spark, chain):
    texts = [
        generate_text(0, 20_000) + " «BLOCKHEADS»",
        "clobbered " + generate_text(1, 9),
    ]
    texts += [generate_text(2, 20_000), "walrus " + generate_text(400, 60)]

    rows = collect_records(
        chain.classify(make_documents_df(spark, enumerate(texts), "doc_id text"))
    )

    predicted_categories = [
        [name for name in CATEGORIES if row[f"p_{name}"] > 0.5] for row in rows
    ]
    assert predicted_categories == [["insult", "toxic"], ["threat", "toxic"], [], []]


def test_chain_uses_earlier_probabilities_as_features(chain):
    assert [
        len(coefficients) - len(chain.terms)
        for coefficients in chain.coefficients.values()
    ] == [1, 2, 3]
    assert (chain.coefficients["toxic"][-2:] > 0.5).all()


def test_seed_words_assign_categories_to_toxic_texts(spark):
    columns = {"text": "string", "toxic": "int"}
    examples_df = make_df(
        spark, columns, "text toxic", [("a Dolt!", 1), ("a dolt", 0), ("doltish", 1)]
    )

    assert [
        row.insult
        for row in with_seed_categories(
            examples_df, "toxic", {"insult": ["dolt"]}
        ).collect()
    ] == [1, 0, 0]


def test_edge_case_rows_are_not_toxic(spark, chain):
    docs_df = add_conflicting_columns(
        make_documents_df(spark, make_edge_case_documents()),
        "toxic",
        "p_insult",
        "_fields",
    )

    classified_df = chain.classify(docs_df)

    assert_rows(
        classified_df,
        "doc_id toxic",
        [(row[0], False) for row in make_edge_case_documents()],
    )
    assert_conflicting_columns_preserved(classified_df, "_fields")
    assert count_row_occurrences(chain.drop_toxic(docs_df)) == count_row_occurrences(
        docs_df
    )
    assert chain.classify(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (5, 0)]])
def test_chain_trained_without_toxic_examples_drops_no_rows(spark, marks):
    docs_df = make_documents_df(spark, make_edge_case_documents())

    model = train_chain(
        sample_labelled_texts(
            docs_df, make_df(spark, LABEL_COLUMNS, "doc_id toxic", marks), ["toxic"]
        ),
        ["toxic"],
    )

    assert model.drop_toxic(docs_df).count() == len(make_edge_case_documents())


def test_quality_recall_per_class_on_held_out_documents(spark):
    outcomes = get_held_out_labels_and_predictions(
        collect_records(quality_scores(spark, get_extract_dir("sf0.1"))),
        "predicted",
        "quality",
    )

    for label in (0, 1):
        assert (
            np.mean(
                [
                    predicted == label
                    for true_label, predicted in outcomes
                    if true_label == label
                ]
            )
            > 0.95
        )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    scores_df = toxicity_scores(spark, get_extract_dir("sf0.1")).select("*", held_out())
    outcomes = get_held_out_labels_and_predictions(
        collect_records(scores_df), "toxic", "toxic"
    )

    assert np.mean([predicted for label, predicted in outcomes if label]) > 0.8
    assert np.mean([predicted for label, predicted in outcomes if not label]) < 0.01

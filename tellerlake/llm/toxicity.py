"""Toxicity classifier chain: one linear model per category, each using earlier models' predictions as features.

Features are binary indicators of term presence, so a single insult carries the same weight regardless
of document length.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_overlap,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    lower,
    min_by,
    pmod,
    split,
    when,
)

from tellerlake.llm.arrays import find_run_offsets, offsets_to_run_indices, reduce_runs
from tellerlake.llm.columns import expand_struct
from tellerlake.llm.labelled import sample_labels
from tellerlake.llm.logistic import SparseRows, fit_logistic, sigmoid
from tellerlake.llm.texts import (
    Words,
    iter_byte_batches,
    texts_from_bytes,
    apply_text_udf,
    texts_to_bytes,
    sanitized_text,
)
from tellerlake.llm.workers import Batches, map_batches
from tellerlake.sources.scratch import materialize, release

# Common English words used to assign toxicity categories to flagged texts.
SEED_WORDS = {
    "insult": ("dumb", "fool", "idiot", "jerk", "loser", "moron", "stupid"),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("hurt", "kill", "murder", "shoot", "stab", "strangle"),
}

# Word prefixes of these lengths are also terms, acting as stems that cover inflected forms.
_STEM_LENGTHS = (3, 5, 7)

# Maps non-alphanumeric ASCII characters to spaces.
_SEPARATOR_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)

# A term must be this many times more likely in a category's texts than in the rest. Otherwise, if a
# category is skewed towards one language, its common words would be significant and fill the vocabulary.
_LIKELIHOOD_RATIO = 5

_PENALTY, _INTERCEPT_PENALTY = 0.1, 0.001

# Smaller term weights are noise, which could add up to a false positive on a very long text.
_PRUNING_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityChain:
    """Classifier chain with per-category coefficients for ``terms``, the intercept and earlier probabilities."""

    terms: Sequence[str]
    coefficients: Mapping[str, np.ndarray]

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` scores for the full ``text``, and a ``toxic`` flag set if any exceeds the threshold.

        Null or empty texts get the same probabilities as a text with no vocabulary terms. Returns one
        row per input row, including duplicates and rows with nulls in other columns; empty input gives
        empty output. Existing columns are preserved unless they share a name with an output column.
        """
        return expand_struct(docs, self._verdicts(docs, threshold))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter out the rows that ``classify`` flags as toxic, leaving the rest unchanged."""
        return docs.filter(~self._verdicts(docs, threshold).toxic)

    def _verdicts(self, docs: DataFrame, threshold: float) -> Column:
        fields = [
            *(f"p_{category} double" for category in self.coefficients),
            "toxic boolean",
        ]
        return apply_text_udf(
            docs, partial(self._predict, threshold), ", ".join(fields)
        )

    def _predict(self, threshold: float, texts: pa.Array) -> pa.Array:
        features = _build_features(
            _find_term_indices(self.terms, texts), len(self.terms)
        )
        results = {}
        for category, coefficients in self.coefficients.items():
            results[f"p_{category}"] = probability = sigmoid(features @ coefficients)
            features = features.with_column(probability)
        toxic = np.max(list(results.values()), axis=0) > threshold
        return pa.record_batch(results | {"toxic": toxic}).to_struct_array()


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, columns: Sequence[str], max_labels: int = 20_000
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``sketch`` and the label columns for at most ``max_labels`` documents.

    Texts are deduplicated by labels and MinHash sketch; otherwise every word in a heavily duplicated
    toxic text would look toxic. For duplicate ids, the text that sorts last is kept.
    """
    sampled_labels = broadcast(sample_labels(labels, columns, max_labels))
    labelled_docs = docs.select("doc_id", sanitized_text()).join(
        sampled_labels, "doc_id"
    )
    unique_docs = labelled_docs.groupBy("doc_id", *columns).agg(
        F.max("text").alias("text")
    )
    sketch_groups = unique_docs.withColumn(
        "sketch", apply_text_udf(unique_docs, _min_hashes, "bigint")
    ).groupBy("sketch", *columns)
    return sketch_groups.agg(
        F.min("doc_id").alias("doc_id"), min_by("text", "doc_id").alias("text")
    )


def with_seed_categories(
    examples: DataFrame, flag: str, seed_words: Mapping[str, Sequence[str]] = SEED_WORDS
) -> DataFrame:
    """Derive category labels from a single flag: a flagged text gets each category with a matching seed word."""
    words = split(lower("text"), r"\P{L}+")
    seed_matches = {
        category: arrays_overlap(words, lit(list(seeds)))
        for category, seeds in seed_words.items()
    }
    return examples.withColumns(
        {
            category: ((col(flag) == 1) & has_seed).cast("int")
            for category, has_seed in seed_matches.items()
        }
    )


def train_chain(
    examples: DataFrame,
    categories: Sequence[str],
    max_terms: int = 2_000,
    folds: int = 5,
) -> ToxicityChain:
    """Fit one model per category, in order, on the bounded sample from ``sample_labelled_texts``.

    Spark counts all terms by category and selects the ``max_terms`` most over-represented in any one.
    Each example's term indices are collected to the driver, not its text. Later models are trained on
    earlier models' out-of-fold probabilities, so they don't over-rely on them for unseen texts.

    A null label excludes the example from that category's fit. A category with no positive examples is
    never predicted.
    """
    label_array = array(*(coalesce(name, lit(-1)) for name in categories)).alias(
        "labels"
    )
    examples = materialize(
        examples.select(
            "doc_id", "text", label_array, pmod("sketch", lit(folds)).alias("fold")
        )
    )
    terms = _select_informative_terms(examples, len(categories), max_terms)
    term_indices = apply_text_udf(
        examples, partial(_find_term_indices, terms), "array<int>"
    ).alias("terms")
    sample = (
        examples.select("doc_id", term_indices, "labels", "fold")
        .toArrow()
        .sort_by("doc_id")
    )
    release(examples)

    features, fold_ids = (
        _build_features(sample["terms"].combine_chunks(), len(terms)),
        sample["fold"].to_numpy(),
    )
    coefficients = {}
    for category, labels in zip(
        categories, _to_matrix(sample["labels"].combine_chunks(), len(categories)).T
    ):
        fit = partial(_fit_pruned, features, len(terms), labels == 1)
        coefficients[category] = fit(labels >= 0)
        if len(coefficients) < len(categories):
            fold_predictions = [
                sigmoid(features @ fit((labels >= 0) & (fold_ids != fold)))
                for fold in range(folds)
            ]
            features = features.with_column(
                np.array(fold_predictions)[fold_ids, np.arange(len(fold_ids))]
            )
    return ToxicityChain(terms, coefficients)


def _fit_pruned(
    features: SparseRows, terms: int, labels: np.ndarray, counted: np.ndarray
) -> np.ndarray:
    """Fit on the examples in the ``counted`` mask, pruning low-weight terms and refitting until none remain."""
    column_indices = np.arange(features.shape[1])
    while True:
        coefficients = fit_logistic(
            features,
            labels,
            np.where(column_indices == terms, _INTERCEPT_PENALTY, _PENALTY),
            counted,
        )
        prune_mask = (
            (column_indices < terms)
            & (coefficients != 0)
            & (np.abs(coefficients) < _PRUNING_THRESHOLD)
        )
        if not prune_mask.any():
            return coefficients
        features = features.emptying(prune_mask)


def _select_informative_terms(
    examples: DataFrame, num_categories: int, max_terms: int
) -> list[str]:
    """Select the terms with the highest G statistic in any category that pass the Bayesian information criterion."""
    positive_exprs = [count_if(col("labels")[i] == 1) for i in range(num_categories)]
    total, *positive_counts = examples.agg(count("*"), *positive_exprs).first()
    count_columns = ["docs", *(f"docs_{i}" for i in range(num_categories))]
    schema = ", ".join(["term string", *(f"{name} long" for name in count_columns)])
    partial_counts = map_batches(examples, partial(_count_terms, count_columns), schema)
    term_counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )
    statistics = [
        _g_statistic(col(name), col("docs"), positives, total)
        for name, positives in zip(count_columns[1:], positive_counts)
    ]
    significant_terms = term_counts.withColumn(
        "g", array_max(array(*statistics))
    ).filter(col("g") > math.log(total + 1))
    return [
        row.term
        for row in significant_terms.orderBy(desc("g"), "term")
        .limit(max_terms)
        .collect()
    ]


def _g_statistic(
    positives_with_term: Column, with_term: Column, positives: int, total: int
) -> Column:
    def cell_contribution(
        observed: Column, row_total: Column, column_total: int
    ) -> Column:
        return when(
            observed > 0,
            2 * observed * log(observed * total / (row_total * column_total)),
        ).otherwise(0)

    without_term = total - with_term
    negatives = total - positives
    statistic = (
        cell_contribution(positives_with_term, with_term, positives)
        + cell_contribution(with_term - positives_with_term, with_term, negatives)
        + cell_contribution(positives - positives_with_term, without_term, positives)
        + cell_contribution(
            negatives - with_term + positives_with_term, without_term, negatives
        )
    )
    return when(
        positives_with_term * negatives
        > _LIKELIHOOD_RATIO * (with_term - positives_with_term) * positives,
        statistic,
    )


def _count_terms(names: list[str], batches: Batches) -> Batches:
    for batch in batches:
        labels = _to_matrix(batch["labels"], len(names) - 1)
        offset = 0
        for texts in iter_byte_batches(batch["text"]):
            words, chunk_labels, offset = (
                _split_words(texts),
                labels[offset : offset + len(texts)],
                offset + len(texts),
            )
            for forms in map(pc.dictionary_encode, _iter_term_forms(words)):
                text_indices, term_indices = _distinct_pairs(
                    offsets_to_run_indices(words.offsets),
                    forms.indices.to_numpy()[words.codes],
                )
                subsets = [
                    term_indices,
                    *(
                        term_indices[(column == 1)[text_indices]]
                        for column in chunk_labels.T
                    ),
                ]
                counts = [
                    np.bincount(subset, minlength=len(forms.dictionary))
                    for subset in subsets
                ]
                yield pa.record_batch(
                    [forms.dictionary.cast(pa.string()), *counts], ["term", *names]
                )


def _find_term_indices(terms: Sequence[str], texts: pa.Array) -> pa.Array:
    """Return the indices of the terms present in each text."""
    words = _split_words(texts)
    vocabulary = pa.array(terms, pa.large_string())
    matches = []
    for forms in _iter_term_forms(words):
        word_to_term = pc.index_in(forms, vocabulary).fill_null(-1).to_numpy()
        positions = np.flatnonzero((word_to_term >= 0)[words.codes])
        matches.append(
            (
                np.searchsorted(words.offsets, positions, "right") - 1,
                word_to_term[words.codes[positions]],
            )
        )
    text_indices, term_indices = _distinct_pairs(*map(np.concatenate, zip(*matches)))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
        term_indices.astype(np.int32),
    )


def _split_words(texts: pa.Array) -> Words:
    data, offsets = texts_to_bytes(texts)
    return Words.of(
        texts_from_bytes(
            np.frombuffer(data.tobytes().translate(_SEPARATOR_TABLE), np.uint8), offsets
        )
    )


def _iter_term_forms(words: Words) -> Iterator[pa.Array]:
    """Yield the distinct words, normalized, then their stems. Stems are tagged with a hyphen, which no word contains."""
    normalized = pc.utf8_trim(pc.utf8_lower(words.distinct), "¡¿«»‘’“”„…–—")
    yield normalized
    for length in _STEM_LENGTHS:
        yield pc.binary_replace_slice(
            pc.utf8_slice_codeunits(normalized, 0, length), 0, 0, f"{length}-"
        )


def _distinct_pairs(
    text_indices: np.ndarray, term_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_indices << 32 | term_indices)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _min_hashes(texts: pa.Array) -> pa.Array:
    return pa.array(
        reduce_runs(np.minimum, *Words.of(texts).shingles(3)).view(np.int64)
    )


def _build_features(term_indices: pa.ListArray, terms: int) -> SparseRows:
    rows = pc.list_parent_indices(term_indices).to_numpy()
    columns = term_indices.flatten().to_numpy()
    return SparseRows(
        rows, columns, np.ones(len(rows)), (len(term_indices), terms)
    ).with_column(np.ones(len(term_indices)))


def _to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(-1, width)

"""Language identification using unigram models that marginalise over all segmentations of a text.

Each language assigns a probability to every piece of a fixed public vocabulary. Pieces never cross word
boundaries, so a text's likelihood is the product of its word likelihoods, and each distinct word is
scored once per batch.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    col,
    count,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

from tellerlake.llm.arrays import reduce_runs
from tellerlake.llm.columns import expand_struct
from tellerlake.llm.lattice import PieceTrie
from tellerlake.llm.stretches import WordChunks
from tellerlake.llm.texts import BATCH_BYTES, Words, apply_text_udf, sanitized_text
from tellerlake.llm.tokenizer import SentencePieceTokenizer, resolve_vocabulary_path
from tellerlake.llm.workers import Batches, map_batches, broadcast_value
from tellerlake.sources.literals import create_local_df
from tellerlake.sources.scratch import cached

UNDETERMINED = "und"

# A model has one column per language. Exceeding this limit raises an error instead of truncating.
MAX_LANGUAGES = 500

# Scoring combines a word's chunks exactly and is fastest with short chunks. Training treats each chunk as a word.
_SCORED_STRETCH_BYTES = 64
_TRAINED_STRETCH_BYTES = 1000

# Additive smoothing applied to every piece's expected count.
_SMOOTHING = 0.01

# Fraction of a text's words assumed to come from any language. Limits the influence of a single word.
_LOANWORD_RATE = 0.05


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probs`` has one row per trie piece and one column per language."""

    vocabulary: tuple[bytes, ...]
    languages: tuple[str, ...]
    log_probs: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the most likely language of each row's full ``text``, and its ``score``.

        The score is the language's posterior under a uniform prior, with ties broken by code point order.
        Texts that are null or contain no letters get ``und`` with score 0, as do all texts if no language
        was learned. Each input row produces one output row, including duplicates and rows with nulls in
        other columns, so empty input gives empty output. Other columns are preserved unless their names
        collide with an output column.
        """
        return expand_struct(docs, self._verdicts(docs))

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Return the unchanged rows for which ``identify`` detects a language scoring at least ``min_score``."""
        prediction = self._verdicts(docs)
        return docs.filter(
            (prediction.lang_pred != UNDETERMINED) & (prediction.score >= min_score)
        )

    @cached_property
    def _trie(self) -> PieceTrie:
        return PieceTrie(self.vocabulary)

    def _verdicts(self, docs: DataFrame) -> Column:
        # Bound memory use: a batch holds one score per distinct word per language.
        batch_bytes = min(BATCH_BYTES, 8 * BATCH_BYTES // len(self.languages))
        return apply_text_udf(
            docs, self._identify, "lang_pred string, score double", batch_bytes
        )

    def _stretches(self, words: pa.Array, chunk_bytes: int) -> WordChunks:
        """Lowercase the words and prepend a space to match the vocabulary, then split them into chunks."""
        return WordChunks(
            self._trie,
            pc.binary_replace_slice(pc.utf8_lower(words), 0, 0, " "),
            chunk_bytes,
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts)
        word_probs = _posterior(
            self._stretches(words.distinct, _SCORED_STRETCH_BYTES).log_likelihoods(
                self.log_probs
            )
        )
        word_scores = np.log(
            (1 - _LOANWORD_RATE) * word_probs + _LOANWORD_RATE / len(self.languages)
        )
        text_scores = [
            reduce_runs(np.add, column[words.codes], words.offsets)
            for column in word_scores.T.copy()
        ]
        posterior = _posterior(np.column_stack(text_scores))
        top_language = pa.array(self.languages).take(posterior.argmax(axis=1))
        language = pc.if_else(
            pc.match_substring_regex(texts, r"\pL"), top_language, UNDETERMINED
        )
        score = pc.if_else(pc.equal(language, UNDETERMINED), 0.0, posterior.max(axis=1))
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])

    def expected_counts(self, batches: Batches) -> Batches:
        """Compute one task's expected piece counts for the E-step from rows of ``word``, ``language``, ``count``."""
        expected = np.zeros_like(self.log_probs)
        for batch in batches:
            language_idx = batch["language"].to_numpy()
            word_counts = batch["count"].to_numpy()
            for lattice, word_idx in self._stretches(
                batch["word"], _TRAINED_STRETCH_BYTES
            ).lattices(len(self.languages)):
                chunk_counts = np.zeros((len(word_idx), len(self.languages)))
                chunk_counts[np.arange(len(word_idx)), language_idx[word_idx]] = (
                    word_counts[word_idx]
                )
                expected += lattice.expected_counts(self.log_probs, chunk_counts)
        nonzero_idx = np.flatnonzero(expected)
        yield pa.record_batch(
            {"cell": nonzero_idx, "count": expected.ravel()[nonzero_idx]}
        )


def train_language_model(
    docs: DataFrame, vocabulary: str, sample_bytes: int = 2 << 20, iterations: int = 3
) -> LanguageModel:
    """Fit piece probabilities with EM on rows with non-null ``lang`` and ``text``.

    ``vocabulary`` is a SentencePiece file, of which only the lowercase pieces are used. Each language is
    trained on about ``sample_bytes`` of whole documents, sampled by a hash of ``doc_id`` and the text.
    Each word is counted once per document. Tasks compute expected piece counts with the forward-backward
    algorithm, processing very long words in chunks, and only the sums are collected to the driver.
    """
    spark = docs.sparkSession
    all_pieces = SentencePieceTokenizer(
        resolve_vocabulary_path(vocabulary).read_bytes()
    ).pieces()
    pieces = tuple(
        PieceTrie(
            [piece.encode() for piece in all_pieces if piece == piece.lower()]
        ).pieces
    )
    labelled = docs.dropna(subset=["lang", "text"]).select(
        "doc_id", col("lang").cast("string"), sanitized_text()
    )
    totals = labelled.groupBy("lang").agg(
        F.sum(octet_length("text")).alias("bytes"), count("*").alias("docs")
    )
    lang_stats = totals.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(lang_stats) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = tuple(row.lang for row in lang_stats) or (UNDETERMINED,)

    # Sample about ten documents per language even if each one exceeds sample_bytes.
    rates = [max(sample_bytes / max(row.bytes, 1), 10 / row.docs) for row in lang_stats]
    rate_rows = [
        {"lang": row.lang, "language": i, "share": rates[i]}
        for i, row in enumerate(lang_stats)
    ]
    rates_df = create_local_df(
        spark, rate_rows, {"lang": "string", "language": "int", "share": "double"}
    )
    uniform_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 11) / 2**53
    word = explode(array_distinct(regexp_extract_all("text", lit(r"\S+"), 0))).alias(
        "word"
    )
    sample = (
        labelled.join(broadcast(rates_df), "lang")
        .filter(uniform_hash < col("share"))
        .select("language", word)
    )

    counts = np.zeros((len(pieces), len(languages)))
    with cached(sample.groupBy("word", "language").count()) as word_counts:
        for _ in range(iterations):
            counts = _expectation_step(
                word_counts, _maximisation_step(pieces, languages, counts)
            )
    return _maximisation_step(pieces, languages, counts)


def _expectation_step(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    model_bc = broadcast_value(word_counts.sparkSession, model)
    task_counts = map_batches(
        word_counts,
        lambda batches: model_bc.value.expected_counts(batches),
        "cell long, count double",
    )
    # Sum as decimals so the result does not depend on task completion order.
    sums = (
        task_counts.groupBy("cell")
        .agg(F.sum(col("count").cast("decimal(18,6)")).cast("double"))
        .toArrow()
    )
    counts = np.zeros_like(model.log_probs)
    counts.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return counts


def _maximisation_step(
    pieces: tuple[bytes, ...], languages: tuple[str, ...], counts: np.ndarray
) -> LanguageModel:
    smoothed = counts + _SMOOTHING
    return LanguageModel(pieces, languages, np.log(smoothed / smoothed.sum(axis=0)))


def _posterior(log_likelihoods: np.ndarray) -> np.ndarray:
    odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)

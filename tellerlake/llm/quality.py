"""Document quality ranking with a Bradley-Terry model and a quantile threshold.

A document's strength is linear in its features, and document A is preferred to B with probability
``sigmoid(strength_a - strength_b)``. Fitting is therefore logistic regression on feature differences.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from tellerlake.llm.labelled import sample_labels
from tellerlake.llm.logistic import fit_logistic
from tellerlake.llm.text_signals import SIGNALS, compute_text_signals
from tellerlake.llm.texts import apply_text_udf
from tellerlake.llm.workers import broadcast_value
from tellerlake.sources.scratch import materialize

# Linear spline knots at these quantiles let the model penalize both low and high values of a signal.
_KNOT_QUANTILES = (0.1, 0.5, 0.9)

# L2 regularization per preference pair.
_L2_PENALTY = 1e-4

# Resolution and clipping limit of the strength histogram used to compute quantiles.
_BINS_PER_UNIT, _STRENGTH_LIMIT = 200, 100


def with_signals(docs_df: DataFrame) -> DataFrame:
    """Add a ``signals`` column computed from the full ``text``. Null text is treated as empty."""
    return docs_df.withColumn(
        "signals", apply_text_udf(docs_df, _compute_signal_lists, "array<float>")
    )


def build_preference_pairs(
    labels_df: DataFrame,
    label_col: str,
    max_labels: int = 10_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Build pairs of a ``winner`` (label 1) and a ``loser`` (label 0) from up to ``max_labels`` sampled ids.

    Draws ``pairs_per_doc`` pairs per majority-class document. Returns no pairs if only one class is present.
    """
    class_rank = (
        row_number().over(
            Window.partitionBy(label_col).orderBy(xxhash64("doc_id"), "doc_id")
        )
        - 1
    )
    sample_df = materialize(
        sample_labels(labels_df, [label_col], max_labels).withColumn(
            "place", class_rank
        )
    )
    class_counts = dict(sample_df.groupBy(label_col).count().collect())
    pairs_df = labels_df.sparkSession.range(
        pairs_per_doc * max(class_counts.values(), default=0)
    )
    for label, output_col in enumerate(("loser", "winner")):
        draws_df = pairs_df.withColumn(
            "place", pmod(xxhash64("id", lit(label)), lit(class_counts.get(label, 1)))
        )
        class_df = sample_df.filter(col(label_col) == label).select(
            "place", col("doc_id").alias(output_col)
        )
        pairs_df = draws_df.join(broadcast(class_df), "place")
    return pairs_df.select("winner", "loser")


@dataclass(frozen=True)
class Ranker:
    """Linear spline model with ``coefficients`` for the raw signals and their hinge features at ``knots``."""

    knots: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def fit(
        cls, signals_df: DataFrame, pairs_df: DataFrame, max_pairs: int = 50_000
    ) -> "Ranker":
        """Fit on up to ``max_pairs`` preference pairs, using the ``signals`` of each ``doc_id``.

        Pairs with a null or unknown id are ignored. Duplicate ids use their minimum ``signals`` array.
        If there are no valid pairs, the model assigns strength 0 to every document.
        """
        pairs_df = pairs_df.select("winner", "loser").dropna()
        sampled_pairs = (
            pairs_df.orderBy(xxhash64("winner", "loser"), "winner", "loser")
            .limit(max_pairs)
            .toArrow()
        )
        doc_ids = np.unique(
            np.concatenate([column.to_numpy() for column in sampled_pairs.columns])
        )
        doc_ids_df = broadcast(
            signals_df.sparkSession.createDataFrame(pa.table({"doc_id": doc_ids}))
        )
        doc_signals = (
            signals_df.join(doc_ids_df, "doc_id", "left_semi")
            .groupBy("doc_id")
            .agg(F.min("signals"))
            .toArrow()
        )
        doc_signals = doc_signals.sort_by("doc_id")
        pair_ids = np.column_stack(
            [column.to_numpy() for column in sampled_pairs.columns]
        )
        winners, losers = np.searchsorted(
            doc_signals[0], pair_ids[np.isin(pair_ids, doc_signals[0]).all(axis=1)]
        ).T
        if not len(winners):
            return cls(np.zeros((0, len(SIGNALS))), np.zeros(len(SIGNALS)))

        signals = _to_matrix(doc_signals[1].combine_chunks())
        knots = np.quantile(signals, _KNOT_QUANTILES, axis=0)
        features = _build_spline_features(signals, knots)
        feature_scale = np.tile(np.maximum(signals.std(axis=0), 0.01), len(knots) + 1)
        differences = (features[winners] - features[losers]) / feature_scale
        penalty = max(_L2_PENALTY * len(differences), 1.0)
        return cls(
            knots,
            fit_logistic(differences, np.ones(len(differences)), penalty)
            / feature_scale,
        )

    def rank(self, signals_df: DataFrame) -> DataFrame:
        """Add a ``strength`` column predicted from ``signals``."""
        broadcast_model = broadcast_value(signals_df.sparkSession, self)

        @arrow_udf("double")
        def predict_strength(signals: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _build_spline_features(
                        _to_matrix(signals), broadcast_model.value.knots
                    )
                    * broadcast_model.value.coefficients
                ).sum(axis=1)
            )

        return signals_df.withColumn("strength", predict_strength("signals"))


def find_best_quantile(
    ranked_df: DataFrame, labels_df: DataFrame, label_col: str
) -> float:
    """Return the cutoff, as a strength quantile over all documents, that minimizes misclassified labels.

    Ties are broken by taking the middle cutoff. Returns 0 if there are no labels.
    """
    doc_labels_df = labels_df.groupBy("doc_id").agg(
        (F.max(col(label_col).cast("double")) > 0).alias("good")
    )
    joined_df = ranked_df.select("doc_id", "strength").join(
        doc_labels_df, "doc_id", "left"
    )
    _, doc_counts, positives, negatives = _collect_histogram(
        joined_df, count_if("good"), count_if(~col("good"))
    )
    if not negatives.any():
        return 0.0
    errors = np.cumsum(np.append(0, positives - negatives))
    best_cutoffs = np.flatnonzero(errors == errors.min())
    return float(
        doc_counts[: best_cutoffs[len(best_cutoffs) // 2]].sum() / doc_counts.sum()
    )


def classify_by_quantile(
    ranked_df: DataFrame, quantile: float, score_threshold: float = 0.5
) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label: 0 for the bottom ``quantile`` by strength, else 1.

    The quantile is computed over all rows. The score is the Bradley-Terry win probability against a
    reference strength, calibrated so that the cutoff scores ``score_threshold``. ``predicted`` is 1
    for scores at or above that threshold.

    Empty, null and very long texts are scored normally. Tied rows get the same prediction, whichever
    keeps the split closer to the quantile. Each input row produces one output row, including
    duplicates and rows with nulls in other columns, and empty input produces empty output. Other
    columns are preserved unless their names collide with output columns.
    """
    bins, doc_counts = _collect_histogram(ranked_df)
    cutoff_index = np.abs(
        np.cumsum(np.append(0, doc_counts)) - quantile * doc_counts.sum()
    ).argmin()
    edges = np.concatenate(
        [bins[:1] - _BINS_PER_UNIT, bins, bins[-1:] + _BINS_PER_UNIT, [0, 0]]
    )
    cutoff = (edges[cutoff_index] + 1 + edges[cutoff_index + 1]) / 2 / _BINS_PER_UNIT
    reference_strength = float(cutoff) - math.log(
        score_threshold / (1 - score_threshold)
    )
    scored_df = ranked_df.withColumn(
        "score", 1 / (1 + exp(reference_strength - _clipped_strength()))
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= score_threshold).cast("int")
    )


def _clipped_strength() -> Column:
    return greatest(least("strength", lit(_STRENGTH_LIMIT)), lit(-_STRENGTH_LIMIT))


def _collect_histogram(ranked_df: DataFrame, *count_exprs: Column) -> list[np.ndarray]:
    histogram_df = ranked_df.groupBy(
        floor(_clipped_strength() * _BINS_PER_UNIT).alias("bin")
    ).agg(count("*"), *count_exprs)
    return [
        column.to_numpy() for column in histogram_df.toArrow().sort_by("bin").columns
    ]


def _compute_signal_lists(texts: pa.Array) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(
        compute_text_signals(texts).ravel(), len(SIGNALS)
    ).cast(pa.list_(pa.float32()))


def _to_matrix(signals: pa.Array) -> np.ndarray:
    return signals.flatten().to_numpy().astype(np.float64).reshape(-1, len(SIGNALS))


def _build_spline_features(signals: np.ndarray, knots: np.ndarray) -> np.ndarray:
    return np.hstack([signals, *(np.maximum(signals - knot, 0) for knot in knots)])

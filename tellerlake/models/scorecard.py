"""Scorecards: logistic regression on binned features, with points for each bin.

Training scans the data once to count each combination of bins, then MLlib runs a few Newton
iterations over those weighted combinations. Scoring is a sum of lookups evaluated during the scan.

Features with unbounded cardinality, such as channel, are first target-encoded into risk bands by each
value's smoothed positive rate in training. This keeps the model small without dropping any value.
"""

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    try_element_at,
)

from tellerlake.sources.scratch import materialize

# A value's band is its log-odds minus the overall log-odds, in steps of this width, clipped to the outermost band.
_BAND_WIDTH, _OUTERMOST_BAND = 0.2, 30

# Pseudo-count for smoothing a value's positive rate towards the base rate.
_PRIOR_ROWS = 20

# Points are rounded to this many decimals to remove noise from the order in which tasks sum gradients.
_DECIMALS = 4

# Maps each feature name to a string expression for its bin.
Features = Mapping[str, Column]

# A (feature name, bin label) pair.
Bin = tuple[str, str]


def bin_categorical(value: Column | str) -> Column:
    """Assign each distinct value its own bin, with a separate bin for null."""
    return coalesce(
        concat(lit("="), col(value) if isinstance(value, str) else value), lit("null")
    )


def bin_numeric(value: Column, edges: Sequence[float]) -> Column:
    """Bin a numeric column by ascending ``edges``, with a separate bin for null."""
    return bin_categorical(sum((value >= edge).cast("int") for edge in edges))


def count_bins(df: DataFrame, features: Features, label: str, *keys: str) -> DataFrame:
    """Compute sufficient statistics for training: ``count`` and ``positives`` per combination of bins and keys."""
    grouped = df.groupBy(
        *(column.alias(name) for name, column in features.items()), *keys
    )
    return materialize(
        grouped.agg(count("*").alias("count"), count_if(label).alias("positives"))
    )


@dataclass(frozen=True)
class Scorecard:
    """A model of an outcome's log-odds as ``intercept`` plus the points for each of a row's bins.

    ``risk_bands`` maps each unbounded-cardinality feature to a lookup table from ``bin`` to ``band``.
    """

    intercept: float
    points: Mapping[Bin, float]
    risk_bands: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        features: Features,
        open_ended: Collection[str],
        shrinkage: float = 2.0,
    ) -> "Scorecard":
        """Fit on the output of ``count_bins``. Features not in ``open_ended`` must have bounded cardinality.

        ``shrinkage`` is the L2 penalty, which pulls the points of low-count bins towards 0.
        """
        totals = counts.selectExpr("sum(count - positives)", "sum(positives)").first()
        negatives, positives = (total or 0 for total in totals)
        intercept_only = cls(math.log((positives + 1) / (negatives + 1)), {}, {})
        if not (negatives and positives):
            return intercept_only
        risk_bands = _fit_risk_bands(
            counts, open_ended, positives / (negatives + positives)
        )
        counts = _apply_risk_bands(counts, risk_bands)
        bin_counts = _aggregate_by_bin(counts, features).filter(
            col("count") < negatives + positives
        )
        if not (bins := sorted((row.feature, row.bin) for row in bin_counts.collect())):
            return intercept_only
        indicators = array(
            *((col(name) == value).cast("double") for name, value in bins)
        )
        # Compensate for the solver scaling the penalty by the label's total variance.
        penalty = shrinkage * (1 / negatives + 1 / positives)
        regression = GeneralizedLinearRegression(
            family="binomial", weightCol="count", regParam=penalty, tol=1e-3
        )
        positive_rate = col("positives") / col("count")
        model = regression.fit(
            counts.withColumns(
                {"features": array_to_vector(indicators), "label": positive_rate}
            )
        )
        points = model.coefficients.toArray().round(_DECIMALS).tolist()
        return cls(
            round(model.intercept, _DECIMALS), dict(zip(bins, points)), risk_bands
        )

    def score(self, binned: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability, which is never null. The input must have a bin column per feature."""
        log_odds = lit(self.intercept)
        for feature in sorted({feature for feature, _ in self.points}):
            points_by_bin = {
                value: points
                for (name, value), points in self.points.items()
                if name == feature
            }
            lookup = map_from_arrays(
                lit(list(points_by_bin)), lit(list(points_by_bin.values()))
            )
            log_odds += coalesce(try_element_at(lookup, col(feature)), lit(0.0))
        return _apply_risk_bands(binned, self.risk_bands).withColumn(
            output_col, 1 / (1 + exp(-log_odds))
        )


def _aggregate_by_bin(counts: DataFrame, features: Collection[str]) -> DataFrame:
    unpivoted = counts.unpivot(["count", "positives"], list(features), "feature", "bin")
    return unpivoted.groupBy("feature", "bin").agg(
        *(F.sum(name).alias(name) for name in ("count", "positives"))
    )


def _fit_risk_bands(
    counts: DataFrame, features: Collection[str], base_rate: float
) -> dict[str, DataFrame]:
    smoothed_rate = (col("positives") + _PRIOR_ROWS * base_rate) / (
        col("count") + _PRIOR_ROWS
    )
    band_index = F.round(
        (
            log(smoothed_rate / (1 - smoothed_rate))
            - math.log(base_rate / (1 - base_rate))
        )
        / _BAND_WIDTH
    ).cast("int")
    band = bin_categorical(
        greatest(least(band_index, lit(_OUTERMOST_BAND)), lit(-_OUTERMOST_BAND))
    )
    lookup = materialize(_aggregate_by_bin(counts, features).withColumn("band", band))
    return {
        name: lookup.filter(col("feature") == name).select("bin", "band")
        for name in features
    }


def _apply_risk_bands(
    binned: DataFrame, risk_bands: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace the bins of unbounded-cardinality features with risk bands. Bins unseen in training become null."""
    for name, lookup in risk_bands.items():
        binned = (
            binned.join(lookup.toDF(name, "band"), name, "left")
            .drop(name)
            .withColumnRenamed("band", name)
        )
    return binned
